"""Fantasy-football form and forecasts on Spark: from stored pages to weekly picks."""

__version__ = "0.1.0"
