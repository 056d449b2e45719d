"""Queries that read a table as a stream, run a streaming job over all available data and return its output."""

from pyspark.sql import DataFrame, SparkSession

from formcast.operators.merge import row_source
from formcast.queries.inputs import rules, site, create_seeded_workspace
from formcast.schemas import LOG_COLUMNS
from formcast.sources.scratch import new_scratch_folder
from formcast.sources.tables import read_table, stream_table
from formcast.streaming.feeds import RefreshMonitor, TeamResults
from formcast.streaming.logs import LogMerge, LogPageRows
from formcast.streaming.players import CurrentForm, SeasonPoints


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored logs after a streaming upsert of the scraped rows."""
    merged = LogMerge(create_seeded_workspace(spark, data_dir)).catch_up(
        _stream_log_batches(spark, data_dir)
    )
    return merged.select(row_source().alias("origin"), "ingest_seq", *LOG_COLUMNS)


def stream_log_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract match rows from the latest version of each log page as the pages arrive."""
    pages = stream_table(spark, data_dir, "site_pages")
    return LogPageRows(new_scratch_folder(spark, "log-pages"), site(spark)).catch_up(
        pages
    )


def stream_season_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each player's season totals from the scraped rows. Corrections replace earlier row versions."""
    job = SeasonPoints(new_scratch_folder(spark, "season-points"), rules=rules(spark))
    return job.catch_up(_stream_log_batches(spark, data_dir))


def stream_current_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize each player's form from the stored logs and update it incrementally from the scraped rows."""
    history = read_table(spark, data_dir, "match_logs")
    job = CurrentForm(new_scratch_folder(spark, "current-form"), history, rules(spark))
    return job.catch_up(_stream_log_batches(spark, data_dir))


def stream_team_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the league results in the scraped rows and publish each one once."""
    job = TeamResults(new_scratch_folder(spark, "team-results"), rules(spark))
    return job.catch_up(_stream_log_batches(spark, data_dir))


def stream_refresh_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly counts of rows, players, duplicates and invalid values for each scraping run."""
    return RefreshMonitor(new_scratch_folder(spark, "monitor")).catch_up(
        _stream_log_batches(spark, data_dir)
    )


def _stream_log_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "log_batches")
