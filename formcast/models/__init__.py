"""Per-position points models: training data, fitting, persistence and evaluation."""
