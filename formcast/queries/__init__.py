"""Predefined queries over a data folder. Each takes `(spark, data_dir)` and returns a DataFrame.

The data folder is treated as read-only. A query that runs a job creates a new workspace in the
shared checkpoint folder and returns the job's output from there.
"""
