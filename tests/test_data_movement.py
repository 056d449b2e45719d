"""Tests for the data that queries broadcast, shuffle and send to Python, including intermediate steps."""

import inspect
import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from formcast.queries.catalog import QUERIES
from tests.support import assert_matches_reference_sql, settings

NO_BROADCAST_CONF = {"spark.formcast.maxBroadcastLookupBytes": "0"}


def plan_of(rows: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        rows.explain("formatted")
    return buffer.getvalue()


def count_shuffled_log_rows(steps: list[DataFrame]) -> float:
    """Execute each step and count the shuffled rows that include the match stat columns."""
    total = 0
    for step in steps:
        step.toArrow()
        plan = plan_of(step)
        row_counts = dict(
            re.findall(
                r"ShuffleQueryStage \((\d+)\), Statistics\(.*rowCount=([0-9.E+]+)", plan
            )
        )
        wide_row_stages = re.findall(
            r"\((\d+)\) ShuffleQueryStage\nOutput .*gk_saves#", plan
        )
        total += sum(float(row_counts[stage]) for stage in wide_row_stages)
    return total


@pytest.fixture
def steps(spark, monkeypatch) -> list[DataFrame]:
    """Capture every DataFrame written to Parquet or checkpointed during the test."""
    captured_dfs = []
    dataframe_cls = type(spark.range(0))
    original_write = DataFrameWriter.parquet
    original_checkpoint = dataframe_cls.checkpoint

    def spy_write(writer, *args, **options):
        captured_dfs.append(writer._df)
        return original_write(writer, *args, **options)

    def spy_checkpoint(rows):
        captured_dfs.append(rows)
        return original_checkpoint(rows)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    monkeypatch.setattr(dataframe_cls, "checkpoint", spy_checkpoint)
    return captured_dfs


def test_log_faults_avoids_full_shuffle(spark, larger_dir, steps):
    n_rows = QUERIES["typed_logs"](spark, larger_dir).count()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_matches_reference_sql(
            QUERIES["log_faults"](spark, larger_dir), larger_dir, "log_faults"
        )
        assert 0 < count_shuffled_log_rows(steps) < n_rows / 4


@pytest.mark.parametrize(
    ("name", "shuffles_per_row"),
    [
        ("clean_log_history", 0.25),
        ("ingest_all_seasons", 1.5),
        ("incremental_refresh", 1.5),
        ("upsert_logs", 1.5),
        ("ingest_current_season", 1.5),
        ("dedup_logs", 0.25),
        ("stream_current_form", 1.5),
    ],
)
def test_rows_with_unique_keys_are_shuffled_only_for_bucketing(
    spark, larger_dir, steps, name, shuffles_per_row
):
    n_rows = QUERIES["typed_logs"](spark, larger_dir).count()
    result_df = QUERIES[name](spark, larger_dir)
    assert 0 < count_shuffled_log_rows([*steps, result_df]) < shuffles_per_row * n_rows


@pytest.mark.parametrize(
    ("name", "kinds_of_page"),
    [
        ("extract_match_logs", 1),
        ("ingest_full_refresh", 3),
    ],
)
def test_pages_are_sent_to_python_once_in_small_batches(
    spark, sample_dir, steps, name, kinds_of_page
):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result_df = QUERIES[name](spark, sample_dir)
        plans = "".join(map(plan_of, [*steps, result_df]))
    python_nodes = re.findall(r"\) (\w*(?:Python|Arrow))\nInput .*html#", plans)
    assert python_nodes == ["BatchEvalPython"] * kinds_of_page
