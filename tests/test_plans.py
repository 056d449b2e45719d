"""Tests for physical plan properties that cannot be verified from results on small tables."""

import re
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import count

from formcast.operators.keyed import with_group_aggregates
from formcast.operators.pages import current_fetches
from formcast.operators.quality import find_invalid_rows
from formcast.queries.catalog import QUERIES
from formcast.sources import page_reader
from formcast.sources.scratch import checkpoint_dataframe
from formcast.sources.tables import read_table
from tests.support import settings

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
JIT_METHOD_SIZE_LIMIT = 8000


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize("name", ["dedup_logs", "round_top_five", "current_fetches"])
def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir, explain, name):
    fetches_df = current_fetches(read_table(spark, sample_dir, "site_pages"))
    plan = explain(QUERIES[name](spark, sample_dir) if name in QUERIES else fetches_df)
    assert (
        len(re.findall(r"WindowGroupLimit .*Partial", plan))
        == plan.count("- Window [")
        > 0
    )


@pytest.mark.parametrize(
    "name", ["extract_match_logs", "extract_cells", "page_links", "ingest_counts"]
)
def test_html_is_never_shuffled(spark, sample_dir, explain, name):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = explain(QUERIES[name](spark, sample_dir), "formatted")
    exchange_inputs = re.findall(r"\) \w*Exchange\nInput .*", plan)
    assert exchange_inputs and not any(
        "html#" in columns for columns in exchange_inputs
    )


def test_refresh_parses_each_page_type_once(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(page_reader, "read_pages", Mock(wraps=page_reader.read_pages))
    QUERIES["ingest_full_refresh"](spark, sample_dir)
    assert page_reader.read_pages.call_count == len(["league", "team", "log"])


@pytest.mark.parametrize("name", ["season_leaderboard", "export_logs_csv"])
def test_plan_has_no_single_partition_python_udf_or_cross_join(
    spark, sample_dir, explain, name
):
    plan = explain(QUERIES[name](spark, sample_dir))
    assert not re.search(
        "SinglePartition|Python|Arrow|Pandas|CartesianProduct|NestedLoop", plan
    )


@pytest.mark.parametrize(
    "query",
    [
        QUERIES["training_rows"],
        QUERIES["refresh_changes"],
        lambda spark, data_dir: find_invalid_rows(
            read_table(spark, data_dir, "match_logs")
        ),
    ],
)
def test_codegen_methods_stay_within_jit_size_limit(spark, sample_dir, explain, query):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        method_sizes = re.findall(
            r"maxMethodCodeSize:([0-9]+)", explain(query(spark, sample_dir), "codegen")
        )
    assert max(map(int, method_sizes)) <= JIT_METHOD_SIZE_LIMIT


def test_group_aggregate_join_splits_skewed_partition(spark, explain):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    skewed_df = checkpoint_dataframe(
        spark.range(0, 90_000, 1, 8).selectExpr("id", "if(id < 80000, 0, id) AS key")
    )
    with settings(spark, skew_join_conf):
        result_df = with_group_aggregates(skewed_df, ["key"], size=count("*"))
        assert max(row.size for row in result_df.collect()) == 80_000
        assert "skew=true" in explain(result_df)
