"""Tests that sliced windows match standard window functions and split skewed groups."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, lag, rank, row_number
from pyspark.sql.types import LongType

from formcast.functions.ordering import ascending
from formcast.operators.ordered import OrderedGroups, with_global_row_number, with_rank
from formcast.schemas import schema_of
from tests.support import assert_same_rows, make_df, rows_of

ORDER_COLUMNS = ["day", "id"]


def make_skewed_df(spark, n_rows):
    rng = random.Random(n_rows)
    rows = [
        {
            "key": rng.choice(
                ["large", "large", None, f"small {rng.randrange(n_rows // 10)}"]
            ),
            "day": rng.choice([None, "", 'quote"', "\U0001f600", "～", *"abcdefg"]),
            "id": row_id,
            "value": rng.randrange(20),
        }
        for row_id in range(n_rows)
    ]
    return make_df(
        spark, rows, schema_of("key", "day", ("id", LongType()), ("value", LongType()))
    )


def make_reference_window():
    return Window.partitionBy("key").orderBy(*ascending(ORDER_COLUMNS))


# With 60 rows the slices are shorter than the lookback window; with 3,000 they are longer.
@pytest.fixture(params=[60, 3000])
def table(request, spark, small_slices):
    return make_skewed_df(spark, request.param)


def test_look_back_matches_standard_window(table):
    def build_window_columns(window):
        return {
            "mean": avg("value").over(window.rowsBetween(-10, -1)),
            "previous": lag("id").over(window),
        }

    sliced_df = OrderedGroups(table, ["key"], ORDER_COLUMNS).look_back(
        table, 10, build_window_columns
    )
    assert_same_rows(
        rows_of(sliced_df),
        rows_of(table.withColumns(build_window_columns(make_reference_window()))),
    )


def test_running_total_matches_standard_window(table):
    sliced_df = OrderedGroups(table, ["key"], ORDER_COLUMNS).running_total(
        table, col("value"), "total"
    )
    assert_same_rows(
        rows_of(sliced_df),
        rows_of(
            table.withColumn("total", F.sum("value").over(make_reference_window()))
        ),
    )


def test_unrepresentative_profile_does_not_affect_results(table):
    groups = OrderedGroups(table.filter("day = 'c'"), ["key"], ORDER_COLUMNS)
    expected_df = table.withColumn("place", row_number().over(make_reference_window()))
    assert_same_rows(rows_of(groups.numbered(table, "place")), rows_of(expected_df))


def test_rank_with_ties_matches_standard_window(table):
    expected_df = table.withColumn(
        "rank", rank().over(Window.partitionBy("key").orderBy(desc("value")))
    )
    assert_same_rows(
        rows_of(with_rank(table, ["key"], col("value"), "rank")), rows_of(expected_df)
    )


def test_global_row_number_follows_sort_order(table):
    expected = [
        dict(row, place=n)
        for n, row in enumerate(rows_of(table.orderBy(*ascending(ORDER_COLUMNS))), 1)
    ]
    assert_same_rows(
        rows_of(with_global_row_number(table, ORDER_COLUMNS, "place")), expected
    )


def test_skewed_group_is_split_into_small_window_partitions(spark, small_slices):
    def count_partition_rows(window):
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return {"size": count("*").over(unbounded_window)}

    skewed_df = make_skewed_df(spark, 3000)
    sizes_df = OrderedGroups(skewed_df, ["key"], ORDER_COLUMNS).look_back(
        skewed_df, 1, count_partition_rows
    )
    assert sizes_df.agg(F.max("size")).first()[0] < 3000 / 10
