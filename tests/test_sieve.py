"""Tests that prefiltering rows with a key bitmap preserves results regardless of hash collisions."""

import pytest
from pyspark.sql.functions import desc

from formcast.operators import sieve
from formcast.operators.keyed import first_per_key
from tests.support import assert_same_rows, rows_of

KEY_COLUMNS = ["team", "day"]


@pytest.fixture(params=[1, 2**20])
def rows(request, spark, monkeypatch):
    """Return 60 rows with duplicate and null keys, followed by 240 rows with unique keys."""
    monkeypatch.setattr(sieve, "_WORDS", request.param)
    return spark.range(300).selectExpr(
        "id",
        "if(id % 2 = 0, NULL, 'a') AS team",
        "if(id < 60, nullif(id % 5, 0), id) AS day",
    )


def test_duplicate_split_finds_all_duplicates_and_preserves_rows(rows):
    candidate_rows, unique_rows = map(
        rows_of, sieve.split_possible_duplicates(rows, KEY_COLUMNS)
    )
    assert unique_rows and min(row["id"] for row in unique_rows) >= 60
    assert_same_rows(candidate_rows + unique_rows, rows_of(rows))


def test_key_match_split_finds_all_matches_and_preserves_rows(rows):
    candidate_rows, unmatched_rows = map(
        rows_of,
        sieve.split_possible_key_matches(rows, rows.filter("id < 10"), KEY_COLUMNS),
    )
    assert unmatched_rows and min(row["id"] for row in unmatched_rows) >= 60
    assert_same_rows(candidate_rows + unmatched_rows, rows_of(rows))


def test_prefiltered_deduplication_matches_window_deduplication(rows):
    order_by = [desc("id")]
    expected = rows_of(first_per_key(rows, KEY_COLUMNS, order_by))
    assert_same_rows(
        rows_of(sieve.deduplicate_wide_rows(rows, KEY_COLUMNS, order_by)), expected
    )
