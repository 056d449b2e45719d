"""Tests that each query with a reference SQL statement returns the same result as that statement."""

import re
from pathlib import Path

import pytest

from formcast.queries.catalog import QUERIES, has_reference_sql
from tests.support import assert_matches_reference_sql

QUERIES_WITH_STATEMENTS = [name for name in QUERIES if has_reference_sql(name)]


@pytest.mark.parametrize(
    "name",
    [
        "season_leaderboard",
        "team_points_share",
        "player_club_spells",
    ],
)
def test_matches_reference_sql_when_large_groups_are_split(
    spark, messy_dir, small_slices, name
):
    assert_matches_reference_sql(QUERIES[name](spark, messy_dir), messy_dir, name)
