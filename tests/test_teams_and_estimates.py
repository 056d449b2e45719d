"""Tests that compare iterative and approximate results with exact values computed in plain Python."""

import random
from collections import defaultdict

from pyspark.sql.functions import rand

from formcast.operators import profiles, teams
from formcast.queries import cleaning
from tests.support import assert_same_rows, make_logs_df, read_rows, rows_of


def test_ratings_stay_at_one_without_goals(spark):
    logs_df = make_logs_df(
        spark,
        {"team": "North", "opponent": "South", "date": "2025-08-01", "result": "D 0–0"},
    )
    assert teams.compute_adjusted_strength(logs_df).collect() == [
        ("North", 1, 1.0, 1.0)
    ]


def test_transitively_connected_teams_form_one_division(spark):
    team_names = [f"team {n:03d}" for n in range(300)]
    chain = random.Random(5).sample(team_names, len(team_names))
    edges = [*zip(chain, chain[1:]), ("alone", "alone"), ("y", "x")]
    rows = [{"team": team, "opponent": opponent} for team, opponent in edges]
    divisions_df = teams.infer_divisions(
        make_logs_df(spark, *rows, date="2025-08-01", result="D 0–0")
    )
    expected = [
        ("alone", "alone", 1),
        *[(name, team_names[0], 300) for name in team_names],
        ("x", "x", 2),
        ("y", "x", 2),
    ]
    assert sorted(divisions_df.collect()) == expected


def test_coverage_of_small_groups_is_exact(spark, messy_dir):
    groups = defaultdict(list)
    for row in read_rows(messy_dir, "match_logs"):
        for level, name in {
            "team": row["team"],
            "season": row["season"],
            "all": "all",
        }.items():
            if name is not None:
                groups[level, name].append(row)
    expected = [
        {
            "level": level,
            "name": name,
            "n_rows": len(rows),
            "players": len({row["player_id"] for row in rows} - {None}),
            "matches": len({row["match_id"] for row in rows} - {None}),
        }
        for (level, name), rows in groups.items()
    ]
    assert_same_rows(
        rows_of(cleaning.approx_coverage_counts(spark, messy_dir)), expected
    )


def test_coverage_of_large_groups_is_within_tolerance_and_ignores_duplicates(spark):
    logs_df = spark.range(300_000).selectExpr(
        "string(id % 3) AS team",
        "'one' AS season",
        "string(id) AS player_id",
        "string(NULL) AS match_id",
    )
    baseline_counts = rows_of(profiles.estimate_coverage_counts(logs_df))
    assert all(
        abs(row["players"] / row["n_rows"] - 1) < 0.03 and row["matches"] == 0
        for row in baseline_counts
    )
    counts_with_duplicates_df = profiles.estimate_coverage_counts(
        logs_df.union(logs_df.orderBy(rand(1))).repartition(5)
    )
    assert_same_rows(
        rows_of(counts_with_duplicates_df),
        [dict(row, n_rows=2 * row["n_rows"]) for row in baseline_counts],
    )


def test_coverage_of_empty_input_is_zero(spark, empty_dir):
    assert cleaning.approx_coverage_counts(spark, empty_dir).collect() == [
        ("all", "all", 0, 0, 0)
    ]
