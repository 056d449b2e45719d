"""Tests for type casting, scoring, rolling form and candidate selection against hand-computed values."""

import datetime

import pytest

from formcast import schemas
from formcast.operators import appearances, form, outlook
from formcast.rules import STANDARD_WEIGHTS, TEAM_FORM, Rules
from tests.support import column, make_df, with_ingest_seq, make_logs_df

CUTOFF_DATE = datetime.date(2026, 1, 25)


def make_date_string(day: int) -> str:
    return f"2025-08-{day:02d}"


def make_fixtures_df(spark, *rows: tuple):
    records = [dict(zip(("team", "date", "opponent", "venue"), row)) for row in rows]
    return make_df(spark, with_ingest_seq(records), schemas.FIXTURES_SCHEMA)


def test_casts_valid_numbers_and_nulls_invalid_ones(spark):
    valid = {"90": 90, " 90.0 ": 90, ".5": 0.5, "3.": 3, "1e2": 100, "+2": 2, "-1": -1}
    invalid = [
        "",
        "NaN",
        "Infinity",
        "1e999",
        "NA",
        "0,4",
        "90+2",
        "1d",
        "0x10",
        "٣",
        "1\n",
        "\t1",
        ".",
        None,
    ]
    logs_df = make_logs_df(spark, *[{"xg": text} for text in [*valid, *invalid]])
    assert column(appearances.cast_log_columns(logs_df), "xg") == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_casts_valid_dates_and_nulls_invalid_ones(spark):
    valid = {
        "2024-02-29": (2024, 2, 29),
        " 2025-08-01 ": (2025, 8, 1),
        "0001-01-01": (1, 1, 1),
    }
    invalid = [
        "TBD",
        "2025-02-29",
        "2025-8-1",
        "2025",
        "16/08/2025",
        "2025-08-01 10:00",
        "0000-01-01",
        None,
    ]
    logs_df = make_logs_df(spark, *[{"date": text} for text in [*valid, *invalid]])
    expected = [datetime.date(*parts) for parts in valid.values()] + [None] * len(
        invalid
    )
    assert column(appearances.cast_log_columns(logs_df), "date") == expected


def test_fantasy_points_with_default_rules(spark):
    cases = [
        (7, "League", "W 2–0", "Y", "GK", "0", "0", "0", "0", "7"),
        (-3, "League", "L 0–4", "Y*", "GK", "0", "0", "1", "0", "2"),
        (16, "League", "D 1–1", "Y", "GK", "1", "1", "0", "0", "3"),
        (-1, "League", "D 1–1", "N", "GK", "0", "0", "0", "0", "-1"),
        (12, "League", "W 3-1", "Y", "CB", "1", "1", "0", "0", None),
        (-1, "League", "L 1-3", "Y", "LB", "0", "0", "0", "0", "6"),
        (-2, "League", "D 0–0", "N", "CM", "0", "0", "0", "1", None),
        (9, "League", "L 2–3", "Y", "AM", "1", "1", "0", "0", None),
        (13, "League", "W 4–0", "Y", "LW", "2", "1", "0", "0", None),
        (2, "League", "W 1 (4)–1 (3)", "Y", "RB", "0", "0", "0", "0", None),
        (0, "League", "W 1–0", "Y", "CM,DM", "1", "0", "0", "0", None),
        (0, "League", None, None, "DM", "n/a", None, None, None, None),
        (0, "League", "W 1–0", "N", None, None, None, None, None, None),
        (0, "Cup", "W 3–0", "Y", "FW", "3", "0", "0", "0", None),
        (0, None, "W 3–0", "Y", "FW", "3", "0", "0", "0", None),
    ]
    logs_df = make_logs_df(
        spark, *[dict(zip(appearances.SCORING_INPUTS, case[1:])) for case in cases]
    )
    assert column(appearances.with_fantasy_points(logs_df), "fantasy_points") == [
        case[0] for case in cases
    ]


def test_fantasy_points_with_custom_rules(spark):
    rules = Rules("Cup", {"DF": ["WB"]}, {**STANDARD_WEIGHTS, "goal": (0, 2.5, 0, 0)})
    logs_df = make_logs_df(
        spark,
        {"competition": "Cup"},
        {"competition": "League"},
        position="WB",
        goals="2",
    )
    assert column(
        appearances.with_fantasy_points(logs_df, rules), "fantasy_points"
    ) == [5, 0]


def test_player_form_treats_null_as_zero_and_excludes_current_match(spark):
    minutes = ["90", None, "60", "30", "90", "0", "45"]
    rows = [
        {"date": make_date_string(n), "minutes": text, "player_id": "p"}
        for n, text in enumerate(minutes, 1)
    ]
    form_df = form.player_form(
        make_logs_df(spark, *rows, {"minutes": "90"}, {"minutes": "90"})
    )
    assert column(form_df, "minutes_roll3") == [
        None,
        90,
        45,
        50,
        30,
        60,
        40,
        None,
        None,
    ]
    assert column(form_df, "minutes_roll5") == [
        None,
        90,
        45,
        50,
        45,
        54,
        36,
        None,
        None,
    ]
    assert column(form_df, "minutes_roll10") == [
        None,
        90,
        45,
        50,
        45,
        54,
        45,
        None,
        None,
    ]


def test_team_form_skips_unparseable_score(spark):
    results = ["W 2–0", "abandoned", "L 1–3", "D 0–0"]
    rows = [
        {"date": make_date_string(n), "result": text}
        for n, text in enumerate(results, 1)
    ]
    form_df = form.team_form(
        make_logs_df(spark, *rows, *rows, team="North", opponent="South")
    )
    assert form_df.orderBy("match_no").select(*TEAM_FORM).collect() == [
        (None, None, None),
        (2, 0, 1),
        (2, 0, 0.5),
        (1.5, 1.5, 1 / 3),
    ]


def test_conflicting_results_fan_out_fixture_context_join(spark):
    north = [
        {"team": "North", "opponent": "South", "result": text}
        for text in ("W 1–0", "W 2–0")
    ]
    south = [
        {"team": "South", "opponent": "North", "result": text}
        for text in ("L 0–1", "L 0–2", "L 0–3")
    ]
    appearance_df = form.with_fixture_context(
        make_logs_df(spark, *north, *south, date=make_date_string(1))
    ).filter("ingest_seq = 1")
    result_df = appearance_df.select(
        "copy_no", "team_goals_for_roll5", "opponent_goals_against_roll5"
    )
    assert sorted(result_df.collect()) == [
        (1, None, None),
        (2, None, 1),
        (3, None, 1.5),
        (4, 1, None),
        (5, 1, 1),
        (6, 1, 1.5),
    ]


def test_next_fixture_is_earliest_on_or_after_cutoff(spark):
    fixtures_df = make_fixtures_df(
        spark,
        ("North", "2026-01-24", "Past", "Home"),
        ("North", "2026-02-01", "Later", "Away"),
        ("North", "2026-01-25", "Next", None),
        ("North", "2026-01-25", "Same day", None),
        ("South", "2026-03-01", "Only", "Neutral"),
        ("West", "TBD", "Unknown", "Home"),
        ("West", "2026-03-01", None, "Home"),
    )
    assert sorted(outlook.get_next_fixtures(fixtures_df, CUTOFF_DATE).collect()) == [
        ("North", CUTOFF_DATE, "Next", "Away", 0),
        ("South", datetime.date(2026, 3, 1), "Only", "Neutral", 0.5),
    ]


def test_cutoff_defaults_to_today(spark):
    fixtures_df = make_fixtures_df(
        spark,
        ("North", "2001-01-01", "Past", None),
        ("North", "2999-01-01", "Far", None),
    )
    assert outlook.get_next_fixtures(fixtures_df).first().next_opponent == "Far"


def test_benched_player_keeps_last_known_position(spark):
    appearance = {
        "date": make_date_string(1),
        "position": "CB",
        "minutes": "90",
        "team": "North",
    }
    logs_df = make_logs_df(
        spark,
        appearance,
        {"date": make_date_string(2), "team": "South"},
        {"team": "Undated"},
        player_id="p",
    )
    states_df = outlook.get_player_states(form.build_feature_table(logs_df))
    assert states_df.select("team", "position_fantasy", "minutes_roll5").collect() == [
        ("South", "DF", 90)
    ]


@pytest.mark.parametrize(("minutes", "picked"), [(30.0, 5), (29.9, 0), (None, 0)])
def test_top_players_require_min_minutes_and_break_ties_by_id(spark, minutes, picked):
    values_sql = ", ".join(f"('p{n}')" for n in reversed(range(7)))
    states_df = spark.sql(
        f"""SELECT player_id, 'x' AS player, 'North' AS team, 'DF' AS position_fantasy,
            double(:minutes) AS minutes_roll5, 2d AS fantasy_points_roll5
        FROM VALUES {values_sql} AS ids(player_id)""",
        {"minutes": minutes},
    )
    assert column(outlook.get_top_players_by_form(states_df), "player_id", "rank") == [
        f"p{n}" for n in range(picked)
    ]


def test_team_strength_is_empty_without_team_form_columns(spark):
    features_df = form.build_feature_table(
        make_logs_df(spark, {"team": "North", "date": make_date_string(1)})
    )
    assert outlook.get_team_strength(features_df).count() == 1
    assert outlook.get_team_strength(features_df.drop(*TEAM_FORM)).collect() == []
