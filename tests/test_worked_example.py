"""Tests that compare query output with hand-computed results for a synthetic season of 13 log rows."""

import csv
from datetime import date, datetime
from math import nan, sqrt
from pathlib import Path

import pytest

from formcast import schemas
from formcast.plans.workspace import Workspace
from formcast.queries import cleaning, ingestion
from formcast.queries.catalog import QUERIES
from formcast.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    with_ingest_seq,
    read_rows,
    rows_of,
    write_tables,
)

SEASON = "2025-2026"
OCT1 = date(2025, 10, 1)
NOV1 = date(2025, 11, 1)
NOV15 = date(2025, 11, 15)
DEC1 = date(2025, 12, 1)
DEC8 = date(2025, 12, 8)
JAN1 = date(2026, 1, 1)
FEB1 = date(2026, 2, 1)


def make_team_match(
    match_id, match_date, team, opponent, venue, result, competition="League"
) -> dict:
    columns = (
        "match_id",
        "round",
        "date",
        "team",
        "opponent",
        "venue",
        "result",
        "competition",
        "season",
    )
    return dict(
        zip(
            columns,
            (
                match_id,
                match_id,
                str(match_date),
                team,
                opponent,
                venue,
                result,
                competition,
                SEASON,
            ),
        )
    )


def make_player_log(player_id, match, position=None, started=None, **stats) -> dict:
    player_fields = {
        "player_id": player_id,
        "player": player_id.upper(),
        "position": position,
        "started": started,
    }
    return match | player_fields | {name: str(value) for name, value in stats.items()}


B2 = make_team_match("m2", DEC1, "B", "A", "Home", "W 3–1")
B3 = make_team_match("m3", DEC8, "B", "A", "Away", "D 1–1")
# Fantasy points for the first eight rows: 10, 5, -1 (player a); 2, 2, 0 (player b); 14, 0 (player c).
LOGS = [
    make_player_log(
        "a",
        make_team_match("m1", NOV1, "A", "B", "Home", "W 2–0"),
        "FW",
        "Y",
        minutes=90,
        goals=2,
    ),
    make_player_log(
        "a",
        make_team_match("m2", DEC1, "A", "B", "Away", "L 1–3"),
        "FW",
        "Y*",
        minutes=90,
        goals=1,
    ),
    make_player_log(
        "a",
        make_team_match("m3", DEC8, "A", "B", "Home", "D 1–1"),
        "LW",
        "N",
        minutes=30,
        yellow_cards=1,
    ),
    make_player_log(
        "b",
        make_team_match("m1", NOV1, "B", "A", "Away", "L 0–2"),
        "GK",
        "Y",
        minutes=90,
        gk_saves=7,
    ),
    make_player_log("b", B2, "GK", "Y", minutes=90, gk_saves=2),
    make_player_log("b", B3),
    make_player_log("c", B2, "FW", "Y", minutes=60, goals=3),
    make_player_log("c", B3, "FW", "N", minutes=45),
    {
        "player_url": "/players/d9/Dee",
        "team": "A",
        "date": "TBD",
        "minutes": "x",
        "position": "cb",
    },
    make_player_log("e", make_team_match("m4", OCT1, "A", "Z", "Home", "W 1–0", "Cup")),
    make_player_log(
        "e", make_team_match("m4", OCT1, "Aa", "Z", "Home", "W 1–0", "Cup")
    ),
    make_player_log("e", make_team_match("m5", NOV15, "C", "A", None, "W 1–0")),
    make_player_log("f", make_team_match("m5", NOV15, "C", "A", "Home", "W 2–0")),
]
FIRST_BATCH_METADATA = {"batch_id": 1, "fetched_at": datetime(2025, 12, 16, 10, 5)}
SECOND_BATCH_METADATA = {"batch_id": 2, "fetched_at": datetime(2025, 12, 23, 9)}
BATCHES = [
    LOGS[0] | FIRST_BATCH_METADATA | {"ingest_seq": 101, "minutes": "90.0"},
    LOGS[1] | FIRST_BATCH_METADATA | {"ingest_seq": 102, "date": "2025-11-30"},
    *[LOGS[2] | SECOND_BATCH_METADATA | {"ingest_seq": 103, "goals": "1"}] * 2,
    make_player_log("a", make_team_match(None, "TBD", "A", "Z", None, None, "Cup"))
    | SECOND_BATCH_METADATA
    | {"ingest_seq": 104},
]
FIXTURES = [
    ("2026-02-01", "A", "B", None),
    ("2026-02-01", "A", "Q", "Away"),
    ("2026-01-25", "B", "Q", "Home"),
    *[("2026-03-01", "C", "A", "Away")] * 2,
    ("2026-01-24", "B", "A", "Home"),
    (None, "B", "A", "Home"),
]
SCORING_RULES = [
    ("FW", "goal", 1.0),
    ("FW", "goal", 0.5),
    ("GK", "saves", nan),
    ("GK", "own_goal", 5.0),
]

VALIDATION_ERRORS = "no_player_id no_match_id no_season no_opponent bad_date bad_number bad_score unknown_position"
NULL_FIELDS = (None, None, None)
OTHER_PLAYERS_FORM = [
    ("b", 3, DEC8, *[4 / 3] * 3, 60.0),
    ("c", 2, DEC8, *[7.0] * 3, 52.5),
    ("e", 2, NOV15, *[0.0] * 4),
    ("f", 1, NOV15, *[0.0] * 4),
]
# Model features for player a before the third match, from start rate through opponent B's features.
PLAYER_A_FEATURES = (1.0, 90.0, 90.0, 7.5, 7.5, 7.5, 1.5, 1.5, 0.0)


@pytest.fixture(scope="module")
def season_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("season"),
        match_logs=with_ingest_seq(LOGS),
        log_batches=BATCHES,
        fixtures=with_ingest_seq(
            dict(zip(schemas.FIXTURE_KEY, fixture)) for fixture in FIXTURES
        ),
        scoring_rules=[
            dict(zip(schemas.SCORING_RULES_SCHEMA.names, (n, "x", *rule)))
            for n, rule in enumerate(SCORING_RULES)
        ],
    )


def test_logs_are_sorted_in_export_order(spark, season_dir):
    actual_order = [
        row.ingest_seq for row in ingestion.sort_nulls_last(spark, season_dir).collect()
    ]
    assert actual_order == [10, 11, 1, 4, 12, 13, 2, 5, 7, 3, 6, 8, 9]


def test_cleaning_changes_only_invalid_records(spark, season_dir):
    expected = {
        row["ingest_seq"]: row | {"changed_columns": ""}
        for row in read_rows(season_dir, "match_logs")
    }
    expected[9] |= {"player_id": "d9", "changed_columns": "player_id"}
    expected[11] |= {"team": "A", "changed_columns": "team"}
    expected[12] |= {
        "venue": "Home",
        "result": "W 2–0",
        "changed_columns": "venue,result",
    }
    del expected[10]
    assert_same_rows(
        rows_of(cleaning.clean_log_history(spark, season_dir)), list(expected.values())
    )


def test_writes_fixtures_csv_and_quarantine_table(
    spark, season_dir, folder, monkeypatch
):
    for module in (cleaning, ingestion):
        monkeypatch.setattr(module, "new_workspace", lambda _: Workspace(folder))
    ingestion.dedup_fixtures(spark, season_dir)
    files = sorted(Path(folder.path).glob("fixtures/*/*.csv"))
    csv_rows = [
        row
        for file in files
        for row in csv.DictReader(file.read_text(encoding="utf-8").splitlines())
    ]
    fixture_keys = [
        tuple(row[name] or None for name in schemas.FIXTURE_KEY) for row in csv_rows
    ]
    assert fixture_keys == [FIXTURES[index] for index in (5, 2, 0, 1, 3, 6)]

    cleaning.log_faults(spark, season_dir)
    invalid_row, duplicate_row = read_rows(season_dir, "match_logs")[8:10]
    expected = [
        invalid_row | {"faults": VALIDATION_ERRORS.split()},
        duplicate_row | {"faults": ["superseded"]},
    ]
    assert_same_rows(rows_of(Workspace(folder).quarantine.read()), expected)
