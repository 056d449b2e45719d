"""A copy of the sample tables with injected data quality issues. All corrupted values are synthetic."""

import math
import random

from formcast.schemas import FIXTURE_COLUMNS, LOG_COLUMNS, PLAYER_COLUMNS, STAT_COLUMNS
from tests.support import read_rows

_EDGE_CASE_NUMBERS = [
    "",
    " 2 ",
    "1e1",
    ".5",
    "3.",
    "-1",
    "+4",
    "NaN",
    "Infinity",
    "1e999",
    "1d",
    "0x1p1",
    "٣",
    "1\n",
]
_EDGE_CASE_DATES = [
    "TBD",
    "",
    " 2026-02-01 ",
    "2025-02-30",
    "2025-8-1",
    "2025-08-01T10:00",
    "0000-01-01",
    "0001-01-01",
]
_EDGE_CASE_VALUES = {
    **dict.fromkeys(STAT_COLUMNS, _EDGE_CASE_NUMBERS),
    "date": _EDGE_CASE_DATES,
    "player": [
        "",
        ' "Quoted", Jr. ',
        "Two\nLines",
        "Back\\slash\\",
        "#1",
        "NA",
        "\U0001f600",
        "～",
    ],
    "season": ["", "2019-2020"],
    "result": ["", "W", "w 1-0", "W 10–0 (1-0)", "D 0 - 0", "W ١–٠"],
    "venue": ["", "home"],
    "team": ["", "Elsewhere"],
    "opponent": ["", "Nobody"],
    "match_id": ["", "007"],
}


def tables(sample_dir: str) -> dict[str, list[dict]]:
    rng = random.Random(7)

    def corrupt_table(
        table_name: str, columns: tuple[str, ...], non_nullable: tuple[str, ...] = ()
    ) -> list[dict]:
        rows = list(
            {
                row["ingest_seq"]: row for row in read_rows(sample_dir, table_name)
            }.values()
        )
        for row in rows:
            for column in columns:
                if column in _EDGE_CASE_VALUES and rng.random() < 0.01:
                    row[column] = rng.choice(_EDGE_CASE_VALUES[column])
                elif column not in non_nullable and rng.random() < 0.01:
                    row[column] = None
        return rows

    logs = corrupt_table("match_logs", LOG_COLUMNS)
    batches = corrupt_table(
        "log_batches", LOG_COLUMNS, (*PLAYER_COLUMNS, "season", "date")
    )
    for row in logs[::3] + batches[::3]:
        row["player_id"] = "everywhere"
    for row in logs[1::15]:
        row["player_id"] = None
    batches += batches[::4]

    rules = read_rows(sample_dir, "scoring_rules")
    for row, weight in zip(rules[::9], [None, math.nan, math.inf, -math.inf]):
        row["weight"] = weight
    rules += [{**row, "rule_id": -row["rule_id"]} for row in rules[1:20]]
    rules.append(
        {
            **rules[1],
            "rule_id": 10_000,
            "rule_set": "coaches",
            "position_fantasy": "Coach",
        }
    )

    corrupted_tables = {
        "match_logs": logs,
        "log_batches": batches,
        "fixtures": corrupt_table("fixtures", FIXTURE_COLUMNS * 4),
        "scoring_rules": rules,
        "site_pages": read_rows(sample_dir, "site_pages"),
        "log_exports": read_rows(sample_dir, "log_exports"),
    }
    for rows in corrupted_tables.values():
        rng.shuffle(rows)
    return corrupted_tables
