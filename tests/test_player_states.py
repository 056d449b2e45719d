"""Tests that player state can be computed from only the rows that may hold a last non-null value."""

import datetime
import random

from pyspark.sql.functions import struct

from formcast.operators.keyed import last_per_null_pattern
from formcast.operators.outlook import get_player_states

COLUMNS = ["date", "team", "position", "minutes"]
SCHEMA = "ingest_seq long, copy_no int, player_id string, date date, team string, position string, minutes int"


def test_pruning_history_preserves_last_non_null_values(spark):
    choose = random.Random(3).choice
    dates = [None, *[datetime.date(2025, 1, day) for day in range(1, 9)]]
    column_values = (
        ["a", "b", "c", None],
        dates,
        ["x", "y", None],
        ["GK", "DF", None, None],
        [0, 45, 90, None],
    )
    history_df = spark.createDataFrame(
        [(n // 2, n % 2 + 1, *map(choose, column_values)) for n in range(400)], SCHEMA
    )
    pruned_df = last_per_null_pattern(
        history_df, ["player_id"], struct("ingest_seq", "copy_no"), COLUMNS[2:]
    )
    assert pruned_df.count() == 4 * 4
    states = sorted(get_player_states(history_df).collect())
    assert len(states) == 3
    assert states == sorted(get_player_states(history_df, COLUMNS).collect())
