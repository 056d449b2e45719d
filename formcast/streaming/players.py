"""Streaming jobs that maintain per-player summaries from scraped rows.

A correction can retract an earlier row's contribution, which a running sum cannot handle. These
jobs therefore store the highest-precedence row per player and match, and recompute the summaries
of affected players.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.types import DateType, DoubleType, LongType, StructType

from formcast.functions.parsing import coalesce_zero
from formcast.operators.appearances import (
    SCORING_INPUTS,
    in_league,
    with_fantasy_points,
)
from formcast.operators.form import current_form
from formcast.operators.keyed import null_safe_join
from formcast.operators.merge import ARRIVAL_COLUMNS, PRECEDENCE_COLUMNS
from formcast.plans.ingest import merge_into
from formcast.rules import PLAYER_FORM_WINDOWS, STANDARD_RULES, Rules
from formcast.schemas import LOG_KEY, MERGED_LOGS_SCHEMA, schema_of
from formcast.sources.folder import Folder
from formcast.sources.published import KeyedTable
from formcast.streaming.job import TableJob

_STATE_COLUMNS = {
    *LOG_KEY,
    *PRECEDENCE_COLUMNS,
    *ARRIVAL_COLUMNS,
    *SCORING_INPUTS,
    "minutes",
}
_DEDUPLICATED_LOGS_SCHEMA = StructType(
    [field for field in MERGED_LOGS_SCHEMA if field.name in _STATE_COLUMNS]
)


class PlayerSummary(TableJob):
    """Base class for per-player summaries, optionally seeded from `history_df`.

    Every summary must include a `matches` count.
    """

    schema: StructType

    def __init__(
        self,
        folder: Folder,
        history_df: DataFrame | None = None,
        rules: Rules = STANDARD_RULES,
    ):
        super().__init__(folder)
        self._rules = rules
        self._winners = KeyedTable(
            folder / "winners", LOG_KEY, _DEDUPLICATED_LOGS_SCHEMA, history_df
        )
        self._summary = KeyedTable(folder / "summary", ["player_id"], self.schema)

    @abstractmethod
    def _summarise(self, logs_df: DataFrame) -> DataFrame:
        """Aggregate `logs_df`, which holds the full deduplicated history of each player in it."""

    def apply(self, batch_df: DataFrame) -> None:
        if batch_df.isEmpty():
            return
        merge_into(self._winners, batch_df)
        if not self._summary.exists():
            self._summary.publish(self._summarise(self._winners.read()))
            return
        players_df = batch_df.select("player_id").distinct()
        player_logs_df = null_safe_join(
            self._winners.read(around=players_df),
            players_df,
            ["player_id"],
            "left_semi",
        )
        summary_df = self._summarise(player_logs_df)
        # A player with nothing left to aggregate gets a tombstone, which replaces their stale rows.
        self._summary.replace_keys(players_df.join(summary_df, "player_id", "left"))

    def result(self) -> DataFrame:
        if not self._summary.exists():
            return self._summarise(self._winners.read())
        return self._summary.read().dropna(subset="matches")


class SeasonPoints(PlayerSummary):
    """Aggregates league matches, points and minutes per player and season."""

    schema = schema_of(
        "player_id",
        "season",
        ("matches", LongType()),
        ("points", DoubleType()),
        ("minutes", DoubleType()),
    )

    def _summarise(self, logs_df: DataFrame) -> DataFrame:
        league_df = with_fantasy_points(
            logs_df.filter(in_league(self._rules)), self._rules
        )
        return league_df.groupBy("player_id", "season").agg(
            count("*").alias("matches"),
            F.sum("fantasy_points").alias("points"),
            F.sum(coalesce_zero("minutes")).alias("minutes"),
        )


class CurrentForm(PlayerSummary):
    """Computes each player's form as of their latest match, ordering late arrivals by match date."""

    schema = schema_of(
        "player_id",
        ("matches", LongType()),
        ("last_date", DateType()),
        *[(f"points_last{n}", DoubleType()) for n in PLAYER_FORM_WINDOWS],
        ("minutes_last5", DoubleType()),
    )

    def _summarise(self, logs_df: DataFrame) -> DataFrame:
        return current_form(with_fantasy_points(logs_df, self._rules))
