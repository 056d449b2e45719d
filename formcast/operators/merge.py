"""Deduplicate logs and fixtures, and upsert new log rows into the stored logs.

Keys use exact, null-safe string comparison. The selected row is kept intact; columns from
different rows are never combined.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    desc_nulls_last,
    isnotnull,
    lit,
    struct,
    when,
)

from formcast.functions.ordering import descending, sort_key
from formcast.functions.parsing import parse_date, parse_number
from formcast.operators.appearances import in_seasons
from formcast.operators.keyed import first_per_key, null_safe_join
from formcast.operators.sieve import deduplicate_wide_rows
from formcast.schemas import FIXTURE_KEY, LOG_COLUMNS, LOG_KEY, STAT_COLUMNS

# For each key, a merge keeps the row that sorts highest on these columns. Nulls sort highest.
PRECEDENCE_COLUMNS = ("season", "date", "player")
# Ties are broken by latest arrival. Nulls in these columns count as earliest, so the priority is:
# scraped batch, earlier crawl, stored history, then legacy file record. Among file records, the
# later import takes precedence.
ARRIVAL_COLUMNS = (
    "batch_id",
    "crawled",
    "ingest_seq",
    "import_no",
    "file_id",
    "record_no",
)


def get_latest_logs(
    logs: DataFrame, arrival: Sequence[str] = ("ingest_seq",)
) -> DataFrame:
    """Return the last ingested row for each player and match. Scans the logs several times."""
    return deduplicate_wide_rows(logs, LOG_KEY, _latest_first(arrival))


def get_latest_fixtures(
    fixtures: DataFrame, arrival: Sequence[str] = ("ingest_seq",)
) -> DataFrame:
    """Return the last ingested row for each team, date, opponent and venue."""
    return first_per_key(fixtures, FIXTURE_KEY, _latest_first(arrival))


def deduplicate_by_precedence(
    logs: DataFrame, arrival: Sequence[str] = ARRIVAL_COLUMNS
) -> DataFrame:
    """Keep one row per player and match, chosen by `PRECEDENCE_COLUMNS` and then by latest arrival."""
    return first_per_key(logs, LOG_KEY, _precedence_order(logs, arrival))


def stack(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Union both tables by column name, filling missing columns with null."""
    return stored.unionByName(new, allowMissingColumns=True)


def merge_logs(
    stored: DataFrame, new: DataFrame, arrival: Sequence[str] = ARRIVAL_COLUMNS
) -> DataFrame:
    """Upsert new rows, keeping the highest-precedence row per key. Keys are never deleted.

    The merge takes a maximum per key, so it is order-independent and idempotent.
    Both tables are scanned several times to avoid shuffling rows whose key is unique.
    """
    logs = stack(stored, new)
    return deduplicate_wide_rows(logs, LOG_KEY, _precedence_order(logs, arrival))


def row_source() -> Column:
    """Return the source of a merged row: 'batch', 'crawl', 'file' or 'stored'."""
    scraped = when(isnotnull("batch_id"), "batch").when(col("crawled"), "crawl")
    return scraped.when(isnotnull("file_id"), "file").otherwise("stored")


def preview_merge(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Preview each incoming key's merge outcome: 'inserted', 'unchanged', 'rejected' or 'updated'.

    Values are compared after parsing, so `90` and `90.0` are equal.
    """

    def prepare_side(logs: DataFrame, side: str) -> DataFrame:
        raw_values = array(*LOG_COLUMNS).alias("text")
        row = struct(
            "ingest_seq", sort_key(PRECEDENCE_COLUMNS).alias("precedence"), raw_values
        )
        return deduplicate_by_precedence(logs).select(*LOG_KEY, row.alias(side))

    def is_changed(name: Column, index: Column) -> Column:
        new_value, old_value = (col(side)["text"][index] for side in ("new", "old"))
        return (
            when(new_value.eqNullSafe(old_value), False)
            .when(
                name == "date", ~parse_date(new_value).eqNullSafe(parse_date(old_value))
            )
            .when(
                name.isin(*STAT_COLUMNS),
                ~parse_number(new_value).eqNullSafe(parse_number(old_value)),
            )
            .otherwise(True)
        )

    matched = null_safe_join(
        stored, new.select(*LOG_KEY).distinct(), LOG_KEY, "left_semi"
    )
    pairs = null_safe_join(
        prepare_side(new, "new"), prepare_side(matched, "old"), LOG_KEY, "left"
    )
    new_row, old_row = col("new"), col("old")
    changes = F.filter(lit(list(LOG_COLUMNS)), is_changed)
    outcome = (
        when(old_row.isNull(), "inserted")
        .when(col("changed_columns") == "", "unchanged")
        .when(old_row["precedence"] > new_row["precedence"], "rejected")
        .otherwise("updated")
    )
    return pairs.withColumn(
        "changed_columns", when(old_row.isNotNull(), array_join(changes, ","))
    ).select(
        new_row["ingest_seq"].alias("batch_seq"),
        *LOG_KEY,
        old_row["ingest_seq"].alias("stored_seq"),
        outcome.alias("outcome"),
        "changed_columns",
    )


def find_stale_rows(
    stored: DataFrame, batches: DataFrame, seasons: Sequence[str]
) -> DataFrame:
    """Return stored rows in the given seasons that are missing from the player's latest batch."""
    batch_keys = (
        batches.filter(in_seasons(seasons)).dropna(subset="player_id").groupBy(*LOG_KEY)
    )
    batch_keys = batch_keys.agg(F.max("batch_id").alias("batch_id"))
    latest_batches = batch_keys.groupBy("player_id").agg(
        F.max("batch_id").alias("batch_id")
    )
    refreshed = null_safe_join(
        stored.filter(in_seasons(seasons)).drop("batch_id"),
        latest_batches,
        ["player_id"],
    )
    stale = null_safe_join(refreshed, batch_keys, [*LOG_KEY, "batch_id"], "left_anti")
    return stale.select("ingest_seq", *LOG_KEY, "date", "team", "batch_id")


def _precedence_order(logs: DataFrame, arrival: Sequence[str]) -> list[Column]:
    available_columns = [name for name in arrival if name in logs.columns]
    return [*descending(PRECEDENCE_COLUMNS), *_latest_first(available_columns)]


def _latest_first(arrival: Sequence[str]) -> list[Column]:
    return [desc_nulls_last(name) for name in arrival]
