"""Streaming deduplication and aggregation jobs over scraped rows.

These jobs track previously seen rows in Spark's state store.
"""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hour, isnull, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType

from formcast.functions.parsing import flag, parse_date
from formcast.operators.appearances import with_match_result
from formcast.operators.form import league_match_reports
from formcast.operators.merge import stack
from formcast.rules import STANDARD_RULES, Rules
from formcast.schemas import schema_of
from formcast.sources.folder import Folder
from formcast.sources.published import KeyedTable
from formcast.streaming.job import StreamJob

_RESULTS_SCHEMA = schema_of(
    ("date", DateType()),
    "team",
    "opponent",
    "venue",
    "result",
    ("goals_for", DoubleType()),
    ("goals_against", DoubleType()),
    ("win", IntegerType()),
    ("clean_sheet", IntegerType()),
)

_HOURLY_KEY_TYPES = {
    "batch_id": LongType(),
    "fetch_date": DateType(),
    "fetch_hour": IntegerType(),
}
_COUNT_COLUMNS = ("deliveries", "n_rows", "players", "bad_dates", "no_match_id")
_PROGRESS_SCHEMA = schema_of(
    *_HOURLY_KEY_TYPES.items(), *[(name, LongType()) for name in _COUNT_COLUMNS]
)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting the first occurrence of each row.

    Spark's streaming deduplication shuffles every row, so a heavily duplicated row would skew
    one task. Each Arrow batch is therefore deduplicated map-side before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(batch.column_names).aggregate(
                []
            ).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).distinct()


class TeamResults(StreamJob):
    """Appends each distinct league match report to a table, exactly once."""

    def __init__(self, folder: Folder, rules: Rules = STANDARD_RULES):
        super().__init__(folder)
        self._rules = rules
        self._table = folder / "results"

    def result(self) -> DataFrame:
        return self._table.spark.read.schema(_RESULTS_SCHEMA).parquet(self._table.path)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        results_df = with_match_result(
            deduplicate_stream(league_match_reports(stream_df, self._rules))
        )
        return results_df.writeStream.format("parquet").option("path", self._table.path)


class RefreshMonitor(StreamJob):
    """Counts deliveries, distinct rows, players and invalid values per scraping run and hour."""

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self._hours = KeyedTable(
            folder / "hours", list(_HOURLY_KEY_TYPES), _PROGRESS_SCHEMA
        )

    def result(self) -> DataFrame:
        return self._hours.read()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        one = lit(1)
        keyed_df = stream_df.withColumns(
            {
                "fetch_date": col("fetched_at").cast("date"),
                "fetch_hour": hour("fetched_at"),
            }
        )
        deliveries_df = keyed_df.select(*_HOURLY_KEY_TYPES, one.alias("deliveries"))
        distinct_players_df = deduplicate_stream(
            keyed_df.select(*_HOURLY_KEY_TYPES, "player_id")
        ).withColumn("players", one)
        flagged_df = keyed_df.select(
            *_HOURLY_KEY_TYPES,
            "ingest_seq",
            flag(parse_date(col("date")).isNull()).alias("bad_dates"),
            flag(isnull("match_id")).alias("no_match_id"),
        )
        distinct_rows_df = deduplicate_stream(flagged_df).withColumn("n_rows", one)
        events_df = reduce(
            stack, [deliveries_df, distinct_players_df, distinct_rows_df]
        )
        hourly_df = events_df.groupBy(*_HOURLY_KEY_TYPES).agg(
            *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
        )
        return hourly_df.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, _: self._hours.replace_keys(batch_df)
        )
