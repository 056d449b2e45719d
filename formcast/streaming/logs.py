"""Streaming jobs that update match rows from scraped rows or directly from fetched pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct
from pyspark.sql.types import IntegerType, LongType, TimestampNTZType

from formcast.functions.links import is_page
from formcast.operators.pages import (
    FETCH_ORDER,
    LOG_TABLES,
    current_fetches,
    match_rows,
    read_fetches,
)
from formcast.plans.ingest import merge_into
from formcast.plans.workspace import Workspace
from formcast.rules import DEFAULT_SITE, Site
from formcast.schemas import MATCH_COLUMNS, SITE_PAGES_SCHEMA, STAT_COLUMNS, schema_of
from formcast.sources.folder import Folder
from formcast.sources.published import KeyedTable
from formcast.sources.scratch import staged
from formcast.streaming.job import TableJob

_PAGE_ROWS_SCHEMA = schema_of(
    "url",
    ("row_pos", IntegerType()),
    ("page_id", LongType()),
    ("fetched_at", TimestampNTZType()),
    *MATCH_COLUMNS,
    *STAT_COLUMNS,
    "match_url",
    "match_id",
)


class LogMerge(TableJob):
    """Merges a stream of scraped rows into a workspace's log table."""

    def __init__(self, workspace: Workspace):
        super().__init__(workspace.folder / "streams" / "logs")
        self._logs = workspace.logs

    def apply(self, batch_df: DataFrame) -> None:
        merge_into(self._logs, batch_df)

    def result(self) -> DataFrame:
        return self._logs.read()


class LogPageRows(TableJob):
    """Maintains the match rows of each log page's latest fetch, from a stream of fetched pages."""

    input_schema = SITE_PAGES_SCHEMA

    def __init__(self, folder: Folder, site: Site = DEFAULT_SITE):
        super().__init__(folder)
        self._site = site
        self._rows = KeyedTable(folder / "rows", ["url"], _PAGE_ROWS_SCHEMA)

    def apply(self, batch_df: DataFrame) -> None:
        log_pages_df = batch_df.filter(is_page("log"))
        fetch_order = struct(*FETCH_ORDER)
        incoming_df = staged(current_fetches(log_pages_df))
        existing_df = self._rows.read(around=incoming_df).join(
            incoming_df, "url", "left_semi"
        )
        incoming_df = incoming_df.join(
            existing_df.groupBy("url").agg(F.max(fetch_order).alias("held")),
            "url",
            "left",
        )
        newer_fetches_df = staged(
            incoming_df.filter(isnull("held") | (fetch_order > col("held"))).drop(
                "held"
            )
        )
        if newer_fetches_df.isEmpty():
            return
        matches_df = match_rows(
            read_fetches(log_pages_df, newer_fetches_df, LOG_TABLES), self._site
        )
        # Deduplicate, since a fetch may have been delivered twice.
        matches_df = matches_df.distinct()
        # A fetch with no match rows leaves a tombstone, so a late, older fetch cannot replace it.
        self._rows.replace_keys(newer_fetches_df.join(matches_df, "url", "left"))

    def result(self) -> DataFrame:
        return self._rows.read().dropna(subset="row_pos").drop("fetched_at")
