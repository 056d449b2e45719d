"""Jobs that ingest stored pages, scraped batches and CSV files into the log table."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, when

from formcast.operators import merge
from formcast.operators.crawl import CRAWL_ORDER, FIXTURE_CRAWL_ORDER, Crawl
from formcast.operators.mending import mended_logs
from formcast.operators.quality import find_invalid_rows
from formcast.plans.workspace import Workspace
from formcast.schemas import LOG_COLUMNS
from formcast.sources.csv_files import parse_records
from formcast.sources.published import KeyedTable
from formcast.sources.scratch import checkpoint_dataframe, staged

log = logging.getLogger(__name__)


class Refresh(Enum):
    """Refresh mode: which seasons to crawl, and whether to upsert or overwrite the stored logs."""

    CURRENT_SEASON = "merge the current season"
    ALL_SEASONS = "merge all seasons"
    FULL = "rebuild from all seasons"


@dataclass(frozen=True)
class RefreshReport:
    """Counts of rows crawled, rows in the log table after the refresh, and fixtures saved."""

    crawled_rows: int
    log_rows: int
    fixtures_saved: int


def refresh(
    workspace: Workspace, pages: DataFrame, mode: Refresh = Refresh.CURRENT_SEASON
) -> RefreshReport:
    """Refresh the logs and fixtures from the stored pages.

    If the crawl returns no rows, the logs are left unchanged, even in a full refresh.
    """
    site = workspace.site
    crawl = Crawl(pages, site, workspace.rules)
    seasons = [site.current_season] if mode is Refresh.CURRENT_SEASON else site.seasons
    crawled_logs = staged(crawl.log_rows(seasons).withColumn("crawled", lit(True)))
    n_crawled = crawled_logs.count()
    if mode is not Refresh.FULL:
        merge_into(workspace.logs, crawled_logs, (*CRAWL_ORDER, *merge.ARRIVAL_COLUMNS))
    elif n_crawled:
        workspace.logs.publish(merge.get_latest_logs(crawled_logs, CRAWL_ORDER))
    report = RefreshReport(
        n_crawled, workspace.logs.read().count(), refresh_fixtures(workspace, crawl)
    )
    log.info(
        "Refresh (%s): %d rows crawled, %d saved.",
        mode.value,
        n_crawled,
        report.log_rows,
    )
    return report


def refresh_fixtures(workspace: Workspace, crawl: Crawl) -> int:
    """Replace the fixture list with the fixtures from the team pages and return the number saved."""
    latest_fixtures = checkpoint_dataframe(
        merge.get_latest_fixtures(crawl.fixtures(), FIXTURE_CRAWL_ORDER)
    )
    n_saved = workspace.fixtures.replace(latest_fixtures)
    if n_saved:
        log.info("Saved %d fixtures.", n_saved)
    else:
        log.warning("The pages list no fixtures; the stored list stays.")
    return n_saved


def merge_into(
    table: KeyedTable,
    updates: DataFrame,
    arrival: Sequence[str] = merge.ARRIVAL_COLUMNS,
) -> None:
    """Upsert rows into a log table. The merge is idempotent, and empty input is a no-op.

    The first merge loads and deduplicates the entire initial history. Later merges read and
    write only the buckets of the affected players.
    """
    if not updates.isEmpty():
        table.update(updates, partial(merge.merge_logs, arrival=arrival))


def import_csv(workspace: Workspace, records: DataFrame) -> DataFrame:
    """Parse CSV records into log rows. Records with more fields than their header go to `rejected_records`."""
    is_rejected = col("rejected")
    records = parse_records(records, LOG_COLUMNS)
    records = checkpoint_dataframe(
        records.withColumn("record", when(is_rejected, col("record")))
    )
    workspace.rejected_records.publish(
        records.filter(is_rejected).select("file_id", "record_no", "record")
    )
    return records.filter(~is_rejected).drop("record", "rejected")


def merge_import(workspace: Workspace, rows: DataFrame) -> None:
    """Upsert the output of `import_csv` into the logs. On ties, it takes precedence only over earlier imports."""
    merge_into(
        workspace.logs,
        rows.withColumn("import_no", lit(workspace.logs.versions.next_number())),
    )


def publish_repaired_logs(workspace: Workspace, logs: DataFrame) -> DataFrame:
    """Publish and return a repaired copy of the logs, leaving the source unchanged."""
    workspace.mended_logs.publish(mended_logs(logs))
    return workspace.mended_logs.read()


def quarantine_invalid_rows(workspace: Workspace, logs: DataFrame) -> DataFrame:
    """Copy invalid log rows to the quarantine table and return one row per validation error."""
    workspace.quarantine.publish(find_invalid_rows(logs, workspace.rules))
    return workspace.quarantine.read().select(
        "ingest_seq", explode("faults").alias("fault")
    )
