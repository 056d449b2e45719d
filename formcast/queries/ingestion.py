"""Queries that load, merge and export logs and fixtures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, zeroifnull

from formcast.functions.ordering import ascending
from formcast.operators import appearances, merge
from formcast.plans import exports, forecast, ingest
from formcast.plans.ingest import Refresh
from formcast.plans.workspace import Workspace
from formcast.queries.inputs import (
    crawl,
    features,
    new_workspace,
    site,
    create_seeded_workspace,
)
from formcast.schemas import FIXTURE_COLUMNS, LOG_COLUMNS, LOG_ORDER
from formcast.sources.csv_files import split_into_records, read_numbered_csv
from formcast.sources.scratch import checkpoint_dataframe, new_scratch_folder
from formcast.sources.tables import read_table


def ingest_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the log table from the pages of all seasons, ignoring the stored logs."""
    return _refresh_and_read_logs(new_workspace(spark), data_dir, Refresh.FULL)


def ingest_current_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored logs after upserting rows from the current season's pages."""
    return _refresh_and_read_logs(
        create_seeded_workspace(spark, data_dir), data_dir, Refresh.CURRENT_SEASON
    )


def ingest_all_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored logs after upserting rows from the pages of all seasons."""
    return _refresh_and_read_logs(
        create_seeded_workspace(spark, data_dir), data_dir, Refresh.ALL_SEASONS
    )


def refresh_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fixture list after replacing it with the unplayed matches from the team pages."""
    workspace = create_seeded_workspace(spark, data_dir)
    ingest.refresh_fixtures(workspace, crawl(spark, data_dir))
    return workspace.fixtures.read().select(*FIXTURE_COLUMNS)


def dedup_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored logs, keeping the last ingested row per player and match."""
    return merge.get_latest_logs(read_table(spark, data_dir, "match_logs"))


def dedup_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored fixtures, save them as the new fixture list and return them."""
    fixtures = checkpoint_dataframe(
        merge.get_latest_fixtures(read_table(spark, data_dir, "fixtures"))
    )
    new_workspace(spark).fixtures.replace(fixtures)
    return fixtures


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored and scraped logs, keeping every row version that a merge would consider."""
    existing, updates = (
        read_table(spark, data_dir, name) for name in ("match_logs", "log_batches")
    )
    return merge.stack(existing, updates).select("ingest_seq", "batch_id", *LOG_COLUMNS)


def upsert_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored logs after upserting all scraped batches in a single merge."""
    merged = _merge_batches_and_read_logs(
        create_seeded_workspace(spark, data_dir), data_dir
    )
    return merged.select(merge.row_source().alias("origin"), "ingest_seq", *LOG_COLUMNS)


def first_load_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load by merging the scraped batches into a new log table."""
    return _merge_batches_and_read_logs(new_workspace(spark), data_dir).select(
        "ingest_seq", "batch_id", *LOG_COLUMNS
    )


def refresh_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the merge, returning the action and changed columns for each scraped key."""
    existing, updates = (
        read_table(spark, data_dir, name) for name in ("match_logs", "log_batches")
    )
    return merge.preview_merge(existing, updates)


def season_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each stored row is in scope for a current-season refresh."""
    in_scope = appearances.in_seasons([site(spark).current_season]).alias("in_scope")
    return read_table(spark, data_dir, "match_logs").select(
        "ingest_seq", "season", in_scope
    )


def stale_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored current-season rows that were deleted at the source but that a merge would keep."""
    existing, updates = (
        read_table(spark, data_dir, name) for name in ("match_logs", "log_batches")
    )
    return merge.find_stale_rows(existing, updates, [site(spark).current_season])


def import_log_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the legacy CSV files into one table of strings, aligning columns by each file's header."""
    records = split_into_records(
        read_table(spark, data_dir, "log_exports"), LOG_COLUMNS
    )
    return ingest.import_csv(new_workspace(spark), records)


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the legacy CSV files and cast dates and statistics to their declared types."""
    return appearances.cast_log_columns(import_log_csv(spark, data_dir))


def merge_csv_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy CSV history after upserting all scraped batches."""
    merged = _merge_batches_and_read_logs(
        new_workspace(spark, initial_logs=import_log_csv(spark, data_dir)), data_dir
    )
    return merged.select(
        merge.row_source().alias("origin"),
        coalesce("file_id", "ingest_seq").alias("source_id"),
        zeroifnull("record_no").alias("record_no"),
        *LOG_COLUMNS,
    )


def sort_nulls_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the stored logs in export order: by season, date, player and match, nulls last."""
    return read_table(spark, data_dir, "match_logs").orderBy(
        *ascending([*LOG_ORDER, "ingest_seq"])
    )


def export_logs_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored logs as sorted CSV and read them back with row numbers."""
    destination = new_scratch_folder(spark, "exports")
    exports.publish(destination, {"logs": read_table(spark, data_dir, "match_logs")})
    return read_numbered_csv(destination / "logs", LOG_COLUMNS)


def publish_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-column counts for the CSV exports that downstream tools read, before and after a refresh."""
    workspace = create_seeded_workspace(spark, data_dir)
    destination = new_scratch_folder(spark, "exports")

    def publish_and_count(run_no: int, feature_table: DataFrame) -> DataFrame:
        tables = {"logs": workspace.logs.read(), "fixtures": workspace.fixtures.read()}
        exports.publish(destination, tables | {"features": feature_table})
        return checkpoint_dataframe(
            exports.column_counts(destination).select(lit(run_no).alias("run_no"), "*")
        )

    counts_before = publish_and_count(1, features(spark, data_dir))
    ingest.refresh(workspace, read_table(spark, data_dir, "site_pages"))
    return counts_before.union(publish_and_count(2, forecast.prepare(workspace)))


def _refresh_and_read_logs(
    workspace: Workspace, data_dir: str, mode: Refresh
) -> DataFrame:
    ingest.refresh(
        workspace, read_table(workspace.folder.spark, data_dir, "site_pages"), mode
    )
    return workspace.logs.read().select(*LOG_COLUMNS)


def _merge_batches_and_read_logs(workspace: Workspace, data_dir: str) -> DataFrame:
    ingest.merge_into(
        workspace.logs, read_table(workspace.folder.spark, data_dir, "log_batches")
    )
    return workspace.logs.read()
