"""Tests for merge precedence, and for idempotency and failure recovery of published tables."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from formcast import schemas
from formcast.operators.merge import PRECEDENCE_COLUMNS, row_source
from formcast.plans.ingest import merge_import, merge_into, refresh
from formcast.plans.workspace import Workspace
from formcast.schemas import schema_of
from formcast.sources.folder import Folder
from formcast.sources.published import BUCKETS_SETTING, KeyedTable, PublishedTable
from formcast.sources.tables import read_table
from tests import odd_site
from tests.brute_force import pick
from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    make_df,
    make_logs_df,
    rows_of,
    settings,
)

KEY_VALUE_SCHEMA = schema_of("key", "value")


def make_key_value_df(spark, *rows: tuple):
    return make_df(
        spark,
        [dict(zip(KEY_VALUE_SCHEMA.names, row)) for row in rows],
        KEY_VALUE_SCHEMA,
    )


def test_merge_keeps_highest_precedence_row(spark, folder):
    defaults = {
        "player_id": "p",
        "player": "Ada",
        "season": "2025-2026",
        "date": "2026-03-01",
    }
    existing_df = make_logs_df(
        spark,
        {"match_id": "tie"},
        {"match_id": "later date", "date": "2026-03-08"},
        {"match_id": "no season", "season": None},
        {"match_id": "untouched"},
        {"match_id": "untouched"},
        **defaults,
    )
    updates_df = make_logs_df(
        spark,
        {"match_id": "tie"},
        {"match_id": "later date"},
        {"match_id": "no season"},
        {"date": "2026-03-02"},
        {"date": "2026-03-01"},
        **defaults,
    )
    table = Workspace(folder, initial_logs=existing_df).logs
    merge_into(table, updates_df.withColumn("batch_id", lit(1).cast("long")))
    assert set(table.read().select("match_id", "batch_id", "ingest_seq").collect()) == {
        ("tie", 1, 1),
        ("later date", None, 2),
        ("no season", None, 3),
        ("untouched", None, 5),
        (None, 1, 4),
    }


def test_empty_merge_preserves_existing_duplicates(spark, folder):
    table = Workspace(
        folder, initial_logs=make_logs_df(spark, {}, {}, player_id="p", match_id="m")
    ).logs
    merge_into(table, make_df(spark, [], schemas.LOG_BATCHES_SCHEMA))
    assert table.read().count() == 2


def test_merge_is_idempotent(spark, messy_dir, folder):
    table = Workspace(folder).logs
    batches_df = read_table(spark, messy_dir, "log_batches")
    merge_into(table, batches_df)
    first_run_rows = rows_of(table.read())
    merge_into(table, batches_df)
    assert_same_rows(rows_of(table.read()), first_run_rows)


def test_incremental_merges_match_single_merge(spark, messy_dir, folder):
    existing_df, batches_df = (
        read_table(spark, messy_dir, name) for name in ("match_logs", "log_batches")
    )
    table = KeyedTable(folder, schemas.LOG_KEY, schemas.MERGED_LOGS_SCHEMA, existing_df)
    for batch_filter in ("batch_id > 4", "batch_id < 3", "batch_id IN (3, 4)"):
        merge_into(table, batches_df.filter(batch_filter))
    merged_df = table.read().select(
        row_source().alias("origin"), "ingest_seq", *schemas.LOG_COLUMNS
    )
    assert_matches_reference_sql(merged_df, messy_dir, "upsert_logs")


def test_update_reads_and_writes_only_affected_bucket(spark, folder):
    table = KeyedTable(folder, ["key"], KEY_VALUE_SCHEMA)
    buckets_read = []
    with settings(spark, {BUCKETS_SETTING: "5"}):
        table.publish(make_key_value_df(spark, *[(str(n), "old") for n in range(100)]))

    def append_rows(existing_df, updates_df):
        buckets_read.extend(Path(file).parent.name for file in existing_df.inputFiles())
        return existing_df.union(updates_df)

    table.update(make_key_value_df(spark, ("7", "new")), append_rows)
    v1_buckets, v2_buckets = (
        [path.name for path in Path(folder.path).glob(f"v00000{n}/bucket=*")]
        for n in (1, 2)
    )
    assert (len(v1_buckets), len(v2_buckets), buckets_read) == (5, 1, v2_buckets)
    assert table.read().count() == 101
    assert (
        table.read(around=make_key_value_df(spark, ("7", None)))
        .filter("key = '7'")
        .count()
        == 2
    )


def test_tie_breaking_between_crawls_and_imports(spark, folder):
    workspace = Workspace(folder)
    fetches_df = make_df(spark, odd_site.make_fetches(), schemas.SITE_PAGES_SCHEMA)
    refresh(workspace, fetches_df)
    crawled_rows = rows_of(workspace.logs.read())
    stale_record = pick(crawled_rows[0], *schemas.LOG_KEY, *PRECEDENCE_COLUMNS) | {
        "minutes": "1"
    }

    def import_and_read(file_id: int, minutes: str) -> list[dict]:
        records = [
            dict(row, file_id=file_id)
            for row in (stale_record, {"player_id": "gone", "minutes": minutes})
        ]
        merge_import(workspace, make_df(spark, records, schemas.MERGED_LOGS_SCHEMA))
        return rows_of(workspace.logs.read().drop("import_no"))

    import_and_read(9, "45")
    assert_same_rows(import_and_read(1, "60"), import_and_read(1, "60"))
    assert workspace.logs.read().filter("player_id = 'gone'").first().minutes == "60"
    assert_same_rows(
        rows_of(workspace.logs.read().filter("player_id != 'gone'")), crawled_rows
    )
    refresh(workspace, fetches_df)
    assert_same_rows(
        rows_of(workspace.logs.read().filter("player_id != 'gone'")), crawled_rows
    )


def test_latest_version_is_resolved_without_directory_listing(
    spark, folder, monkeypatch
):
    for version in range(1, 5000):
        Path(folder.path, f"v{version:06d}").mkdir(parents=True)
    table = PublishedTable(folder, KEY_VALUE_SCHEMA)
    table.publish(make_key_value_df(spark, ("a", "old")))
    monkeypatch.setattr(Folder, "names", lambda _: pytest.fail("listed all versions"))
    table.publish(make_key_value_df(spark, ("a", "new")))
    assert Path(folder.path, "_LATEST").read_text(encoding="utf-8") == "v005001"
    # Simulate a crash between committing a version and updating the _LATEST pointer.
    folder.write_note("_LATEST", "v005000")
    assert table.read().collect() == [("a", "new")]


def test_failed_write_preserves_table_and_retry_succeeds(spark, folder):
    table = PublishedTable(folder, KEY_VALUE_SCHEMA)
    table.publish(make_key_value_df(spark, ("a", "old")))
    with pytest.raises(PySparkException):
        table.publish(
            table.read().withColumn("value", raise_error("key").cast("string"))
        )
    assert table.read().collect() == [("a", "old")]
    table.publish(table.read().withColumn("value", lit("new")))
    assert table.read().collect() == [("a", "new")]


def test_uncommitted_version_is_not_read(spark, folder):
    table = PublishedTable(folder, KEY_VALUE_SCHEMA)
    with pytest.raises(KeyboardInterrupt), table.versions.new() as version:
        make_key_value_df(spark, ("a", "half")).write.parquet(version.path)
        raise KeyboardInterrupt
    assert not table.exists()
    assert table.read().collect() == []


def test_reads_have_snapshot_isolation(spark, folder):
    table = PublishedTable(folder)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.publish(make_key_value_df(spark, ("a", "old")))
    snapshot_df = table.read()
    table.publish(make_key_value_df(spark, ("a", "new")))
    assert snapshot_df.collect() == [("a", "old")]


def test_replace_keys_upserts_all_rows_per_key(spark, folder):
    initial_df = make_key_value_df(
        spark, ("a", "1"), ("a", "2"), (None, "3"), ("b", "4"), ("c", "5")
    )
    table = KeyedTable(folder, ["key"], KEY_VALUE_SCHEMA, initial_df)
    table.replace_keys(make_key_value_df(spark, ("b", "6")))
    table.replace_keys(make_key_value_df(spark, ("a", "7"), ("d", "8")))
    table.replace_keys(make_key_value_df(spark, (None, "9"), ("d", "10"), ("d", "11")))
    table.replace_keys(make_key_value_df(spark, ("e", "12")))
    expected_df = make_key_value_df(
        spark,
        ("a", "7"),
        (None, "9"),
        ("b", "6"),
        ("c", "5"),
        ("d", "10"),
        ("d", "11"),
        ("e", "12"),
    )
    assert_same_rows(rows_of(table.read()), rows_of(expected_df))
    table.replace_keys(make_key_value_df(spark, ("e", "13")))
    superseded = {version.name for version in table.versions.superseded()}
    assert "v000004" in superseded
    assert not superseded & {
        Path(file).parents[1].name for file in table.read().inputFiles()
    }
