"""Tests that CSV parsing matches Python's csv module and that exports round-trip."""

import csv
import io
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from formcast import schemas
from formcast.plans.ingest import import_csv
from formcast.plans.workspace import Workspace
from formcast.queries import ingestion
from formcast.schemas import LOG_COLUMNS, schema_of
from formcast.sources.csv_files import (
    split_into_records,
    parse_records,
    publish_csv,
    read_csv,
    read_numbered_csv,
    read_records,
)
from formcast.sources.folder import Folder
from tests import brute_force
from tests.brute_force import pick
from tests.support import (
    assert_same_rows,
    make_df,
    with_ingest_seq,
    read_rows,
    rows_of,
    run_reference_sql,
    settings,
    write_tables,
)

# Synthetic field values that cover CSV edge cases.
EDGE_CASE_VALUES = [
    *'",\\# \t\n\0\ufeff\u2028',
    '""',
    '\\"',
    "\r\n",
    "a\rb",
    " x ",
    "NA",
    "null",
    "007",
    "ż😀",
]


def make_file_rows(*contents: str | None) -> list[dict]:
    return [
        {"file_id": n, "file_name": "logs.csv", "content": text}
        for n, text in enumerate(contents, 1)
    ]


def random_csv_content(rng: random.Random) -> str:
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(
        buffer, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n"])
    )
    writer.writerow(rng.choices([*LOG_COLUMNS[:6], "note", " player"], k=5))
    for _ in range(rng.randrange(8)):
        n_fields = rng.randrange(7)
        writer.writerow(
            [
                "".join(rng.choices(EDGE_CASE_VALUES, k=rng.randrange(3)))
                for _ in range(n_fields)
            ]
        )
    return rng.choice(["", "\ufeff", "\n"]) + buffer.getvalue()


def test_import_matches_reference_on_sample_files(spark, larger_dir):
    accepted, _ = brute_force.parse_csv_records(read_rows(larger_dir, "log_exports"))
    assert_same_rows(rows_of(ingestion.import_log_csv(spark, larger_dir)), accepted)


def test_import_matches_reference_on_edge_cases(spark, folder):
    rng = random.Random(3)
    long_field = 'player\n"' + 'x"",\n' * 20_000 + '"'
    long_file = "team,player\n" + "".join(f"{n},{'x' * 500}\n" for n in range(3000))
    fixed_cases = [
        None,
        "",
        "\ufeff",
        "player",
        'player\n""\n \nlast',
        "player,team\n,\n",
        long_field,
        long_file,
    ]
    files = make_file_rows(*fixed_cases, *[random_csv_content(rng) for _ in range(300)])
    workspace = Workspace(folder)
    accepted, rejected = brute_force.parse_csv_records(files)
    records_df = split_into_records(
        make_df(spark, files, schemas.LOG_EXPORTS_SCHEMA), LOG_COLUMNS
    )
    assert_same_rows(rows_of(import_csv(workspace, records_df)), accepted)
    assert rejected
    assert_same_rows(
        rows_of(workspace.rejected_records.read().drop("record")), rejected
    )


def test_unclosed_quote_does_not_affect_other_files(spark, folder):
    files_df = make_df(
        spark,
        make_file_rows('player\n"never closed\nx', "player\nAda"),
        schemas.LOG_EXPORTS_SCHEMA,
    )
    imported_df = import_csv(
        Workspace(folder), split_into_records(files_df, LOG_COLUMNS)
    )
    assert imported_df.filter("file_id = 2").select("player").collect() == [("Ada",)]


def test_scan_csv_returns_typed_records(spark, sample_dir, tmp_path):
    accepted, _ = brute_force.parse_csv_records(read_rows(sample_dir, "log_exports"))
    logs_dir = write_tables(tmp_path, match_logs=with_ingest_seq(accepted))
    expected = run_reference_sql(logs_dir, "typed_logs").select(LOG_COLUMNS).to_pylist()
    assert_same_rows(
        rows_of(ingestion.scan_csv(spark, sample_dir).select(*LOG_COLUMNS)), expected
    )


def test_merges_scraped_rows_into_csv_history(spark, messy_dir):
    records, _ = brute_force.parse_csv_records(read_rows(messy_dir, "log_exports"))
    scraped = sorted(
        read_rows(messy_dir, "log_batches"),
        key=lambda row: (row["batch_id"], row["ingest_seq"]),
    )
    source_rows = [
        dict(row, origin="file", source_id=row["file_id"]) for row in records
    ]
    source_rows += [
        dict(row, origin="batch", source_id=row["ingest_seq"], record_no=0)
        for row in scraped
    ]
    expected = [
        pick(row, "origin", "source_id", "record_no", *LOG_COLUMNS)
        for row in brute_force.merge_log_rows(source_rows)
    ]
    assert_same_rows(rows_of(ingestion.merge_csv_history(spark, messy_dir)), expected)


def test_multi_file_export_round_trips_in_order(spark, folder):
    values = sorted(
        {
            prefix + suffix
            for prefix in EDGE_CASE_VALUES
            for suffix in ["", *EDGE_CASE_VALUES]
        }
        | {"a"}
    )
    rows = [{"a": value, "b": "b"} for value in values] + [{"a": None, "b": None}]
    unsorted_df = make_df(
        spark, random.Random(1).sample(rows, len(rows)), schema_of("a", "b")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        export = publish_csv(unsorted_df, folder, ["a", "b"], ["a"])
    files = list(Path(export.path).glob("*.csv"))
    assert len(files) > 1
    assert all(file.read_text(encoding="utf-8").startswith("a,b\n") for file in files)
    expected = [dict(row, record_no=n) for n, row in enumerate(rows, 1)]
    numbered_df = read_numbered_csv(export, ["a", "b"])
    # Simulate losing executors between building the query and running it.
    with settings(spark, {"spark.sql.leafNodeDefaultParallelism": "2"}):
        assert_same_rows(rows_of(numbered_df), expected)


def test_single_line_records_are_read_in_splits_preserving_order(spark, tmp_path):
    files = make_file_rows(
        *[
            "\ufeffteam,player\r\n"
            + "".join(f'{n},"a, {name}"\n\n' for n in range(900))
            for name in "xy"
        ]
    )
    for file in files:
        (tmp_path / f"{file['file_id']}.csv").write_text(
            file["content"], encoding="utf-8"
        )
    source, (expected, _) = Folder(spark, str(tmp_path)), brute_force.parse_csv_records(
        files
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        numbered_df = read_numbered_csv(
            source, ["team", "player"], one_line_records=True
        )
        records_df = parse_records(
            read_records(source, LOG_COLUMNS, one_line_records=True), LOG_COLUMNS
        )
    assert len(numbered_df.inputFiles()) > 2 * len(files)
    assert sorted(numbered_df.collect()) == [
        (n, row["team"], row["player"]) for n, row in enumerate(expected, 1)
    ]
    assert_same_rows(rows_of(records_df.drop("record", "rejected")), expected)


def test_read_numbered_csv_uses_compressed_copy_and_no_shuffle(spark, folder, capsys):
    export = publish_csv(
        make_df(spark, [{"a": "y"}, {"a": "x"}], schema_of("a")), folder, ["a"], ["a"]
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        numbered_df = read_numbered_csv(export, ["a"])
        numbered_df.explain()
        assert sorted(numbered_df.collect()) == [(1, "x"), (2, "y")]
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    file_metadata = [pq.read_metadata(file) for file in numbered_df.inputFiles()]
    copy_metadata = [
        meta for meta in file_metadata if meta.num_rows and "a" in meta.schema.names
    ]
    assert {meta.row_group(0).column(0).compression for meta in copy_metadata} == {
        "ZSTD"
    }


def test_export_replaces_previous_export_only_on_success(spark, folder):
    for value in ("old", "new"):
        publish_csv(
            make_df(spark, [{"a": value}], schema_of("a")), folder, ["a"], ["a"]
        )
    with pytest.raises(PySparkException):
        publish_csv(
            spark.range(1).selectExpr("string(raise_error('stop')) AS a"),
            folder,
            ["a"],
            ["a"],
        )
    assert [
        file.read_text(encoding="utf-8") for file in Path(folder.path).rglob("*.csv")
    ] == ["a\nnew\n"]


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine", encoding="utf-8")
    with pytest.raises(FileExistsError):
        publish_csv(
            make_df(spark, [], schema_of("a")),
            Folder(spark, str(tmp_path)),
            ["a"],
            ["a"],
        )


def test_columns_are_resolved_by_header_name(spark, tmp_path):
    (tmp_path / "logs.csv").write_text("note,team,player\nx,North,\n", encoding="utf-8")
    df = read_csv(
        Folder(spark, str(tmp_path / "logs.csv")), ["player", "player_id", "team"]
    )
    assert rows_of(df) == [{"player": None, "player_id": None, "team": "North"}]


def test_missing_file_returns_empty_dataframe(folder):
    df = read_csv(folder, LOG_COLUMNS)
    assert (df.columns, df.count()) == (list(LOG_COLUMNS), 0)
