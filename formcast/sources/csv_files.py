"""CSV I/O for sorted exports that round-trip losslessly and for legacy files with schema drift.

A quoted field may contain a line break, so each file is normally read by a single task. Set
`one_line_records` only if no field contains one; large files can then be split across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    broadcast,
    col,
    concat,
    count,
    get,
    length,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_extract_all,
    replace,
    size,
    transform,
    when,
)

from formcast.functions.ordering import ascending
from formcast.operators.ordered import with_global_row_number
from formcast.schemas import schema_of
from formcast.sources.folder import Folder
from formcast.sources.published import VersionStore
from formcast.sources.scratch import staged
from formcast.sources.tables import conform_to_schema, empty_table

# Escape quotes by doubling them, use no other escape character, and preserve surrounding whitespace.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_EXPORT_MARKER = "_EXPORT"

_QUOTED_PATTERN = '"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
_BOM_PATTERN = r"\A\x{FEFF}"
_RECORD_PATTERN = (
    rf"(?:{_BOM_PATTERN})?+(?:\r?\n)*+({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)"
)


def write_csv(
    df: DataFrame, target: Folder, columns: Sequence[str], order_by: Sequence[str]
) -> None:
    """Write globally sorted CSV files to a new folder."""
    df.orderBy(*ascending(order_by)).select(*columns).write.options(**_CSV_OPTIONS).csv(
        target.path
    )


def publish_csv(
    df: DataFrame, target: Folder, columns: Sequence[str], order_by: Sequence[str]
) -> Folder:
    """Replace the contents of `target` with a new CSV export and return `target`.

    The export is staged and then renamed, so the path may be briefly missing but never holds a
    partial export. The previous export is kept in a sibling folder. Raises `FileExistsError` if
    `target` is non-empty and is not an export.
    """
    if target.names() and not target.is_marked(_EXPORT_MARKER):
        raise FileExistsError(f"{target.path} holds something other than an export.")
    with VersionStore(target.sibling(f"_{target.name}.replaced")).new() as version:
        write_csv(df, version / "new", columns, order_by)
        (version / "new").mark(_EXPORT_MARKER)
        if target.exists():
            target.rename(version / "replaced")
        (version / "new").rename(target)
    return target


def read_csv(source: Folder, columns: Sequence[str] | None = None) -> DataFrame:
    """Read `columns` (default: all) as strings from a CSV file or a folder of files with the same header.

    Empty fields and missing columns are null. A missing path yields an empty DataFrame.
    """
    if not source.exists():
        return empty_table(source.spark, schema_of(*columns or ()))
    records = _scan_csv(source, one_line_records=False)
    return conform_to_schema(records, schema_of(*columns)) if columns else records


def read_numbered_csv(
    source: Folder,
    columns: Sequence[str],
    row_number_col: str = "record_no",
    one_line_records: bool = False,
) -> DataFrame:
    """Read like `read_csv`, adding a 1-based row number across the files in file name order."""
    records, splits = _index_file_splits(
        conform_to_schema(_scan_csv(source, one_line_records), schema_of(*columns))
    )
    # The unpartitioned window has one row per file split, no more than Spark already tracks for the scan.
    splits = staged(
        splits.withColumn(
            "_end", F.sum("_size").over(Window.orderBy("_file", "_start"))
        )
    )
    return _assign_row_numbers(records, splits, row_number_col).select(
        row_number_col, *columns
    )


def read_records(
    source: Folder, columns: Sequence[str], one_line_records: bool = False
) -> DataFrame:
    """Read raw records in the format of `split_into_records`, assigning `file_id` in file name order."""
    if not one_line_records:
        files = source.spark.read.text(source.path, wholetext=True)
        contents = files.select(
            col("_metadata.file_path").alias("_file"), col("value").alias("content")
        )
        return split_into_records(
            contents.join(
                with_global_row_number(contents.select("_file"), ["_file"], "file_id"),
                "_file",
            ),
            columns,
        )
    lines, splits = _index_file_splits(
        source.spark.read.text(source.path).filter("value != ''")
    )
    running_count = F.sum("_size").over(Window.partitionBy("_file").orderBy("_start"))
    file_ids = with_global_row_number(
        splits.select("_file").distinct(), ["_file"], "file_id"
    )
    lines = _assign_row_numbers(
        lines,
        splits.withColumn("_end", running_count - 1).join(file_ids, "_file"),
        "record_no",
    )
    lines = lines.select(
        "file_id", col("record_no").cast("int"), col("value").alias("record")
    )
    headers = _with_header_layout(lines.filter("record_no = 0"), col("record"), columns)
    return lines.filter("record_no > 0").join(
        staged(headers.select("file_id", "width", "places")), "file_id"
    )


def split_into_records(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Split whole CSV files (`file_id`, `content`) into one row per `record` and repartition them.

    Each row includes its `record_no`, the header's field count (`width`), and the header index of
    each requested column (`places`).
    """
    lines = array_remove(regexp_extract_all("content", lit(_RECORD_PATTERN), 1), "")
    return (
        _with_header_layout(
            files.select("file_id", lines.alias("lines")), get("lines", 0), columns
        )
        .select(
            "file_id",
            "width",
            "places",
            posexplode_outer("lines").alias("record_no", "record"),
        )
        .filter(col("record_no") > 0)
        .repartition("file_id", "record_no")
    )


def parse_records(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse records into string columns, flagging those with more fields than their header as `rejected`."""
    return (
        records.withColumn("fields", _split_fields(col("record")))
        .withColumn(
            "cells",
            transform("places", lambda index: _parse_field(get("fields", index))),
        )
        .select(
            "file_id",
            "record_no",
            "record",
            *[get("cells", index).alias(name) for index, name in enumerate(columns)],
            (size("fields") > col("width")).alias("rejected"),
        )
    )


def _scan_csv(source: Folder, one_line_records: bool) -> DataFrame:
    reader = source.spark.read.options(
        **_CSV_OPTIONS, multiLine=not one_line_records, enforceSchema=False
    )
    return reader.csv(source.path)


def _index_file_splits(scan_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the scanned rows with an `_id`, and the row count (`_size`) and `_last_id` of each file split.

    A single task reads each split in order, so its IDs are consecutive. The IDs depend on how splits
    are assigned to tasks, which can vary between scans, so the results are materialized.
    """
    split_key = {
        "_file": col("_metadata.file_path"),
        "_start": col("_metadata.file_block_start"),
    }
    df = staged(
        scan_df.withColumns({**split_key, "_id": monotonically_increasing_id()}),
        compression="zstd",
    )
    return df, staged(
        df.groupBy(*split_key).agg(
            count("*").alias("_size"), F.max("_id").alias("_last_id")
        )
    )


def _assign_row_numbers(
    df: DataFrame, splits: DataFrame, row_number_col: str
) -> DataFrame:
    """Add row numbers, given the number of each split's last row in `_end`."""
    row_number = col("_end") + col("_id") - col("_last_id")
    # Broadcast to avoid shuffling every row. The driver already holds the list of splits for the scan.
    return df.join(broadcast(splits), ["_file", "_start"]).withColumn(
        row_number_col, row_number
    )


def _with_header_layout(
    df: DataFrame, header: Column, columns: Sequence[str]
) -> DataFrame:
    column_indices = transform(
        lit(list(columns)), lambda name: array_position("header", name) - 1
    )
    with_header = df.withColumn(
        "header", transform(_split_fields(header), _parse_field)
    )
    return with_header.withColumns(
        {"width": size("header"), "places": column_indices.cast("array<int>")}
    )


def _split_fields(record: Column) -> Column:
    return regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD_PATTERN})"), 1)


def _parse_field(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.like('"%"'), unquoted)
        .otherwise(field)
    )
