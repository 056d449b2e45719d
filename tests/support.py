"""Helpers for building small test tables and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from formcast import schemas
from formcast.queries.catalog import build_reference_sql
from formcast.sources.tables import INPUT_SCHEMAS, table_path


def make_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    """Build an Arrow table from dicts, filling missing columns with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def with_ingest_seq(rows: Iterable[Mapping]) -> list[dict]:
    return [{"ingest_seq": ingest_seq, **row} for ingest_seq, row in enumerate(rows, 1)]


def make_logs_df(spark: SparkSession, *rows: Mapping, **defaults) -> DataFrame:
    """Build league match logs in ingestion order. Values in a row override `defaults`."""
    records = [{"competition": "League", **defaults, **row} for row in rows]
    return make_df(spark, with_ingest_seq(records), schemas.MATCH_LOGS_SCHEMA)


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to `data_dir` and return its path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(table_name, []), schema),
            table_path(str(data_dir), table_name),
        )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def rows_of(result: DataFrame) -> list[dict]:
    return result.toArrow().to_pylist()


def column(result: DataFrame, column_name: str, *order_by: str) -> list:
    return [
        row[column_name]
        for row in rows_of(result.orderBy(*(order_by or ["ingest_seq"])))
    ]


def run_reference_sql(data_dir: str, query_name: str) -> pa.Table:
    """Run a query's reference SQL in DuckDB and return the result."""
    with duckdb.connect() as connection:
        for table_name in INPUT_SCHEMAS:
            connection.read_parquet(table_path(data_dir, table_name)).create_view(
                table_name
            )
        return connection.sql(build_reference_sql(query_name)).to_arrow_table()


def assert_same_rows(actual: Sequence[Mapping], expected: Sequence[Mapping]) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance of 1e-9."""

    def sort_key(row: Mapping) -> tuple:
        values = [row[name] for name in sorted(row)]
        non_float_key = [
            repr(value) for value in values if not isinstance(value, float)
        ]
        return non_float_key, [
            round(value, 6) for value in values if isinstance(value, float)
        ]

    def is_close(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert (
            row.keys() == expected_row.keys()
        ), f"columns differ: {row.keys() ^ expected_row.keys()}"
        mismatches = {
            name: (row[name], expected_row[name])
            for name in row
            if not is_close(row[name], expected_row[name])
        }
        assert not mismatches, f"(actual, expected) {mismatches} in {row}"


def assert_matches_reference_sql(
    result: DataFrame, data_dir: str, query_name: str
) -> None:
    actual = result.toArrow()
    expected = run_reference_sql(data_dir, query_name)
    assert (
        actual.schema.names == expected.schema.names
    ), f"{actual.schema}\n{expected.schema}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema}\n{expected.schema}"
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
