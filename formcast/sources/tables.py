"""Batch and streaming readers for input tables with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, lit, xxhash64
from pyspark.sql.types import StructType

from formcast import schemas
from formcast.sources.folder import Folder

INPUT_SCHEMAS = {
    "match_logs": schemas.MATCH_LOGS_SCHEMA,
    "log_batches": schemas.LOG_BATCHES_SCHEMA,
    "fixtures": schemas.FIXTURES_SCHEMA,
    "site_pages": schemas.SITE_PAGES_SCHEMA,
    "log_exports": schemas.LOG_EXPORTS_SCHEMA,
    "scoring_rules": schemas.SCORING_RULES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path in `data_dir`, either a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from `data_dir`."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(data_dir, name))


def fingerprint(spark: SparkSession, data_dir: str, name: str) -> str:
    """Hash the paths, sizes and modification times of an input table's data files."""
    files_df = spark.read.format("binaryFile").load(table_path(data_dir, name))
    return str(
        files_df.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from `data_dir` as a stream."""
    return stream_parquet(
        Folder(spark, table_path(data_dir, name)), INPUT_SCHEMAS[name]
    )


def stream_parquet(
    source: Folder, schema: StructType, files_per_increment: int | None = None
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream."""
    reader = source.spark.readStream.schema(schema)
    if files_per_increment:
        reader = reader.option("maxFilesPerTrigger", files_per_increment)
    if source.is_file():
        # The file source requires a directory or a glob, so pass a single file as a glob.
        return reader.parquet(
            f"{source.path.removesuffix(source.name)}{{{source.name}}}"
        )
    return reader.parquet(source.path)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the schema's columns by name, filling missing columns with nulls."""
    existing_columns = set(df.columns)
    return df.select(
        *[
            (
                field.name
                if field.name in existing_columns
                else lit(None).cast(field.dataType.simpleString()).alias(field.name)
            )
            for field in schema
        ]
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)
