"""Intermediate results, written to shared storage so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from formcast.sources.folder import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_application_folder(spark: SparkSession) -> Folder:
    """Return the current application's folder under the checkpoint root."""
    return Folder(
        spark,
        f"{_get_checkpoint_root(spark)}/formcast-{spark.sparkContext.applicationId}",
    )


def new_scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a unique scratch path in the application folder."""
    return get_application_folder(spark) / f"{prefix}-{uuid.uuid4().hex}"


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to avoid recomputing it in a plan that reads it several times."""
    _get_checkpoint_root(df.sparkSession)
    return df.checkpoint()


def staged(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize `df` as Parquet in a scratch folder and read it back.

    Unlike `checkpoint_dataframe`, this allows pruning and gives accurate size statistics.
    `compression` defaults to the session's codec.
    """
    spark = df.sparkSession
    path = new_scratch_folder(spark, "stage").path
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def _get_checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it on the SparkContext if needed.

    Only a local session may leave it unconfigured, in which case a temporary directory is used.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="formcast-"))
    return configured_dir or sc.getCheckpointDir()
