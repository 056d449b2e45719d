"""Utilities for sharding work into groups of bounded size, even when keys are skewed."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, PandasCogroupedOps, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, ceil, col, explode, lit, pmod, sequence, xxhash64

from formcast.sources.scratch import staged

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark session config, restoring the previous value on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch storage and let Spark clean up its upstream shuffle files."""
    with setting(df.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"):
        return staged(df)


def shard_count(df: DataFrame, weight: Column, weight_per_shard: int) -> int:
    """Return the shard count needed for `weight_per_shard`, and at least one per shuffle partition."""
    total_weight = df.agg(F.sum(weight)).first()[0] or 0
    return max(
        math.ceil(total_weight / weight_per_shard),
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )


def apply_per_shard(
    df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Group by `shard` and apply `func` to each group as an Arrow table."""
    return df.groupBy("shard").applyInArrow(lambda shard: func(shard), schema)


def cogroup_with_salting(
    index: DataFrame,
    probes: DataFrame,
    weight: Column,
    weight_per_task: float | None = None,
) -> PandasCogroupedOps:
    """Cogroup `index` and `probes` by `shard`, with about `weight_per_task` of probe weight per group.

    `weight_per_task` defaults to twice the mean shard weight. Probes in heavier shards are salted,
    and the index shard is replicated for each salt. Replication uses a shuffle rather than a
    broadcast, so the index can be any size. `probes` is read twice.
    """
    shard_loads = materialize(probes.groupBy("shard").agg(F.sum(weight).alias("load")))
    weight_per_task = weight_per_task or 2 * (
        shard_loads.agg(avg("load")).first()[0] or 1
    )
    salt_counts = shard_loads.select(
        "shard", ceil(col("load") / weight_per_task).alias("copies")
    )
    index_salt = explode(sequence(lit(0), col("copies") - 1))
    probe_salt = pmod(xxhash64(*probes.columns), col("copies"))

    def salt_and_group(df: DataFrame, salt: Column):
        return (
            df.join(salt_counts, "shard")
            .withColumn("salt", salt)
            .drop("copies")
            .groupBy("shard", "salt")
        )

    return salt_and_group(index, index_salt).cogroup(salt_and_group(probes, probe_salt))
