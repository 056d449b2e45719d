"""Per-key selection, aggregation and join operators that tolerate data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    desc,
    isnull,
    lit,
    octet_length,
    when,
    xxhash64,
    zeroifnull,
)

# Session config: a lookup table whose estimated in-memory size exceeds this many bytes is never broadcast.
LOOKUP_BYTES_SETTING = "spark.formcast.maxBroadcastLookupBytes"
_MAX_BROADCAST_BYTES = 10 * 2**20
_FIELD_BYTES = 8


def top_k_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first `k` rows per key, with a 1-based rank in `rank_col`. Null keys are treated as equal.

    Spark plans this as a window group limit on both sides of the shuffle, so a map task emits at
    most `k` rows per key, even for skewed keys.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the entire first row according to `order_by`."""
    return top_k_per_key(df, keys, order_by, 1, "_place").drop("_place")


def last_non_null_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column, columns: Sequence[str]
) -> DataFrame:
    """Return each column's last non-null value per key by `order_by`. Values may come from different rows."""
    agg_exprs = [
        F.expr(f"max_by({name}, if({name} IS NULL, NULL, _place)) AS {name}")
        for name in columns
    ]
    return df.withColumn("_place", order_by).groupBy(*keys).agg(*agg_exprs)


def last_per_null_pattern(
    df: DataFrame, keys: Sequence[str], order_by: Column, columns: Sequence[str]
) -> DataFrame:
    """Keep the last row per key and null pattern. These are the only rows `last_non_null_per_key` needs."""
    null_pattern = concat(*[when(isnull(name), "0").otherwise("1") for name in columns])
    tagged_df = df.withColumns({"_pattern": null_pattern, "_order": order_by})
    return first_per_key(tagged_df, [*keys, "_pattern"], [desc("_order")]).drop(
        "_pattern", "_order"
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the left key columns. Join key types must match.

    The join condition starts with a hash of the keys, for two reasons. A sort-merge join then rarely
    has to compare strings. And a side that was just grouped by these keys still gets its own
    shuffle, which adaptive query execution needs to split skewed partitions on the other side.
    """
    key_aliases = {key: f"_right_{key}" for key in keys}
    key_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    condition = [
        xxhash64(*key_aliases) == xxhash64(*key_aliases.values()),
        *key_conditions,
    ]
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def with_join_hint(lookup_df: DataFrame) -> DataFrame:
    """Add a shuffle hash join hint to a materialized lookup table if it is too large in memory to broadcast.

    By default, Spark decides based on file size. Repetitive data expands about 30x once it is
    read, and a broadcast collects all of it on the driver.
    """
    max_bytes = int(
        lookup_df.sparkSession.conf.get(LOOKUP_BYTES_SETTING, str(_MAX_BROADCAST_BYTES))
    )
    string_lengths = [
        zeroifnull(octet_length(name))
        for name, dtype in lookup_df.dtypes
        if dtype == "string"
    ]
    row_bytes = sum(string_lengths, lit(_FIELD_BYTES * len(lookup_df.columns)))
    total_bytes = lookup_df.agg(zeroifnull(F.sum(row_bytes))).first()[0]
    # Unlike a sort-merge join, a shuffle hash join does not sort the larger side.
    return lookup_df if total_bytes <= max_bytes else lookup_df.hint("shuffle_hash")


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **agg_exprs: Column
) -> DataFrame:
    """Add group-level aggregates to each row. Unlike a window, this never needs a whole group in one task.

    `df` is scanned twice, so materialize it first to avoid recomputation.
    """
    aggregated_df = df.groupBy(*keys).agg(
        *[expr.alias(name) for name, expr in agg_exprs.items()]
    )
    return null_safe_join(df, aggregated_df, keys)
