"""Exact window functions that handle skewed groups.

A standard window sorts an entire group in one task. This module counts the groups first and
range-partitions the oversized ones into slices of consecutive rows. Each slice then receives
what it needs from the preceding slices: their trailing rows or their total. Slice boundaries are
sampled, but only affect load balancing; any boundaries give the same result, even on task retry.
"""

import json
import math
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    broadcast,
    col,
    collect_set,
    count,
    desc,
    explode,
    from_json,
    get,
    lit,
    row_number,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from formcast.functions.ordering import ascending, descending, sort_key
from formcast.operators.keyed import null_safe_join, top_k_per_key
from formcast.sources.scratch import checkpoint_dataframe

# Session config key: groups with at most this many rows are never split.
MIN_SLICE_SETTING = "spark.formcast.minSliceRows"
_MIN_SLICE_ROWS = 20_000
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 20


class OrderedGroups:
    """Skew-aware windows partitioned by `keys` and sorted by `order`, with nulls last.

    `profile` is scanned to detect skewed groups and choose slice boundaries. The methods accept any
    DataFrame with the same columns, so it can be a cheaper table with a similar distribution.
    `order` must be unique within a group. Without skew, every method uses a standard window.
    """

    def __init__(self, profile: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self._keys, self._order = list(keys), list(order)
        self._slice = None
        sizes, slice_rows = _find_skewed_groups(profile, keys)
        if sizes:
            self._is_large = xxhash64(*keys).isin(list(sizes))
            n_rows = sum(sizes.values())
            slice_id = _slice_number(
                profile.filter(self._is_large),
                [*keys, *order],
                n_rows,
                math.ceil(n_rows / slice_rows),
            )
            self._slice = when(self._is_large, slice_id).otherwise(0)

    def look_back(
        self,
        df: DataFrame,
        depth: int,
        build_columns: Callable[[WindowSpec], dict[str, Column]],
    ) -> DataFrame:
        """Add window columns that look back at most `depth` rows from the current row."""
        if self._slice is None:
            return df.withColumns(build_columns(self._window()))
        sliced = df.withColumn("_slice", self._slice)
        trailing_rows = top_k_per_key(
            sliced.filter(self._is_large),
            [*self._keys, "_slice"],
            descending(self._order),
            depth,
            "_n",
        )
        # Replicate each row into every later slice that starts within `depth` rows of it.
        nearby_slices = collect_set("_slice").over(self._window().rowsBetween(1, depth))
        overlap_rows = (
            trailing_rows.withColumn(
                "_borrowers", array_except(nearby_slices, array("_slice"))
            )
            .withColumn("_slice", explode("_borrowers"))
            .select(*sliced.columns, lit(True).alias("_lent"))
        )
        return (
            sliced.withColumn("_lent", lit(False))
            .unionByName(overlap_rows)
            .withColumns(build_columns(self._window("_slice")))
            .filter(~col("_lent"))
            .drop("_slice", "_lent")
        )

    def running_total(self, df: DataFrame, value: Column, name: str) -> DataFrame:
        """Add the per-group cumulative sum of a non-null integer column, including the current row."""
        if self._slice is None:
            return df.withColumn(name, _running_sum(value, self._window()))
        sliced = df.withColumn("_slice", self._slice)
        slice_key = [*self._keys, "_slice"]
        total = col("_total")
        slice_window = Window.partitionBy(*self._keys).orderBy("_slice")
        offsets = (
            sliced.filter(self._is_large)
            .groupBy(*slice_key)
            .agg(F.sum(value).alias("_total"))
            .select(
                *slice_key, (_running_sum(total, slice_window) - total).alias("_before")
            )
        )
        partial_sums = sliced.withColumn(
            name, _running_sum(value, self._window("_slice"))
        )
        # Safe to broadcast: one offset per slice, and the shuffle partition count bounds the slice count.
        joined = null_safe_join(partial_sums, broadcast(offsets), slice_key, "left")
        return joined.withColumn(name, col(name) + zeroifnull("_before")).drop(
            "_slice", "_before"
        )

    def numbered(self, df: DataFrame, name: str) -> DataFrame:
        """Add a 1-based row number within each group."""
        return self.running_total(df, lit(1), name)

    def _window(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*self._keys, *extra_keys).orderBy(
            *ascending(self._order)
        )


def with_global_row_number(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add a 1-based row number over the whole table, sorted by `order` with nulls last.

    Rows are numbered per slice; only one count per slice is collected to the driver.
    """
    sliced = df.withColumn(
        "_slice", _slice_number(df, order, df.count(), _max_slices(df))
    )
    sizes = dict(sliced.groupBy("_slice").count().collect())
    counts = [sizes.get(slice_id, 0) for slice_id in range(max(sizes, default=0))]
    offsets_json = json.dumps(list(accumulate(counts, initial=0)))
    offset = get(from_json(lit(offsets_json), "array<long>"), "_slice")
    local_row_number = row_number().over(
        Window.partitionBy("_slice").orderBy(*ascending(order))
    )
    return sliced.withColumn(name, offset + local_row_number).drop("_slice")


def with_rank(
    df: DataFrame, keys: Sequence[str], score: Column, name: str
) -> DataFrame:
    """Add each row's rank in its group by descending score. Ties share a rank, as in SQL `RANK`.

    Only the distinct scores are sorted. The input is scanned twice.
    """
    score_key = [*keys, "_deficit"]
    df = df.withColumn("_deficit", -score)
    score_counts = checkpoint_dataframe(
        df.groupBy(*score_key).agg(count("*").alias("_ties"))
    )
    cumulative = OrderedGroups(score_counts, keys, ["_deficit"]).running_total(
        score_counts, col("_ties"), name
    )
    ranks = cumulative.select(*score_key, (col(name) - col("_ties") + 1).alias(name))
    return null_safe_join(df, ranks, score_key, "left").drop("_deficit")


def _running_sum(value: Column, window: WindowSpec) -> Column:
    return F.sum(value).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _max_slices(df: DataFrame) -> int:
    return _SLICES_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )


def _find_skewed_groups(
    df: DataFrame, keys: Sequence[str]
) -> tuple[dict[int, int], int]:
    """Return the row counts, by key hash, of groups larger than a slice, and the target slice size."""
    slice_rows = int(df.sparkSession.conf.get(MIN_SLICE_SETTING, str(_MIN_SLICE_ROWS)))
    max_slices = _max_slices(df)
    sizes = df.groupBy(xxhash64(*keys)).count().filter(col("count") > slice_rows)
    # Fewer than `max_slices` groups can exceed an even share of the table, so the limit misses none.
    largest = sizes.orderBy(desc("count")).limit(max_slices).collect()
    if largest:
        slice_rows = max(slice_rows, math.ceil(df.count() / max_slices))
    return {key: size for key, size in largest if size > slice_rows}, slice_rows


def _slice_number(
    df: DataFrame, order: Sequence[str], n_rows: int, n_slices: int
) -> Column:
    """Return a slice id that is non-decreasing along `order` and splits the rows roughly evenly."""
    row_key = sort_key(order)
    sample_size = n_slices * _SAMPLES_PER_SLICE
    sample = df.select(row_key.alias("place")).sample(
        sample_size / max(n_rows, sample_size), seed=0
    )
    sampled_keys = (
        sample.orderBy("place")
        .limit(2 * sample_size)
        .select(to_json("place"))
        .collect()
    )
    stride = max(1, math.ceil(len(sampled_keys) / n_slices))
    boundary_keys = [row[0] for row in sampled_keys[stride::stride]]
    if not boundary_keys:
        return lit(0)
    boundaries = from_json(
        lit(f"[{','.join(boundary_keys)}]"), ArrayType(sample.schema[0].dataType)
    )

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(boundaries, index + step - 1) <= row_key, index + step
        ).otherwise(index)

    # Binary search for the number of boundaries at or before the row's sort key.
    steps = [2**power for power in reversed(range(len(boundary_keys).bit_length()))]
    return aggregate(lit(steps), lit(0), advance)
