"""Profile log coverage and feature distributions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    covar_pop,
    explode,
    expr,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    stddev_pop,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from formcast.rules import ALL_FEATURES, LABEL

PERCENTILES = (1, 10, 25, 50, 75, 90, 99)

# A theta sketch of 2^14 hashes is exact up to that many distinct values and within about 1% beyond.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
_CONSTANT_RANGE_TOLERANCE = 1e-9


def estimate_coverage_counts(logs: DataFrame) -> DataFrame:
    """Count rows and estimate distinct players and matches per team, per season and overall.

    Sketches are built once per team and season, then merged for each aggregation level.
    """
    id_columns = {"players": "player_id", "matches": "match_id"}
    # Hash the ids first, because theta sketches ignore empty strings.
    sketches = [
        theta_sketch_agg(when(isnotnull(key), xxhash64(key)), _SKETCH_BITS).alias(name)
        for name, key in id_columns.items()
    ]
    team_seasons = logs.groupBy("team", "season").agg(
        count("*").alias("n_rows"), *sketches
    )
    totals = [
        zeroifnull(F.sum("n_rows")).alias("n_rows"),
        *[
            theta_sketch_estimate(theta_union_agg(name, _SKETCH_BITS)).alias(name)
            for name in id_columns
        ],
    ]
    levels = expr("stack(3, 'team', team, 'season', season, 'all', 'all')").alias(
        "level", "name"
    )
    default_total_row = logs.sparkSession.sql("SELECT 'all' AS level, 'all' AS name")
    return (
        team_seasons.select(levels, "n_rows", *id_columns)
        .dropna(subset="name")
        .unionByName(default_total_row, allowMissingColumns=True)
        .groupBy("level", "name")
        .agg(*totals)
    )


def estimate_feature_quantiles(
    training: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles of the label and each feature, per position."""
    probabilities = [pct / 100 for pct in percentiles]
    quantiles = (
        _unpivot_features(training, ["position_fantasy"], [*ALL_FEATURES, LABEL])
        .groupBy("position_fantasy", "feature")
        .agg(
            count("*").alias("n_rows"),
            percentile_approx("value", probabilities, _QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
    )
    exploded = explode(map_from_arrays(lit(list(percentiles)), "estimates")).alias(
        "pct", "estimate"
    )
    return quantiles.select("*", exploded).select(
        "position_fantasy", "feature", "pct", "n_rows", "estimate"
    )


def profile_features(training: DataFrame) -> DataFrame:
    """Compute each feature's summary statistics and label correlation per position and season."""

    def has_variance(column: str) -> Column:
        return F.max(column) - F.min(column) > _CONSTANT_RANGE_TOLERANCE

    correlation = try_divide(
        covar_pop("value", LABEL), stddev_pop("value") * stddev_pop(LABEL)
    )
    group_keys = ["position_fantasy", "season"]
    return (
        _unpivot_features(
            training.dropna(subset="season"), [*group_keys, LABEL], ALL_FEATURES
        )
        .groupBy(*group_keys, "feature")
        .agg(
            count("*").alias("n_rows"),
            avg("value").alias("mean_value"),
            when(has_variance("value"), stddev_pop("value"))
            .otherwise(0.0)
            .alias("std_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            when(has_variance("value") & has_variance(LABEL), correlation).alias(
                "label_corr"
            ),
        )
    )


def _unpivot_features(
    training: DataFrame, id_columns: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per non-null value. Features of other positions are null and so are dropped."""
    return training.unpivot(
        list(id_columns), list(features), "feature", "value"
    ).dropna(subset="value")
