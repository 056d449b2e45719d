"""Training data selection, holdout splits and cross-validation folds.

Splits are grouped by player. A player's rows are correlated, so a row-level split would leak
players from the training set into the test set.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    when,
    xxhash64,
)

from formcast.functions.scoring import lookup_by_position, has_model_features
from formcast.operators.ordered import OrderedGroups
from formcast.rules import (
    ALL_FEATURES,
    LABEL,
    MODEL_FEATURES,
    POSITIONS,
    SHARED_FEATURES,
)
from formcast.schemas import FEATURE_KEY
from formcast.sources.scratch import checkpoint_dataframe, staged

SEED = 42
HOLD_OUT_ONE_IN = 5
# At least one player for training and one for testing.
MIN_PLAYERS = 2

_PLAYER_KEYS = ["position_fantasy", "player_id"]


def training_rows(features: DataFrame) -> DataFrame:
    """Return the rows that are complete for their position, with features it does not use set to null."""

    def null_if_unused(name: str) -> Column:
        positions = [
            position for position, names in MODEL_FEATURES.items() if name in names
        ]
        return lookup_by_position(dict.fromkeys(positions, col(name))).alias(name)

    feature_cols = [
        name if name in SHARED_FEATURES else null_if_unused(name)
        for name in ALL_FEATURES
    ]
    return features.filter(_is_valid_training_row()).select(
        *FEATURE_KEY, *_PLAYER_KEYS, "season", LABEL, *feature_cols
    )


def segment_counts(features: DataFrame) -> DataFrame:
    """Count the usable rows, players and dropped rows for every position, and flag the trainable positions."""
    is_usable = col("usable")
    counts = (
        features.withColumn("usable", _is_valid_training_row())
        .groupBy("position_fantasy")
        .agg(
            count_if(is_usable).alias("n_rows"),
            count_distinct(when(is_usable, col("player_id"))).alias("n_players"),
            count_if(~is_usable).alias("dropped_rows"),
        )
    )
    positions = features.sparkSession.tvf.explode(lit(list(POSITIONS))).toDF(
        "position_fantasy"
    )
    position_counts = positions.join(counts, "position_fantasy", "left").fillna(0)
    return position_counts.withColumn("trainable", col("n_players") >= MIN_PLAYERS)


def holdout_split(training: DataFrame, seed: int = SEED) -> DataFrame:
    """Return the players of each trainable position, with 20% (rounded up) flagged as `is_holdout`."""
    return (
        _rank_players_by_hash(training, seed)
        .filter(col("n_players") >= MIN_PLAYERS)
        .withColumn("holdout_players", ceil(col("n_players") / HOLD_OUT_ONE_IN))
        .withColumn("is_holdout", col("draw_no") <= col("holdout_players"))
        .select(*_PLAYER_KEYS, "n_rows", "holdout_players", "is_holdout")
    )


def with_holdout(training: DataFrame, seed: int = SEED) -> DataFrame:
    """Filter to trainable positions, add each player's `is_holdout` flag and materialize for reuse."""
    training = checkpoint_dataframe(training)
    holdout_flags = holdout_split(training, seed).select(*_PLAYER_KEYS, "is_holdout")
    return staged(_join_players(training, holdout_flags))


def assign_folds(training: DataFrame, n_folds: int, seed: int = SEED) -> DataFrame:
    """Add each player's 1-based `fold`, dropping positions with fewer than `n_folds` players."""
    training = checkpoint_dataframe(training)
    fold = ((col("draw_no") - 1) % n_folds + 1).cast("int").alias("fold")
    player_folds = (
        _rank_players_by_hash(training, seed)
        .filter(col("n_players") >= n_folds)
        .select(*_PLAYER_KEYS, fold)
    )
    return staged(_join_players(training, player_folds))


def aggregate_by_position(rows: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Aggregate by `position_fantasy` and add a broadcast hint, since the result has at most four rows."""
    valid_df = rows.filter(col("position_fantasy").isin(*POSITIONS))
    return broadcast(valid_df.groupBy("position_fantasy").agg(*agg_exprs))


def distinct_positions(rows: DataFrame) -> list[str]:
    """Return the fantasy positions present in `rows`, in `POSITIONS` order."""
    valid_df = rows.select("position_fantasy").filter(
        col("position_fantasy").isin(*POSITIONS)
    )
    return sorted(
        (row[0] for row in valid_df.distinct().collect()), key=POSITIONS.index
    )


def _is_valid_training_row() -> Column:
    return has_model_features() & isnotnull("player_id") & isnotnull(LABEL)


def _join_players(training: DataFrame, players: DataFrame) -> DataFrame:
    """Add player-level columns with a shuffle hash join, since both sides grow with the logs.

    Without the hint, Spark broadcasts the players, or even the training rows if their files are small.
    """
    return training.join(players.hint("shuffle_hash"), _PLAYER_KEYS)


def _rank_players_by_hash(training: DataFrame, seed: int) -> DataFrame:
    """Rank the players within each position in an order that depends only on their ids and the seed."""
    players = training.groupBy(*_PLAYER_KEYS).agg(count("*").alias("n_rows"))
    players = checkpoint_dataframe(
        players.withColumn("lot", xxhash64(lit(seed), *_PLAYER_KEYS))
    )
    ranked_df = OrderedGroups(
        players, ["position_fantasy"], ["lot", "player_id"]
    ).numbered(players, "draw_no")
    return ranked_df.join(
        aggregate_by_position(players, count("*").alias("n_players")),
        "position_fantasy",
    )
