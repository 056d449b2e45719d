"""Training and inference with MLlib's gradient-boosted trees, one model per position."""

import math
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit

from formcast.models.dataset import SEED
from formcast.rules import LABEL, MODEL_FEATURES
from formcast.schemas import FEATURE_KEY
from formcast.sources.scratch import checkpoint_dataframe

FEATURES_COL = "feature_vector"
PREDICTION_COL = "predicted_pts"
ROWS_PER_TASK_SETTING = "spark.formcast.trainingRowsPerTask"

_CONCURRENT_JOBS = 8
_MIN_ROWS_PER_TASK = 20_000
_MAX_ROWS_PER_TASK = 2_000_000
_BROADCAST_BLOCK_SIZE_SETTING = "spark.broadcast.blockSize"
_SMALL_BLOCK_SIZE = "128k"

Item = TypeVar("Item")
Result = TypeVar("Result")


class Ensemble(GBTRegressionModel):
    """A `GBTRegressionModel` that creates the Python wrappers for its trees lazily.

    PySpark otherwise wraps every tree on each fit and load, which takes seconds for 600 trees.
    """

    trees = property(GBTRegressionModel.trees.func)

    @classmethod
    def load(cls, path: str) -> "Ensemble":
        model = cls(GBTRegressionModel.read()._jread.load(path))
        model._transfer_params_from_java()
        return model


class _EnsembleRegressor(GBTRegressor):
    def _create_model(self, java_model) -> Ensemble:
        return Ensemble(java_model)


@dataclass(frozen=True)
class Boosting:
    """Boosting hyperparameters. The loss is squared error, and the learning rate applies to unscaled residuals."""

    trees: int = 600
    learning_rate: float = 0.1
    max_depth: int = 2
    min_leaf_rows: int = 25
    subsample: float = 0.9
    seed: int = SEED

    def regressor(self) -> GBTRegressor:
        return _EnsembleRegressor(
            featuresCol=FEATURES_COL,
            labelCol=LABEL,
            predictionCol=PREDICTION_COL,
            lossType="squared",
            maxIter=self.trees,
            # MLlib fits each tree to the gradient of the squared error, which is twice the residual.
            stepSize=self.learning_rate / 2,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            subsamplingRate=self.subsample,
            seed=self.seed,
        )


DEFAULT_BOOSTING_PARAMS = Boosting()


@dataclass(frozen=True)
class PositionModel:
    """A fitted model with its ordered feature names, training row count and mean training label."""

    position: str
    features: tuple[str, ...]
    regressor: Ensemble
    fitted_rows: int
    fitted_mean: float

    def predict(self, df: DataFrame) -> DataFrame:
        """Filter to this model's position and add `predicted_pts`."""
        # MLlib rebroadcasts the model on every call, while the query plan is being built.
        with small_broadcast_blocks(df.sparkSession):
            return self.regressor.transform(
                assemble_features(df, self.position, self.features)
            ).drop(FEATURES_COL)


def assemble_features(
    df: DataFrame, position: str, feature_cols: Sequence[str]
) -> DataFrame:
    """Filter to one position and assemble `feature_cols` into the `FEATURES_COL` vector."""
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol=FEATURES_COL)
    return assembler.transform(df.filter(col("position_fantasy") == position))


def fit(
    training: DataFrame, position: str, params: Boosting = DEFAULT_BOOSTING_PARAMS
) -> PositionModel:
    """Fit the model for one position. Requires at least one training row for that position."""
    feature_cols = MODEL_FEATURES[position]
    assembled_df = assemble_features(training, position, feature_cols).select(
        *FEATURE_KEY, FEATURES_COL, LABEL
    )
    n_rows, label_mean = assembled_df.agg(count("*"), avg(LABEL)).first()
    # MLlib's sampling depends on partitioning and row order, so pin both to make training deterministic.
    n_tasks = _training_task_count(training.sparkSession, n_rows)
    sorted_df = assembled_df.repartition(n_tasks, *FEATURE_KEY).sortWithinPartitions(
        *FEATURE_KEY
    )
    # If an executor is lost, MLlib rebuilds its cache from this checkpoint.
    ensemble = params.regressor().fit(
        checkpoint_dataframe(sorted_df.select(FEATURES_COL, LABEL))
    )
    return PositionModel(position, feature_cols, ensemble, n_rows, label_mean)


def predict(models: Sequence[PositionModel], df: DataFrame) -> DataFrame:
    """Add `predicted_pts`, dropping rows whose position has no model.

    Each model scans `df`, so materialize it first to avoid recomputation.
    """
    empty_df = df.limit(0).withColumn(PREDICTION_COL, lit(0.0))
    return reduce(
        DataFrame.unionByName, [model.predict(df) for model in models], empty_df
    )


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Apply `func` to the items in a thread pool, since a single fit is a long sequence of short Spark jobs."""
    with small_broadcast_blocks(spark), ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


@contextmanager
def small_broadcast_blocks(spark: SparkSession) -> Iterator[None]:
    """Temporarily reduce the broadcast block size, unless it is already configured.

    A broadcast allocates a full block, 4 MB by default, however small its payload. Training creates
    several broadcasts per tree, and the resulting GC pressure makes the JVM grow its heap.
    """
    # Broadcasts read the context's live SparkConf, whereas `getConf` may return a copy.
    conf = spark.sparkContext._jsc.sc().conf()
    if conf.contains(_BROADCAST_BLOCK_SIZE_SETTING):
        yield
        return
    conf.set(_BROADCAST_BLOCK_SIZE_SETTING, _SMALL_BLOCK_SIZE)
    try:
        yield
    finally:
        conf.remove(_BROADCAST_BLOCK_SIZE_SETTING)


def _training_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return the task count. The default grows slower than `n_rows`, as each tree level shuffles all-to-all."""
    if rows_per_task := spark.conf.get(ROWS_PER_TASK_SETTING, None):
        return math.ceil(n_rows / int(rows_per_task))
    return math.ceil(
        max(math.sqrt(n_rows / _MIN_ROWS_PER_TASK), n_rows / _MAX_ROWS_PER_TASK)
    )
