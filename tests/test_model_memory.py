"""Fitting, saving and loading models must not exhaust the JVM heap."""

import threading

import pytest
from pyspark.ml.regression import GBTRegressor

from formcast.models.boosting import Boosting, Ensemble, run_concurrently
from formcast.queries import modelling

BLOCK_SIZE = "spark.broadcast.blockSize"


@pytest.fixture
def blocks_per_mb(spark, monkeypatch) -> list[int]:
    """Record how many blocks a 1 MB broadcast is split into at the start of each fit."""
    block_counts, original_fit = [], GBTRegressor.fit
    random_payload = spark._jvm.java.math.BigInteger(
        8 * 2**20, spark._jvm.java.util.Random(0)
    )

    def spy_fit(regressor, df):
        broadcast = spark.sparkContext._jsc.broadcast(random_payload)
        num_blocks_field = broadcast.getClass().getDeclaredField("numBlocks")
        num_blocks_field.setAccessible(True)
        block_counts.append(num_blocks_field.getInt(broadcast))
        return original_fit(regressor, df)

    monkeypatch.setattr(GBTRegressor, "fit", spy_fit)
    return block_counts


# Use a distinct seed per query so that saved models are not reused.
@pytest.mark.parametrize(
    ("query", "seed"),
    [
        (modelling.boosting_curve, 101),
        (modelling.feature_importance, 102),
        (modelling.holdout_predictions, 103),
        (modelling.batch_predict, 104),
        (modelling.season_backtest, 105),
    ],
)
def test_fit_uses_small_broadcast_blocks(spark, sample_dir, blocks_per_mb, query, seed):
    assert query(spark, sample_dir, boosting=Boosting(trees=1, seed=seed)).collect()
    assert blocks_per_mb and min(blocks_per_mb) >= 8
    assert not spark.sparkContext.getConf().contains(BLOCK_SIZE)


def test_configured_block_size_is_preserved(spark):
    conf = spark.sparkContext._jsc.sc().conf()
    conf.set(BLOCK_SIZE, "1m")
    try:
        assert run_concurrently(spark, conf.get, [BLOCK_SIZE]) == ["1m"]
        assert conf.get(BLOCK_SIZE) == "1m"
    finally:
        conf.remove(BLOCK_SIZE)


@pytest.mark.parametrize(("step", "seed"), [("save", 111), ("load", 112)])
def test_models_are_saved_and_loaded_sequentially(
    spark, sample_dir, monkeypatch, step, seed
):
    threads = []
    original_method = getattr(Ensemble, step)

    def spy_method(*args):
        threads.append(threading.current_thread())
        return original_method(*args)

    monkeypatch.setattr(Ensemble, step, spy_method)
    assert modelling.batch_predict(
        spark, sample_dir, boosting=Boosting(trees=1, seed=seed)
    ).collect()
    assert threads == [threading.current_thread()] * 4
