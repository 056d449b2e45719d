"""Tests that intermediate results are written to the session's shared checkpoint directory."""

from pathlib import Path
from unittest.mock import MagicMock

import pytest

from formcast.sources.scratch import CHECKPOINT_SETTING, checkpoint_dataframe, staged


def make_mock_df(master: str, checkpoint_dir: str | None) -> MagicMock:
    df = MagicMock()
    df.sparkSession.conf = {CHECKPOINT_SETTING: checkpoint_dir}
    df.sparkSession.sparkContext.master = master
    df.sparkSession.sparkContext.getCheckpointDir.return_value = None
    return df


def test_staged_files_are_written_to_checkpoint_dir(spark):
    df = staged(spark.range(3))
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert df.count() == 3
    assert all(checkpoint_dir.removeprefix("file:") in file for file in df.inputFiles())


def test_checkpoint_does_not_depend_on_shuffle_files_or_cache(spark):
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    df = checkpoint_dataframe(spark.range(10).repartition(2))
    lineage = df.rdd.toDebugString().decode()
    assert "ReliableCheckpointRDD" in lineage and "Shuffled" not in lineage
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


def test_cluster_uses_configured_checkpoint_dir():
    df = make_mock_df("yarn", "hdfs:///shared")
    checkpoint_dataframe(df)
    df.sparkSession.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///shared"
    )


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        checkpoint_dataframe(make_mock_df("yarn", None))


def test_local_session_falls_back_to_temp_dir():
    df = make_mock_df("local[2]", None)
    checkpoint_dataframe(df)
    assert Path(*df.sparkSession.sparkContext.setCheckpointDir.call_args.args).is_dir()
