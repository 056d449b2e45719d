"""Tests for the built-in model queries on the sample tables, using a reduced tree count."""

import os

import pytest
from formcast.models.boosting import PREDICTION_COL, Boosting
from formcast.queries import modelling
from formcast.rules import POSITIONS
from formcast.sources.tables import fingerprint
from tests.brute_force import pick
from tests.support import assert_same_rows, read_rows, rows_of, write_tables

SMALL_BOOSTING_CONFIG = Boosting(trees=25)
SINGLE_TREE_CONFIG = Boosting(trees=1)


@pytest.fixture(scope="module")
def report(spark, larger_dir) -> list[dict]:
    return rows_of(
        modelling.train_by_position(spark, larger_dir, boosting=SMALL_BOOSTING_CONFIG)
    )


def test_models_are_retrained_when_logs_change(spark, sample_dir, tmp_path):
    data_dir = write_tables(tmp_path)
    assert modelling.holdout_mae(spark, data_dir, SINGLE_TREE_CONFIG).collect() == []
    write_tables(tmp_path, match_logs=read_rows(sample_dir, "match_logs"))
    assert modelling.holdout_mae(spark, data_dir, SINGLE_TREE_CONFIG).count() == len(
        POSITIONS
    )


def test_fingerprint_changes_with_part_file_mtime(spark, tmp_path):
    part_file = tmp_path / "match_logs.parquet" / "part-0.parquet"
    part_file.parent.mkdir()
    part_file.write_bytes(b"same size")
    original_fingerprint = fingerprint(spark, str(tmp_path), "match_logs")
    os.utime(part_file, (1, 1))
    assert fingerprint(spark, str(tmp_path), "match_logs") != original_fingerprint


def test_feature_csv_predictions_match_log_predictions(spark, messy_dir):
    from_csv_df = modelling.forecast_from_feature_csv(
        spark, messy_dir, boosting=SINGLE_TREE_CONFIG
    )
    from_logs_df = modelling.batch_predict(
        spark, messy_dir, boosting=SINGLE_TREE_CONFIG
    )
    assert_same_rows(
        rows_of(from_csv_df.select(from_logs_df.columns)), rows_of(from_logs_df)
    )
    defenders = (
        from_csv_df.filter("position_fantasy = 'DF'")
        .orderBy(-from_csv_df[PREDICTION_COL], "player_id")
        .collect()
    )
    assert [row.pick_rank for row in defenders] == [
        1,
        2,
        3,
        4,
        5,
        *[None] * (len(defenders) - 5),
    ]


def test_recommend_top_five_logs_positions_without_candidates(spark, empty_dir, caplog):
    assert modelling.recommend_top_five(spark, empty_dir).collect() == []
    assert "No FW picks" in caplog.text


def test_weekly_run_returns_no_picks_for_empty_input(spark, empty_dir):
    assert modelling.weekly_run(spark, empty_dir).collect() == []
