"""Tests that splitting the training data does not collect its rows or players into a single process."""

import pytest
from pyspark.sql.functions import col, lit

from formcast.models import dataset
from formcast.sources.scratch import staged


@pytest.mark.parametrize(
    ("divide", "one_fifth"),
    [
        (dataset.with_holdout, "is_holdout"),
        (lambda df: dataset.assign_folds(df, 5), "fold = 1"),
    ],
    ids=["holdout", "folds"],
)
def test_player_join_is_not_broadcast_for_small_input_files(
    spark, monkeypatch, divide, one_fifth
):
    joins = []

    def record_joins_and_stage(df):
        plan = df._jdf.queryExecution().executedPlan().toString()
        joins.extend(
            line for line in plan.splitlines() if "Join" in line and "player_id" in line
        )
        return staged(df)

    monkeypatch.setattr(dataset, "staged", record_joins_and_stage)
    player_columns = {
        "position_fantasy": lit("DF"),
        "player_id": (col("id") % 50).cast("string"),
    }
    split_df = divide(staged(spark.range(1000).withColumns(player_columns)))
    assert (split_df.count(), split_df.filter(one_fifth).count()) == (1000, 200)
    assert joins and not any("Broadcast" in join for join in joins)
