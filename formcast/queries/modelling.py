"""Queries that train, evaluate and apply the per-position models.

`train_by_position`, `model_registry`, `weekly_run` and `forecast_from_feature_csv` always train.
Other queries that need models reuse the ones this application saved for the same log files and
settings, and train only if none exist.
"""

import hashlib
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, broadcast

from formcast.models import dataset, diagnostics, experiments, training
from formcast.models.boosting import (
    PREDICTION_COL,
    DEFAULT_BOOSTING_PARAMS,
    Boosting,
    PositionModel,
    predict,
)
from formcast.models.experiments import QUICK_BOOSTING
from formcast.models.registry import ModelRegistry
from formcast.operators import outlook, profiles
from formcast.plans import exports, forecast
from formcast.plans.weekly import run_week
from formcast.plans.workspace import Workspace
from formcast.queries import inputs
from formcast.queries.inputs import FIRST_SCRAPE_DATE, SNAPSHOT_DATE, Cutoff
from formcast.rules import LABEL
from formcast.schemas import FEATURE_KEY
from formcast.sources.scratch import (
    get_application_folder,
    checkpoint_dataframe,
    new_scratch_folder,
)
from formcast.sources.tables import fingerprint, read_table


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that have every feature required by their position's model, with their labels."""
    return _load_training_rows(spark, data_dir).drop("season")


def segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each position has enough complete rows to train a model."""
    return dataset.segment_counts(inputs.features(spark, data_dir))


def group_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train/holdout split of each position's players."""
    return dataset.holdout_split(_load_training_rows(spark, data_dir))


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feature by position and season to show drift and correlation with points."""
    return profiles.profile_features(_load_training_rows(spark, data_dir))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of points and of each feature, by position."""
    return profiles.estimate_feature_quantiles(_load_training_rows(spark, data_dir))


def form_baseline_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error of predicting points from form alone, as a baseline for the models."""
    return diagnostics.form_baselines(_load_training_rows(spark, data_dir))


def train_by_position(
    spark: SparkSession, data_dir: str, boosting: Boosting = DEFAULT_BOOSTING_PARAMS
) -> DataFrame:
    """Train and save one model per position, and return each model's holdout error."""
    experiment = _ModelExperiment(spark, data_dir, boosting)
    experiment.train()
    return _format_feature_names(experiment.registry.manifest()).drop(
        "trees", "fitted_rows", "fitted_mean"
    )


def batch_predict(
    spark: SparkSession,
    data_dir: str,
    cutoff: Cutoff = SNAPSHOT_DATE,
    boosting: Boosting = DEFAULT_BOOSTING_PARAMS,
) -> DataFrame:
    """Predict each candidate's points in their next fixture."""
    workspace = _ModelExperiment(spark, data_dir, boosting).workspace()
    predictions = forecast.predict(
        workspace, inputs.load_next_matches(spark, data_dir, cutoff), cutoff
    )
    output_cols = (
        "player_id",
        "position_fantasy",
        "team",
        "fixture_date",
        "next_opponent",
        PREDICTION_COL,
    )
    return predictions.select(*output_cols)


def recommend_top_five(
    spark: SparkSession,
    data_dir: str,
    cutoff: Cutoff = SNAPSHOT_DATE,
    boosting: Boosting = DEFAULT_BOOSTING_PARAMS,
) -> DataFrame:
    """Return the top five players per position by predicted points in their next fixture."""
    fixtures = inputs.read_table_or_empty(spark, data_dir, "fixtures")
    return forecast.recommend(
        _ModelExperiment(spark, data_dir, boosting).workspace(),
        cutoff,
        fixtures=fixtures,
    )


def settle_forecasts(
    spark: SparkSession,
    data_dir: str,
    cutoff: Cutoff = FIRST_SCRAPE_DATE,
    boosting: Boosting = DEFAULT_BOOSTING_PARAMS,
) -> DataFrame:
    """Save forecasts made without the scraped batches, then join them to the actual results in those batches."""
    workspace = _ModelExperiment(spark, data_dir, boosting).workspace()
    forecast.predict(
        workspace, inputs.load_next_matches(spark, data_dir, cutoff), cutoff
    )
    return forecast.settle(workspace, read_table(spark, data_dir, "log_batches")).drop(
        "cutoff"
    )


def five_fixture_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: Cutoff = SNAPSHOT_DATE,
    boosting: Boosting = DEFAULT_BOOSTING_PARAMS,
) -> DataFrame:
    """Predict each candidate's points in each of their team's next five fixtures."""
    experiment = _ModelExperiment(spark, data_dir, boosting)
    fixtures = inputs.read_table_or_empty(spark, data_dir, "fixtures")
    rules = inputs.rules(spark)
    candidates = outlook.build_candidates(
        experiment.features, outlook.get_next_fixtures(fixtures, cutoff), rules
    )
    remaining = outlook.get_remaining_fixtures(
        fixtures, outlook.get_team_strength(experiment.features, rules), cutoff
    )
    candidate_fixtures = checkpoint_dataframe(
        outlook.expand_over_fixtures(candidates, remaining, horizon=5)
    )
    return predict(experiment.saved_models(), candidate_fixtures).select(
        "player_id",
        "fixture_no",
        "position_fantasy",
        "team",
        "fixture_date",
        "opponent",
        PREDICTION_COL,
    )


def holdout_predictions(
    spark: SparkSession, data_dir: str, boosting: Boosting = DEFAULT_BOOSTING_PARAMS
) -> DataFrame:
    """Return every row of the training dataset with its prediction and holdout flag."""
    experiment = _ModelExperiment(spark, data_dir, boosting)
    output_cols = (
        *FEATURE_KEY,
        "position_fantasy",
        "player_id",
        LABEL,
        "is_holdout",
        PREDICTION_COL,
    )
    return predict(experiment.saved_models(), experiment.split).select(*output_cols)


def holdout_mae(
    spark: SparkSession, data_dir: str, boosting: Boosting = DEFAULT_BOOSTING_PARAMS
) -> DataFrame:
    """Recompute the holdout MAE of the saved models from their predictions."""
    experiment = _ModelExperiment(spark, data_dir, boosting)
    return training.holdout_errors(experiment.split, experiment.saved_models())


def boosting_curve(
    spark: SparkSession, data_dir: str, boosting: Boosting = DEFAULT_BOOSTING_PARAMS
) -> DataFrame:
    """Compute training and holdout error after every 50 trees, to show how many trees are needed."""
    experiment = _ModelExperiment(spark, data_dir, boosting)
    return diagnostics.boosting_curve(experiment.split, experiment.saved_models())


def feature_importance(
    spark: SparkSession, data_dir: str, boosting: Boosting = DEFAULT_BOOSTING_PARAMS
) -> DataFrame:
    """Measure the increase in each model's holdout error when one feature is made uninformative."""
    experiment = _ModelExperiment(spark, data_dir, boosting)
    return diagnostics.feature_importance(experiment.split, experiment.saved_models())


def weekly_run(
    spark: SparkSession,
    data_dir: str,
    cutoff: Cutoff = SNAPSHOT_DATE,
    boosting: Boosting = DEFAULT_BOOSTING_PARAMS,
) -> DataFrame:
    """Run the weekly pipeline (ingest pages, prepare features, train, recommend) and return the picks."""
    pages = read_table(spark, data_dir, "site_pages")
    return run_week(
        inputs.create_seeded_workspace(spark, data_dir), pages, cutoff, boosting
    )


def forecast_from_feature_csv(
    spark: SparkSession,
    data_dir: str,
    cutoff: Cutoff = SNAPSHOT_DATE,
    boosting: Boosting = DEFAULT_BOOSTING_PARAMS,
) -> DataFrame:
    """Return candidate predictions and pick ranks, using only a feature CSV and the fixtures."""
    export_dir = new_scratch_folder(spark, "exports")
    exports.publish(export_dir, {"features": inputs.features(spark, data_dir)})
    workspace = inputs.new_workspace(
        spark, initial_features=exports.read_features(export_dir / "features")
    )
    models = forecast.train(workspace, boosting)
    next_matches = inputs.load_next_matches(spark, data_dir, cutoff)
    predictions = forecast.predict(workspace, next_matches, cutoff)
    ranks = forecast.pick(workspace, predictions, next_matches).selectExpr(
        "player_id", "rank AS pick_rank"
    )
    candidate_cols = (
        "player_id",
        "player",
        "team",
        "position_fantasy",
        *outlook.NEXT_MATCH_COLUMNS,
    )
    form_cols = ("minutes_roll5", "fantasy_points_roll10")
    model_cols = ("n_rows", "n_players", "mae", "baseline_mae")
    joined = predictions.join(broadcast(models), "position_fantasy").join(
        ranks, "player_id", "left"
    )
    return joined.select(
        *candidate_cols, *form_cols, *model_cols, PREDICTION_COL, "pick_rank"
    )


def season_backtest(
    spark: SparkSession, data_dir: str, boosting: Boosting = QUICK_BOOSTING
) -> DataFrame:
    """Compute each position's error on a season after training only on earlier seasons."""
    return experiments.backtest_seasons(
        _load_training_rows(spark, data_dir), inputs.site(spark).seasons, boosting
    )


def grouped_cross_validation(
    spark: SparkSession, data_dir: str, boosting: Boosting = QUICK_BOOSTING
) -> DataFrame:
    """Compute each position's error using five-fold cross-validation grouped by player."""
    return experiments.cross_validate(
        _load_training_rows(spark, data_dir), boosting=boosting
    )


def tune_boosting(
    spark: SparkSession, data_dir: str, boosting: Boosting = QUICK_BOOSTING
) -> DataFrame:
    """Compare two tree depths and two learning rates on the same holdout players."""
    return experiments.tune(_load_training_rows(spark, data_dir), boosting=boosting)


def model_registry(
    spark: SparkSession, data_dir: str, boosting: Boosting = DEFAULT_BOOSTING_PARAMS
) -> DataFrame:
    """Train, save and reload the models, and check that every prediction is unchanged."""
    experiment = _ModelExperiment(spark, data_dir, boosting)
    return _format_feature_names(
        training.check_reload(experiment.split, experiment.train(), experiment.registry)
    )


class _ModelExperiment:
    """Per-query access to the features, train/holdout split and models for a data directory's logs."""

    def __init__(self, spark: SparkSession, data_dir: str, boosting: Boosting):
        self._boosting = boosting
        self.features = inputs.features(spark, data_dir)
        cache_key = (
            fingerprint(spark, data_dir, "match_logs"),
            inputs.rules(spark),
            boosting,
        )
        digest = hashlib.sha256(repr(cache_key).encode()).hexdigest()
        self.registry = ModelRegistry(
            get_application_folder(spark) / f"models-{digest}"
        )

    @cached_property
    def split(self) -> DataFrame:
        return dataset.with_holdout(
            dataset.training_rows(self.features), self._boosting.seed
        )

    def train(self) -> list[PositionModel]:
        return training.train(self.split, self.registry, self._boosting)

    def saved_models(self) -> list[PositionModel]:
        return self.workspace().models.load()

    def workspace(self) -> Workspace:
        """Create a workspace with the features and models, training first if no models are saved."""
        if not self.registry.exists():
            self.train()
        spark = self.features.sparkSession
        return inputs.new_workspace(
            spark, initial_features=self.features, models=self.registry
        )


def _load_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return dataset.training_rows(inputs.features(spark, data_dir))


def _format_feature_names(models: DataFrame) -> DataFrame:
    return models.withColumn("features", array_join("features", ","))
