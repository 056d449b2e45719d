"""Model registry: one model per position, with a manifest of features and holdout error metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row

from formcast.models.boosting import Ensemble, PositionModel, small_broadcast_blocks
from formcast.sources.folder import Folder
from formcast.sources.published import VersionStore

_MANIFEST = "manifest"
_MANIFEST_SCHEMA = "position_fantasy string, features array<string>, trees int, fitted_rows long, fitted_mean double"


class ModelRegistry:
    """A versioned model store. Each save replaces all models at once.

    Models are saved and loaded sequentially, because all of a model's trees pass through one process.
    """

    def __init__(self, folder: Folder):
        self._spark = folder.spark
        self._versions = VersionStore(folder)

    def exists(self) -> bool:
        return self._versions.latest() is not None

    def save(self, models: Sequence[PositionModel], metrics: DataFrame) -> None:
        """Save the models with their error `metrics`, given as one row per `position_fantasy`."""
        with small_broadcast_blocks(self._spark), self._versions.new() as version:
            for model in models:
                model.regressor.save((version / model.position).path)
            manifest = self.describe(models).join(metrics, "position_fantasy", "left")
            manifest.write.parquet((version / _MANIFEST).path)

    def manifest(self) -> DataFrame:
        """Return one row per saved model, with its ordered feature names and error metrics."""
        return self._spark.read.parquet((self._current() / _MANIFEST).path)

    def load(self) -> list[PositionModel]:
        """Load the latest saved models. No training data is needed."""
        version = self._current()

        def load_model(row: Row) -> PositionModel:
            position = row.position_fantasy
            regressor = Ensemble.load((version / position).path)
            return PositionModel(
                position,
                tuple(row.features),
                regressor,
                row.fitted_rows,
                row.fitted_mean,
            )

        manifest_rows = self._spark.read.parquet((version / _MANIFEST).path).collect()
        with small_broadcast_blocks(self._spark):
            return [load_model(row) for row in manifest_rows]

    def describe(self, models: Sequence[PositionModel]) -> DataFrame:
        """Return the manifest metadata for the models, without error metrics."""
        rows = [
            (
                m.position,
                list(m.features),
                m.regressor.getNumTrees,
                m.fitted_rows,
                m.fitted_mean,
            )
            for m in models
        ]
        return self._spark.createDataFrame(rows, _MANIFEST_SCHEMA)

    def _current(self) -> Folder:
        version = self._versions.latest()
        if version is None:
            raise FileNotFoundError(
                f"No models have been saved in {self._versions.folder.path}."
            )
        return version
