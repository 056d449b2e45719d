"""Workspace storage: the shared folder where jobs read and write tables and models."""

from pyspark.sql import DataFrame

from formcast import schemas
from formcast.models.registry import ModelRegistry
from formcast.rules import DEFAULT_SITE, STANDARD_RULES, Rules, Site
from formcast.sources.csv_files import read_csv, write_csv
from formcast.sources.folder import Folder
from formcast.sources.published import KeyedTable, PublishedTable, VersionStore
from formcast.sources.tables import conform_to_schema, empty_table


class FixtureList:
    """Unplayed matches, stored as CSV sorted by date and team for human readability."""

    def __init__(self, folder: Folder, initial: DataFrame | None = None):
        self._folder = folder
        self._initial = initial

    def read(self) -> DataFrame:
        """Read the latest saved version, falling back to the initial fixtures, then to an empty table."""
        if version := VersionStore(self._folder).latest():
            return conform_to_schema(
                read_csv(version, schemas.FIXTURE_COLUMNS), schemas.FIXTURES_SCHEMA
            )
        if self._initial is None:
            return empty_table(self._folder.spark, schemas.FIXTURES_SCHEMA)
        return conform_to_schema(self._initial, schemas.FIXTURES_SCHEMA)

    def replace(self, fixtures: DataFrame) -> int:
        """Save the fixtures as a new version and return the row count.

        Empty input is not saved, as it more likely indicates a failed crawl than a finished season.
        """
        n_fixtures = fixtures.count()
        if n_fixtures:
            with VersionStore(self._folder).new() as version:
                write_csv(
                    fixtures, version, schemas.FIXTURE_COLUMNS, schemas.FIXTURE_KEY
                )
        return n_fixtures


class Workspace:
    """The tables and models for one fantasy game.

    A workspace can be seeded with existing logs, fixtures and features. Seed data is never
    modified and is read in place until a job publishes the first version of that table.
    """

    def __init__(
        self,
        folder: Folder,
        site: Site = DEFAULT_SITE,
        rules: Rules = STANDARD_RULES,
        initial_logs: DataFrame | None = None,
        initial_fixtures: DataFrame | None = None,
        initial_features: DataFrame | None = None,
        models: ModelRegistry | None = None,
    ):
        self.folder = folder
        self.site = site
        self.rules = rules
        self.logs = KeyedTable(
            folder / "logs", schemas.LOG_KEY, schemas.MERGED_LOGS_SCHEMA, initial_logs
        )
        self.fixtures = FixtureList(folder / "fixtures", initial_fixtures)
        self.features = PublishedTable(folder / "features", initial=initial_features)
        self.models = models or ModelRegistry(folder / "models")
        self.forecasts = KeyedTable(
            folder / "forecasts", ["cutoff"], schemas.FORECASTS_SCHEMA
        )
        self.settlements = PublishedTable(folder / "settlements")
        self.mended_logs = PublishedTable(folder / "mended_logs")
        self.picks = PublishedTable(folder / "picks")
        self.quarantine = PublishedTable(folder / "quarantine")
        self.rejected_records = PublishedTable(folder / "rejected_records")

    def superseded(self) -> list[Folder]:
        """List the superseded versions of all tables and models."""
        stores = [
            VersionStore(self.folder / name) for name in sorted(self.folder.names())
        ]
        return [version for store in stores for version in store.superseded()]
