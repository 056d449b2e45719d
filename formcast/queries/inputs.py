"""Shared configuration and input loaders for queries."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from formcast.operators.appearances import with_fantasy_points
from formcast.operators.crawl import Crawl
from formcast.operators.form import build_feature_table
from formcast.operators.merge import get_latest_logs
from formcast.operators.outlook import get_next_fixtures
from formcast.plans.workspace import Workspace
from formcast.rules import DEFAULT_SITE, STANDARD_RULES, Rules, Site
from formcast.sources.folder import Folder
from formcast.sources.scratch import new_scratch_folder
from formcast.sources.tables import INPUT_SCHEMAS, empty_table, read_table, table_path

# A data folder is a snapshot. Queries use the snapshot date as their default forecast
# cutoff; a cutoff of None means today.
SNAPSHOT_DATE = datetime.date(2026, 1, 25)
# Date of the snapshot's first scraping run. Forecasts from then on can be evaluated against actuals.
FIRST_SCRAPE_DATE = datetime.date(2025, 12, 16)

Cutoff = datetime.date | None

# Spark config keys for selecting another competition. Seasons are comma-separated, newest first.
LEAGUE_SETTING = "spark.formcast.league"
SITE_SETTING = "spark.formcast.site"
SEASONS_SETTING = "spark.formcast.seasons"


def rules(spark: SparkSession) -> Rules:
    """Return the standard rules for the league in the session config."""
    return Rules(league=spark.conf.get(LEAGUE_SETTING, STANDARD_RULES.league))


def site(spark: SparkSession) -> Site:
    """Return the site and seasons from the session config."""
    seasons = spark.conf.get(SEASONS_SETTING, ",".join(DEFAULT_SITE.seasons))
    return Site(
        spark.conf.get(SITE_SETTING, DEFAULT_SITE.base_url), tuple(seasons.split(","))
    )


def read_table_or_empty(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, or return an empty DataFrame if no earlier run has created it."""
    if Folder(spark, table_path(data_dir, name)).exists():
        return read_table(spark, data_dir, name)
    return empty_table(spark, INPUT_SCHEMAS[name])


def load_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one scored row per player and match. Scoring before deduplication leaves fewer columns to shuffle."""
    return get_latest_logs(
        with_fantasy_points(read_table(spark, data_dir, "match_logs"), rules(spark))
    )


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table from the stored logs."""
    return build_feature_table(read_table(spark, data_dir, "match_logs"), rules(spark))


def load_next_matches(spark: SparkSession, data_dir: str, cutoff: Cutoff) -> DataFrame:
    """Load each team's next match from the stored fixtures."""
    return get_next_fixtures(read_table_or_empty(spark, data_dir, "fixtures"), cutoff)


def crawl(spark: SparkSession, data_dir: str) -> Crawl:
    """Create a crawl over the pages reachable from the stored league pages."""
    return Crawl(read_table(spark, data_dir, "site_pages"), site(spark), rules(spark))


def new_workspace(spark: SparkSession, **workspace_kwargs) -> Workspace:
    """Create a workspace in a new scratch folder, with optional initial tables or models."""
    return Workspace(
        new_scratch_folder(spark, "workspace"),
        site(spark),
        rules(spark),
        **workspace_kwargs
    )


def create_seeded_workspace(spark: SparkSession, data_dir: str) -> Workspace:
    """Create a workspace seeded with the stored logs and fixtures."""
    logs, fixtures = (
        read_table_or_empty(spark, data_dir, name)
        for name in ("match_logs", "fixtures")
    )
    return new_workspace(spark, initial_logs=logs, initial_fixtures=fixtures)
