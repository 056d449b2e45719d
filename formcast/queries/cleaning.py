"""Queries that parse, validate and clean the raw logs."""

from pyspark.sql import DataFrame, SparkSession

from formcast.functions import links
from formcast.operators import appearances, profiles, quality, teams
from formcast.plans.ingest import publish_repaired_logs, quarantine_invalid_rows
from formcast.queries.inputs import new_workspace, rules
from formcast.schemas import LOG_KEY, STAT_COLUMNS
from formcast.sources.tables import read_table


def typed_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the stored logs to their declared types. Invalid dates and numbers become null."""
    return appearances.cast_log_columns(_logs(spark, data_dir))


def filter_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the stored logs to the configured league."""
    return _logs(spark, data_dir).filter(appearances.in_league(rules(spark)))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop typed log rows with a null player id, match id, date, team or opponent."""
    return typed_logs(spark, data_dir).dropna(
        subset=[*LOG_KEY, "date", "team", "opponent"]
    )


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed date for each row."""
    dates = _logs(spark, data_dir).selectExpr("ingest_seq", "date AS date_text", "date")
    return appearances.cast_log_columns(dates)


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast statistics to numeric types. Those used in form features default to 0 if invalid or missing."""
    return appearances.fill_missing_form_stats(typed_logs(spark, data_dir)).select(
        "ingest_seq", *STAT_COLUMNS
    )


def parse_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each row's result into goals, a win flag and a clean sheet flag."""
    return appearances.with_match_result(
        _logs(spark, data_dir).select("ingest_seq", "result")
    )


def map_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each row's pitch position to its fantasy position."""
    return appearances.with_fantasy_points(_logs(spark, data_dir)).select(
        "ingest_seq", "position", "position_fantasy"
    )


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each row's start flag, venue and position as numeric model features."""
    encoded = appearances.encode_start_and_venue(
        appearances.with_fantasy_points(_logs(spark, data_dir))
    )
    return encoded.select("ingest_seq", "started_num", "is_home", "position_enc")


def player_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the id and slug from each distinct player URL in the logs."""
    urls = _logs(spark, data_dir).select("player_url").dropna().distinct()
    return urls.withColumns(
        {
            "player_id": links.extract_player_id("player_url"),
            "player_slug": links.extract_player_slug("player_url"),
        }
    )


def match_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the id from each distinct match URL in the logs."""
    urls = _logs(spark, data_dir).select("match_url").dropna().distinct()
    return urls.withColumn("match_id", links.extract_match_id("match_url"))


def log_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all validation errors in the stored logs and copy the invalid rows to a quarantine table."""
    return quarantine_invalid_rows(new_workspace(spark), _logs(spark, data_dir))


def repair_log_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover missing ids from URLs, before a merge treats rows with null ids as duplicates."""
    return quality.repair_missing_keys(_logs(spark, data_dir))


def team_match_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find team matches with conflicting records and the appearances duplicated as a result."""
    return quality.find_match_conflicts(_logs(spark, data_dir), rules(spark))


def team_history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find league matches missing from a team's form because they appear only in the opponent's logs."""
    return quality.find_history_gaps(_logs(spark, data_dir), rules(spark))


def team_name_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each team name to its canonical spelling."""
    return teams.resolve_team_aliases(_logs(spark, data_dir))


def clean_log_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the logs with ids restored, names standardized, duplicates removed and conflicts resolved."""
    return publish_repaired_logs(new_workspace(spark), _logs(spark, data_dir))


def approx_coverage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct player and match counts per team, per season and overall."""
    return profiles.estimate_coverage_counts(_logs(spark, data_dir))


def _logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "match_logs")
