"""Reporting queries for historical points and league statistics."""

from pyspark.sql import DataFrame, SparkSession

from formcast.operators import reports, teams
from formcast.queries.inputs import load_appearances, features, rules
from formcast.sources.tables import read_table


def season_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all players by their league points in each season."""
    return reports.season_leaderboard(load_appearances(spark, data_dir), rules(spark))


def round_top_five(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five performances per position for each league matchday."""
    return reports.get_matchday_top_k(load_appearances(spark, data_dir), rules(spark))


def points_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each player's season points by scoring event."""
    return reports.compute_points_breakdown(
        load_appearances(spark, data_dir), rules(spark)
    )


def rescore_rule_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each player's season points under every alternative set of scoring weights."""
    rule_sets = read_table(spark, data_dir, "scoring_rules")
    return reports.rescore(load_appearances(spark, data_dir), rule_sets, rules(spark))


def points_conceded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the points each team concedes, by opposing player position."""
    return reports.compute_points_conceded(
        load_appearances(spark, data_dir), rules(spark)
    )


def team_points_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's share of the team's season points and their rank within the team."""
    return reports.team_points_share(load_appearances(spark, data_dir), rules(spark))


def player_club_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each player's club spells, to compare performance before and after a transfer."""
    return reports.compute_club_spells(load_appearances(spark, data_dir), rules(spark))


def form_pick_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest picking five players by form against the actual top five on each matchday."""
    return reports.backtest_form_picks(features(spark, data_dir), rules(spark))


def adjusted_team_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's attack and defence ratings, adjusted for opponent strength."""
    return teams.compute_adjusted_strength(
        read_table(spark, data_dir, "match_logs"), rules(spark)
    )


def league_divisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each team's division from its opponents, since the logs do not record divisions."""
    return teams.infer_divisions(
        read_table(spark, data_dir, "match_logs"), rules(spark)
    )
