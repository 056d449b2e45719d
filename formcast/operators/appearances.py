"""Row-level log transformations: type casting, result parsing, fantasy points and numeric encoding."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, when

from formcast.functions import parsing, scoring
from formcast.rules import PLAYER_FORM_STATS, STANDARD_RULES, Rules
from formcast.schemas import STAT_COLUMNS

# The log columns that fantasy points depend on.
SCORING_INPUTS = (
    "competition",
    "result",
    "started",
    "position",
    "goals",
    "assists",
    "yellow_cards",
    "red_cards",
    "gk_saves",
)


def cast_log_columns(logs: DataFrame) -> DataFrame:
    """Cast `date` to a date and the statistics to doubles. Invalid values become null."""
    numeric_cols = {
        name: parsing.parse_number(col(name))
        for name in logs.columns
        if name in STAT_COLUMNS
    }
    return logs.withColumns({"date": parsing.parse_date(col("date")), **numeric_cols})


def in_league(rules: Rules = STANDARD_RULES) -> Column:
    """Return whether `competition` exactly matches the league used for scoring."""
    return col("competition") == rules.league


def in_seasons(seasons: Sequence[str]) -> Column:
    """Return whether `season` is in `seasons`. A null season evaluates to false."""
    return isnotnull("season") & col("season").isin(list(seasons))


def with_match_result(df: DataFrame) -> DataFrame:
    """Parse `result` into `goals_for`, `goals_against`, `win` and `clean_sheet`."""
    result_cols = {
        "goals_for": parsing.goals_for(),
        "goals_against": parsing.goals_against(),
        "win": parsing.win_flag(),
    }
    clean_sheet = parsing.flag(col("goals_against") == 0)
    return df.withColumns(result_cols).withColumn("clean_sheet", clean_sheet)


def with_fantasy_points(logs: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Cast the logs and add `position_fantasy`, `position_enc`, `goals_against` and `fantasy_points`.

    Points are never null. They are 0 for non-league matches and unknown positions. The team's
    result counts in full regardless of minutes played.
    """
    points = when(in_league(rules), scoring.total_points(scoring.event_counts(), rules))
    return (
        cast_log_columns(logs)
        .withColumn("position_fantasy", scoring.position_group(rules))
        .withColumns(
            {
                "position_enc": scoring.position_code(),
                "goals_against": parsing.goals_against(),
            }
        )
        .withColumn(
            "fantasy_points", parsing.coalesce_zero(parsing.finite_or_null(points))
        )
    )


def fill_missing_form_stats(typed_logs: DataFrame) -> DataFrame:
    """Fill missing form statistics with 0, so that a match on the bench lowers a player's form."""
    return typed_logs.fillna(
        0.0, [name for name in PLAYER_FORM_STATS if name in STAT_COLUMNS]
    )


def encode_start_and_venue(logs: DataFrame) -> DataFrame:
    """Encode starter status and venue as the numeric columns `started_num` and `is_home`."""
    return logs.withColumns(
        {"started_num": parsing.start_flag(), "is_home": parsing.home_value()}
    )
