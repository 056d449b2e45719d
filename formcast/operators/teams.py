"""Team strength ratings, divisions and name aliases derived from the match graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from formcast.operators.appearances import with_match_result
from formcast.operators.components import with_component
from formcast.operators.form import distinct_league_reports
from formcast.operators.keyed import null_safe_join, with_group_aggregates
from formcast.rules import STANDARD_RULES, Rules
from formcast.sources.scratch import checkpoint_dataframe, staged

_ITERATIONS_PER_CHECKPOINT = 2


def compute_adjusted_strength(
    logs: DataFrame, rules: Rules = STANDARD_RULES, iterations: int = 20
) -> DataFrame:
    """Compute each team's opponent-adjusted `attack` and `leak` (defensive weakness) relative to the league.

    Both start at 1. Each iteration sets `attack` to goals scored divided by the opponents' `leak`,
    then `leak` to goals conceded divided by the opponents' `attack`. Goals are normalized by the
    league mean, and one average match is added per team to smooth ratings for small samples.
    """
    matches = with_match_result(distinct_league_reports(logs, rules)).dropna(
        subset="goals_for"
    )
    pairs = checkpoint_dataframe(
        matches.groupBy("team", "opponent").agg(
            count("*").alias("matches"),
            F.sum("goals_for").alias("goals_for"),
            F.sum("goals_against").alias("goals_against"),
        )
    )
    mean_goals = pairs.agg(try_divide(F.sum("goals_for"), F.sum("matches"))).first()[0]
    teams = pairs.groupBy("team").agg(F.sum("matches").alias("matches"))
    attack = defensive_weakness = teams.select("team", lit(1.0).alias("rating"))
    if mean_goals:
        matchups = _prepare_matchups(pairs, teams)
        for remaining_iterations in reversed(range(iterations)):
            attack = _compute_ratings(
                matchups, defensive_weakness, "goals_for", mean_goals
            )
            if remaining_iterations % _ITERATIONS_PER_CHECKPOINT == 0:
                attack = checkpoint_dataframe(attack)
            defensive_weakness = _compute_ratings(
                matchups, attack, "goals_against", mean_goals
            )
    return teams.join(attack.toDF("team", "attack"), "team").join(
        defensive_weakness.toDF("team", "leak"), "team"
    )


def _prepare_matchups(pairs: DataFrame, teams: DataFrame) -> DataFrame:
    """Prepare team-opponent pairs so that an inner join with the ratings drops no rows.

    If an opponent has no matches of its own, `is_rated` is null and the team's name is used as the join key.
    """
    rated_opponents = teams.select(
        col("team").alias("opponent"), lit(True).alias("is_rated")
    )
    join_key = when(col("is_rated"), col("opponent")).otherwise(col("team"))
    return staged(
        null_safe_join(pairs, rated_opponents, ["opponent"], "left").withColumn(
            "opponent", join_key
        )
    )


def _compute_ratings(
    matchups: DataFrame, opponent_ratings: DataFrame, goals_col: str, mean_goals: float
) -> DataFrame:
    weighted_matches = col("matches") * when(col("is_rated"), col("rating")).otherwise(
        1.0
    )
    rating = (1 + F.sum(goals_col) / mean_goals) / (1 + F.sum(weighted_matches))
    joined = matchups.join(opponent_ratings.toDF("opponent", "rating"), "opponent")
    return joined.groupBy("team").agg(rating.alias("rating"))


def infer_divisions(logs: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Infer divisions as connected components of league matches, each named after its alphabetically first team."""
    edges = checkpoint_dataframe(
        distinct_league_reports(logs, rules).select("team", "opponent").distinct()
    )
    team_names = edges.select(
        explode(array("team", "opponent")).alias("team")
    ).distinct()
    components = checkpoint_dataframe(with_component(team_names, "team", edges))
    divisions = with_group_aggregates(
        components, ["component"], division=F.min("team"), division_size=count("*")
    )
    return divisions.drop("component")


def resolve_team_aliases(logs: DataFrame) -> DataFrame:
    """Map each team name to its canonical name, the team's most frequent spelling.

    Two names are aliases if both appear against the same opponent in the same match.
    """
    side_key = ["match_id", "opponent"]
    side_counts = checkpoint_dataframe(
        logs.dropna(subset="team").groupBy("team", *side_key).count()
    )
    name_counts = side_counts.groupBy("team").agg(F.sum("count").alias("n_rows"))
    # Linking each name to its side's first name gives the same connected components as linking all pairs.
    # The number of sides grows with the matches, so force a sort-merge join even if the log files are small.
    sides = with_group_aggregates(
        side_counts.dropna(subset=side_key).hint("merge"),
        side_key,
        first_name=F.min("team"),
    )
    components = checkpoint_dataframe(
        with_component(name_counts, "team", sides.select("team", "first_name"))
    )
    canonical_name = min_by("team", struct(-col("n_rows"), "team"))
    aliases = with_group_aggregates(
        components, ["component"], canonical_team=canonical_name, spellings=count("*")
    )
    return aliases.drop("component")
