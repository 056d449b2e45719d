"""Build prediction inputs: upcoming fixtures, the latest team and player states, and candidates.

A cutoff only filters fixtures. The history is never truncated, so a past cutoff is not a
backtest; use `get_monthly_states` for that.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_set,
    current_date,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    last,
    lead,
    lit,
    min_by,
    sequence,
    struct,
    trunc,
    when,
)

from formcast.functions.ordering import rounded_score_desc
from formcast.functions.parsing import home_value, parse_date
from formcast.functions.scoring import has_model_features
from formcast.operators.appearances import in_league
from formcast.operators.form import as_opponent_form
from formcast.operators.keyed import (
    null_safe_join,
    last_non_null_per_key,
    last_per_null_pattern,
    top_k_per_key,
)
from formcast.operators.merge import get_latest_fixtures
from formcast.operators.ordered import OrderedGroups
from formcast.rules import (
    ALL_FEATURES,
    MIN_MINUTES,
    OPPONENT_FORM,
    PICKS_PER_POSITION,
    PLAYER_FEATURES,
    STANDARD_RULES,
    TEAM_FORM,
    Rules,
)
from formcast.schemas import FEATURE_KEY, FEATURE_ORDER
from formcast.sources.scratch import staged

NEXT_MATCH_COLUMNS = ("fixture_date", "next_opponent", "next_venue")
# State columns that describe a player and their recent form.
PLAYER_STATE_COLUMNS = (
    "player",
    "team",
    "position_fantasy",
    "minutes_roll5",
    "fantasy_points_roll5",
)
_MODEL_STATE_COLUMNS = ("player", "team", "position_fantasy", *PLAYER_FEATURES)


def get_upcoming_fixtures(
    fixtures: DataFrame, cutoff: datetime.date | None = None
) -> DataFrame:
    """Return fixtures on or after the cutoff (default: today) with a non-null team and opponent."""
    parsed = fixtures.dropna(subset=["team", "opponent"]).withColumn(
        "date", parse_date(col("date"))
    )
    return parsed.filter(col("date") >= (cutoff or current_date()))


def get_next_fixtures(
    fixtures: DataFrame, cutoff: datetime.date | None = None
) -> DataFrame:
    """Return each team's next fixture. A null venue falls back to the next non-null venue."""
    order = struct("date", "ingest_seq")
    by_team = get_upcoming_fixtures(fixtures, cutoff).groupBy("team")
    return by_team.agg(
        F.min("date").alias("fixture_date"),
        min_by("opponent", order).alias("next_opponent"),
        min_by("venue", when(isnotnull("venue"), order)).alias("next_venue"),
    ).withColumn("fixture_is_home", home_value("next_venue"))


def build_fixture_label(next_matches: DataFrame) -> DataFrame:
    """Return a single row with a label listing the distinct dates of the next fixtures."""
    dates = array_sort(collect_set(col("fixture_date").cast("string")))
    return next_matches.agg(array_join(dates, ", ").alias("fixture_label"))


def get_team_strength(features: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Return each team's latest league form as opponent features, keyed by `next_opponent`.

    The result is empty if the feature table lacks the team form columns.
    """
    if not set(TEAM_FORM) <= set(features.columns):
        features = features.limit(0).withColumns(
            dict.fromkeys(TEAM_FORM, lit(None).cast("double"))
        )
    league = features.filter(in_league(rules)).dropna(subset="team")
    # Teammates share the same team form; deduplicating by hash aggregation leaves far less to sort.
    team_form = league.groupBy("team", "date", "copy_no", *TEAM_FORM).agg(
        F.max("ingest_seq").alias("ingest_seq")
    )
    return as_opponent_form(
        last_non_null_per_key(
            team_form, ["team"], _chronological_sort_key(), TEAM_FORM
        ),
        "next_opponent",
    )


def get_player_states(
    features: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return each player's last non-null value for the given feature columns (default: all).

    Columns are resolved independently, so a player last seen on the bench keeps their position.
    """
    df = _filter_valid_player_rows(features)
    if not columns:
        columns = features.drop("player_id", *FEATURE_KEY).columns
        # With this many columns, pruning rows first is cheaper than comparing each row once per column.
        df = last_per_null_pattern(
            df, ["player_id"], _chronological_sort_key(), columns
        )
    return last_non_null_per_key(df, ["player_id"], _chronological_sort_key(), columns)


def get_monthly_states(
    features: DataFrame,
    start: datetime.date,
    end: datetime.date,
    columns: Sequence[str],
) -> DataFrame:
    """Snapshot player states on the first of each month from `start` to `end`, using only prior data."""
    first_month, last_month = (lit(day.replace(day=1)) for day in (start, end))
    valid_from = greatest(add_months(trunc("date", "month"), 1), first_month)
    history = (
        _filter_valid_player_rows(features)
        .filter(col("date") < last_month)
        .withColumn("as_of", valid_from)
    )
    changes = last_non_null_per_key(
        history, ["player_id", "as_of"], _chronological_sort_key(), ["date", *columns]
    )
    # At this point there is at most one row per player and month.
    player_window = Window.partitionBy("player_id").orderBy("as_of")
    valid_to = coalesce(add_months(lead("as_of").over(player_window), -1), last_month)
    states = changes.select(
        sequence("as_of", valid_to, expr("INTERVAL 1 MONTH")).alias("months"),
        "player_id",
        col("date").alias("last_date"),
        *[
            last(name, ignorenulls=True).over(player_window).alias(name)
            for name in columns
        ],
    )
    return states.select(
        explode("months").alias("as_of"), "player_id", "last_date", *columns
    )


def meets_min_minutes(min_minutes: float = MIN_MINUTES) -> Column:
    """Return whether the player's recent minutes meet the selection threshold."""
    return isnotnull("minutes_roll5") & (col("minutes_roll5") >= min_minutes)


def with_next_fixture(
    states: DataFrame, next_matches: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join states to their team's next fixture, replacing `is_home` with that fixture's value."""
    joined = null_safe_join(states.drop("is_home"), next_matches, ["team"], how)
    return joined.withColumnRenamed("fixture_is_home", "is_home")


def with_next_opponent(df: DataFrame, strength: DataFrame) -> DataFrame:
    """Replace the previous opponent's form columns with those of `next_opponent`."""
    return null_safe_join(df.drop(*OPPONENT_FORM), strength, ["next_opponent"], "left")


def build_candidates(
    features: DataFrame,
    next_matches: DataFrame,
    rules: Rules = STANDARD_RULES,
    min_minutes: float = MIN_MINUTES,
) -> DataFrame:
    """Build the model input for each eligible player's next fixture."""
    features = _prepare_model_inputs(features)
    eligible = get_player_states(features, _MODEL_STATE_COLUMNS).filter(
        meets_min_minutes(min_minutes)
    )
    with_fixture = with_next_fixture(eligible, next_matches)
    candidates = with_next_opponent(
        with_fixture, get_team_strength(features, rules)
    ).filter(has_model_features())
    return candidates.select(
        "player_id",
        "player",
        "team",
        "position_fantasy",
        *NEXT_MATCH_COLUMNS,
        *ALL_FEATURES,
    )


def build_candidate_funnel(
    features: DataFrame,
    next_matches: DataFrame,
    rules: Rules = STANDARD_RULES,
    min_minutes: float = MIN_MINUTES,
) -> DataFrame:
    """Label every known player with 'candidate' or the first reason for their exclusion."""
    features = _prepare_model_inputs(features)
    with_fixture = with_next_fixture(
        get_player_states(features, _MODEL_STATE_COLUMNS), next_matches, "left"
    )
    with_opponent = with_next_opponent(with_fixture, get_team_strength(features, rules))
    status = (
        when(isnull("team"), "no_state")
        .when(isnull("fixture_date"), "no_fixture")
        .when(~meets_min_minutes(min_minutes), "low_minutes")
        .when(isnull("position_fantasy"), "no_position")
        .when(~has_model_features(), "no_opponent_form")
        .otherwise("candidate")
    )
    players = features.select("player_id").dropna().distinct()
    return players.join(with_opponent, "player_id", "left").select(
        "player_id", "team", "position_fantasy", "minutes_roll5", status.alias("status")
    )


def get_remaining_fixtures(
    fixtures: DataFrame, strength: DataFrame, cutoff: datetime.date | None = None
) -> DataFrame:
    """Return each team's upcoming fixtures, numbered by date, with each opponent's latest form."""
    team_groups = OrderedGroups(
        get_upcoming_fixtures(fixtures, cutoff), ["team"], ["date", "ingest_seq"]
    )
    numbered = team_groups.numbered(
        get_upcoming_fixtures(get_latest_fixtures(fixtures), cutoff), "fixture_no"
    )
    opponents = strength.withColumnRenamed("next_opponent", "opponent")
    return null_safe_join(numbered, opponents, ["opponent"], "left").select(
        "team",
        col("fixture_no").cast("int"),
        col("date").alias("fixture_date"),
        "opponent",
        home_value().alias("is_home"),
        *OPPONENT_FORM,
    )


def expand_over_fixtures(
    players: DataFrame, remaining: DataFrame, horizon: int
) -> DataFrame:
    """Build each candidate's model input for their team's next `horizon` fixtures.

    Venue and opponent vary by fixture; the player's current form is held constant.
    """
    upcoming = remaining.filter(col("fixture_no") <= horizon).dropna(
        subset=OPPONENT_FORM
    )
    return null_safe_join(
        players.drop("is_home", *NEXT_MATCH_COLUMNS, *OPPONENT_FORM), upcoming, ["team"]
    )


def get_top_players_by_form(
    states: DataFrame, k: int = PICKS_PER_POSITION
) -> DataFrame:
    """Return the top `k` eligible players per position by points in their previous five matches."""
    eligible = states.dropna(subset="position_fantasy").filter(meets_min_minutes())
    top_players = top_k_per_key(
        eligible,
        ["position_fantasy"],
        [rounded_score_desc("fantasy_points_roll5"), "player_id"],
        k,
    )
    output_columns = (
        "player_id",
        "player",
        "team",
        "minutes_roll5",
        "fantasy_points_roll5",
    )
    return top_players.select("position_fantasy", "rank", *output_columns)


def _prepare_model_inputs(features: DataFrame) -> DataFrame:
    """Stage the feature columns used for player and team states so they are computed only once."""
    required_columns = {
        *FEATURE_ORDER,
        "player_id",
        "competition",
        *_MODEL_STATE_COLUMNS,
        *TEAM_FORM,
    }
    return staged(
        features.select(
            *[name for name in features.columns if name in required_columns]
        )
    )


def _chronological_sort_key() -> Column:
    """Return a key that sorts feature rows chronologically, with null dates last."""
    return struct(isnull("date"), *FEATURE_ORDER)


def _filter_valid_player_rows(features: DataFrame) -> DataFrame:
    """Keep rows with a non-null player id, date and team."""
    return features.dropna(subset=["player_id", "date", "team"])
