"""Reports on actual fantasy points.

`logs` has one row per player and match, as returned by `appearances.with_fantasy_points` with the same rules.
"""

from pyspark.sql import Column, DataFrame, GroupedData, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    avg,
    col,
    collect_list,
    count_distinct,
    desc,
    explode,
    inline,
    lag,
    lit,
    struct,
    try_divide,
    when,
)

from formcast.functions import scoring
from formcast.functions.ordering import ascending, rounded_score_desc
from formcast.functions.parsing import finite_or_null, flag, coalesce_zero, start_flag
from formcast.operators.appearances import in_league
from formcast.operators.keyed import first_per_key, top_k_per_key, with_group_aggregates
from formcast.operators.ordered import OrderedGroups, with_rank
from formcast.operators.outlook import meets_min_minutes
from formcast.rules import EVENTS, PICKS_PER_POSITION, POSITIONS, STANDARD_RULES, Rules
from formcast.schemas import FEATURE_ORDER
from formcast.sources.scratch import checkpoint_dataframe

_MATCHDAY_KEY = ["season", "round", "position_fantasy"]
_RANK_DECIMALS = 6


def season_leaderboard(logs: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Return each player's league totals and rank per season."""
    totals = _group_league_rows(logs, rules, "season", "player_id").agg(
        F.count("*").alias("matches"),
        F.sum(start_flag()).alias("starts"),
        F.sum(coalesce_zero("minutes")).alias("minutes"),
        F.sum("fantasy_points").alias("points"),
    )
    season_stats = totals.withColumn(
        "points_per_90", _safe_divide(90 * col("points"), col("minutes"))
    )
    score = F.round("points", _RANK_DECIMALS)
    return with_rank(
        checkpoint_dataframe(season_stats), ["season"], score, "season_rank"
    )


def team_points_share(logs: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Compute each player's share of their team's league points and rank within the team, per season."""
    team_key = ["season", "team"]
    players = _group_league_rows(logs, rules, *team_key, "player_id")
    players = checkpoint_dataframe(players.agg(F.sum("fantasy_points").alias("points")))
    players = checkpoint_dataframe(
        with_group_aggregates(players, team_key, team_points=F.sum("points"))
    )
    shares = players.withColumn(
        "share", _safe_divide(col("points"), col("team_points"))
    )
    return with_rank(shares, team_key, F.round("points", _RANK_DECIMALS), "team_rank")


def compute_points_conceded(
    logs: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Aggregate the fantasy points each team conceded in league matches by season and position."""
    points = col("fantasy_points")

    def sum_venue_points(venue: str) -> Column:
        return F.sum(when(col("venue") == venue, points).otherwise(0.0))

    return _group_league_rows(
        logs, rules, "season", "opponent", "position_fantasy"
    ).agg(
        F.count("*").alias("appearances"),
        count_distinct("date").alias("match_days"),
        F.sum(points).alias("points"),
        avg(points).alias("points_per_appearance"),
        sum_venue_points("Home").alias("home_points"),
        sum_venue_points("Away").alias("away_points"),
    )


def get_matchday_top_k(
    logs: DataFrame, rules: Rules = STANDARD_RULES, k: int = PICKS_PER_POSITION
) -> DataFrame:
    """Return the top `k` performances per position for each league matchday."""
    league_rows = _filter_league_rows(logs, rules, *_MATCHDAY_KEY, "player_id")
    top_k = top_k_per_key(
        league_rows,
        _MATCHDAY_KEY,
        [rounded_score_desc("fantasy_points"), "player_id", "ingest_seq"],
        k,
    )
    return top_k.select(
        *_MATCHDAY_KEY, "rank", "player_id", "player", "team", "fantasy_points"
    )


def compute_club_spells(logs: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Split each player's history into spells of consecutive matches for one team (gaps and islands)."""

    def flag_team_changes(window: WindowSpec) -> dict[str, Column]:
        return {"moved": flag(~col("team").eqNullSafe(lag("team").over(window)))}

    history = logs.select("player_id", "date", "team", "ingest_seq", "fantasy_points")
    history = checkpoint_dataframe(history.dropna(subset=["player_id", "date", "team"]))
    by_player = OrderedGroups(history, ["player_id"], ["date", "ingest_seq"])
    numbered = by_player.running_total(
        by_player.look_back(history, 1, flag_team_changes), col("moved"), "spell_no"
    )
    spells = checkpoint_dataframe(
        numbered.groupBy("player_id", col("spell_no").cast("int"), "team").agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count("*").alias("matches"),
            F.sum("fantasy_points").alias("points"),
        )
    )
    is_current = (col("spell_no") == col("spells")).alias("is_current")
    return with_group_aggregates(spells, ["player_id"], spells=F.count("*")).select(
        *spells.columns, is_current
    )


def compute_points_breakdown(
    logs: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return the count and points for each scoring event, per player and season."""
    event_structs = [
        struct(
            lit(event).alias("event"),
            F.sum(event).alias("units"),
            F.sum(col(event) * scoring.event_weight(event, rules)).alias("points"),
        )
        for event in EVENTS
    ]
    grouped = _aggregate_events(logs, rules).groupBy("player_id", "season")
    return grouped.agg(array(*event_structs).alias("events")).select(
        "player_id", "season", inline("events")
    )


def rescore(
    logs: DataFrame, rule_sets: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Recompute each player's season points under every alternative rule set, alongside `standard_points`.

    Weights for the same event and position are summed; missing or non-finite weights are treated as 0.
    """
    matches_position = col("position_fantasy") == col("position")
    weight = finite_or_null(col("weight"))
    weights = (
        rule_sets.withColumn("position", explode(lit(list(POSITIONS))))
        .groupBy("rule_set", "position")
        .agg(
            *[
                coalesce_zero(
                    F.sum(when(matches_position & (col("event") == event), weight))
                ).alias(f"per_{event}")
                for event in EVENTS
            ]
        )
        .withColumnRenamed("position", "position_fantasy")
    )
    event_counts = {event: col(event) for event in EVENTS}
    return (
        _aggregate_events(logs, rules)
        .join(weights, "position_fantasy")
        .groupBy("rule_set", "player_id", "season")
        .agg(
            F.sum(
                sum(
                    count * col(f"per_{event}") for event, count in event_counts.items()
                )
            ).alias("points"),
            F.sum(scoring.total_points(event_counts, rules)).alias("standard_points"),
        )
    )


def backtest_form_picks(
    features: DataFrame, rules: Rules = STANDARD_RULES, k: int = PICKS_PER_POSITION
) -> DataFrame:
    """Compare the points of the top `k` players by prior form with the actual top `k`, per matchday and position."""
    candidate_key = [*_MATCHDAY_KEY, "player_id"]
    candidates = features.filter(in_league(rules) & meets_min_minutes()).dropna(
        subset=candidate_key
    )
    deduplicated = first_per_key(
        candidates, ["player_id", "season", "round"], ascending(FEATURE_ORDER)
    )
    eligible = checkpoint_dataframe(
        deduplicated.select(*candidate_key, "fantasy_points", "fantasy_points_roll5")
    )
    points = F.sum("fantasy_points")
    ranked_ids = array_sort(collect_list(struct("rank", "player_id")))["player_id"]
    picked_totals = (
        top_k_per_key(
            eligible,
            _MATCHDAY_KEY,
            [rounded_score_desc("fantasy_points_roll5"), "player_id"],
            k,
        )
        .groupBy(*_MATCHDAY_KEY)
        .agg(
            array_join(ranked_ids, ",").alias("picked_ids"),
            points.alias("picked_points"),
        )
    )
    best_totals = (
        top_k_per_key(eligible, _MATCHDAY_KEY, [desc("fantasy_points")], k)
        .groupBy(*_MATCHDAY_KEY)
        .agg(points.alias("best_points"))
    )
    eligible_totals = eligible.groupBy(*_MATCHDAY_KEY).agg(
        F.count("*").alias("eligible"), points.alias("total_points")
    )
    return (
        eligible_totals.join(picked_totals, _MATCHDAY_KEY)
        .join(best_totals, _MATCHDAY_KEY)
        .select(
            *_MATCHDAY_KEY,
            "eligible",
            "picked_ids",
            "picked_points",
            "best_points",
            "total_points",
        )
    )


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return try_divide(numerator, when(denominator > 0, denominator))


def _filter_league_rows(
    logs: DataFrame, rules: Rules, *required_columns: str
) -> DataFrame:
    return logs.filter(in_league(rules)).dropna(subset=required_columns)


def _group_league_rows(logs: DataFrame, rules: Rules, *keys: str) -> GroupedData:
    return _filter_league_rows(logs, rules, *keys).groupBy(*keys)


def _aggregate_events(logs: DataFrame, rules: Rules) -> DataFrame:
    """Sum league event counts by player, season and position played, with one column per event."""
    totals = [
        F.sum(count).alias(event) for event, count in scoring.event_counts().items()
    ]
    return _group_league_rows(
        logs, rules, "player_id", "season", "position_fantasy", "position_enc"
    ).agg(*totals)
