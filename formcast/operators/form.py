"""Team and player form (rolling averages over matches) and the feature table built from it.

Window frames are row-based rather than time-based and span seasons. Except in `current_form`,
they exclude the current match to prevent target leakage.
`logs` always refers to the raw string-typed logs, with a unique `ingest_seq`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType, StructType

from formcast.functions.ordering import descending
from formcast.functions.parsing import coalesce_zero, parse_date
from formcast.operators import appearances
from formcast.operators.keyed import (
    with_join_hint,
    null_safe_join,
    top_k_per_key,
    with_group_aggregates,
)
from formcast.operators.ordered import OrderedGroups
from formcast.rules import (
    OPPONENT_FORM,
    PLAYER_FORM_STATS,
    PLAYER_FORM_WINDOWS,
    STANDARD_RULES,
    TEAM_FORM,
    TEAM_FORM_STATS,
    TEAM_FORM_WINDOW,
    Rules,
)
from formcast.schemas import FEATURE_ORDER, LOG_COLUMNS, STAT_COLUMNS, schema_of
from formcast.sources.scratch import checkpoint_dataframe, staged

FIXTURE_KEYS = ("date", "team", "opponent")


def league_match_reports(logs: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Extract a match report from each league log row that has a date, both teams and a result."""
    return _filter_played_matches(
        _extract_match_reports(logs.filter(appearances.in_league(rules)), rules)
    )


def distinct_league_reports(
    logs: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return deduplicated league match reports. Conflicting reports of a match are all kept."""
    return league_match_reports(logs, rules).distinct()


def team_form(logs: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Return each team's league matches, numbered chronologically, with its pre-match form."""
    return _compute_team_form(
        checkpoint_dataframe(distinct_league_reports(logs, rules))
    )


def as_opponent_form(form_df: DataFrame, opponent_col: str = "opponent") -> DataFrame:
    """Rename `team` to `opponent_col` and the `team_*` form columns to `opponent_*`."""
    return form_df.withColumnsRenamed(
        {"team": opponent_col, **dict(zip(TEAM_FORM, OPPONENT_FORM))}
    )


def fixture_form(logs: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Return both teams' form for each (date, team, opponent) in the logs.

    If a team has several reports for a date, each produces a row, numbered by `copy_no`.
    """
    reports = checkpoint_dataframe(
        _extract_match_reports(logs, rules).dropna(subset="date").distinct()
    )
    form_df = staged(
        _compute_team_form(_filter_played_matches(reports)).select(
            "date", "team", "match_no", *TEAM_FORM
        )
    )
    # Force a sort-merge join: the files can be under the broadcast threshold even if the rows exceed driver memory.
    form_df = with_group_aggregates(
        form_df.hint("merge"),
        ["team", "date"],
        first_no=F.min("match_no"),
        accounts=count("*"),
    )
    form_df = form_df.withColumn("earlier", col("match_no") - col("first_no")).drop(
        "match_no", "first_no"
    )
    team_form_df = form_df.withColumnRenamed("earlier", "own_earlier").drop("accounts")
    copy_no = (
        zeroifnull("own_earlier") * coalesce("accounts", lit(1))
        + zeroifnull("earlier")
        + 1
    )
    return (
        reports.select(*FIXTURE_KEYS)
        .distinct()
        .join(team_form_df, ["date", "team"], "left")
        .join(as_opponent_form(form_df), ["date", "opponent"], "left")
        .select(
            *FIXTURE_KEYS,
            copy_no.cast("int").alias("copy_no"),
            *TEAM_FORM,
            *OPPONENT_FORM,
        )
    )


def with_fixture_context(logs: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Score the logs and add both teams' form. `copy_no` numbers the rows produced by join fan-out.

    Team and opponent form are combined at match grain, so the logs are joined only once.
    The fixture table is materialized first and broadcast only if its in-memory size allows.
    """
    fixtures = with_join_hint(staged(fixture_form(logs, rules)))
    return null_safe_join(
        appearances.with_fantasy_points(logs, rules), fixtures, FIXTURE_KEYS, "left"
    ).fillna(1, "copy_no")


def player_form(
    logs: DataFrame,
    rules: Rules = STANDARD_RULES,
    window_sizes: Sequence[int] = PLAYER_FORM_WINDOWS,
) -> DataFrame:
    """Compute player form for each log row, across all competitions and without team context."""
    scored_logs = appearances.with_fantasy_points(logs, rules).withColumn(
        "copy_no", lit(1)
    )
    form_df = _with_player_form(scored_logs, logs, window_sizes)
    return form_df.select(
        "ingest_seq", "player_id", "date", *_form_columns(window_sizes)
    )


def build_feature_table(
    logs: DataFrame,
    rules: Rules = STANDARD_RULES,
    window_sizes: Sequence[int] = PLAYER_FORM_WINDOWS,
) -> DataFrame:
    """Build the model feature table: the logs with fantasy points and team, opponent and player form."""
    form_df = _with_player_form(with_fixture_context(logs, rules), logs, window_sizes)
    return form_df.select(*feature_schema(window_sizes).names)


def feature_schema(window_sizes: Sequence[int] = PLAYER_FORM_WINDOWS) -> StructType:
    """Return the feature table schema, with columns in output order."""

    def double_fields(*names: str) -> list[tuple[str, DoubleType]]:
        return [(name, DoubleType()) for name in names]

    log_types = dict([("date", DateType()), *double_fields(*STAT_COLUMNS)])
    return schema_of(
        ("ingest_seq", LongType()),
        ("copy_no", IntegerType()),
        *[
            (name, log_types[name]) if name in log_types else name
            for name in LOG_COLUMNS
        ],
        *double_fields("fantasy_points", *TEAM_FORM, *OPPONENT_FORM),
        "position_fantasy",
        ("started_num", IntegerType()),
        *double_fields(*_form_columns(window_sizes), "is_home"),
        ("position_enc", IntegerType()),
    )


def current_form(scored_logs: DataFrame) -> DataFrame:
    """Compute each player's form including their latest match. Expects one row per player and match."""
    valid_df = scored_logs.dropna(subset=["player_id", "date"])
    valid_df = checkpoint_dataframe(
        valid_df.select("player_id", "match_id", "date", "fantasy_points", "minutes")
    )
    recent_df = top_k_per_key(
        valid_df,
        ["player_id"],
        descending(["date", "match_id"]),
        max(PLAYER_FORM_WINDOWS),
    )

    def avg_last_n(n_matches: int, stat: str) -> Column:
        return avg(when(col("rank") <= n_matches, coalesce_zero(stat)))

    form_df = recent_df.groupBy("player_id").agg(
        F.max("date").alias("last_date"),
        *[
            avg_last_n(n, "fantasy_points").alias(f"points_last{n}")
            for n in PLAYER_FORM_WINDOWS
        ],
        avg_last_n(5, "minutes").alias("minutes_last5"),
    )
    return (
        valid_df.groupBy("player_id")
        .agg(count("*").alias("matches"))
        .join(form_df, "player_id")
    )


def _extract_match_reports(logs: DataFrame, rules: Rules) -> DataFrame:
    """Select each log row's match-level columns. `venue` and `result` are null for non-league matches."""
    is_league = appearances.in_league(rules)
    outcome_cols = [
        when(is_league, col(name)).alias(name) for name in ("venue", "result")
    ]
    return logs.select(
        parse_date(col("date")).alias("date"), "team", "opponent", *outcome_cols
    )


def _filter_played_matches(reports: DataFrame) -> DataFrame:
    return reports.dropna(subset=[*FIXTURE_KEYS, "result"])


def _compute_team_form(reports: DataFrame) -> DataFrame:
    def build_rolling_averages(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(-TEAM_FORM_WINDOW, -1)
        return {
            name: avg(stat).over(frame)
            for name, stat in zip(TEAM_FORM, TEAM_FORM_STATS)
        }

    order_by = ["date", "opponent", "venue", "result"]
    team_groups = OrderedGroups(reports, ["team"], order_by)
    form_df = team_groups.look_back(
        appearances.with_match_result(reports), TEAM_FORM_WINDOW, build_rolling_averages
    )
    return team_groups.numbered(form_df, "match_no").select(
        "team", col("match_no").cast("int"), *order_by, *TEAM_FORM_STATS, *TEAM_FORM
    )


def _form_columns(window_sizes: Sequence[int]) -> dict[str, tuple[str, int]]:
    return {
        f"{stat}_roll{n}": (stat, n) for n in window_sizes for stat in PLAYER_FORM_STATS
    }


def _with_player_form(
    scored_logs: DataFrame, logs: DataFrame, window_sizes: Sequence[int]
) -> DataFrame:
    def build_rolling_averages(window: WindowSpec) -> dict[str, Column]:
        has_player_id = isnotnull("player_id")
        frames = {n: window.rowsBetween(-n, -1) for n in window_sizes}
        return {
            name: when(has_player_id, avg(stat).over(frames[n]))
            for name, (stat, n) in _form_columns(window_sizes).items()
        }

    # Rows with a null `player_id` have no form. Give each a unique salt to avoid one skewed partition.
    null_salt = when(isnull("player_id"), col("ingest_seq"))
    profile_df = logs.withColumns(
        {"date": parse_date(col("date")), "copy_no": lit(1), "stray": null_salt}
    )
    player_groups = OrderedGroups(profile_df, ["player_id", "stray"], FEATURE_ORDER)
    encoded_df = appearances.encode_start_and_venue(
        appearances.fill_missing_form_stats(scored_logs)
    )
    return player_groups.look_back(
        encoded_df.withColumn("stray", null_salt),
        max(window_sizes),
        build_rolling_averages,
    )
