"""Data quality checks for rows that downstream stages would silently coerce, drop or duplicate."""

from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    exists,
    expr,
    isnotnull,
    isnull,
    split,
    struct,
    trim,
    when,
)

from formcast.functions import links, parsing
from formcast.operators.form import distinct_league_reports
from formcast.operators.keyed import with_group_aggregates
from formcast.operators.sieve import split_possible_duplicates
from formcast.rules import STANDARD_RULES, Rules
from formcast.schemas import LOG_KEY, STAT_COLUMNS

_REQUIRED_COLUMNS = (*LOG_KEY, "season", "team", "opponent")


def find_invalid_rows(logs: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Return the full log rows that fail validation, with the failed checks listed in `faults`."""

    def is_invalid_number(text: Column) -> Column:
        return text.isNotNull() & parsing.parse_number(text).isNull()

    checks = {
        **{f"no_{name}": isnull(name) for name in _REQUIRED_COLUMNS},
        "bad_date": parsing.parse_date(col("date")).isNull(),
        "bad_number": exists(array(*STAT_COLUMNS), is_invalid_number),
        "bad_score": parsing.goals_against().isNull(),
        "unknown_position": ~col("position").isin(
            *chain(*rules.position_groups.values())
        ),
    }
    failed_checks = concat_ws(
        " ", *[when(failed, name) for name, failed in checks.items()]
    )
    possible_duplicates, unique_rows = split_possible_duplicates(logs, LOG_KEY)
    ingest_seq = col("ingest_seq")
    is_superseded = ingest_seq.isNull() | (ingest_seq < col("latest_seq"))
    faults = split(
        trim(concat_ws(" ", "found", when(is_superseded, "superseded"))), " "
    )
    return (
        unique_rows.withColumn("latest_seq", ingest_seq)
        .union(
            with_group_aggregates(
                possible_duplicates, LOG_KEY, latest_seq=F.max(ingest_seq)
            )
        )
        .withColumn("found", failed_checks)
        .filter(is_superseded | (col("found") != ""))
        .select(*logs.columns, faults.alias("faults"))
    )


def with_restored_ids(logs: DataFrame) -> DataFrame:
    """Fill null player and match ids from the row's URLs where possible."""
    url_ids = {
        "player_id": links.extract_player_id("player_url"),
        "match_id": links.extract_match_id("match_url"),
    }
    return logs.withColumns(
        {name: coalesce(name, url_id) for name, url_id in url_ids.items()}
    )


def repair_missing_keys(logs: DataFrame) -> DataFrame:
    """Return both ids for each row that is missing either, filled from its URLs where possible."""
    incomplete = logs.filter(isnull("player_id") | isnull("match_id"))
    repaired = with_restored_ids(incomplete).select("ingest_seq", *LOG_KEY)
    return repaired.withColumn(
        "is_complete", isnotnull("player_id") & isnotnull("match_id")
    )


def find_match_conflicts(logs: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Find dates on which a team's match reports conflict, and count the log rows they would fan out."""
    conflicts = (
        distinct_league_reports(logs, rules)
        .groupBy("team", "date")
        .agg(
            count("*").alias("variants"),
            count_distinct("opponent").alias("opponents"),
            count_distinct(struct("venue")).alias("venues"),
            count_distinct("result").alias("results"),
        )
        .filter(col("variants") > 1)
    )
    sides = _expand_to_both_teams(
        logs.withColumn("date", parsing.parse_date(col("date")))
    )
    affected = sides.groupBy("team", "date").agg(
        count_if("is_own").alias("own_rows"),
        count_if(~col("is_own")).alias("opposing_rows"),
    )
    return conflicts.join(affected, ["team", "date"])


def find_history_gaps(logs: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Find league matches reported only by the opponent, with the team's own previous and next match dates."""
    is_own = col("is_own")
    match_days = (
        _expand_to_both_teams(distinct_league_reports(logs, rules))
        .groupBy("team", "date")
        .agg(F.min("reported_by").alias("reported_by"), bool_or(is_own).alias("is_own"))
    )
    # At this point there is at most one row per team and date.
    team_window = Window.partitionBy("team").orderBy("date")
    own_date = when(is_own, col("date"))
    adjacent_dates = {
        "previous_date": F.max(own_date).over(team_window),
        "next_date": F.min(own_date).over(team_window.orderBy(desc("date"))),
    }
    return match_days.withColumns(adjacent_dates).filter(~is_own).drop("is_own")


def _expand_to_both_teams(df: DataFrame) -> DataFrame:
    """Emit each row twice: once for its own team and once for its opponent."""
    sides = expr("stack(2, team, true, opponent, false)").alias("side", "is_own")
    stacked = df.select("date", col("team").alias("reported_by"), sides)
    return stacked.withColumnRenamed("side", "team")
