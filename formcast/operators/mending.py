"""Clean the log history: missing ids, team name variants, duplicates and conflicting match details."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    isnull,
    max_by,
    struct,
    when,
)

from formcast.functions.parsing import parse_date
from formcast.operators.keyed import with_join_hint, null_safe_join
from formcast.operators.quality import with_restored_ids
from formcast.operators.sieve import (
    split_possible_key_matches,
    split_possible_duplicates,
    deduplicate_wide_rows,
)
from formcast.operators.teams import resolve_team_aliases
from formcast.schemas import LOG_COLUMNS, LOG_KEY
from formcast.sources.scratch import staged

_TEAM_MATCH_KEY = ["match_id", "team"]
_VOTED_COLUMNS = ["date", "opponent", "venue", "result"]
_TEAM_MATCH_COLUMNS = [*_TEAM_MATCH_KEY, *_VOTED_COLUMNS]
_REPAIRED_COLUMNS = [
    name
    for name in LOG_COLUMNS
    if name in {*LOG_KEY, *_TEAM_MATCH_KEY, *_VOTED_COLUMNS}
]


def mended_logs(logs: DataFrame) -> DataFrame:
    """Clean the logs and list each row's modified columns in `changed_columns`.

    The steps run in this order:

    1. Fill null ids from the row's URLs.
    2. Normalize team names to their most frequent spelling.
    3. Deduplicate by player and match, keeping the latest row and all rows still missing an id.
    4. Set date, opponent, venue and result to the majority value for each team and match.
    """
    df = logs.select(
        "ingest_seq", *LOG_COLUMNS, struct(*_REPAIRED_COLUMNS).alias("stored")
    )
    missing_id_seq = when(isnull("player_id") | isnull("match_id"), col("ingest_seq"))
    df = with_restored_ids(df).withColumn("own", missing_id_seq)
    # Team names do not affect deduplication, so only the remaining rows need to be normalized.
    df = deduplicate_wide_rows(df, [*LOG_KEY, "own"], [desc("ingest_seq")])
    deduplicated = staged(_normalize_team_names(df, resolve_team_aliases(logs)))
    corrections = staged(_find_majority_corrections(deduplicated))
    possibly_affected, unaffected = split_possible_key_matches(
        deduplicated, corrections, _TEAM_MATCH_COLUMNS
    )
    corrected = null_safe_join(
        possibly_affected, with_join_hint(corrections), _TEAM_MATCH_COLUMNS, "left"
    )
    reconciled = unaffected.unionByName(corrected, allowMissingColumns=True)
    reconciled = reconciled.withColumns(
        {name: coalesce(f"usual_{name}", name) for name in _VOTED_COLUMNS}
    )
    changed = [
        when(~col(name).eqNullSafe(col("stored")[name]), name)
        for name in _REPAIRED_COLUMNS
    ]
    return reconciled.select(
        "ingest_seq", *LOG_COLUMNS, concat_ws(",", *changed).alias("changed_columns")
    )


def _normalize_team_names(df: DataFrame, aliases: DataFrame) -> DataFrame:
    name_mapping = staged(
        aliases.filter("team != canonical_team").select("team", "canonical_team")
    )
    for column in ("team", "opponent"):
        df = null_safe_join(df, name_mapping.toDF(column, "usual"), [column], "left")
        df = df.withColumn(column, coalesce("usual", column)).drop("usual")
    return df


def _find_majority_corrections(df: DataFrame) -> DataFrame:
    """Return the distinct team-match variants that differ from the majority, with the majority values."""
    aggregates = count("ingest_seq").alias("n_rows"), F.max("ingest_seq").alias(
        "ingest_seq"
    )
    possible_conflicts, _ = split_possible_duplicates(
        staged(
            df.dropna(subset=_TEAM_MATCH_KEY)
            .groupBy(*_TEAM_MATCH_COLUMNS)
            .agg(*aggregates)
        ),
        _TEAM_MATCH_KEY,
    )
    joined = null_safe_join(
        possible_conflicts.select(*_TEAM_MATCH_COLUMNS),
        _get_majority_values(possible_conflicts),
        _TEAM_MATCH_KEY,
    )
    majority_values = array(
        *[coalesce(f"usual_{name}", name) for name in _VOTED_COLUMNS]
    )
    return joined.filter(majority_values != array(*_VOTED_COLUMNS))


def _get_majority_values(variants: DataFrame) -> DataFrame:
    """Return each column's most frequent value per team and match, breaking ties by latest arrival."""

    def majority_value(name: str) -> Column:
        return max_by("text", when(col("subject") == name, col("support"))).alias(
            f"usual_{name}"
        )

    valid_date = when(parse_date(col("date")).isNotNull(), col("date"))
    validated = variants.withColumn("date", valid_date)
    unpivoted = validated.unpivot(
        [*_TEAM_MATCH_KEY, "n_rows", "ingest_seq"], _VOTED_COLUMNS, "subject", "text"
    )
    support = struct(F.sum("n_rows"), F.max("ingest_seq")).alias("support")
    value_counts = (
        unpivoted.dropna().groupBy(*_TEAM_MATCH_KEY, "subject", "text").agg(support)
    )
    return value_counts.groupBy(*_TEAM_MATCH_KEY).agg(
        *map(majority_value, _VOTED_COLUMNS)
    )
