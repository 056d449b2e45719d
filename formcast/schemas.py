"""Column lists and table schemas. Log fields are stored as strings and cast when used."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PLAYER_COLUMNS = ("player", "player_id", "player_slug", "player_url")
MATCH_COLUMNS = (
    "date",
    "day",
    "competition",
    "round",
    "venue",
    "result",
    "team",
    "opponent",
    "started",
    "position",
)
STAT_COLUMNS = (
    "minutes",
    "goals",
    "assists",
    "shots",
    "xg",
    "yellow_cards",
    "red_cards",
    "gk_shots_against",
    "gk_goals_against",
    "gk_saves",
    "gk_save_pct",
    "gk_clean_sheet",
)
LOG_COLUMNS = (
    *PLAYER_COLUMNS,
    "season",
    *MATCH_COLUMNS,
    *STAT_COLUMNS,
    "match_url",
    "match_id",
)
LOG_KEY = ("player_id", "match_id")
LOG_ORDER = ("season", "date", "player", "match_id")

FIXTURE_COLUMNS = ("date", "competition", "round", "day", "venue", "team", "opponent")
FIXTURE_KEY = ("date", "team", "opponent", "venue")

# Unique key and chronological sort order of the feature table.
FEATURE_KEY = ("ingest_seq", "copy_no")
FEATURE_ORDER = ("date", *FEATURE_KEY)


def schema_of(*columns: str | tuple[str, DataType]) -> StructType:
    """Build a schema of nullable columns. A name without a type defaults to `StringType`."""
    typed_columns = [
        (column, StringType()) if isinstance(column, str) else column
        for column in columns
    ]
    return StructType(
        [StructField(name, data_type) for name, data_type in typed_columns]
    )


_INGEST_SEQ = ("ingest_seq", LongType())
_BATCH_ID = ("batch_id", LongType())
_FILE_ID = ("file_id", LongType())
_FETCHED_AT = ("fetched_at", TimestampNTZType())

MATCH_LOGS_SCHEMA = schema_of(_INGEST_SEQ, *LOG_COLUMNS)
LOG_BATCHES_SCHEMA = schema_of(_INGEST_SEQ, _BATCH_ID, _FETCHED_AT, *LOG_COLUMNS)
FIXTURES_SCHEMA = schema_of(_INGEST_SEQ, *FIXTURE_COLUMNS)
SITE_PAGES_SCHEMA = schema_of(("page_id", LongType()), "url", _FETCHED_AT, "html")
LOG_EXPORTS_SCHEMA = schema_of(_FILE_ID, "file_name", "content")
SCORING_RULES_SCHEMA = schema_of(
    ("rule_id", LongType()),
    "rule_set",
    "position_fantasy",
    "event",
    ("weight", DoubleType()),
)

# The merged log table adds lineage columns, which are null where they do not apply.
MERGED_LOGS_SCHEMA = schema_of(
    _INGEST_SEQ,
    _BATCH_ID,
    ("crawled", BooleanType()),
    ("import_no", IntegerType()),
    _FILE_ID,
    ("record_no", IntegerType()),
    *LOG_COLUMNS,
)

FORECASTS_SCHEMA = schema_of(
    ("cutoff", DateType()),
    "player_id",
    "position_fantasy",
    "team",
    ("fixture_date", DateType()),
    "next_opponent",
    ("predicted_pts", DoubleType()),
    ("fantasy_points_roll10", DoubleType()),
)
