"""Parse dates, numbers, scores and flags from scraped text. Malformed input yields null, never an error."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, nullif, regexp_extract, when

from formcast.rules import STARTED_VALUES

# Spark's built-in casts are too lenient: they accept values such as '2025-8', '1d' and 'NaN'.
_DATE = r"\A *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} *\z"
_NUMBER = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
# A score is two numbers separated by an en dash or a hyphen, with the team's goals first.
_SCORE = "([0-9]+)[–-]([0-9]+)"


def first_match(text: Column | str, pattern: str, group: int = 1) -> Column:
    """Return a capture group from the first regex match, or null."""
    return nullif(regexp_extract(text, pattern, group), lit(""))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    # Spark codegen extracts an expression that occurs twice in one subtraction into its own method.
    # That keeps a projection with many such columns small enough for the JVM to compile.
    return when(value - value == 0, value)


def parse_date(text: Column) -> Column:
    """Parse a valid YYYY-MM-DD date, ignoring surrounding spaces."""
    return when(text.rlike(_DATE), text.try_cast("date"))


def parse_number(text: Column) -> Column:
    """Parse a finite number with optional sign, decimal point and exponent, ignoring surrounding spaces."""
    # Most statistics are zero; skipping the regex for them makes type conversion a third faster.
    return finite_or_null(
        when(text.isin("0.0", "0"), 0.0).when(
            text.rlike(_NUMBER), text.try_cast("double")
        )
    )


def coalesce_zero(value: Column | str) -> Column:
    """Return the value as a double, replacing null with 0."""
    return coalesce(value, lit(0.0))


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def goals_for(result_col: str = "result") -> Column:
    """Extract the team's goals from a result such as `W 2–1`."""
    return first_match(result_col, _SCORE, 1).cast("double")


def goals_against(result_col: str = "result") -> Column:
    """Extract the opponent's goals from a result such as `W 2–1`."""
    return first_match(result_col, _SCORE, 2).cast("double")


def win_flag(result_col: str = "result") -> Column:
    """Return 1 for a win, even if the score cannot be parsed (e.g. after a shoot-out)."""
    return flag(col(result_col).startswith("W"))


def start_flag(started_col: str = "started") -> Column:
    """Return 1 for a player in the starting line-up."""
    return flag(col(started_col).isin(*STARTED_VALUES))


def home_value(venue_col: str = "venue") -> Column:
    """Encode the venue as 1 for home, 0 for away, and 0.5 for neutral or unknown."""
    venue = col(venue_col)
    return when(venue == "Home", 1.0).when(venue == "Away", 0.0).otherwise(0.5)
