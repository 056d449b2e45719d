"""Library-wide sort order: strings compare by code point, and null is greater than any value."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_first, isnull, struct


def ascending(columns: Sequence[str]) -> list[Column]:
    """Return ascending sort expressions with nulls last."""
    return [asc_nulls_last(name) for name in columns]


def descending(columns: Sequence[str]) -> list[Column]:
    """Return descending sort expressions with nulls first, the reverse of `ascending`."""
    return [desc_nulls_first(name) for name in columns]


def sort_key(columns: Sequence[str]) -> Column:
    """Build a struct that sorts in the same order as `ascending`, for use in `min_by` and `max_by`."""
    fields = []
    for name in columns:
        fields += [isnull(name).alias(f"{name}_is_null"), col(name)]
    return struct(*fields)


def rounded_score_desc(score_col: str, decimals: int = 9) -> Column:
    """Sort by descending score, rounded so that floating-point noise cannot break a tie."""
    return F.round(score_col, decimals).desc()
