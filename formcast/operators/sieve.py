"""Bloom-style filtering that separates rows that need a shuffle from rows that can skip it.

The target keys are hashed into a bitmap of bounded size, so it can be broadcast for any number
of keys. A row is a candidate if its key's bit is set. All rows with the same key therefore go to
the same output. There are no false negatives, but hash collisions can cause false positives.
The input is scanned once per output, so it should be materialized to avoid recomputation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

from formcast.operators.keyed import first_per_key
from formcast.sources.scratch import staged

# Maximum number of 64-bit words in the bitmap, stored one per row.
_WORDS = 2**20


def split_possible_duplicates(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible duplicates and rows with a unique key. Null keys compare equal."""
    hash_counts = rows.groupBy(_hash(keys)).count()
    return _split_by_key_hash(rows, keys, hash_counts.filter(col("count") > 1))


def split_possible_key_matches(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose key may be in `lookup` and those whose key is not. Key types must match."""
    return _split_by_key_hash(rows, keys, lookup.select(_hash(keys)))


def deduplicate_wide_rows(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate like `first_per_key`, but shuffle only the key hash for rows known to be unique."""
    possible_duplicates, unique_rows = split_possible_duplicates(rows, keys)
    return unique_rows.union(first_per_key(possible_duplicates, keys, order_by))


def _hash(keys: Sequence[str]) -> Column:
    return xxhash64(*keys).alias("_hash")


def _split_by_key_hash(
    rows: DataFrame, keys: Sequence[str], hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    word_index = pmod(shiftright("_hash", 6), _WORDS)
    bit_mask = expr("shiftleft(1L, int(_hash & 63))")
    bitmap = staged(
        hashes.groupBy(word_index.alias("_word")).agg(bit_or(bit_mask).alias("_bits"))
    )
    joined = rows.select("*", _hash(keys)).join(
        broadcast(bitmap), word_index == col("_word"), "left"
    )
    is_candidate = zeroifnull("_bits").bitwiseAND(bit_mask) != 0
    return joined.filter(is_candidate).select(*rows.columns), joined.filter(
        ~is_candidate
    ).select(*rows.columns)
