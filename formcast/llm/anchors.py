"""Anchor selection (winnowing) for matching identical text windows without shuffling every window.

A window's anchor is the position of the minimum hash among its seeds, or short n-grams (Schleimer,
Wilkerson and Aiken, SIGMOD 2003). It depends only on the window's content, so identical windows
have the same seed at the same offset and no match is lost. Adjacent windows usually share an
anchor and can be shuffled as one group.

A *hot* seed occurs in so many distinct texts that its windows would overload a task. To avoid that
skew, each of those windows forms its own group and is partitioned by its full content.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from formcast.llm.arrays import isin_sorted, mix64, run_start_mask
from formcast.llm.text import map_texts, window_starts

NO_SEEDS = np.zeros(0, np.uint64)

_POSITION_MASK = np.uint64(2**32 - 1)
# Number of occurrences in the sample above which a seed is considered hot.
_HOT_SEED_SAMPLE_HITS = 50
_MAX_HOT_SEEDS = 2**20


class AnchoredWindows(NamedTuple):
    """Groups of consecutive windows: start offsets of the first and last window, and the shared anchor."""

    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray
    alone: np.ndarray


def anchor_windows(
    seeds: np.ndarray,
    offsets: np.ndarray,
    window_size: int,
    seed_length: int,
    hot_seeds: np.ndarray,
) -> AnchoredWindows:
    """Group the windows between `offsets` by anchor, given the seed hash at each position."""
    starts = window_starts(offsets, window_size)
    anchors = _sliding_argmin(seeds, window_size - seed_length + 1)[starts]
    is_run_start = run_start_mask(anchors)
    first_idx = np.flatnonzero(is_run_start)
    is_hot = np.repeat(
        isin_sorted(seeds[anchors[first_idx]], hot_seeds),
        np.diff(first_idx, append=len(starts)),
    )
    first_idx = np.flatnonzero(is_run_start | is_hot)
    first = starts[first_idx]
    is_hot = is_hot[first_idx]
    last = first + np.diff(first_idx, append=len(starts)) - 1
    return AnchoredWindows(
        first, last, np.where(is_hot, first, anchors[first_idx]), is_hot
    )


def seed_contexts(
    seeds: np.ndarray, offsets: np.ndarray, window_size: int, seed_length: int
) -> np.ndarray:
    """Return one row per window group, with its anchor seed and a hash of its full text."""
    first, last, anchor, _ = anchor_windows(
        seeds, offsets, window_size, seed_length, NO_SEEDS
    )
    prefix_sums = np.cumsum(mix64(seeds))
    context_hashes = (
        prefix_sums[last + window_size - seed_length]
        - prefix_sums[first]
        + seeds[first]
    )
    return np.column_stack([seeds[anchor], context_hashes])


def find_hot_seeds(
    docs: DataFrame, context_fn: Callable[[pa.Array], np.ndarray], threshold: int
) -> np.ndarray:
    """Return the sorted seeds with more than about `threshold` distinct `seed_contexts` (at most 8 MiB).

    Duplicate texts do not make a seed hot, since they are merged before matching. Counts are
    estimated from a sample. The list only affects load balancing: results are exact with any list.
    """

    def extract_contexts(batch: pa.RecordBatch) -> dict:
        return dict(
            zip(["seed", "context"], context_fn(batch["text"]).view(np.int64).T)
        )

    fraction = min(_HOT_SEED_SAMPLE_HITS / threshold, 1.0)
    contexts = map_texts(
        docs.sample(fraction, seed=0), extract_contexts, "seed long, context long"
    ).distinct()
    counts = contexts.groupBy("seed").count()
    hot_seeds = counts.filter(col("count") > threshold * fraction).orderBy(
        desc("count"), "seed"
    )
    return np.sort(
        hot_seeds.limit(_MAX_HOT_SEEDS).toArrow()["seed"].to_numpy().view(np.uint64)
    )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of `width` hashes, leftmost on ties."""
    minima = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < width:
        step = min(span, width - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span += step
    return (minima & _POSITION_MASK).view(np.int64)
