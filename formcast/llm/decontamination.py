"""Detect exact and approximate matches of benchmark items in training documents.

An alignment scores 2 for its first match. Each later match adds 2 if it is adjacent to the previous
match in both texts, 1 if at most one word separates them in either, and otherwise zero or less. The
word pairs at distance 1 or 2 shared by a passage and an item therefore bound the raw score.

1. Index each item's rarer pairs as seeds. The other pairs are assumed to always match but cannot
   reach the threshold alone, so seed selection affects performance but never the score.
2. Scan for candidate passages in which an item's seeds could contribute the remaining score.
3. Score the candidates with Smith-Waterman alignment. The result equals an all-pairs alignment.

The benchmark is broadcast in bounded-size partitions, with one corpus scan per partition, so it can
be arbitrarily large and the corpus is never shuffled.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, size, struct, xxhash64

from formcast.llm.alignment import GAP, MATCH, align
from formcast.llm.arrays import (
    sizes_to_offsets,
    list_array,
    mix64,
    columns_to_numpy,
    concat_ranges,
    run_start_mask,
)
from formcast.llm.shards import materialize
from formcast.llm.spans import merge_overlaps
from formcast.llm.text import (
    ALPHANUMERIC,
    Words,
    normalize_texts,
    select_id_and_text,
    map_texts,
    window_starts,
)

_WORDS_PER_PART = 2**18
_SLOTS_PER_SEED = 8
# Maximum score gain of a match, keyed by its distance from the previous match.
_SEED_SCORE_GAINS = {1: MATCH, 2: MATCH + GAP}
_ALIGNMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "score": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.5,
    min_words: int = 3,
    excerpt_words: int = 13,
) -> DataFrame:
    """Return the best alignment for each matching (document, benchmark item) pair.

    The result has `doc_id`, `item_id`, the document word offsets `start` and `end`, and a `score`:
    1 for a full copy, 0.5 for half of the item or a copy with a third of its words changed. Every
    match scoring at least `threshold` is found, as is every excerpt that reaches the raw score of
    `excerpt_words` consecutive matching words, however low its `score` is against a long item.

    Case and punctuation are ignored, and a match must score higher than a single word. Null texts
    and items shorter than `min_words` never match. Rows with a null id are dropped, duplicate rows
    count once, and ties are broken by the earliest start. If either input is empty, the result is
    empty.
    """
    items = map_texts(
        select_id_and_text(benchmark, "item_id").distinct(),
        _tokenize_items,
        "item_id long, item array<long>",
    )
    items = materialize(items.filter(size("item") >= max(min_words, 2)))
    n_parts = math.ceil(
        (items.agg(F.sum(size("item"))).first()[0] or 1) / _WORDS_PER_PART
    )

    def align_partition(part: int) -> DataFrame:
        part_items = items.filter(
            pmod(xxhash64("item_id", "item"), n_parts) == part
        ).toArrow()
        index = docs.sparkSession.sparkContext.broadcast(
            _build_seed_index(part_items, threshold, excerpt_words)
        )
        schema = "doc_id long, item_id long, score double, start long, end long"
        matches = materialize(
            map_texts(select_id_and_text(docs), partial(_align_chunk, index), schema)
        )
        index.destroy()
        return matches

    alignments = reduce(
        lambda acc, df: acc.union(df), map(align_partition, range(n_parts))
    )
    best = F.min(struct(-col("score"), "start", "end", "score")).alias("best")
    return (
        alignments.groupBy("doc_id", "item_id")
        .agg(best)
        .select("doc_id", "item_id", "best.score", "best.start", "best.end")
    )


def _tokenize_items(chunk: pa.RecordBatch) -> dict:
    words = Words(normalize_texts(chunk["text"]), ALPHANUMERIC)
    return {
        "item_id": chunk["item_id"],
        "item": list_array(words.borders, words.hashes().view(np.int64)),
    }


def _build_seed_index(
    items: pa.Table, threshold: float, excerpt_words: int
) -> dict[str, np.ndarray]:
    """Build an index of the items' word hashes, their minimum raw scores and a seed hash table."""
    (ids,), word_lists = (
        columns_to_numpy(items, "item_id"),
        items["item"].combine_chunks(),
    )
    words = word_lists.flatten().to_numpy().view(np.uint64)
    sizes = word_lists.value_lengths().to_numpy()
    offsets = sizes_to_offsets(sizes)
    min_scores = np.floor(threshold * MATCH * sizes).astype(np.int64)
    min_scores += min_scores / (MATCH * sizes) < threshold
    min_scores = np.maximum(np.minimum(min_scores, MATCH * excerpt_words), MATCH + 1)

    starts = [window_starts(offsets, distance + 1) for distance in _SEED_SCORE_GAINS]
    distances, gains = np.repeat(
        list(_SEED_SCORE_GAINS.items()), list(map(len, starts)), axis=0
    ).T
    starts = np.concatenate(starts)
    item_indices = np.searchsorted(offsets, starts, side="right") - 1
    _, word_ids, counts = np.unique(words, return_inverse=True, return_counts=True)
    frequency_order = np.lexsort(
        [-counts[word_ids[starts]] * counts[word_ids[starts + distances]], item_indices]
    )
    starts, distances, gains, item_indices = np.stack(
        [starts, distances, gains, item_indices]
    )[:, frequency_order]

    # Assume an item's most frequent pairs match, up to half of the score required from its pairs.
    cumulative_gains = sizes_to_offsets(gains)
    assumed_mask = (
        cumulative_gains[1:]
        - cumulative_gains[np.searchsorted(item_indices, item_indices)]
        <= (min_scores[item_indices] - MATCH) // 2
    )
    assumed_scores = np.bincount(
        item_indices[assumed_mask], gains[assumed_mask], len(ids)
    ).astype(np.int64)
    seeds = np.flatnonzero(~assumed_mask)
    n_slots = 2 ** (_SLOTS_PER_SEED * len(seeds)).bit_length()
    slots = _hash_slots(
        mix64(words[starts[seeds]]), words[(starts + distances)[seeds]], n_slots
    )
    seeds = seeds[np.argsort(slots)]
    return {
        "ids": ids,
        "words": words,
        "borders": offsets,
        "needed": min_scores,
        "needed_from_seeds": min_scores - MATCH - assumed_scores,
        # Each unmatched word has a penalty of 1, which bounds the length of a qualifying alignment.
        "reach": (MATCH + 1) * sizes - min_scores,
        "slot_borders": sizes_to_offsets(np.bincount(slots, minlength=n_slots)).astype(
            np.int32
        ),
        "owners": item_indices[seeds],
        "gains": gains[seeds],
    }


def _hash_slots(
    mixed_first_hashes: np.ndarray, second_hashes: np.ndarray, n_slots: int
) -> np.ndarray:
    """Map word pairs to hash table slots. Collisions only loosen the upper bound on the score."""
    return (mixed_first_hashes + second_hashes).view(np.int64) & (n_slots - 1)


def _find_seed_hits(index: dict, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted seed hits, encoded as `item * len(hashes) + position`, and their maximum gains."""
    slot_offsets = index["slot_borders"]
    mixed_hashes = mix64(hashes)
    encoded_hits = []
    for distance, gain in _SEED_SCORE_GAINS.items():
        slots = _hash_slots(
            mixed_hashes[:-distance], hashes[distance:], len(slot_offsets) - 1
        )
        counts = slot_offsets[slots + 1] - slot_offsets[slots]
        positions = np.flatnonzero(counts)
        seeds = concat_ranges(slot_offsets[slots[positions]], counts[positions])
        hits = index["owners"][seeds] * len(hashes) + np.repeat(
            positions, counts[positions]
        )
        encoded_hits.append(
            hits * MATCH + MATCH - np.minimum(index["gains"][seeds], gain)
        )
    hits, penalties = np.divmod(np.sort(np.concatenate(encoded_hits)), MATCH)
    is_best = run_start_mask(hits)
    return hits[is_best], MATCH - penalties[is_best]


def _find_candidate_passages(
    index: dict, words: Words, hashes: np.ndarray
) -> Iterator[tuple[int, int, int, int]]:
    """Yield (row, item index, start, end) for each passage with enough seed hits to contain a match."""
    hits, gains = _find_seed_hits(index, hashes)
    item_indices, positions = np.divmod(hits, max(len(hashes), 1))
    cumulative_gains = sizes_to_offsets(gains)
    window_gains = (
        cumulative_gains[np.searchsorted(hits, hits + index["reach"][item_indices])]
        - cumulative_gains[:-1]
    )
    is_candidate = window_gains >= index["needed_from_seeds"][item_indices]
    item_indices, (rows, starts) = item_indices[is_candidate], words.locate(
        positions[is_candidate]
    )
    ends = np.minimum(
        starts + index["reach"][item_indices], np.diff(words.borders)[rows]
    )
    starts = np.maximum(starts - index["reach"][item_indices], 0)
    for pair_key, start, end in zip(
        *merge_overlaps(item_indices * len(words.borders) + rows, starts, ends)
    ):
        item_idx, row = divmod(int(pair_key), len(words.borders))
        yield row, item_idx, int(start), int(end)


def _align_chunk(part: Broadcast, chunk: pa.RecordBatch) -> dict:
    index = part.value
    words = Words(normalize_texts(chunk["text"]), ALPHANUMERIC)
    hashes, matches = words.hashes(), []
    for row, item_idx, passage_start, passage_end in _find_candidate_passages(
        index, words, hashes
    ):
        item = index["words"][slice(*index["borders"][item_idx : item_idx + 2])]
        min_score = index["needed"][item_idx]
        passage = hashes[words.borders[row] :][passage_start:passage_end]
        if MATCH * np.isin(item, passage).sum() < min_score:
            continue
        raw_score, start, end = align(item, passage)
        if raw_score >= min_score:
            ids = chunk["doc_id"][row].as_py(), index["ids"][item_idx]
            matches.append(
                (
                    *ids,
                    raw_score / (MATCH * len(item)),
                    passage_start + start,
                    passage_start + end,
                )
            )
    return {
        field.name: pa.array([row[i] for row in matches], field.type)
        for i, field in enumerate(_ALIGNMENT_SCHEMA)
    }
