"""Deduplicate passages across documents with sharded Aho-Corasick automata.

1. Each word window is reduced to the seed at its anchor (see `anchors`). A seed that occurs in more
   than one document marks its windows as candidates and determines their shard.
2. Each shard verifies which candidate windows are exact duplicates, and merges those that always
   occur consecutively into passages.
3. Each shard compiles its passages into an automaton, and the documents are streamed through the
   automata to locate every occurrence. An automaton receives only the candidate spans whose seeds map
   to its shard. No other text can match, so the total work does not multiply with the shard count.
"""

from functools import partial

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    floor,
    min_by,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from formcast.llm.anchors import anchor_windows, find_hot_seeds, seed_contexts
from formcast.llm.arrays import (
    sizes_to_offsets,
    ngram_hashes,
    min_per_run,
    columns_to_numpy,
    run_start_mask,
)
from formcast.llm.shards import (
    apply_per_shard,
    cogroup_with_salting,
    shard_count,
    materialize,
)
from formcast.llm.spans import remove_spans
from formcast.llm.text import (
    NOT_SPACE,
    Words,
    select_id_and_text,
    map_texts,
    window_starts,
)

_SEED_WORDS = 10
# Seeds with at most this many occurrences are sharded by the region of their first occurrence. This
# co-locates a duplicate's seeds, so it is shuffled as a few long spans instead of many overlapping ones.
_LOCAL_OCCURRENCES = 64
_REGION_WORDS = 2048
# A trie is freed recursively, so its depth has to be bounded.
_PASSAGE_WINDOWS = 200
_MAX_WORD_LENGTH = 64


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, shard_bytes: int = 2**21
) -> DataFrame:
    """Remove every window of `min_words` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Returns `doc_id`, `n_words`,
    `n_removed`, the maximal `removed` spans of word indices, and the `kept` words joined by single
    spaces. Repeats within one document are preserved. Null text has no words, and rows with a null id
    are dropped. Rows that share an id count as one document: each is returned with the union of their
    spans removed. Empty input gives an empty result. `shard_bytes` limits the text per automaton and
    does not affect the result.
    """
    docs = select_id_and_text(docs)
    candidate_spans = find_candidate_spans(docs, min_words, shard_bytes)
    passages = find_duplicate_passages(candidate_spans, min_words)
    groups = cogroup_with_salting(passages, candidate_spans, octet_length("text"))
    duplicate_spans = materialize(
        groups.applyInArrow(
            _find_later_occurrences, "doc_id long, start long, end long"
        )
    )
    deduplicated = remove_spans(
        docs, duplicate_spans, bytes.split, _join_spans
    ).withColumnRenamed("size", "n_words")
    return deduplicated.withColumn("kept", col("kept").cast("string"))


def find_candidate_spans(
    docs: DataFrame, min_words: int, shard_bytes: int
) -> DataFrame:
    """Return spans that may contain duplicate windows: `doc_id`, `start` word index, `text` and `shard`."""
    # Each seed context adds about 1.5 windows of six-byte words to its shard.
    hot_seeds = find_hot_seeds(
        docs,
        partial(_compute_seed_contexts, min_words),
        max(shard_bytes // (9 * min_words), 1),
    )
    hot_seeds = docs.sparkSession.sparkContext.broadcast(hot_seeds)

    def extract_seeds(chunk: pa.RecordBatch) -> dict:
        window_seeds = _assign_window_seeds(chunk["text"], min_words, hot_seeds.value)
        return {"doc_id": chunk["doc_id"].take(window_seeds.pop("row"))} | window_seeds

    seeds = materialize(
        map_texts(docs, extract_seeds, "doc_id long, seed long, first long, last long")
    )
    region = xxhash64(F.min("doc_id"), floor(min_by("first", "doc_id") / _REGION_WORDS))
    seed_routes = seeds.groupBy("seed").agg(
        when(count("*") <= _LOCAL_OCCURRENCES, region)
        .otherwise(col("seed"))
        .alias("route"),
        (F.min("doc_id") < F.max("doc_id")).alias("recurs"),
    )
    candidates = seeds.join(
        materialize(seed_routes.where("recurs").select("seed", "route")), "seed"
    )
    windows_by_doc = candidates.groupBy("doc_id").agg(
        collect_list(struct("first", "last", "route")).alias("windows")
    )
    schema = "route long, doc_id long, start long, text string"
    spans = materialize(
        map_texts(
            docs.join(materialize(windows_by_doc), "doc_id"),
            partial(_extract_candidate_spans, min_words),
            schema,
        )
    )
    n_shards = shard_count(spans, octet_length("text"), shard_bytes)
    return spans.withColumn("shard", pmod(xxhash64("route"), n_shards)).drop("route")


def find_duplicate_passages(stretches: DataFrame, min_words: int) -> DataFrame:
    """Return each `passage` shared by multiple documents' candidate spans, with its `first_doc` and `shard`."""
    doc_id_bounds = [
        F.min("doc_id").alias("first_doc"),
        F.max("doc_id").alias("last_doc"),
    ]
    distinct_spans = stretches.groupBy("shard", "text").agg(*doc_id_bounds)
    return apply_per_shard(
        distinct_spans,
        partial(_verify_duplicate_passages, min_words),
        "shard long, passage string, first_doc long",
    )


def _compute_seed_contexts(window: int, texts: pa.Array) -> np.ndarray:
    words = Words(texts, NOT_SPACE)
    seed_words = min(_SEED_WORDS, window)
    return seed_contexts(
        ngram_hashes(words.hashes(), seed_words), words.borders, window, seed_words
    )


def _assign_window_seeds(
    texts: pa.Array, window: int, hot_seeds: np.ndarray
) -> dict[str, np.ndarray]:
    """Return each window group's `row`, `seed`, and the start indices of its `first` and `last` windows."""
    words = Words(texts, NOT_SPACE)
    seed_words = min(_SEED_WORDS, window)
    hashes = words.hashes()
    seeds = ngram_hashes(hashes, seed_words)
    groups = anchor_windows(seeds, words.borders, window, seed_words, hot_seeds)
    seeds = seeds[groups.anchor]
    if groups.alone.any():
        seeds[groups.alone] = ngram_hashes(hashes, window)[groups.first[groups.alone]]
    rows, first = words.locate(groups.first)
    return {
        "row": rows,
        "seed": seeds.view(np.int64),
        "first": first,
        "last": first + groups.last - groups.first,
    }


def _extract_candidate_spans(window: int, chunk: pa.RecordBatch) -> dict:
    """Merge consecutive candidate windows with the same routing key into spans, and extract their text."""
    rows = np.repeat(np.arange(len(chunk)), chunk["windows"].value_lengths().to_numpy())
    first, last, route = (
        field.to_numpy() for field in chunk["windows"].flatten().flatten()
    )
    order = np.lexsort([first, rows])
    first = first[order]
    last = last[order]
    route = route[order]
    is_start = (
        run_start_mask(rows) | run_start_mask(route) | (first != np.roll(last, 1) + 1)
    )
    rows, starts, ends = (
        rows[is_start],
        first[is_start],
        last[np.roll(is_start, -1)] + window,
    )
    words = [text.split() for text in chunk["text"].cast(pa.binary()).to_pylist()]
    texts = pa.array(
        [
            b" ".join(words[row][start:end])
            for row, start, end in zip(rows, starts, ends)
        ],
        pa.string(),
    )
    return {
        "route": route[is_start],
        "doc_id": chunk["doc_id"].take(rows),
        "start": starts,
        "text": texts,
    }


def _verify_duplicate_passages(window: int, stretches: pa.Table) -> pa.Table:
    word_lists = pc.split_pattern(stretches["text"].combine_chunks(), " ")
    words = word_lists.flatten()
    offsets = sizes_to_offsets(word_lists.value_lengths().to_numpy())
    starts = window_starts(offsets, window)
    rows = np.searchsorted(offsets, starts, side="right") - 1
    window_ids, unique_windows = pd.factorize(
        _window_equivalence_ids(words.dictionary_encode().indices.to_numpy(), window)[
            starts
        ]
    )
    first_doc, last_doc = (
        pd.Series(doc_ids[rows]).groupby(window_ids)
        for doc_ids in columns_to_numpy(stretches, "first_doc", "last_doc")
    )
    first_doc = first_doc.min().to_numpy()
    last_doc = last_doc.max().to_numpy()

    # A window extends the current passage if it and the previous window always occur together.
    counts = np.bincount(window_ids)
    previous_ids = np.where(
        run_start_mask(rows), len(unique_windows), np.roll(window_ids, 1)
    )
    pair_ids = pd.factorize(previous_ids << 32 | window_ids)[0]
    is_start = (
        run_start_mask(rows)
        | run_start_mask(counts[window_ids])
        | (np.bincount(pair_ids)[pair_ids] != counts[window_ids])
    )
    is_start = (starts - min_per_run(starts, is_start)) % _PASSAGE_WINDOWS == 0
    passage_starts, passage_ends, window_ids = (
        starts[is_start],
        starts[np.roll(is_start, -1)] + window,
        window_ids[is_start],
    )
    selected = np.unique(window_ids, return_index=True)[1]
    selected = selected[(first_doc < last_doc)[window_ids[selected]]]
    passages = pa.ListViewArray.from_arrays(
        passage_starts[selected], (passage_ends - passage_starts)[selected], words
    )
    passages = pa.ListArray.from_arrays(
        sizes_to_offsets((passage_ends - passage_starts)[selected]), passages.flatten()
    )
    return pa.table(
        {
            "shard": pa.repeat(stretches["shard"][0], len(selected)),
            "passage": pc.binary_join(passages, " "),
            "first_doc": first_doc[window_ids[selected]],
        }
    )


def _window_equivalence_ids(word_ids: np.ndarray, window: int) -> np.ndarray:
    """Assign ids by prefix doubling, so two positions share an id exactly when their next `window` words match."""
    window_ids = word_ids.astype(np.int64)
    prefix_length = 1
    while prefix_length < window:
        step = min(prefix_length, window - prefix_length)
        window_ids = pd.factorize(
            window_ids[:-step] * len(word_ids) + window_ids[step:]
        )[0]
        prefix_length += step
    return window_ids


def _find_later_occurrences(passages: pa.Table, stretches: pa.Table) -> pa.Table:
    """Locate passages in the candidate spans that also occur in a document with a smaller id."""
    long_word_ids: dict[str, int] = {}

    def encode_for_matching(text: str) -> str:
        """Pad the text with spaces so that only whole words match, and replace very long words with ids."""
        words = text.split(" ")
        if max(map(len, words)) > _MAX_WORD_LENGTH:
            text = " ".join(
                (
                    f"\t{long_word_ids.setdefault(word, len(long_word_ids))}"
                    if len(word) > _MAX_WORD_LENGTH
                    else word
                )
                for word in words
            )
        return f" {text} "

    automaton, spans = ahocorasick.Automaton(), []
    for passage, first_doc in zip(
        passages["passage"].to_pylist(), passages["first_doc"].to_pylist()
    ):
        automaton.add_word(
            encode_for_matching(passage), (passage.count(" ") + 1, first_doc)
        )
    automaton.make_automaton()
    for candidate in (
        stretches.select(["doc_id", "start", "text"]).to_pylist()
        if len(automaton)
        else ()
    ):
        text, cursor, end_word = (
            encode_for_matching(candidate["text"]),
            0,
            candidate["start"],
        )
        for end_char, (n_words, first_doc) in automaton.iter(text):
            cursor, end_word = end_char, end_word + text.count(" ", cursor, end_char)
            if first_doc < candidate["doc_id"]:
                spans.append((candidate["doc_id"], end_word - n_words, end_word))
    return pa.table(
        list(np.array(spans, np.int64).reshape(-1, 3).T), ["doc_id", "start", "end"]
    )


def _join_spans(stretches: list[list[bytes]]) -> bytes:
    return b" ".join(map(b" ".join, filter(None, stretches)))
