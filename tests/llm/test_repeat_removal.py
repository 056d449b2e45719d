"""Test exact byte and passage deduplication against a brute-force index of all sliding windows."""

import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from formcast.llm import string_runs
from formcast.llm.arrays import sizes_to_offsets
from formcast.llm.phrase_dedup import remove_repeated_passages
from formcast.llm.suffix_dedup import SuffixSortConfig, remove_repeated_bytes
from tests.llm.corpora import (
    make_documents_df,
    make_corpus_with_duplicates,
    with_duplicates_and_null_id,
)


def brute_force(rows, window_size, tokenize, detokenize):
    """Return the expected (doc_id, size, n_removed, spans, kept) for each row with a non-null ID."""
    first_doc_by_window, results = {}, []
    for doc_id, text in sorted(
        (doc_id, text or "") for doc_id, text in rows if doc_id is not None
    ):
        tokens = tokenize(text.encode())
        removed_mask = np.zeros(len(tokens), bool)
        for start in range(len(tokens) - window_size + 1):
            if (
                first_doc_by_window.setdefault(
                    tokens[start : start + window_size], doc_id
                )
                < doc_id
            ):
                removed_mask[start : start + window_size] = True
        spans = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        deduplicated = detokenize(
            [token for token, is_removed in zip(tokens, removed_mask) if not is_removed]
        )
        results.append(
            (
                doc_id,
                len(tokens),
                removed_mask.sum(),
                list(map(tuple, spans.tolist())),
                deduplicated,
            )
        )
    return results


def expected_bytes(rows, window_size):
    return brute_force(rows, window_size, bytes, bytes)


def expected_words(rows, window_size):
    return brute_force(
        rows,
        window_size,
        lambda text: tuple(text.split()),
        lambda words: b" ".join(words).decode(),
    )


def collect_sorted_rows(df):
    return sorted(
        (*row[:3], list(map(tuple, row.removed)), row.kept) for row in df.collect()
    )


def make_binary_corpus(separator: str):
    rng = random.Random(1)
    return [
        (doc_id, separator.join(rng.choices("ab", k=rng.randrange(80))))
        for doc_id in range(300)
    ]


@pytest.mark.parametrize(
    "layout",
    [SuffixSortConfig(), SuffixSortConfig(seed_bytes=11, run_suffixes=2000, fan_out=4)],
)
def test_byte_dedup_matches_brute_force(spark, layout):
    rows = with_duplicates_and_null_id(make_corpus_with_duplicates())
    assert collect_sorted_rows(
        remove_repeated_bytes(make_documents_df(spark, rows), 50, layout)
    ) == expected_bytes(rows, 50)


def test_byte_dedup_handles_high_frequency_seeds(spark):
    rows = make_binary_corpus("")
    config = SuffixSortConfig(seed_bytes=5, run_suffixes=120)
    assert collect_sorted_rows(
        remove_repeated_bytes(make_documents_df(spark, rows), 14, config)
    ) == expected_bytes(rows, 14)


@pytest.mark.parametrize("shard_bytes", [2**21, 20_000])
def test_passage_dedup_matches_brute_force(spark, shard_bytes):
    rows = with_duplicates_and_null_id(make_corpus_with_duplicates())
    assert collect_sorted_rows(
        remove_repeated_passages(make_documents_df(spark, rows), 50, shard_bytes)
    ) == expected_words(rows, 50)


def test_passage_dedup_handles_two_word_vocabulary(spark):
    rows = make_binary_corpus(" ")
    assert collect_sorted_rows(
        remove_repeated_passages(make_documents_df(spark, rows), 14)
    ) == expected_words(rows, 14)


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_passages])
def test_handles_empty_input_and_texts_shorter_than_window(spark, remove):
    assert remove(make_documents_df(spark, [])).count() == 0
    assert [
        row.n_removed
        for row in remove(
            make_documents_df(spark, [(1, None), (2, "a"), (3, "a")])
        ).collect()
    ] == [0] * 3


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_passages])
def test_removes_same_spans_from_rows_with_same_id(spark, remove):
    rows = [(1, "a b c d e f"), (2, "a b c d e f"), (2, "z"), (2, None)]
    assert sorted(
        len(row.kept) for row in remove(make_documents_df(spark, rows), 3).collect()
    ) == [0, 0, 0, 11]


SORTED_RUNS_STRATEGY = st.lists(
    st.lists(st.text("a\0", max_size=20).map(str.encode), min_size=1).map(sorted),
    min_size=1,
)


@settings(deadline=None, database=None)
@given(SORTED_RUNS_STRATEGY)
def test_merging_front_coded_runs_returns_sorted_order_and_lcp_array(runs):
    strings = [string for run in runs for string in run]
    lengths = np.array(list(map(len, strings)), np.int16)
    run_offsets = sizes_to_offsets(list(map(len, runs)))
    rows = string_runs.slice_strings(
        np.frombuffer(b"".join(strings), np.uint8),
        sizes_to_offsets(lengths)[:-1],
        lengths,
        21,
    )
    for start, end in zip(run_offsets, run_offsets[1:]):
        order = start + np.argsort(string_runs.sort_keys(rows[start:end]))
        rows[start:end], lengths[start:end] = rows[order], lengths[order]
    lcp = string_runs.common_prefix_lengths(rows, lengths)
    lcp[run_offsets[:-1]] = 0

    decoded = string_runs.front_decode(
        string_runs.front_encode(rows, lengths, lcp), lengths, lcp, 21
    )
    order, merged_lcp = string_runs.merge_runs(decoded, lengths, lcp, run_offsets)

    merged = [decoded[row, : lengths[row]].tobytes() for row in order]
    assert merged == sorted(strings, key=lambda string: string + b"\xff")
    assert merged_lcp.tolist() == [
        0,
        *(len(commonprefix(pair)) for pair in zip(merged, merged[1:])),
    ]
