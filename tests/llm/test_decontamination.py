"""Test benchmark decontamination against brute-force alignment of every document-item pair."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from formcast.llm import decontamination
from formcast.llm.alignment import align
from formcast.llm.decontamination import find_benchmark_matches
from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    prose,
    with_duplicates_and_null_id,
)


def reference_score(item, passage) -> int:
    best_score, prev_row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        row = [0]
        for i, word in enumerate(passage):
            row.append(
                max(
                    0,
                    prev_row[i] + (2 if item_word == word else -1),
                    prev_row[i + 1] - 1,
                    row[-1] - 1,
                )
            )
        best_score, prev_row = max(best_score, *row), row
    return best_score


def tokenize_words(text):
    return re.findall(r"\w+", (text or "").lower())


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 3), max_size=12), st.lists(st.integers(0, 3), max_size=25)
)
def test_align_returns_optimal_score_and_span(item, passage):
    score, start, end = align(np.array(item), np.array(passage))
    assert (
        score
        == reference_score(item, passage)
        == reference_score(item, passage[start:end])
    )


def test_flags_edited_copies_but_not_clean_documents(spark):
    rng = random.Random(5)
    common_prefix = "which of the following is true"
    items = [(item_id, f"{common_prefix} {prose(rng, 30)}") for item_id in range(6)]
    item_words = items[0][1].split()
    leaked_texts = [
        items[1][1].upper().replace(" ", ",\n“"),
        apply_random_edits(rng, items[2][1], 6),
        " ".join(
            item_words[:12]
            + ["an", "added", "aside"]
            + item_words[12:25]
            + item_words[28:]
        ),
        " ".join(items[3][1].split()[14:]),
        f"{items[4][1]} {prose(rng, 300)} {apply_random_edits(rng, items[4][1], 2)} {items[2][1]}",
        *[items[5][1]] * 40,
    ]
    clean_texts = [None, "", " ".join(items[3][1].split()[24:]), *[common_prefix] * 30]
    rows = [
        (doc_id, text and f"{prose(rng, 40)} {text} {prose(rng, 40)}")
        for doc_id, text in enumerate(clean_texts + leaked_texts)
    ]
    benchmark_df = make_documents_df(
        spark,
        [*with_duplicates_and_null_id(items), (7, None), (8, "of the")],
        "item_id",
    )

    actual = find_benchmark_matches(
        make_documents_df(spark, with_duplicates_and_null_id(rows)), benchmark_df
    ).collect()

    scores = [
        (
            doc_id,
            item_id,
            reference_score(tokenize_words(item), tokenize_words(text))
            / (2 * len(tokenize_words(item))),
        )
        for doc_id, text in rows
        for item_id, item in items
    ]
    assert sorted(row[:3] for row in actual) == [
        match for match in scores if match[2] >= 0.5
    ]
    assert {row.doc_id for row in actual} == set(range(len(clean_texts), len(rows)))
    assert {(row.start, row.end) for row in actual if row.item_id == 5} == {(40, 76)}


def test_finds_match_at_end_of_long_document(spark):
    item = "これは試験のために作られた文です"
    docs_df = make_documents_df(
        spark, [(1, f"{prose(random.Random(0), 200_000)} 前{item}")]
    )
    assert find_benchmark_matches(
        docs_df, make_documents_df(spark, [(9, item)], "item_id")
    ).collect() == [(1, 9, 1.0, 200_001, 200_017)]


def test_empty_input_returns_no_matches(spark):
    rows = [(1, "a few words here")]
    assert (
        find_benchmark_matches(
            make_documents_df(spark, []), make_documents_df(spark, rows, "item_id")
        ).count()
        == 0
    )
    assert (
        find_benchmark_matches(
            make_documents_df(spark, rows), make_documents_df(spark, [], "item_id")
        ).count()
        == 0
    )


def score_all_pairs(rows, items):
    return [
        (
            doc_id,
            item_id,
            reference_score(tokenize_words(item), tokenize_words(text))
            / (2 * len(tokenize_words(item))),
        )
        for doc_id, text in rows
        for item_id, item in items
    ]


def test_finds_heavily_edited_copies_regardless_of_edit_positions(spark):
    # The benchmark items and their corrupted copies are synthetic.
    rng = random.Random(8)
    items = [
        (item_id, prose(rng, size)) for item_id, size in enumerate([14, 20, 23, 26])
    ]
    texts = []
    for _, item in items:
        words = item.split()
        texts += [
            apply_random_edits(rng, item, round(len(words) * rng.uniform(0.33, 0.4)))
            for _ in range(15)
        ]
        texts.append(
            " ".join("x" if i % 3 == 2 else word for i, word in enumerate(words))
        )
        texts.append(
            " ".join("x" if i and i % 3 == 0 else word for i, word in enumerate(words))
        )
        texts.append(" ".join(word for i, word in enumerate(words) if i % 3 != 2))
        texts.append(" x ".join(words))
    rows = [
        (doc_id, f"{prose(rng, 30)} {text} {prose(rng, 30)}")
        for doc_id, text in enumerate(texts)
    ]

    actual = find_benchmark_matches(
        make_documents_df(spark, rows), make_documents_df(spark, items, "item_id")
    ).collect()

    expected = [match for match in score_all_pairs(rows, items) if match[2] >= 0.5]
    assert len(actual) == len(expected) > len(rows) / 3
    assert sorted(row[:3] for row in actual) == expected


@pytest.mark.parametrize("threshold", [0.35, 0.5, 0.7])
def test_finds_all_matches_in_partitioned_benchmark_of_common_words(
    spark, monkeypatch, threshold
):
    monkeypatch.setattr(decontamination, "_WORDS_PER_PART", 100)
    rng = random.Random(3)
    items = [(size, " ".join(rng.choices("abcdef", k=size))) for size in range(3, 19)]
    rows = [
        (doc_id, " ".join(rng.choices("abcdefg", k=rng.randrange(80))))
        for doc_id in range(150)
    ]

    actual_df = find_benchmark_matches(
        make_documents_df(spark, rows),
        make_documents_df(spark, items, "item_id"),
        threshold,
    )

    expected = [
        match for match in score_all_pairs(rows, items) if match[2] >= threshold
    ]
    assert sorted(row[:3] for row in actual_df.collect()) == expected


def test_long_excerpt_matches_regardless_of_item_length(spark):
    # The benchmark items and their excerpts (one of them corrupted) are synthetic.
    rng = random.Random(9)
    short, long = (
        [f"{prefix}{i}" for i in range(size)]
        for prefix, size in [("s", 59), ("l", 400)]
    )
    excerpts = [
        short[10:39],
        short[:13],
        long[-13:],
        long[50:240],
        [*long[:7], "x", *long[8:15]],
        short[:12],
    ]
    rows = [
        (doc_id, f"{prose(rng, 20)} {' '.join(words)} end")
        for doc_id, words in enumerate(excerpts)
    ]
    items = [(0, " ".join(short)), (1, " ".join(long))]

    actual = find_benchmark_matches(
        make_documents_df(spark, rows), make_documents_df(spark, items, "item_id")
    ).collect()

    assert sorted(actual) == [
        (0, 0, 29 / 59, 20, 49),
        (1, 0, 13 / 59, 20, 33),
        (2, 1, 13 / 400, 20, 33),
        (3, 1, 190 / 400, 20, 210),
        (4, 1, 27 / 800, 20, 35),
    ]


def test_edited_copies_of_long_items_use_excerpt_score_threshold(spark):
    # The benchmark items and their corrupted copies are synthetic.
    rng = random.Random(10)
    items = [(size, prose(rng, size)) for size in (40, 59)]
    texts = [
        apply_random_edits(rng, item, size * percent // 100)
        for size, item in items
        for percent in range(33, 65)
    ]
    rows = [
        (doc_id, f"{prose(rng, 200)} {text} {prose(rng, 200)}")
        for doc_id, text in enumerate(texts)
    ]

    actual = find_benchmark_matches(
        make_documents_df(spark, rows), make_documents_df(spark, items, "item_id")
    ).collect()

    scores = score_all_pairs(rows, items)
    expected = [
        (doc_id, size, score) for doc_id, size, score in scores if score >= 13 / size
    ]
    assert sorted(row[:3] for row in actual) == expected
    assert len(rows) / 3 < len(actual) < len(rows)
