"""Test SimHash near-duplicate grouping against brute-force pairwise comparison."""

import random
import re

import numpy as np
import pytest
import xxhash

from formcast.llm.bk_trees import BKForest, build_trees, hamming_distance
from formcast.llm.components import connected_components
from formcast.llm.shards import materialize
from formcast.llm.simhash import (
    build_hamming_edges,
    find_near_duplicate_groups,
    deduplicate_by_group,
)
from tests.llm.corpora import (
    make_documents_df,
    make_corpus_with_duplicates,
    with_duplicates_and_null_id,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(fingerprints: dict[int, int], radius: int) -> dict[int, int]:
    component_ids = {}
    for root in sorted(fingerprints):
        frontier = [] if root in component_ids else [root]
        while frontier:
            component_ids[node := frontier.pop()] = root
            neighbours = (
                other
                for other in fingerprints
                if (fingerprints[node] ^ fingerprints[other]).bit_count() <= radius
            )
            frontier = list({*frontier, *neighbours} - component_ids.keys())
    return component_ids


def random_walk_fingerprints(count: int) -> list[int]:
    """Generate distinct fingerprints, with many pairs just inside or outside a Hamming radius of 4."""
    rng = random.Random(3)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([1, 3, 4, 4, 5, 30]))
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return list(set(fingerprints))


def to_signed_int64(fingerprints) -> np.ndarray:
    return np.array(fingerprints, np.uint64).view(np.int64)


def test_groups_match_brute_force(spark):
    rows = with_duplicates_and_null_id(make_corpus_with_duplicates())
    fingerprints = {
        doc_id: reference_fingerprint(text)
        for doc_id, text in rows
        if doc_id is not None
    }
    component_ids = reference_components(fingerprints, 4)
    actual = find_near_duplicate_groups(make_documents_df(spark, rows)).collect()
    assert sorted(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == sorted(
        (doc_id, fingerprints[doc_id], component_ids[doc_id])
        for doc_id, _ in rows
        if doc_id is not None
    )
    assert len(set(component_ids.values())) < len(set(fingerprints.values()))


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).count() == 0


@pytest.mark.parametrize("tree_size", [4096, 2])
def test_splitting_buckets_preserves_connected_components(spark, tree_size):
    fingerprints = random_walk_fingerprints(500)
    nodes_df = spark.createDataFrame(
        list(enumerate(to_signed_int64(fingerprints).tolist())),
        "node long, fingerprint long",
    )
    actual = dict(
        connected_components(
            materialize(build_hamming_edges(nodes_df, 4, tree_size))
        ).collect()
    )
    assert {
        node: actual.get(node, node) for node in range(len(fingerprints))
    } == reference_components(dict(enumerate(fingerprints)), 4)


def test_long_chain_resolves_to_minimum_node_id(spark):
    edges_df = spark.createDataFrame(
        [(node + 1, node) for node in range(60)], "node long, leader long"
    )
    assert sorted(connected_components(edges_df).collect()) == [
        (node + 1, 0) for node in range(60)
    ]


@pytest.mark.parametrize("radius", [0, 4, 31, 64])
def test_bk_tree_search_matches_linear_scan(radius):
    fingerprints = to_signed_int64(random_walk_fingerprints(400))
    tree_ids = np.arange(len(fingerprints)) // 150
    batches = BKForest(
        tree_ids, fingerprints, build_trees(tree_ids, fingerprints)
    ).search(tree_ids, fingerprints, radius)
    match_mask = (hamming_distance(fingerprints[:, None], fingerprints) <= radius) & (
        tree_ids[:, None] == tree_ids
    )
    assert sorted(pair for batch in batches for pair in zip(*batch)) == list(
        zip(*np.nonzero(match_mask))
    )


def test_deduplication_is_independent_of_row_order(spark):
    expected_rows = [
        ("a", 1, "A B C D"),
        ("a", 3, "e f g h"),
        ("a", 4, None),
        ("a", 6, "i j k l"),
    ]
    dropped_rows = [
        ("a", 1, "a b c d"),
        ("a", 2, "a b c d"),
        ("b", 3, "e f g h"),
        ("a", 5, ""),
        ("a", None, "m"),
    ]
    rows = [*expected_rows, *dropped_rows, expected_rows[0], dropped_rows[1]]
    for ordered_rows in (rows, rows[::-1]):
        docs_df = spark.createDataFrame(
            ordered_rows, "row string, doc_id long, text string"
        ).coalesce(2)
        deduplicated_df = deduplicate_by_group(
            docs_df, find_near_duplicate_groups(docs_df)
        )
        assert (deduplicated_df.schema, sorted(deduplicated_df.collect())) == (
            docs_df.schema,
            expected_rows,
        )
