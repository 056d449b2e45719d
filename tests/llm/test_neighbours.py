"""Test nearest-neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest

from formcast.llm.multi_index import Codebooks
from formcast.llm.neighbours import SearchConfig, nearest_neighbours

INVALID_VECTORS = [
    None,
    [],
    [0.0] * 9,
    [1.0] * 8 + [None],
    [math.nan] * 9,
    [1.0] * 8 + [-math.inf],
    [1.0] * 4,
]


def search(spark, rows, config=SearchConfig()):
    embeddings_df = spark.createDataFrame(
        [(*row, "x", "y") for row in rows],
        "vec_id long, embedding array<float>, cell string, shard string",
    )
    return sorted(
        nearest_neighbours(
            embeddings_df, embeddings_df.filter("vec_id % 10 = 0"), 5, config
        ).collect()
    )


def test_recall_scores_and_tie_breaking_with_duplicate_vectors(spark):
    vectors = np.random.default_rng(0).normal(size=(3000, 9)).astype(np.float32)
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    edge_case_rows = [
        *((4000 + 10 * i, vector) for i, vector in enumerate(INVALID_VECTORS)),
        rows[10],
        rows[3],
        (None, rows[0][1]),
    ]
    actual = search(
        spark,
        rows + edge_case_rows,
        SearchConfig(audit_queries=100, fit_rows=500, shard_rows=200),
    )

    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    similarities = {
        query_id: (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        for query_id in range(0, 3000, 10)
    }
    ground_truth = {
        query_id: [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:5]
        for query_id, scores in similarities.items()
    }
    assert [row[:2] for row in actual] == [
        (query_id, rank) for query_id in ground_truth for rank in range(1, 6)
    ]
    assert [row.score for row in actual] == pytest.approx(
        [similarities[row.query_id][row.vec_id] for row in actual], abs=1e-14
    )
    assert (
        np.mean(
            [
                row.vec_id in ground_truth[row.query_id]
                for row in actual
                if row.query_id % 3
            ]
        )
        >= 0.9
    )
    assert [row.vec_id for row in actual if row.query_id in (0, 30)] == [
        3,
        6,
        9,
        12,
        15,
        0,
        3,
        6,
        9,
        12,
    ]


def test_returns_all_candidates_when_fewer_than_k(spark):
    assert search(spark, [(0, [2.0]), (1, [-1.0]), (2, [3.0])]) == [
        (0, 1, 2, 1.0),
        (0, 2, 1, -1.0),
    ]


@pytest.mark.parametrize(
    "rows", [[], [(0, None)], [(0, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [2.0, 1.0])]]
)
def test_returns_no_rows_without_queries_or_candidates(spark, rows):
    assert search(spark, rows) == []


def test_nearest_first_yields_all_cells_in_distance_order():
    vectors = np.random.default_rng(1).normal(size=(200, 6))
    codebooks = Codebooks.fit(vectors, 7)
    centroids = np.array(
        [[*first, *second] for first in codebooks.first for second in codebooks.second]
    )
    assert (
        list(codebooks.nearest_first(vectors[0]))
        == np.argsort(((centroids - vectors[0]) ** 2).sum(axis=1)).tolist()
    )
