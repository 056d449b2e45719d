"""Burkhard-Keller trees over 64-bit fingerprints, with build and search vectorized across all trees."""

from collections.abc import Iterator

import numpy as np

from formcast.llm.arrays import (
    sizes_to_offsets,
    isin_sorted,
    concat_ranges,
    run_start_mask,
)

ROOT = -1
_NUM_DISTANCES = 65
_MAX_VISITS = 2**16


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def build_trees(trees: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    """Build the BK-trees and return each node's parent index. Nodes must be sorted by tree.

    A node has at most one child at each distance. The first node inserted at a distance becomes
    that child, and later ones descend into its subtree.
    """
    is_root = run_start_mask(trees)
    parents = np.full(len(fingerprints), ROOT)
    pending = np.flatnonzero(~is_root)
    current = np.flatnonzero(is_root)[np.cumsum(is_root)[pending] - 1]
    while len(pending):
        edges = current * _NUM_DISTANCES + hamming_distance(
            fingerprints[pending], fingerprints[current]
        )
        _, first_idx, edge_idx = np.unique(
            edges, return_index=True, return_inverse=True
        )
        parents[pending[first_idx]] = current[first_idx]
        current = pending[first_idx][edge_idx]
        pending, current = pending[current != pending], current[current != pending]
    return parents


class BKForest:
    """Search index over the BK-trees produced by `build_trees`."""

    def __init__(
        self, trees: np.ndarray, fingerprints: np.ndarray, parents: np.ndarray
    ):
        self._prints = fingerprints
        self._roots = np.flatnonzero(parents == ROOT)
        self._trees = trees[self._roots]
        children = np.flatnonzero(parents != ROOT)
        parents = parents[children]
        distances = hamming_distance(fingerprints[children], fingerprints[parents])
        self._children = children[np.lexsort([distances, parents])]
        self._first_child = sizes_to_offsets(
            np.bincount(parents, minlength=len(fingerprints))
        )
        # Bit d - 1 is set if the node has a child at distance d.
        self._edges = np.zeros(len(fingerprints), np.uint64)
        np.add.at(
            self._edges, parents, np.uint64(1) << (distances - 1).astype(np.uint64)
        )

    def search(
        self, trees: np.ndarray, fingerprints: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, node) pairs within `radius`. Each query searches its own tree, if any.

        By the triangle inequality, only edges within `radius` of a query's distance to their
        parent can lead to a match.
        """
        masks = np.array(
            [2**distance - 1 for distance in range(_NUM_DISTANCES)], np.uint64
        )
        queries_with_tree = np.flatnonzero(isin_sorted(trees, self._trees))
        stack = [
            (
                queries_with_tree,
                self._roots[np.searchsorted(self._trees, trees[queries_with_tree])],
            )
        ]
        while stack:
            query, node = stack.pop()
            distance = hamming_distance(fingerprints[query], self._prints[node])
            yield query[distance <= radius], node[distance <= radius]
            child_start, child_end = (
                np.bitwise_count(
                    self._edges[node] & masks.take(bound, mode="clip")
                ).astype(np.int64)
                for bound in (distance - radius - 1, distance + radius)
            )
            query = np.repeat(query, child_end - child_start)
            node = self._children[
                concat_ranges(
                    self._first_child[node] + child_start, child_end - child_start
                )
            ]
            for start in range(0, len(node), _MAX_VISITS):
                stack.append(
                    (
                        query[start : start + _MAX_VISITS],
                        node[start : start + _MAX_VISITS],
                    )
                )
