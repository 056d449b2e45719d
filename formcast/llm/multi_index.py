"""Product quantizer for an inverted multi-index (Babenko and Lempitsky, CVPR 2012).

Each half of a vector has its own codebook, and a cell is a pair of centroids, one from each.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_K_MEANS_STEPS = 15


@dataclass(frozen=True)
class Codebooks:
    """Equal-sized centroid codebooks for the first and second subvectors."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, vectors: np.ndarray, n_centroids: int) -> "Codebooks":
        """Fit k-means on each half of the vectors. The input must already be shuffled."""
        return cls(
            *(
                _fit_k_means(subvectors, n_centroids)
                for subvectors in _split_subvectors(vectors)
            )
        )

    @property
    def n_cells(self) -> int:
        return len(self.first) ** 2

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the nearest cell for each vector."""
        first_distances, second_distances = self._distances(vectors)
        return first_distances.argmin(axis=-1) * len(
            self.second
        ) + second_distances.argmin(axis=-1)

    def nearest_first(self, vector: np.ndarray) -> Iterator[int]:
        """Lazily yield all cells in ascending order of the summed distance to their two centroids.

        For each first-codebook centroid reached so far, the heap holds its nearest unvisited cell.
        """
        distances = self._distances(vector)
        first_order, second_order = (
            np.argsort(half, kind="stable").tolist() for half in distances
        )
        first_distances, second_distances = (
            np.sort(half).tolist() for half in distances
        )
        n_centroids = len(first_order)
        heap = [(first_distances[0] + second_distances[0], 0, 0)]
        while heap:
            _, i, j = heapq.heappop(heap)
            yield first_order[i] * n_centroids + second_order[j]
            if j + 1 < n_centroids:
                heapq.heappush(
                    heap, (first_distances[i] + second_distances[j + 1], i, j + 1)
                )
            if j == 0 and i + 1 < n_centroids:
                heapq.heappush(
                    heap, (first_distances[i + 1] + second_distances[0], i + 1, 0)
                )

    def _distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        return list(
            map(_distances, _split_subvectors(vectors), (self.first, self.second))
        )


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=-1)


def _distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Compute squared distances, omitting each vector's squared norm since it does not affect ranking."""
    return (centroids**2).sum(axis=1) - 2 * vectors @ centroids.T


def _fit_k_means(vectors: np.ndarray, n_centroids: int) -> np.ndarray:
    centroids = vectors[:n_centroids].copy()
    for _ in range(_K_MEANS_STEPS):
        assignments = _distances(vectors, centroids).argmin(axis=1)
        sums = np.zeros_like(centroids)
        counts = np.bincount(assignments, minlength=len(centroids))[:, None]
        np.add.at(sums, assignments, vectors)
        np.divide(sums, counts, out=centroids, where=counts > 0)
    return centroids
