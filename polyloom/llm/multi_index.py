"""Inverted multi-index (Babenko and Lempitsky, 2012), where a cell is a pair of centroids, one per half of a vector.

Two codebooks of ``k`` centroids define ``k * k`` cells, but a query is compared with only ``2 * k`` centroids. The
distance to a cell is the sum of the distances to its two centroids, so a heap can yield cells nearest first without
enumerating them all. Query distance is the negative inner product.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_KMEANS_ITERATIONS = 12
_DISTANCES_PER_STEP = 1 << 21


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = np.einsum("ij,ij->i", centroids, centroids) / 2
    chunks = np.array_split(
        points, len(points) * len(centroids) // _DISTANCES_PER_STEP + 1
    )
    return np.concatenate(
        [np.argmax(chunk @ centroids.T - half_sq_norms, axis=1) for chunk in chunks]
    )


def _fit_kmeans(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[
        rng.choice(len(points), n_clusters, replace=len(points) < n_clusters)
    ]
    for _ in range(_KMEANS_ITERATIONS):
        labels = _nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        cluster_sizes = np.bincount(labels, minlength=n_clusters)[:, None]
        np.add.at(sums, labels, points)
        centroids = np.where(
            cluster_sizes > 0, sums / np.maximum(cluster_sizes, 1), centroids
        )
    return centroids


@dataclass(frozen=True)
class Codebooks:
    """Centroids for the two vector halves. Cell ``i * k + j`` corresponds to ``first[i]`` and ``second[j]``."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_centroids: int, seed: int) -> "Codebooks":
        """Fit k-means independently on each half of the sample vectors."""
        rng = np.random.default_rng(seed)
        return cls(
            *(
                _fit_kmeans(half, n_centroids, rng)
                for half in np.array_split(sample, 2, axis=1)
            )
        )

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the id of the cell that each vector is assigned to."""
        first, second = np.array_split(vectors, 2, axis=1)
        return _nearest_centroids(first, self.first) * len(
            self.second
        ) + _nearest_centroids(second, self.second)

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cell ids in ascending order of distance from the query.

        With both codebooks sorted by distance, a pair is never closer than its predecessor: the previous pair in its
        row or, for the first pair of a row, in its column. A pair is therefore pushed only when that one is popped.
        """
        n_centroids = len(self.first)
        distances = [
            -(codebook @ half)
            for codebook, half in zip(
                (self.first, self.second), np.array_split(query, 2)
            )
        ]
        row_ids, col_ids = (
            np.argsort(dists, kind="stable").tolist() for dists in distances
        )
        row_dists, col_dists = (np.sort(dists).tolist() for dists in distances)
        heap = [(row_dists[0] + col_dists[0], 0, 0)]
        while heap:
            _, i, j = heapq.heappop(heap)
            yield row_ids[i] * n_centroids + col_ids[j]
            if j + 1 < n_centroids:
                heapq.heappush(heap, (row_dists[i] + col_dists[j + 1], i, j + 1))
            if j == 0 and i + 1 < n_centroids:
                heapq.heappush(heap, (row_dists[i + 1] + col_dists[0], i + 1, 0))
