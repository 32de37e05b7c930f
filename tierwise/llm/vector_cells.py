"""Product quantization of unit vectors, which keeps assignment cheap for large cluster counts.

The dimensions are split into two subspaces, each clustered with k-means. A *cell* is a pair of
clusters, one from each subspace (Babenko and Lempitsky, 2012), so 2,000 centroids per subspace give
four million cells.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

_KMEANS_ITERATIONS = 12
_VECTOR_BATCH_SIZE = 1024


@dataclass(frozen=True)
class ProductQuantizer:
    """Centroids for the even-indexed and odd-indexed dimensions."""

    even: np.ndarray
    odd: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_cells: float) -> ProductQuantizer:
        """Fit about ``n_cells`` cells, limited by the sample size. The sample must be shuffled."""
        k = min(math.ceil(math.sqrt(n_cells)), len(sample))
        return cls(_fit_kmeans(sample[:, 0::2], k), _fit_kmeans(sample[:, 1::2], k))

    def __len__(self) -> int:
        return len(self.even) * len(self.odd)

    def nearest(self, vectors: np.ndarray, top_k: int) -> np.ndarray:
        """Return up to ``top_k`` nearest cells for each vector, ordered by distance."""
        return np.concatenate(
            [self._nearest(batch, top_k) for batch in _split_into_batches(vectors)]
        )

    def _nearest(self, vectors: np.ndarray, top_k: int) -> np.ndarray:
        def find_nearest_centroids(
            subvectors: np.ndarray, centroids: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            distances = _partial_squared_distances(subvectors, centroids)
            nearest_ids = np.argsort(distances, axis=1)[:, :top_k]
            return nearest_ids, np.take_along_axis(distances, nearest_ids, 1)

        even_ids, even_distances = find_nearest_centroids(vectors[:, 0::2], self.even)
        odd_ids, odd_distances = find_nearest_centroids(vectors[:, 1::2], self.odd)
        cell_ids = (even_ids[:, :, None] * len(self.odd) + odd_ids[:, None, :]).reshape(
            len(vectors), -1
        )
        distances = (even_distances[:, :, None] + odd_distances[:, None, :]).reshape(
            len(vectors), -1
        )
        return np.take_along_axis(cell_ids, np.argsort(distances, axis=1)[:, :top_k], 1)


def _fit_kmeans(points: np.ndarray, k: int) -> np.ndarray:
    centroids = points[:k].copy()
    for _ in range(_KMEANS_ITERATIONS):
        labels = np.concatenate(
            [
                _partial_squared_distances(batch, centroids).argmin(1)
                for batch in _split_into_batches(points)
            ]
        )
        sums = np.zeros_like(centroids)
        counts = np.bincount(labels, minlength=k)
        np.add.at(sums, labels, points)
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids


def _partial_squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances to the centroids, omitting each point's squared norm."""
    return (centroids**2).sum(axis=1) - 2 * np.ascontiguousarray(points) @ centroids.T


def _split_into_batches(vectors: np.ndarray) -> list[np.ndarray]:
    return np.split(
        vectors, range(_VECTOR_BATCH_SIZE, len(vectors), _VECTOR_BATCH_SIZE)
    )
