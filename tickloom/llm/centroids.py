"""The in-memory part of the vector index: balanced centroids and their nearest-neighbour graph."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_CELLS_PER_BLOCK = 1 << 22
_GRAPH_DEGREE = 24
_SPLIT_ITERATIONS = 4
_REFINEMENTS = 3


@dataclass(frozen=True)
class CentroidGraph:
    """A k-NN graph of centroids. Each also links to the next by index to guarantee connectivity."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_centroids: int) -> CentroidGraph:
        """Recursively bisect the sample into equal-sized clusters, then refine with k-means."""
        rng = np.random.default_rng(0)
        centroids = np.array(
            [cluster.mean(0) for cluster in _bisect_clusters(sample, n_centroids, rng)]
        )
        for _ in range(_REFINEMENTS):
            labels = find_nearest_centroids(sample, centroids, 1)[0][:, 0]
            np.add.at(sums := centroids.copy(), labels, sample)
            centroids = (
                sums
                / (1 + np.bincount(labels, minlength=n_centroids)).astype(sums.dtype)[
                    :, None
                ]
            )
        next_indices = np.roll(np.arange(n_centroids), -1)
        return cls(
            centroids,
            np.c_[
                find_nearest_centroids(centroids, centroids, _GRAPH_DEGREE + 1)[0],
                next_indices,
            ],
        )

    def search(self, query: np.ndarray, ratio: float, min_count: int) -> np.ndarray:
        """Search for centroids within ``ratio`` times the distance to the ``min_count``-th nearest.

        The search starts at evenly spaced centroid indices and expands candidates within the
        current radius until all of them have been expanded, then returns their sorted indices.
        """
        n_centroids = len(self.centroids)
        distances = np.full(n_centroids, np.inf)
        is_expanded = np.zeros(n_centroids, dtype=bool)
        visited = frontier = np.arange(0, n_centroids, int(n_centroids**0.5))
        while True:
            distances[frontier] = np.linalg.norm(
                self.centroids[frontier] - query, axis=1
            )
            radius = ratio * reference_distance(distances[visited], min_count)
            candidates = visited[distances[visited] <= radius]
            neighbours = self.links[candidates[~is_expanded[candidates]]].ravel()
            is_expanded[candidates] = True
            frontier = np.unique(neighbours[np.isinf(distances[neighbours])])
            if not len(frontier):
                return np.sort(candidates)
            visited = np.concatenate([visited, frontier])


def reference_distance(distances: np.ndarray, k: int) -> np.ndarray:
    """Return the ``k``-th smallest distance per row. The minimum is too noisy for pruning."""
    return np.sort(distances)[..., :k][..., -1] + 1e-6


def find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each point's ``k`` nearest centroids, unsorted."""
    k = min(k, len(centroids))
    block_size = max(_CELLS_PER_BLOCK // len(centroids), 1)
    half_squared_norms = (centroids**2).sum(1) / 2
    indices, distances = [], []
    for block in np.split(points, range(block_size, len(points), block_size)):
        scores = half_squared_norms - block @ centroids.T
        indices.append(np.argpartition(scores, k - 1, axis=1)[:, :k].copy())
        squared_distances = (
            2 * np.take_along_axis(scores, indices[-1], 1) + (block**2).sum(1)[:, None]
        )
        distances.append(np.sqrt(np.maximum(squared_distances, 0)))
    return np.concatenate(indices), np.concatenate(distances)


def _bisect_clusters(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Run bisecting k-means, splitting by rank rather than distance to balance cluster sizes."""
    if n_clusters == 1:
        yield points
        return
    n_left = len(points) * (n_clusters // 2) // n_clusters
    direction = rng.standard_normal(points.shape[1], dtype=points.dtype)
    for _ in range(_SPLIT_ITERATIONS):
        left, right = np.split(
            points[np.argsort(points @ direction, kind="stable")], [n_left]
        )
        direction = right.mean(0) - left.mean(0)
    yield from _bisect_clusters(left, n_clusters // 2, rng)
    yield from _bisect_clusters(right, n_clusters - n_clusters // 2, rng)
