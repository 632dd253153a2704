"""The in-memory part of a posting-list index: balanced centroids and a graph to search them.

Based on Chen et al., "SPANN" (NeurIPS 2021). All fitting is done on a sample of bounded size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

from wattvane.llm.vectors import squared_distances

_NEAREST_NEIGHBOUR_EDGES = 12
_RELATIVE_NEIGHBOUR_EDGES = 24
_NUM_ENTRY_POINTS = 16
_BEAM_WIDTH = 32
_SPLIT_ITERATIONS = 6
_MIN_SAMPLES_PER_LIST = 8
_CALIBRATION_QUERIES = 1024
_ROW_BATCH_SIZE = 128
# A vector may be replicated to centroids within this multiple of its nearest-centroid distance.
_BOUNDARY_RATIO = 1.25


@dataclass(frozen=True)
class CentroidGraph:
    """A proximity graph with one centroid per posting list and both short- and long-range edges.

    A query probes the lists whose centroids are within ``ratio`` times the nearest one's distance.
    """

    centroids: np.ndarray
    edges: np.ndarray
    max_replicas: int
    ratio: float = 1.0

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_lists: int, max_replicas: int, k: int, recall: float
    ) -> "CentroidGraph":
        """Cluster half of a shuffled sample and calibrate the ratio for ``recall`` on all of it."""
        train_vectors = sample[::2]
        n_lists = max(1, min(n_lists, len(train_vectors) // _MIN_SAMPLES_PER_LIST))
        centroids = np.stack(list(_balanced_centroids(train_vectors, n_lists)))
        # Keep only centroids nearest to some row, so any n lists hold at least n distinct rows.
        centroids = centroids[np.unique(_find_nearest(sample, centroids, 1))]
        graph = cls(centroids, _build_edges(centroids), max_replicas)
        return replace(graph, ratio=graph._ratio_for(sample, k, recall))

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to its nearest posting list, then any boundary lists, padded with -1.

        A list is skipped if its centroid's distance to an already assigned centroid is less than
        half its distance to the vector, since a query would probe both lists anyway.
        """
        candidates = _find_nearest(vectors, self.centroids, 4 * self.max_replicas)
        assignments = np.full((len(vectors), self.max_replicas), -1)
        assignments[:, 0] = candidates[:, 0]
        n_replicas = np.ones(len(vectors), np.int64)
        radius = _BOUNDARY_RATIO * np.linalg.norm(
            vectors - self.centroids[candidates[:, 0]], axis=1
        )
        for list_ids in candidates.T[1:]:
            rows = np.flatnonzero(n_replicas < self.max_replicas)
            centroids = self.centroids[list_ids[rows]]
            distances = np.linalg.norm(vectors[rows] - centroids, axis=1)
            centroid_distances = np.linalg.norm(
                self.centroids[assignments[rows]] - centroids[:, None], axis=2
            )
            is_redundant = (
                (assignments[rows] >= 0) & (2 * centroid_distances < distances[:, None])
            ).any(axis=1)
            rows = rows[(distances <= radius[rows]) & ~is_redundant]
            assignments[rows, n_replicas[rows]] = list_ids[rows]
            n_replicas[rows] += 1
        return assignments

    def select(self, queries: np.ndarray, min_lists: int) -> np.ndarray:
        """Return a mask of the lists to probe per query, including its ``min_lists`` nearest.

        The beam search starts from a few entry points and expands every centroid that is within
        the ratio or among the nearest visited so far, until none remain to expand.
        """
        n_lists = len(self.centroids)
        distances = np.full((len(queries), n_lists), np.inf)
        expanded, visited = np.zeros((2, *distances.shape), bool)
        visited[:, :: math.ceil(n_lists / _NUM_ENTRY_POINTS)] = True
        while (unscored := visited & np.isinf(distances)).any():
            for query, query_distances, mask in zip(queries, distances, unscored):
                query_distances[mask] = np.linalg.norm(
                    self.centroids[mask] - query, axis=1
                )
            frontier = (
                visited
                & ~expanded
                & self._within(distances, max(_BEAM_WIDTH, min_lists))
            )
            rows, list_ids = np.nonzero(frontier)
            visited[rows[:, None], self.edges[list_ids]] = True
            expanded |= frontier
        return self._within(distances, min_lists)

    def _within(self, distances: np.ndarray, min_lists: int) -> np.ndarray:
        kth = min(min_lists, distances.shape[1]) - 1
        radius = np.maximum(
            self.ratio * distances.min(axis=1), np.partition(distances, kth)[:, kth]
        )
        return distances <= radius[:, None]

    def _ratio_for(self, sample: np.ndarray, k: int, recall: float) -> float:
        """Return the distance ratio that achieves the target ``recall`` on the sample."""
        required_ratios = [np.ones(1)]
        for queries in iter_row_batches(sample[:_CALIBRATION_QUERIES]):
            distances = np.sqrt(squared_distances(queries, self.centroids))
            nearest = distances.min(axis=1, keepdims=True)
            ratios = np.divide(
                distances, nearest, out=np.ones_like(distances), where=nearest > 0
            )
            ratios[self._within(distances, k + 1)] = 1.0
            for neighbours in _find_nearest(queries, sample, k + 1).T[1:]:
                list_ids = self.assign(sample[neighbours])
                replica_ratios = np.where(
                    list_ids >= 0, np.take_along_axis(ratios, list_ids, 1), np.inf
                )
                required_ratios.append(replica_ratios.min(axis=1))
        return float(
            np.quantile(np.concatenate(required_ratios), recall, method="higher")
        )


def iter_row_batches[Rows](rows: Rows) -> Iterator[Rows]:
    """Yield slices of a matrix or batch small enough to compare with all centroids in memory."""
    return (
        rows[start : start + _ROW_BATCH_SIZE]
        for start in range(0, len(rows), _ROW_BATCH_SIZE)
    )


def _find_nearest(vectors: np.ndarray, targets: np.ndarray, n: int) -> np.ndarray:
    """Return the indices of up to ``n`` nearest targets for each vector, nearest first."""
    n, neighbours = min(n, len(targets)), []
    for batch in iter_row_batches(vectors):
        distances = squared_distances(batch, targets)
        top_n = np.argpartition(distances, n - 1)[:, :n]
        neighbours.append(
            np.take_along_axis(
                top_n, np.take_along_axis(distances, top_n, 1).argsort(), 1
            )
        )
    return np.concatenate(neighbours)


def _build_edges(centroids: np.ndarray) -> np.ndarray:
    """Link each centroid to its nearest and relative neighbours, plus a ring for connectivity."""
    centroid_ids = np.arange(len(centroids))
    knn_edges = _find_nearest(centroids, centroids, _NEAREST_NEIGHBOUR_EDGES)
    relative_edges = np.concatenate(
        [
            _relative_neighbours(centroids, rows)
            for rows in iter_row_batches(centroid_ids)
        ]
    )
    return np.column_stack([np.roll(centroid_ids, -1), knn_edges, relative_edges])


def _relative_neighbours(centroids: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Select relative neighbours for each centroid in ``rows``, nearest first.

    Candidates closer to a selected neighbour than to the source centroid are pruned, so the edges
    point in different directions and let the search escape dense clusters.
    """
    distances = squared_distances(centroids[rows], centroids)
    neighbours = []
    eligible = np.arange(len(centroids)) != rows[:, None]
    for _ in range(_RELATIVE_NEIGHBOUR_EDGES):
        neighbours.append(np.where(eligible, distances, np.inf).argmin(axis=1))
        eligible &= squared_distances(centroids[neighbours[-1]], centroids) > distances
    return np.column_stack(neighbours)


def _balanced_centroids(points: np.ndarray, n_lists: int) -> Iterator[np.ndarray]:
    """Yield centroids of equal-sized clusters using size-constrained bisecting k-means."""
    if n_lists == 1:
        yield points.mean(axis=0)
        return
    split_index = len(points) * (n_lists // 2) // n_lists
    direction = points[0] - points.mean(axis=0)
    for _ in range(_SPLIT_ITERATIONS):
        left, right = np.split(
            points[np.argpartition(points @ direction, split_index)], [split_index]
        )
        direction = right.mean(axis=0) - left.mean(axis=0)
    yield from _balanced_centroids(left, n_lists // 2)
    yield from _balanced_centroids(right, n_lists - n_lists // 2)
