"""Low-dimensional k-means with multiple restarts to reduce sensitivity to initialization.

MLlib uses one initialization per fit, and each fit takes dozens of passes over the data. This
module first aggregates the rows onto a coarse lattice, where many restarts can be compared cheaply.
Only the best result is refined on the full dataset, which usually takes one iteration.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The lattice starts at 16 cells per axis and is refined 4x until at least this many cells are
# occupied. In d dimensions, at most 5**d times this many cells are collected to the driver.
MIN_LATTICE_CELLS = 256
MAX_AXES = 4

_MAX_REFINEMENTS = 30
_NUM_RESTARTS = 24

# A restart has converged when an iteration reduces its cost by less than this fraction.
_CONVERGENCE_TOLERANCE = 1e-4


def nearest_centre(feature_cols: Sequence[str], centres: np.ndarray) -> Column:
    """Return the index of the nearest centre for each row, breaking ties by lowest index."""
    distances = _squared_distances(feature_cols, centres)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def fit_kmeans(
    points: DataFrame,
    feature_cols: Sequence[str],
    k: int,
    seed: int = 0,
    tolerance: float = 0.01,
    max_iterations: int = 100,
) -> np.ndarray:
    """Fit k-means and return the cluster centres for use with ``nearest_centre``.

    Returns fewer than ``k`` centres only if there are fewer than ``k`` distinct points. The fit
    converges when updating each centre to its cluster mean would reassign at most a ``tolerance``
    fraction of the rows. Each iteration scans the data twice, so cache or materialize ``points``.
    """
    if len(feature_cols) > MAX_AXES:
        raise ValueError(f"at most {MAX_AXES} axes are supported")
    cells = _aggregate_to_lattice(points, feature_cols)
    if len(cells) == 0:
        return np.zeros((1, len(feature_cols)))
    rng = np.random.default_rng(seed)
    restarts = [
        _weighted_kmeans(cells[:, 1:], cells[:, 0], k, rng)
        for _ in range(_NUM_RESTARTS)
    ]
    _, centres = min(restarts, key=lambda restart: restart[0])

    for _ in range(max_iterations):
        label = nearest_centre(feature_cols, centres)
        means = dict(
            points.groupBy(label).agg(F.array(*map(F.avg, feature_cols))).collect()
        )
        if empty_clusters := set(range(len(centres))) - means.keys():
            # Reinitialize an empty cluster at the point farthest from its nearest centre.
            distance = F.array_min(_squared_distances(feature_cols, centres))
            centres[min(empty_clusters)] = points.agg(
                F.max_by(F.array(*feature_cols), distance)
            ).first()[0]
            continue
        new_centres = np.array([mean for _, mean in sorted(means.items())])
        reassigned_fraction = F.avg(
            (nearest_centre(feature_cols, new_centres) != label).cast("int")
        )
        if points.agg(reassigned_fraction).first()[0] <= tolerance:
            return centres
        centres = new_centres
    raise ArithmeticError(f"k-means did not settle in {max_iterations} passes")


def _squared_distances(feature_cols: Sequence[str], centres: np.ndarray) -> Column:
    def squared_distance_to(centre: list[float]) -> Column:
        offsets = [
            F.col(name) - coordinate for name, coordinate in zip(feature_cols, centre)
        ]
        return sum(offset * offset for offset in offsets)

    return F.array(*map(squared_distance_to, centres.tolist()))


def _aggregate_to_lattice(points: DataFrame, feature_cols: Sequence[str]) -> np.ndarray:
    """Return one row per occupied lattice cell: its point count, then its mean coordinates."""
    extent = F.greatest(
        *(F.max(name) - F.min(name) for name in feature_cols), F.lit(0.0)
    )
    cell_size = (points.agg(extent).first()[0] or 1.0) / 15
    summary = F.array(extent, F.count("*"), *map(F.avg, feature_cols)).alias("summary")
    for _ in range(_MAX_REFINEMENTS):
        rows = (
            points.groupBy(*(F.rint(F.col(name) / cell_size) for name in feature_cols))
            .agg(summary)
            .collect()
        )
        cells = np.array(sorted(row.summary for row in rows)).reshape(
            -1, len(feature_cols) + 2
        )
        all_extents_zero = not cells[:, 0].any()
        if len(cells) >= MIN_LATTICE_CELLS or all_extents_zero:
            break
        cell_size /= 4
    return cells[:, 1:]


def _weighted_kmeans(
    cells: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means++ on the lattice until convergence and return the cost and centres."""

    def squared_distances_to(centres: np.ndarray) -> np.ndarray:
        return sum(
            (coords - centre_coords[:, None]) ** 2
            for coords, centre_coords in zip(cells.T, centres.T)
        )

    centres, sampling_weights = cells[:0], weights
    while len(centres) < k and sampling_weights.any():
        centres = np.vstack(
            [centres, rng.choice(cells, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances_to(centres).min(axis=0)

    cost = np.inf
    while True:
        distances = squared_distances_to(centres)
        previous_cost = cost
        cost = (weights * distances.min(axis=0)).sum()
        if cost >= previous_cost * (1 - _CONVERGENCE_TOLERANCE):
            return cost, centres
        labels = distances.argmin(axis=0)
        for label in np.unique(labels):
            centres[label] = np.average(
                cells[labels == label], 0, weights[labels == label]
            )
