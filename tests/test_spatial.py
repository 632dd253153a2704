"""Test the spatial and graph operators against brute-force implementations."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from tests.support import assert_same_rows
from wattvane.operators import nearest as nearest_module
from wattvane.operators.components import connected_components
from wattvane.operators.nearest import knn_join, knn_self_join
from wattvane.operators.proximity import cluster_by_proximity

POINTS_SCHEMA = "id INT, lat DOUBLE, lon DOUBLE"


def haversine_distances_km(lat: float, lon: float, points: list[tuple]) -> np.ndarray:
    lats, lons = np.radians([point[1:3] for point in points]).T
    lat, lon = math.radians(lat), math.radians(lon)
    sin_half_dlat = np.sin((lats - lat) / 2)
    sin_half_dlon = np.sin((lons - lon) / 2)
    haversine = sin_half_dlat**2 + math.cos(lat) * np.cos(lats) * sin_half_dlon**2
    return 2 * 6371 * np.arcsin(np.sqrt(haversine.clip(0, 1)))


def generate_points(count: int, seed: int) -> list[tuple]:
    """Generate a mix of global, polar, antimeridian, tightly clustered and coincident points."""
    rng = random.Random(seed)
    samplers = (
        lambda: (rng.uniform(-90, 90), rng.uniform(-180, 180)),
        lambda: (rng.uniform(89.9, 90), rng.uniform(-180, 180)),
        lambda: (rng.uniform(60, 61), rng.choice([-1, 1]) * rng.uniform(179.5, 180)),
        lambda: (rng.gauss(55, 0.001), rng.gauss(10, 0.001)),
        lambda: (55.0, 10.0),
    )
    return [(point_id, *rng.choice(samplers)()) for point_id in range(count)]


def clusters_from_labels(assignments) -> set[frozenset]:
    clusters = defaultdict(set)
    for member, label in assignments:
        clusters[label].add(member)
    return set(map(frozenset, clusters.values()))


def clusters_from_edges(nodes, edges) -> set[frozenset]:
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for a, b in edges:
        parent[find_root(a)] = find_root(b)
    return clusters_from_labels((node, find_root(node)) for node in nodes)


@pytest.mark.parametrize(("k", "broadcast_limit"), [(1, 100_000), (4, 0)])
def test_knn_join_matches_brute_force(spark, monkeypatch, k, broadcast_limit):
    monkeypatch.setattr(nearest_module, "MAX_BROADCAST_BOXES", broadcast_limit)
    candidates = generate_points(6000, seed=1)
    points = generate_points(400, seed=2)
    invalid_points = [(-1, math.nan, 1.0), (-2, 1.0, math.inf), (-3, None, 1.0)]

    result_df = knn_join(
        spark.createDataFrame(points + invalid_points, POINTS_SCHEMA),
        spark.createDataFrame(candidates + invalid_points, POINTS_SCHEMA),
        tie_break=["id"],
        k=k,
    )

    expected = []
    for lat, lon in {point[1:] for point in points}:
        dists = haversine_distances_km(lat, lon, candidates)
        expected += [
            (lat, lon, int(i), float(dists[i]))
            for i in dists.argsort(kind="stable")[:k]
        ]
    assert_same_rows(
        result_df.select("lat", "lon", "match.id", "distance_km"), expected
    )


def test_knn_join_matches_only_within_group(spark):
    candidates = [
        (*point, int(math.log2(point[0] + 1)))
        for point in generate_points(1000, seed=3)
    ]
    points = [(*point, point[0] % 12) for point in generate_points(200, seed=4)]
    schema = f"{POINTS_SCHEMA}, day INT"

    result_df = knn_join(
        spark.createDataFrame(points, schema),
        spark.createDataFrame(candidates, schema),
        tie_break=["id"],
        within=["day"],
    )

    expected = []
    for lat, lon, day in {point[1:] for point in points}:
        if group := [candidate for candidate in candidates if candidate[3] == day]:
            expected.append(
                (
                    day,
                    lat,
                    lon,
                    group[haversine_distances_km(lat, lon, group).argmin()][0],
                )
            )
    assert_same_rows(result_df.select("day", "lat", "lon", "match.id"), expected)


def test_knn_join_uses_tie_break_for_equal_distances(spark):
    points_df = spark.createDataFrame([(0, 0.0, 0.0)], POINTS_SCHEMA)
    candidates_df = spark.createDataFrame(
        [(2, 0.0, -1.0), (1, 0.0, 1.0)], POINTS_SCHEMA
    )
    assert knn_join(points_df, candidates_df, ["id"]).first().match.id == 1
    assert knn_join(points_df, candidates_df, ["lon"]).first().match.id == 2


def test_knn_self_join_excludes_self_matches_with_duplicate_coordinates(spark):
    points_df = spark.createDataFrame([(i, 5.0, 5.0) for i in range(4)], POINTS_SCHEMA)
    expected = [(0, 1), (0, 2), (1, 0), (1, 2), (2, 0), (2, 1), (3, 0), (3, 1)]
    assert_same_rows(knn_self_join(points_df, "id", k=2), expected)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(5)
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(-1, -n) for n in range(1, 200)]
        + [(5000, 5000)]
    )
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(200)
    ]

    labels_df = connected_components(spark.createDataFrame(edges, "a LONG, b LONG"))

    non_loop_edges = [(a, b) for a, b in edges if a != b]
    nodes = {node for edge in non_loop_edges for node in edge}
    assert clusters_from_labels(labels_df.collect()) == clusters_from_edges(
        nodes, non_loop_edges
    )


def test_proximity_clusters_match_brute_force(spark):
    rng = random.Random(6)
    # Points are barely dense enough to connect, so clusters depend on single edges between cubes.
    sparse_points = [
        (0, rng.uniform(56, 56.09), rng.uniform(9, 9.16)) for _ in range(1400)
    ]
    antimeridian_points = [(0, 10.0, 179.999), (0, 10.0, -179.999)]
    points = generate_points(1200, seed=7) + sparse_points + antimeridian_points

    clusters_df = cluster_by_proximity(
        spark.createDataFrame(points, POINTS_SCHEMA), radius_km=0.3
    )

    locations = {point[1:] for point in points}
    edges = (
        (location, points[neighbour_idx][1:])
        for location in locations
        for neighbour_idx in np.flatnonzero(
            haversine_distances_km(*location, points) <= 0.3
        )
    )
    actual = clusters_from_labels(
        ((lat, lon), label) for lat, lon, label in clusters_df.collect()
    )
    assert actual == clusters_from_edges(locations, edges)
