"""Single-linkage clustering of locations without enumerating all nearby pairs.

Space is divided into a grid of cubes small enough that all locations in a cube are connected. This
reduces the problem to finding edges between cubes, and each cube has a fixed number of neighbours
regardless of point density.
"""

import math
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattvane.functions.geo import (
    EARTH_RADIUS_KM,
    bounding_box,
    great_circle_km,
    unit_vector,
    vector_length,
)
from wattvane.functions.numbers import is_finite
from wattvane.operators.components import connected_components
from wattvane.operators.nearest import knn_join
from wattvane.storage import materialize

# A cube's three indexes are packed into one long, which limits how small cubes can be.
_CUBES_PER_AXIS = 2**21
MIN_RADIUS_KM = 0.02

_DISTANCE_TOLERANCE = 1e-9


def cluster_by_proximity(points: DataFrame, radius_km: float) -> DataFrame:
    """Assign a cluster id, ``group``, to each distinct finite (``lat``, ``lon``) pair.

    Two locations are in the same cluster if a path connects them with no hop over ``radius_km``.
    """
    if not MIN_RADIUS_KM <= radius_km <= math.pi * EARTH_RADIUS_KM:
        raise ValueError(f"radius_km must be from {MIN_RADIUS_KM} to half the globe")
    chord_length = 2 * math.sin(radius_km / EARTH_RADIUS_KM / 2)
    cube_id = _position_to_cube_id(
        side=chord_length / math.sqrt(3) * (1 - _DISTANCE_TOLERANCE)
    )
    locations = points.where(is_finite("lat", "lon")).select("lat", "lon").distinct()
    locations = locations.withColumn("cube", cube_id)

    # Comparing one representative point per cube finds most edges. Only cube pairs that are
    # still in different components need an exact nearest-neighbour search.
    pairs = materialize(_candidate_cube_pairs(locations, chord_length))
    edges = pairs.where(F.col("member_km") <= radius_km).select("a", "b")
    labels = connected_components(edges)
    pairs = _with_component(
        _with_component(pairs, labels, "a", "group_a"), labels, "b", "group_b"
    )
    unresolved_pairs = pairs.where(F.col("group_a") != F.col("group_b")).select(
        "a", "b"
    )
    if not unresolved_pairs.isEmpty():
        extra_edges = _nearest_cross_cube_distances(
            locations, materialize(unresolved_pairs)
        )
        extra_edges = extra_edges.where(F.col("distance_km") <= radius_km).select(
            cube_id.alias("a"), "b"
        )
        labels = connected_components(edges.unionByName(extra_edges))
    return _with_component(locations, labels, "cube", "group").select(
        "lat", "lon", "group"
    )


def _encode_cube_id(i, j, k):
    return (i * _CUBES_PER_AXIS + j) * _CUBES_PER_AXIS + k


def _position_to_cube_id(side: float) -> Column:
    return _encode_cube_id(
        *(F.floor(coordinate / side) for coordinate in unit_vector().values())
    )


def _candidate_cube_pairs(locations: DataFrame, chord_length: float) -> DataFrame:
    """Find cube pairs ``a`` < ``b`` that may be connected, with their representatives' distance."""
    cubes = (
        locations.withColumns(unit_vector())
        .groupBy("cube")
        .agg(
            F.struct(
                *bounding_box(), F.min(F.struct("lat", "lon")).alias("member")
            ).alias("box")
        )
    )
    id_deltas = [
        delta
        for offset in product(range(-2, 3), repeat=3)
        if (delta := _encode_cube_id(*offset)) > 0
    ]
    left = cubes.withColumn("step", F.explode(F.lit(id_deltas))).select(
        F.col("cube").alias("a"), (F.col("cube") + F.col("step")).alias("b"), "box"
    )
    right = cubes.select(F.col("cube").alias("b"), F.col("box").alias("other"))

    def axis_gap(axis: str) -> Column:
        overlap_start = F.greatest(f"box.min_{axis}", f"other.min_{axis}")
        overlap_end = F.least(f"box.max_{axis}", f"other.max_{axis}")
        return F.greatest(overlap_start - overlap_end, F.lit(0.0))

    member_coords = (
        "box.member.lat",
        "box.member.lon",
        "other.member.lat",
        "other.member.lon",
    )
    return (
        left.join(right, "b")
        .where(
            vector_length(*map(axis_gap, "xyz"))
            <= chord_length * (1 + _DISTANCE_TOLERANCE)
        )
        .select("a", "b", great_circle_km(*member_coords).alias("member_km"))
    )


def _nearest_cross_cube_distances(locations: DataFrame, pairs: DataFrame) -> DataFrame:
    """For each cube pair, find the distance from every location in ``a`` to the nearest in ``b``."""
    query_points = locations.withColumnRenamed("cube", "a").join(pairs, "a")
    candidates = locations.withColumnRenamed("cube", "b").join(pairs, "b", "left_semi")
    return knn_join(query_points, candidates, tie_break=["lat", "lon"], within=["b"])


def _with_component(
    df: DataFrame, labels: DataFrame, cube_col: str, output_col: str
) -> DataFrame:
    """Add the component id for ``cube_col``, defaulting to the cube's own id if it has no edges."""
    joined = df.join(labels.toDF(cube_col, output_col), cube_col, "left")
    return joined.withColumn(output_col, F.coalesce(output_col, cube_col))
