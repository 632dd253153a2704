"""Exact k-nearest-neighbour search on the sphere using equi-joins, with no distance limit.

Candidates are sorted along a Z-order curve and packed into a tree of bounding boxes with
``FAN_OUT`` children per node. Each query point descends the tree, one join per level, pruning boxes
that cannot contain its nearest neighbours. Boxes are split by row count rather than area, so dense
and sparse regions cost about the same, and no search radius is needed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattvane.functions.geo import (
    bounding_box,
    great_circle_km,
    unit_vector,
    vector_length,
    z_order,
)
from wattvane.functions.numbers import floor_div, is_finite
from wattvane.operators.ranking import with_row_index
from wattvane.session import repartition_for_compute

FAN_OUT = 16

# Each box is about 100 bytes. Levels with more boxes than this use a shuffle join.
MAX_BROADCAST_BOXES = 100_000

# Unit-sphere distance (a few micrometres on Earth), so floating-point error never prunes a tie.
_DISTANCE_TOLERANCE = 1e-12


def knn_join(
    points: DataFrame,
    candidates: DataFrame,
    tie_break: Sequence[str],
    k: int = 1,
    within: Sequence[str] = (),
) -> DataFrame:
    """Find the ``k`` nearest candidates for each distinct location in ``points``.

    Both inputs must have ``lat`` and ``lon``; rows with non-finite coordinates are ignored.
    Equidistant candidates are ordered by their ``tie_break`` columns. If ``within`` is given, only
    candidates that match the point on those columns are considered.

    Returns the ``within`` columns, the point's ``lat`` and ``lon``, the full candidate row as the
    struct ``match``, and ``distance_km``. Join it back on ``within``, ``lat`` and ``lon``.
    """
    location_cols = [*within, "lat", "lon"]
    leaves = _index_candidates(candidates, tie_break, k, within)
    n_groups = F.count_distinct(*within) if within else F.lit(1)
    n_leaves, n_groups = leaves.agg(F.count("*"), n_groups).first()

    span = 1
    while span * FAN_OUT < n_leaves:
        span *= FAN_OUT
    top_box_ids = F.sequence(F.lit(0).cast("long"), F.lit(max(n_leaves - 1, 0) // span))
    # Spark does not reuse partitioning on floating-point columns, so partition by their hash,
    # which the window functions at every level can reuse.
    locations = points.where(is_finite("lat", "lon")).select(*location_cols).distinct()
    locations = repartition_for_compute(
        locations.withColumn("place_hash", F.xxhash64(*location_cols)), "place_hash"
    )
    frontier = locations.withColumns(unit_vector()).withColumn(
        "link", F.explode(top_box_ids)
    )

    # The join key is the box's own id at the top level, and its parent's id at lower levels.
    join_key_span = span
    while span > 1:
        boxes = _build_bounding_boxes(leaves, within, span, join_key_span)
        if n_leaves // span + n_groups <= MAX_BROADCAST_BOXES:
            boxes = F.broadcast(boxes)
        frontier = _prune_boxes(
            frontier.join(boxes, [*within, "link"]), ["place_hash", *location_cols], k
        )
        join_key_span, span = span, span // FAN_OUT

    matches = leaves.select(*within, _box_id(join_key_span).alias("link"), "match")
    tie_break_cols = [F.col("match")[name] for name in tie_break]
    distance_window = Window.partitionBy("place_hash", *location_cols).orderBy(
        "distance_km", *tie_break_cols
    )
    return (
        frontier.join(matches, [*within, "link"])
        .withColumn(
            "distance_km", great_circle_km("lat", "lon", "match.lat", "match.lon")
        )
        .withColumn("rank", F.row_number().over(distance_window))
        .where(F.col("rank") <= k)
        .select(*location_cols, "match", "distance_km")
    )


def knn_self_join(points: DataFrame, key: str, k: int) -> DataFrame:
    """Return (``key``, ``neighbour``) key pairs for each point's ``k`` nearest other points."""
    matches = knn_join(points, points, tie_break=[key], k=k + 1)
    distance_window = Window.partitionBy(key).orderBy("distance_km", "neighbour")
    return (
        points.join(matches, ["lat", "lon"])
        .withColumn("neighbour", F.col("match")[key])
        .where(F.col("neighbour") != F.col(key))
        .withColumn("rank", F.row_number().over(distance_window))
        .where(F.col("rank") <= k)
        .select(key, "neighbour")
    )


def _index_candidates(
    candidates: DataFrame, tie_break: Sequence[str], k: int, within: Sequence[str]
) -> DataFrame:
    """Index candidates in Z-order, keeping the top ``k`` per location since no others can match."""
    # Spark also applies the row_number limit map-side, so a dense location does not cause skew.
    location_window = Window.partitionBy(*within, "lat", "lon").orderBy(*tie_break)
    top_candidates = (
        candidates.where(is_finite("lat", "lon"))
        .withColumn("rank", F.row_number().over(location_window))
        .where(F.col("rank") <= k)
        .select(
            *within,
            F.struct(*candidates.columns).alias("match"),
            z_order().alias("curve"),
        )
        .withColumns(unit_vector("match.lat", "match.lon"))
    )
    return with_row_index(top_candidates, *within, "curve")


def _box_id(span: int) -> Column:
    return floor_div(F.col("position"), span)


def _build_bounding_boxes(
    leaves: DataFrame, within: Sequence[str], span: int, join_key_span: int
) -> DataFrame:
    """Compute the bounding box and middle member of every ``span`` consecutive candidates."""
    midpoint_offset = F.abs(4 * (F.col("position") % span) - 2 * span + 1)
    return leaves.groupBy(
        *within, _box_id(join_key_span).alias("link"), _box_id(span).alias("box")
    ).agg(
        *bounding_box(),
        *(F.min_by(axis, midpoint_offset).alias(f"member_{axis}") for axis in "xyz"),
    )


def _prune_boxes(point_box_pairs: DataFrame, place: Sequence[str], k: int) -> DataFrame:
    """Drop boxes that are farther from the query point than its k-th nearest known candidate."""
    member_distance = vector_length(
        *(F.col(axis) - F.col(f"member_{axis}") for axis in "xyz")
    )
    box_distance = vector_length(
        *(
            F.col(axis) - F.least(F.greatest(axis, f"min_{axis}"), f"max_{axis}")
            for axis in "xyz"
        )
    )
    distance_window = (
        Window.partitionBy(*place)
        .orderBy("to_member")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        point_box_pairs.select(
            *place,
            *"xyz",
            "box",
            member_distance.alias("to_member"),
            box_distance.alias("to_box"),
        )
        .withColumn("enough", F.nth_value("to_member", k).over(distance_window))
        .where(
            F.col("enough").isNull()
            | (F.col("to_box") <= F.col("enough") + _DISTANCE_TOLERANCE)
        )
        .select(*place, *"xyz", F.col("box").alias("link"))
    )
