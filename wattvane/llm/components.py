"""Connected components by iterative graph contraction, each labelled with its smallest id.

Each iteration partitions the edges by the lower salted hash of their two endpoints. A task merges
its edges into star graphs. A node that belongs to several stars adds edges between their roots, and
those edges form the contracted graph for the next iteration. The salt changes every iteration, so
even a long chain converges in a logarithmic number of iterations.
"""

from collections.abc import Iterable, Iterator
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattvane.storage import materialize

_BATCHES_PER_MERGE = 64


def unite(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union each ``a[i]`` with ``b[i]`` and return every node's root, the smallest in its set."""
    while (disjoint := roots[a] != roots[b]).any():
        a = roots[a[disjoint]]
        b = roots[b[disjoint]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def union_components(edges: DataFrame) -> DataFrame:
    """Return the ``component_id`` of each node ``id`` in ``edges`` (long columns ``a``, ``b``)."""
    levels = []
    for salt in map(F.lit, count()):
        partition_key = F.least(F.xxhash64("a", salt), F.xxhash64("b", salt)).alias(
            "meeting"
        )
        # Correctness does not require co-locating a key's edges, so skewed partitions may be split.
        rebalanced = edges.select("a", "b", partition_key).hint("rebalance", "meeting")
        # Sort for determinism, so that a retried task merges the same edges together.
        sorted_edges = rebalanced.sortWithinPartitions("meeting", "a", "b")
        stars = sorted_edges.mapInArrow(_to_star_edges, "id LONG, root LONG")
        level = materialize(
            stars.groupBy("id").agg(F.collect_set("root").alias("roots"))
        )
        levels.append(level.select("id", F.array_min("roots").alias("component_id")))
        root_edges = level.select(
            F.array_min("roots").alias("a"), F.explode("roots").alias("b")
        )
        edges = root_edges.where(F.col("a") != F.col("b"))
        if edges.isEmpty():
            break

    labels = levels.pop()
    for level in reversed(levels):
        joined = level.join(
            labels.toDF("component_id", "above"), "component_id", "left"
        )
        labels = joined.select(
            "id", F.coalesce("above", "component_id").alias("component_id")
        )
    return labels


def connected_components(df: DataFrame, id_column: str, labels: DataFrame) -> DataFrame:
    """Add ``component_id`` and ``kept`` columns. Unlabelled rows become singleton components."""
    labelled = df.join(labels.withColumnRenamed("id", id_column), id_column, "left")
    labelled = labelled.withColumn(
        "component_id", F.coalesce("component_id", id_column)
    )
    return labelled.withColumn(
        "kept", F.col("component_id").eqNullSafe(F.col(id_column))
    )


def _to_star_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, _BATCHES_PER_MERGE):
        edges = pa.concat_batches(chunk)
        ids, endpoints = np.unique(
            np.concatenate([edges["a"], edges["b"]]), return_inverse=True
        )
        roots = unite(np.arange(len(ids)), *endpoints.reshape(2, -1))
        yield pa.record_batch({"id": ids, "root": ids[roots]})
