"""Near-duplicate embedding detection: block on spherical-cap filters, verify by cosine similarity.

Identical vectors are deduplicated before the search. Embeddings are only shuffled to filter buckets
with several members, and only a spanning forest of the verified links is emitted; see ``blocking``.

Links are then counted exactly within each component. Vectors within half the threshold angle of its
centroid are all linked to each other, so they are counted without pairwise comparison. The rest
are compared with the whole component, one pair of blocks at a time.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattvane.llm.batches import to_list_array, map_groups, run_start_mask
from wattvane.llm.blocking import TILE_KEYS, PairPredicate, spanning_links, assign_tiles
from wattvane.llm.cap_filters import CapFilters
from wattvane.llm.components import union_components, connected_components
from wattvane.llm.vectors import (
    get_count_and_dimension,
    is_valid_vector,
    to_matrix,
    normalize_rows,
)
from wattvane.operators.joins import broadcast_if_small, lookup_join
from wattvane.storage import materialize

_ROW_BATCH_SIZE = 512
_PAIR_BATCH_SIZE = 4096


def find_embedding_duplicates(
    embeddings: DataFrame,
    *,
    min_cosine: float = 0.98,
    false_negative_rate: float = 1e-6,
    block_rows: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Link rows with the same ``label`` and ``embedding`` cosine similarity >= ``min_cosine``.

    Returns, for each row, ``vec_id``, ``n_links`` (to other rows), ``component_id`` (the smallest
    id in its connected component) and ``kept`` (whether that id is its own). There are no false
    positives, and a pair at the threshold is missed with probability ``false_negative_rate``.

    A row is kept with no links if its id or label is null, or its vector is null, zero or has
    non-finite values. Shorter vectors are zero-padded. Repeated rows link to each other like any
    other exact duplicates. Other columns are ignored, and empty input produces empty output.
    """
    if not 0.7 <= min_cosine <= 1:
        raise ValueError(
            "cap filters are for near duplicates, with a cosine of 0.7 to 1"
        )
    is_valid = is_valid_vector() & F.col("label").isNotNull()
    df = embeddings.select(
        F.col("vec_id").cast("long"), F.col("label").cast("string"), "embedding"
    )
    distinct_df = materialize(
        df.where(is_valid)
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    )
    n_vectors, dim = get_count_and_dimension(distinct_df)

    def make_predicate(batch: pa.RecordBatch) -> PairPredicate:
        matrix = to_matrix(batch["embedding"], dim)
        norms = np.linalg.norm(matrix, axis=1)
        labels = batch["label"].dictionary_encode().indices.to_numpy()

        def is_duplicate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            dots = np.empty(len(a))
            for start in range(0, len(a), _PAIR_BATCH_SIZE):
                chunk = slice(start, start + _PAIR_BATCH_SIZE)
                dots[chunk] = np.einsum("ij,ij->i", matrix[a[chunk]], matrix[b[chunk]])
            return (labels[a] == labels[b]) & (
                dots / (norms[a] * norms[b]) >= min_cosine
            )

        return is_duplicate

    filters = CapFilters.design(n_vectors, dim, min_cosine, false_negative_rate, seed)
    links = spanning_links(
        _assign_filter_buckets(distinct_df, filters, dim),
        "filter",
        make_predicate,
        block_rows,
    )
    components = broadcast_if_small(union_components(links).toDF("id", "group"))
    link_counts = _count_links(
        materialize(distinct_df.join(components, "id")), dim, min_cosine, block_rows
    )
    results_by_id = _propagate_to_exact_duplicates(
        df.where(is_valid), distinct_df, link_counts
    )
    return connected_components(df.select("vec_id"), "vec_id", results_by_id).fillna(
        0, ["n_links"]
    )


def _propagate_to_exact_duplicates(
    df: DataFrame, distinct_df: DataFrame, link_counts: DataFrame
) -> DataFrame:
    """Propagate ``n_links`` and ``component_id`` from distinct vectors to every linked ``id``.

    The join key is a 128-bit content hash, which avoids shuffling the vectors again.
    """
    hashes = (F.xxhash64(F.lit(salt), "label", "embedding") for salt in range(2))
    content_hash = F.struct(*hashes).alias("content")
    n_links = (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links")
    results_by_hash = (
        distinct_df.select(content_hash, "id", "copies")
        .join(link_counts, "id", "left")
        .select("content", n_links, F.coalesce("group", "id").alias("component_id"))
        .where(F.col("n_links") > 0)
    )
    return (
        lookup_join(
            df.select(content_hash, F.col("vec_id").alias("id")),
            results_by_hash,
            ["content"],
        )
        .groupBy("id")
        .agg(
            F.max("n_links").alias("n_links"),
            F.min("component_id").alias("component_id"),
        )
    )


def _assign_filter_buckets(
    vectors: DataFrame, filters: CapFilters, dim: int
) -> DataFrame:
    """Return a row per vector and ``filter`` bucket shared with another vector of the same label."""
    broadcast_filters = vectors.sparkSession.sparkContext.broadcast(filters)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROW_BATCH_SIZE):
                chunk = batch[start : start + _ROW_BATCH_SIZE]
                rows, filter_ids = broadcast_filters.value.decode(
                    normalize_rows(to_matrix(chunk["embedding"], dim))
                )
                filter_lists = to_list_array(
                    filter_ids, np.bincount(rows, minlength=len(chunk))
                )
                yield chunk.select(["id", "label"]).append_column(
                    "filters", filter_lists
                )

    decoded = materialize(
        vectors.mapInArrow(decode, "id LONG, label STRING, filters ARRAY<LONG>")
    )
    assignments = decoded.select(
        "id", "label", F.explode("filters").alias("filter")
    ).select("id", F.xxhash64("label", "filter").alias("filter"))
    shared_buckets = assignments.groupBy("filter").count().where(F.col("count") > 1)
    buckets_by_id = (
        lookup_join(assignments, shared_buckets, ["filter"], "left_semi")
        .groupBy("id")
        .agg(F.collect_list("filter").alias("filters"))
    )
    return materialize(vectors.join(buckets_by_id, "id")).select(
        F.explode("filters").alias("filter"),
        "id",
        F.lit(1).alias("weight"),
        "label",
        "embedding",
    )


def _count_links(
    members: DataFrame, dim: int, min_cosine: float, block_rows: int
) -> DataFrame:
    """Count ``links`` per ``id`` and component (``group``), excluding its own exact duplicates."""

    def count_tile_links(
        batch: pa.RecordBatch, tile_ids: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        matrix = to_matrix(batch["embedding"], dim)
        norms = np.linalg.norm(matrix, axis=1)
        link_counts = np.zeros(len(batch), np.int64)
        block, low, high, copies = (
            batch[c].to_numpy() for c in ("block", "low", "high", "copies")
        )
        for rows in np.split(
            np.arange(len(batch)), np.flatnonzero(run_start_mask(tile_ids))[1:]
        ):
            a = rows[block[rows] == low[rows]]
            b = rows[block[rows] == high[rows]]
            is_linked = (
                matrix[a] @ matrix[b].T / np.outer(norms[a], norms[b]) >= min_cosine
            )
            is_linked = (
                np.triu(is_linked, 1) if low[rows[0]] == high[rows[0]] else is_linked
            )
            link_counts[a] += is_linked @ copies[b]
            link_counts[b] += copies[a] @ is_linked
        yield batch.select(["group", "id"]).append_column(
            "links", pa.array(link_counts)
        )

    marked = materialize(_mark_core_settled(members, min_cosine))
    tiled = assign_tiles(marked.withColumn("weight", F.lit(1)), "group", block_rows)
    pairwise_counts = map_groups(
        tiled,
        ("group", *TILE_KEYS),
        count_tile_links,
        "group LONG, id LONG, links LONG",
    )

    core = marked.where("settled")
    core_sizes = core.groupBy("group").agg(F.sum("copies").alias("size"))
    n_core_links = (F.col("size") - F.col("copies")).alias("links")
    implied_counts = lookup_join(core, core_sizes, ["group"]).select(
        "group", "id", n_core_links
    )
    return (
        pairwise_counts.union(implied_counts)
        .groupBy("id", "group")
        .agg(F.sum("links").alias("links"))
    )


def _mark_core_settled(members: DataFrame, min_cosine: float) -> DataFrame:
    def dot(left: str, right: str) -> Column:
        products = F.zip_with(
            left, right, lambda x, y: F.coalesce(x.cast("double") * y, F.lit(0))
        )
        return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)

    members = members.withColumn("norm", F.sqrt(dot("embedding", "embedding")))
    centroids = (
        members.select("group", "norm", F.posexplode("embedding").alias("axis", "x"))
        .groupBy("group", "axis")
        .agg(F.sum(F.try_divide("x", "norm")).alias("x"))
        .groupBy("group")
        .agg(F.sort_array(F.collect_list(F.struct("axis", "x")))["x"].alias("centre"))
    )
    # The epsilon stops rounding error from implying a link that a direct comparison would reject.
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + 1e-9
    dot_threshold = half_angle_cosine * F.col("norm") * F.sqrt(dot("centre", "centre"))
    return lookup_join(members, centroids, ["group"]).select(
        "group",
        "id",
        "copies",
        "embedding",
        (dot("embedding", "centre") > dot_threshold).alias("settled"),
    )
