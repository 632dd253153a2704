"""Approximate nearest neighbour search by Euclidean distance over balanced posting lists.

Each vector is assigned to the posting list of its nearest centroid and replicated to those of
other centroids that are almost as close. A query traverses the centroid graph, probes the lists
within the distance ratio threshold, and computes exact distances to their vectors. Large and hot
lists are split into blocks, so a task holds at most one posting block and one query block.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattvane.llm.batches import to_list_array, map_groups, run_start_mask, to_numpy
from wattvane.llm.centroid_graph import CentroidGraph, iter_row_batches
from wattvane.llm.vectors import (
    get_count_and_dimension,
    is_valid_vector,
    squared_distances,
    to_matrix,
)
from wattvane.operators.joins import broadcast_if_small
from wattvane.storage import materialize


@dataclass(frozen=True)
class VectorIndex:
    """All valid vectors with their posting ``lists``, and the broadcast centroid graph.

    A row is flagged ``spare`` if more than ``k`` identical vectors have smaller ids, since
    tie-breaking means it can never reach the top ``k``.
    """

    rows: DataFrame
    graph: Broadcast
    k: int


def build_index(
    embeddings: DataFrame,
    *,
    k: int = 10,
    recall: float = 0.99,
    list_size: int = 64,
    max_replicas: int = 4,
    sample_size: int = 32_768,
) -> VectorIndex:
    """Build an index over ``vec_id`` and ``embedding`` for ``k``-nearest-neighbour search.

    Centroids are fitted on at most ``sample_size`` vectors. There is one per ``list_size`` rows,
    capped at one sixteenth of the sample size. The distance ratio is calibrated so that searches
    within the sample reach the target ``recall`` relative to brute force.

    Rows are dropped if the id is null or the vector is null, zero or contains non-finite values.
    Shorter vectors are zero-padded. Other columns are ignored.
    """
    vectors = _filter_usable_embeddings(embeddings)
    n_vectors, dim = get_count_and_dimension(vectors)
    copy_no = F.dense_rank().over(Window.partitionBy("embedding").orderBy("vec_id"))
    cutoff_ids = materialize(
        vectors.select(
            "embedding", F.col("vec_id").alias("last_id"), copy_no.alias("copy_no")
        )
        .where(F.col("copy_no") == k + 1)
        .distinct()
    )
    is_spare = F.coalesce(F.col("vec_id") > F.col("last_id"), F.lit(False)).alias(
        "spare"
    )
    flagged = vectors.join(cutoff_ids, "embedding", "left").select(
        "vec_id", "embedding", is_spare
    )

    sample = _sample_vectors(vectors, n_vectors, dim, sample_size)
    graph = CentroidGraph.fit(
        sample, math.ceil(n_vectors / list_size), max_replicas, k, recall
    )
    graph_bc = embeddings.sparkSession.sparkContext.broadcast(graph)

    def assign_lists(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in iter_row_batches(batch)):
            lists = graph_bc.value.assign(to_matrix(block["embedding"], dim))
            yield block.append_column(
                "lists", to_list_array(lists[lists >= 0], (lists >= 0).sum(1))
            )

    return VectorIndex(
        materialize(flagged.mapInArrow(assign_lists, _schema_with_lists(flagged))),
        graph_bc,
        k,
    )


def search(index: VectorIndex, queries: DataFrame, block_rows: int = 1024) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query (``vec_id``, ``embedding``).

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the exact distance in double
    precision. Ties go to the smaller id, and self-matches are excluded. A query returns fewer than
    ``k`` rows only if the index has too few vectors.

    Invalid queries and an empty index return no rows. Both sides are deduplicated.
    """
    graph_bc, k = index.graph, index.k
    queries = _filter_usable_embeddings(queries)
    index_dim = graph_bc.value.centroids.shape[1]
    dim = max(index_dim, get_count_and_dimension(queries)[1])

    def route_queries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in iter_row_batches(batch)):
            probe_mask = graph_bc.value.select(
                to_matrix(block["embedding"], dim)[:, :index_dim], k + 1
            )
            yield block.append_column(
                "lists", to_list_array(probe_mask.nonzero()[1], probe_mask.sum(1))
            )

    probes = materialize(queries.mapInArrow(route_queries, _schema_with_lists(queries)))
    postings = index.rows.where(~F.col("spare")).drop("spare")
    return _nearest_in_lists(postings, probes, k, dim, block_rows)


def measure_recall(
    index: VectorIndex, queries: DataFrame, block_rows: int = 1024
) -> DataFrame:
    """Compute the true neighbour count (``n_true``) and search ``recall`` per ``query_id``.

    Ground truth comes from a blockwise brute-force search. Its cost is O(queries * rows), so limit
    evaluation to a few thousand queries on a large index. Queries that ``search`` drops, or that
    have no neighbour other than themselves, return no row.
    """
    retrieved = search(index, queries, block_rows).select("query_id", "vec_id", "rank")
    inputs = index.rows.select("vec_id", "embedding"), _filter_usable_embeddings(
        queries
    )
    dim = max(get_count_and_dimension(df)[1] for df in inputs)
    postings, probes = (df.withColumn("lists", F.array(F.lit(0))) for df in inputs)
    ground_truth = _nearest_in_lists(postings, probes, index.k, dim, block_rows)
    return (
        ground_truth.drop("rank")
        .join(retrieved, ["query_id", "vec_id"], "left")
        .groupBy("query_id")
        .agg(
            F.count("*").alias("n_true"),
            (F.count("rank") / F.count("*")).alias("recall"),
        )
    )


def _nearest_in_lists(
    postings: DataFrame, probes: DataFrame, k: int, dim: int, block_rows: int
) -> DataFrame:
    """Return the exact ``k`` nearest ``postings`` within each probe's posting lists."""

    def score_tiles(
        batch: pa.RecordBatch, tile_ids: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        matrix = to_matrix(batch["embedding"], dim)
        ids = batch["vec_id"].to_numpy()
        is_query = to_numpy(batch["is_query"])
        partial_results = []
        for rows in np.split(
            np.arange(len(batch)), np.flatnonzero(run_start_mask(tile_ids))[1:]
        ):
            posting_rows = rows[~is_query[rows]]
            posting_rows = posting_rows[
                np.unique(ids[posting_rows], return_index=True)[1]
            ]
            for query_rows in (
                iter_row_batches(rows[is_query[rows]]) if len(posting_rows) else ()
            ):
                query_idx, posting_idx = _candidate_pairs(
                    matrix, query_rows, posting_rows, k + 1
                )
                scores = np.sqrt(
                    np.square(matrix[query_idx] - matrix[posting_idx]).sum(axis=1)
                )
                partial_results.append(
                    _select_top_k(ids[query_idx], ids[posting_idx], scores, k)
                )
        if partial_results:
            top_k = _select_top_k(*map(np.concatenate, zip(*partial_results)), k)
            yield pa.record_batch(top_k, ["query_id", "vec_id", "score"])

    tiled = _assign_search_tiles(postings, probes, block_rows)
    keys = ("list", "posting_block", "query_block")
    candidates = map_groups(
        tiled, keys, score_tiles, "query_id LONG, vec_id LONG, score DOUBLE"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return (
        candidates.groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .where(F.col("rank") <= k)
    )


def _filter_usable_embeddings(embeddings: DataFrame) -> DataFrame:
    return embeddings.where(is_valid_vector()).select(
        F.col("vec_id").cast("long"), "embedding"
    )


def _schema_with_lists(df: DataFrame) -> str:
    return ", ".join(
        [*(f"{name} {dtype}" for name, dtype in df.dtypes), "lists ARRAY<LONG>"]
    )


def _sample_vectors(
    vectors: DataFrame, n_vectors: int, dim: int, size: int
) -> np.ndarray:
    """Sample up to ``size`` vectors by id hash, or return one zero vector if none are sampled."""
    bucket = F.pmod(F.xxhash64("vec_id"), F.lit(max(n_vectors, 1)))
    sample = (
        vectors.where(bucket < 2 * size).orderBy(bucket, "vec_id").limit(size).toArrow()
    )
    if not len(sample):
        return np.zeros((1, dim))
    return to_matrix(sample["embedding"].combine_chunks(), dim)


def _assign_search_tiles(
    postings: DataFrame, probes: DataFrame, block_rows: int
) -> DataFrame:
    """Assign rows to tiles so each query-posting pair within a list appears in exactly one tile."""
    is_query = F.col("is_query")
    combined = postings.withColumn("is_query", F.lit(False)).union(
        probes.withColumn("is_query", F.lit(True))
    )
    entries = combined.withColumn("list", F.explode("lists")).drop("lists")
    block_counts = entries.groupBy("list").agg(
        F.ceil(F.count_if(~is_query) / block_rows).alias("posting_blocks"),
        F.ceil(F.count_if(is_query) / block_rows).alias("query_blocks"),
    )
    active_lists = block_counts.where(F.least("posting_blocks", "query_blocks") > 0)

    def explode_block_ids(count_col: str, replicate: Column) -> Column:
        bucket = F.array(F.pmod(F.xxhash64("vec_id"), count_col))
        return F.explode(
            F.when(replicate, F.sequence(F.lit(0), F.col(count_col) - 1)).otherwise(
                bucket
            )
        )

    return (
        entries.join(broadcast_if_small(active_lists), "list")
        .withColumn("posting_block", explode_block_ids("posting_blocks", is_query))
        .withColumn("query_block", explode_block_ids("query_blocks", ~is_query))
        .drop("posting_blocks", "query_blocks")
    )


def _candidate_pairs(
    matrix: np.ndarray, query_rows: np.ndarray, posting_rows: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return row index pairs that may be in a query's top ``n``, allowing for rounding error."""
    distances = squared_distances(matrix[query_rows], matrix[posting_rows])
    kth = min(n, len(posting_rows)) - 1
    threshold = np.partition(distances, kth)[:, kth]
    threshold += 1e-10 * (threshold + np.square(matrix[query_rows]).sum(axis=1))
    query_idx, posting_idx = np.nonzero(distances <= threshold[:, None])
    return query_rows[query_idx], posting_rows[posting_idx]


def _select_top_k(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> list[np.ndarray]:
    """Return the ``k`` closest pairs per query, excluding duplicates and self-matches."""
    order = np.lexsort((ids, scores, query_ids))
    order = order[
        run_start_mask(query_ids[order], ids[order]) & (query_ids[order] != ids[order])
    ]
    rank = np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order])
    return [column[order[rank < k]] for column in (query_ids, ids, scores)]
