"""Find connected components within groups without enumerating all pairs or collecting a group.

A group that fits in one block is processed by a single task, which emits only a spanning forest.
Larger groups are hash-partitioned into blocks, with a few seed members replicated to every block.
Members connected to the largest seed cluster are marked ``settled``: they are known to be
connected across blocks and are not compared with each other again. The remaining members are
compared with the whole group, one tile (pair of blocks) at a time, so no connection is missed.
A large group of near-duplicates therefore costs about one comparison per member.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattvane.llm.batches import map_groups, concat_ranges, run_start_mask, to_numpy
from wattvane.llm.components import unite
from wattvane.operators.joins import broadcast_if_small, lookup_join
from wattvane.storage import materialize

TILE_KEYS = ("low", "high")

_NUM_SEEDS = 16
_PAIR_BATCH_SIZE = 1 << 14

# Takes two arrays of row indices and returns a boolean mask of the matching pairs.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


def spanning_links(
    members: DataFrame,
    group: str,
    make_test: Callable[[pa.RecordBatch], PairPredicate],
    capacity: int,
) -> DataFrame:
    """Return edges ``(a, b)`` that span the connected components within each group.

    ``members`` must contain the long column named by ``group``, ``id``, ``weight`` and any columns
    that ``make_test`` reads. Each block's total weight is about ``capacity``, excluding seeds.
    """

    def find_block_edges(
        batch: pa.RecordBatch, block_ids: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        is_match = make_test(batch)
        rows = np.arange(len(batch))
        seed_rows = rows[to_numpy(batch["is_seed"])]
        roots = _union_linked_rows(rows, seed_rows, block_ids, is_match)
        largest_cluster_roots = _largest_clusters(roots[seed_rows], block_ids)
        roots = _union_linked_rows(roots, rows, block_ids, is_match)
        is_settled = np.isin(roots, roots[largest_cluster_roots])
        ids = batch["id"]
        edges = {
            group: batch[group],
            "a": ids,
            "b": ids.take(roots),
            "settled": is_settled,
        }
        yield pa.record_batch(edges).filter(is_settled | (roots != rows))

    def find_tile_edges(
        batch: pa.RecordBatch, tile_ids: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        is_match = make_test(batch)
        rows = np.arange(len(batch))
        block_ids, low, high = (
            batch[name].to_numpy() for name in ("block", "low", "high")
        )

        def is_match_in_tile(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            mask = (block_ids[a] != block_ids[b]) | (low[a] == high[a])
            mask[mask] = is_match(a[mask], b[mask])
            return mask

        settled_rows = rows[to_numpy(batch["settled"])]
        same_tile = tile_ids[settled_rows[:-1]] == tile_ids[settled_rows[1:]]
        initial_roots = unite(
            rows, settled_rows[:-1][same_tile], settled_rows[1:][same_tile]
        )
        roots = _union_linked_rows(initial_roots, rows, tile_ids, is_match_in_tile)
        edges = pa.record_batch({"a": batch["id"], "b": batch["id"].take(roots)})
        yield edges.filter((roots != rows) & (initial_roots == rows))

    large_groups_df = broadcast_if_small(
        members.groupBy(group)
        .agg(
            _block_count(F.col("weight"), capacity).alias("n_blocks"),
            F.count("*").alias("n_members"),
        )
        .where((F.col("n_blocks") > 1) & (F.col("n_members") > _NUM_SEEDS))
    )
    blocks_df = _assign_seeded_blocks(members.join(large_groups_df, group, "left"))
    schema = f"{group} LONG, a LONG, b LONG, settled BOOLEAN"
    block_edges_df = materialize(
        map_groups(blocks_df, (group, "block"), find_block_edges, schema, ["id"])
    )
    if large_groups_df.isEmpty():
        return block_edges_df.select("a", "b")

    settled_df = (
        block_edges_df.where("settled")
        .select(group, F.col("a").alias("id"), "settled")
        .distinct()
    )
    large_group_members_df = members.join(large_groups_df, group, "left_semi").join(
        settled_df, [group, "id"], "left"
    )
    tiles_df = assign_tiles(
        large_group_members_df.fillna(False, ["settled"]), group, capacity
    )
    tile_edges_df = map_groups(
        tiles_df, (group, *TILE_KEYS), find_tile_edges, "a LONG, b LONG", ["id"]
    )
    return block_edges_df.select("a", "b").union(tile_edges_df)


def assign_tiles(members: DataFrame, group: str, capacity: int) -> DataFrame:
    """Assign members to tiles so that each pair is compared once, unless both are ``settled``.

    Adds the member's own ``block`` and the block pair ``(low, high)`` of each of its tiles.
    """
    is_settled = F.col("settled")
    weight = F.col("weight")
    block_counts_df = members.groupBy(group).agg(
        _block_count(F.when(~is_settled, weight), capacity).alias("n_open"),
        _block_count(F.when(is_settled, weight), capacity).alias("n_settled"),
    )
    n_open = F.col("n_open")
    n_settled = F.col("n_settled")
    block_id = F.when(is_settled, n_open + _hash_bucket(n_settled)).otherwise(
        _hash_bucket(n_open)
    )
    partner_blocks = F.sequence(
        F.lit(0), F.when(is_settled, n_open).otherwise(n_open + n_settled) - 1
    )
    return (
        lookup_join(members, block_counts_df.where(n_open > 0), [group])
        .withColumn("block", block_id)
        .withColumn("partner", F.explode(partner_blocks))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .drop("n_open", "n_settled", "partner")
    )


def _block_count(weight: Column, capacity: int) -> Column:
    return F.ceil(F.coalesce(F.sum(weight), F.lit(0)) / capacity)


def _hash_bucket(n_buckets: Column) -> Column:
    return F.pmod(F.xxhash64("id"), n_buckets)


def _assign_seeded_blocks(members: DataFrame) -> DataFrame:
    is_seed = F.coalesce(
        _hash_bucket(F.ceil(F.col("n_members") / _NUM_SEEDS)) == 0, F.lit(False)
    )
    hashed_block = F.array(F.coalesce(_hash_bucket(F.col("n_blocks")), F.lit(0)))
    block_ids = F.when(is_seed, F.sequence(F.lit(0), F.col("n_blocks") - 1)).otherwise(
        hashed_block
    )
    blocks_df = members.withColumn("is_seed", is_seed).withColumn(
        "block", F.explode(block_ids)
    )
    return blocks_df.drop("n_blocks", "n_members")


def _largest_clusters(roots: np.ndarray, block_ids: np.ndarray) -> np.ndarray:
    """Return the most frequent root in each block, breaking ties by lowest index."""
    roots, sizes = np.unique(roots, return_counts=True)
    roots = roots[np.lexsort((-sizes, block_ids[roots]))]
    return roots[run_start_mask(block_ids[roots])]


def _union_linked_rows(
    roots: np.ndarray, rows: np.ndarray, block_ids: np.ndarray, is_match: PairPredicate
) -> np.ndarray:
    """Union matching ``rows`` within each block, skipping pairs already in the same component.

    Pairs are compared in order of increasing row offset, so most of a cluster is merged within
    the first few comparisons per row.
    """
    positions = np.arange(len(rows))
    max_offsets = (
        np.searchsorted(block_ids[rows], block_ids[rows], "right") - positions - 1
    )
    offset = 1
    while len(positions := positions[max_offsets[positions] >= offset]):
        window_size = max(1, min(offset, _PAIR_BATCH_SIZE // len(positions)))
        counts = np.minimum(max_offsets[positions] - offset + 1, window_size)
        a = np.repeat(rows[positions], counts)
        b = rows[concat_ranges(positions + offset, counts)]
        is_disconnected = roots[a] != roots[b]
        a, b = a[is_disconnected], b[is_disconnected]
        match_mask = is_match(a, b)
        roots = unite(roots, a[match_mask], b[match_mask])
        offset += window_size
    return roots
