"""Near-duplicate detection with bottom-k MinHash sketches (the k smallest shingle hashes).

1. Link documents with identical shingle sets and keep one representative per set.
2. Add each document to an inverted index under a few of its sketch values.
3. Within each posting list, estimate similarity from the union of two sketches. Merge pairs that
   may meet the threshold into candidate clusters.
4. Within each cluster, verify pairs with exact Jaccard similarity on the full shingle sets.

There are no false positives. Steps 2 and 3 each miss a pair at the threshold with a probability of
about ``miss_chance``, and far less often for more similar pairs. Posting lists and clusters are
never capped or expanded into all pairs; see ``blocking``.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from wattvane.llm.batches import (
    flatten_bytes,
    to_list_array,
    offsets,
    run_indices,
    concat_ranges,
    slice_by_weight,
    split_text_batches,
)
from wattvane.llm.blocking import PairPredicate, spanning_links
from wattvane.llm.components import union_components, connected_components
from wattvane.llm.corpus import select_id_and_text
from wattvane.llm.shingles import compute_shingle_sets
from wattvane.operators.joins import broadcast_if_small, lookup_join
from wattvane.storage import materialize

_SLICE_BYTES = 1024**2
_SHINGLE_BATCH_SIZE = 1 << 20
# Values in more sketches than this are high-frequency. Each further 4x increase is a new tier.
_HIGH_FREQUENCY_THRESHOLD = 64
# Per-row overhead added to a text's byte size, which also bounds the number of rows in a block.
_ROW_WEIGHT = 4096
_MISSING_CODE = np.iinfo(np.uint16).max


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    min_percent: int = 80,
    sketch_size: int = 64,
    miss_chance: float = 1e-6,
    block_rows: int = 1024,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``min_percent``.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected
    component) and ``kept`` (whether the document has that id) for each row.

    Rows with null text, no words or a null id are never linked and are always kept. Texts are never
    truncated. Rows with the same id form one graph vertex, but each produces an output row. Other
    columns are ignored, and empty input produces empty output.
    """
    if not (0 < min_percent <= 100 and shingle_words > 0 and 0 < sketch_size <= 512):
        raise ValueError(
            "the percentage must be 1 to 100, and the sketch size 1 to 512"
        )
    minhash = BottomK(shingle_words, min_percent, sketch_size, miss_chance)
    texts = select_id_and_text(docs).withColumnRenamed("doc_id", "id")
    sketches = materialize(
        texts.mapInArrow(
            minhash.sketch,
            "id LONG, n_shingles LONG, digest BINARY, values ARRAY<LONG>",
        )
    )
    valid_sketches = sketches.where((F.col("n_shingles") > 0) & F.col("id").isNotNull())
    exact_duplicates = broadcast_if_small(_find_duplicate_shingle_sets(valid_sketches))
    postings = _build_postings(
        valid_sketches.join(exact_duplicates, ["id", "digest"], "left_anti"), minhash
    )

    candidate_edges = spanning_links(
        postings, "value", minhash.estimated_test, block_rows
    )
    clusters = broadcast_if_small(
        union_components(candidate_edges).toDF("id", "cluster")
    )
    weight = F.octet_length("text").cast("long") + _ROW_WEIGHT
    candidates = materialize(texts.join(clusters, "id").withColumn("weight", weight))
    pruned_candidates = _prune_isolated_candidates(candidates, minhash, block_rows)
    edges = spanning_links(
        pruned_candidates, "cluster", minhash.exact_test, block_rows * _ROW_WEIGHT
    )

    labels = union_components(edges.union(exact_duplicates.select("id", "first_id")))
    return connected_components(
        sketches.select(F.col("id").alias("doc_id"), "n_shingles"), "doc_id", labels
    )


def _find_duplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Map each duplicate document to ``first_id``, the smallest id with the same shingle set."""
    duplicate_groups = (
        sketches.groupBy("digest")
        .agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
        .where(F.col("first_id") < F.col("last_id"))
    )
    matched = lookup_join(sketches.select("id", "digest"), duplicate_groups, ["digest"])
    return matched.where(F.col("id") > F.col("first_id")).select(
        "id", "digest", "first_id"
    )


def _build_postings(sketches: DataFrame, minhash: "BottomK") -> DataFrame:
    """Build the inverted index, with one row per indexed ``value`` and document."""
    doc_cols = ("id", "digest", "n_shingles")
    values = sketches.select(*doc_cols, F.explode("values").alias("value"))
    tier = F.ceil(F.log(4.0, F.col("count") / _HIGH_FREQUENCY_THRESHOLD)).alias("tier")
    frequent = (
        values.groupBy("value")
        .count()
        .where(F.col("count") > _HIGH_FREQUENCY_THRESHOLD)
    )
    indexed = materialize(
        values.join(broadcast_if_small(frequent.select("value", tier)), "value", "left")
        .groupBy(*doc_cols)
        .agg(F.collect_set(F.struct("value", F.zeroifnull("tier"))).alias("values"))
        .mapInArrow(
            minhash.post, "id LONG, n_shingles LONG, codes BINARY, lists ARRAY<LONG>"
        )
    )
    value = F.explode("lists").alias("value")
    return indexed.select(value, "id", F.lit(1).alias("weight"), "n_shingles", "codes")


def _prune_isolated_candidates(
    candidates: DataFrame, minhash: "BottomK", block_rows: int
) -> DataFrame:
    """Drop members of large clusters that cannot meet the threshold with any other member.

    A shared passage can produce a huge cluster in which no two members are duplicates. Shingles
    unique to one member lower its similarity to all others, and every other member has at least
    the cluster's minimum number of unique shingles. This gives an upper bound on similarity.
    """
    sizes = candidates.groupBy("cluster").agg(F.count("*").alias("n_members"))
    large_clusters = broadcast_if_small(sizes.where(F.col("n_members") > block_rows))
    if large_clusters.isEmpty():
        return candidates
    member_cols = ["cluster", "member", "n_members", "n_shingles"]
    keyed = candidates.withColumn("member", F.xxhash64("id", "text"))
    schema = ", ".join(f"{name} LONG" for name in (*member_cols, "shingle", "holders"))
    unique_counts = materialize(
        keyed.join(large_clusters, "cluster")
        .select("text", *member_cols[:-1])
        .mapInArrow(minhash.holders, schema)
        .groupBy("shingle")
        .agg(
            F.sum("holders").alias("holders"),
            *(F.min(name).alias(name) for name in member_cols),
        )
        .where(F.col("holders") == 1)
        .groupBy(*member_cols)
        .agg(F.count("*").alias("own"))
    )
    min_unique = (
        F.when(F.count("*") == F.min("n_members"), F.min("own"))
        .otherwise(0)
        .alias("fewest")
    )
    member_stats = lookup_join(
        unique_counts, unique_counts.groupBy("cluster").agg(min_unique), ["cluster"]
    )
    size = F.col("n_shingles")
    is_isolated = 100 * (size - F.col("own")) < minhash.min_percent * (
        size + F.col("fewest")
    )
    isolated = broadcast_if_small(member_stats.where(is_isolated).select("member"))
    return keyed.join(isolated, "member", "left_anti").drop("member")


@dataclass(frozen=True)
class BottomK:
    """Bottom-k MinHash operations that run on Arrow batches in executor tasks."""

    shingle_words: int
    min_percent: int
    k: int
    miss_chance: float

    def sketch(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute the size, digest and ``k`` smallest hash ``values`` of each shingle set."""
        for batch in split_text_batches(batches, _SLICE_BYTES):
            hashes, sizes = compute_shingle_sets(batch["text"], self.shingle_words)
            bounds, sketch_sizes = offsets(sizes), np.minimum(sizes, self.k)
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "n_shingles": sizes,
                    "digest": [
                        xxh3_128_digest(row) for row in np.split(hashes, bounds[1:-1])
                    ],
                    "values": to_list_array(
                        hashes[concat_ranges(bounds[:-1], sketch_sizes)], sketch_sizes
                    ),
                }
            )

    def post(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Select each sketch's posting ``lists`` and quantise it to the ``codes`` stored in them.

        All documents use the same value ordering: rarest frequency tier first, then by hash. This
        prevents boilerplate from putting unrelated documents in the same posting list.
        """
        for batch in batches:
            valid = (
                np.arange(self.k) < batch["values"].value_lengths().to_numpy()[:, None]
            )
            values, tiers = np.full((2, *valid.shape), np.iinfo(np.int64).max)
            values[valid], tiers[valid] = batch["values"].flatten().flatten()

            sorted_values = np.take_along_axis(values, np.lexsort((values, tiers)), 1)
            prefix_lengths = self._lists_needed(
                np.sort(tiers), batch["n_shingles"].to_numpy()
            )
            in_prefix = valid & (np.arange(self.k) < prefix_lengths[:, None])
            index_keys = to_list_array(sorted_values[in_prefix], in_prefix.sum(axis=1))
            codes = [
                row.tobytes()
                for row in np.where(
                    valid, _quantise_hashes(np.sort(values)), _MISSING_CODE
                )
            ]
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "n_shingles": batch["n_shingles"],
                    "codes": codes,
                    "lists": index_keys,
                }
            )

    def _lists_needed(self, tiers: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return the prefix length per sketch that keeps the miss rate within ``miss_chance``.

        A near duplicate is missed if it lacks every prefix value. The number of values it lacks is
        binomial, or has a fixed bound when both sketches contain their full sets. In the worst case
        these are the rarest values, but within a tier their positions are random.
        """
        n_missing = np.arange(self.k + 1)
        miss_probs = np.where(
            (100 * sizes <= self.min_percent * self.k)[:, None],
            n_missing == (sizes * (100 - self.min_percent) // 100)[:, None],
            _binomial_pmf(self.k, 1 - self.min_percent / 100),
        )
        prefix_lengths = np.zeros(len(tiers), np.int64)
        rows = np.arange(len(tiers))
        for pos in range(self.k):
            prefix_lengths[rows] += 1
            remaining_in_tier = (tiers[rows, pos:] == tiers[rows, pos, None]).sum(
                axis=1
            )
            miss_probs = miss_probs * np.clip(
                (n_missing - pos) / remaining_in_tier[:, None], 0, 1
            )
            above_tolerance = miss_probs.sum(axis=1) > self.miss_chance
            rows = rows[above_tolerance]
            miss_probs = miss_probs[above_tolerance]
        return prefix_lengths

    def estimated_test(self, batch: pa.RecordBatch) -> PairPredicate:
        """Return a predicate that accepts pairs whose sketches suggest they may meet the threshold.

        Below the smaller of their maximum hashes, the two sketches form a uniform sample of the set
        union. The fraction of that sample present in both estimates the Jaccard similarity.
        """
        codes = flatten_bytes(batch["codes"])[0].view(np.uint16).reshape(-1, self.k)
        sizes = batch["n_shingles"].to_numpy()
        cdfs = (
            _binomial_pmf(n, self.min_percent / 100).cumsum()
            for n in range(2 * self.k + 1)
        )
        min_overlap = np.array([np.searchsorted(cdf, self.miss_chance) for cdf in cdfs])

        def is_candidate_pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            passed = self._reaches(
                np.minimum(sizes[a], sizes[b]), np.maximum(sizes[a], sizes[b])
            )
            codes_a = codes[a[passed]]
            codes_b = codes[b[passed]]
            cutoff = np.minimum(codes_a[:, -1], codes_b[:, -1])
            merged = np.sort(np.hstack([codes_a, codes_b]).astype(np.int32), axis=1)
            sampled = merged < cutoff[:, None]
            overlap = np.count_nonzero(
                (merged[:, 1:] == merged[:, :-1]) & sampled[:, 1:], axis=1
            )
            union = np.count_nonzero(sampled, axis=1) - overlap
            passed[passed] = np.where(
                cutoff == _MISSING_CODE,
                self._reaches(overlap, union),
                overlap >= min_overlap[union],
            )
            return passed

        return is_candidate_pair

    def holders(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count texts per batch and ``shingle``, with the columns and set size of one such text."""
        for batch in split_text_batches(batches, _SLICE_BYTES):
            hashes, sizes = compute_shingle_sets(batch["text"], self.shingle_words)
            shingles, first_idx, doc_freqs = np.unique(
                hashes, return_index=True, return_counts=True
            )
            row = run_indices(sizes)[first_idx]
            columns = {
                name: batch[name].take(row)
                for name in batch.schema.names
                if name != "text"
            }
            counts = {
                "n_shingles": sizes[row],
                "shingle": shingles,
                "holders": doc_freqs,
            }
            yield pa.record_batch(columns | counts)

    def exact_test(self, batch: pa.RecordBatch) -> PairPredicate:
        """Return a predicate that checks exact Jaccard similarity against the threshold."""
        chunks = split_text_batches([batch], _SLICE_BYTES)
        shingle_sets = [
            compute_shingle_sets(chunk["text"], self.shingle_words) for chunk in chunks
        ]
        hashes, sizes = map(np.concatenate, zip(*shingle_sets))
        vocab, shingle_ids = np.unique(hashes, return_inverse=True)
        # Encode each (row, shingle) as a sorted key so membership checks can use binary search.
        keys = np.append(
            run_indices(sizes) * len(vocab) + shingle_ids, np.iinfo(np.int64).max
        )
        starts = offsets(sizes)
        # Only shingles that occur in multiple documents in this batch can contribute to an overlap.
        doc_ids = np.repeat(batch["id"].to_numpy(), sizes)
        doc_by_shingle = np.zeros(len(vocab), np.int64)
        is_shared = np.zeros(len(vocab), bool)
        doc_by_shingle[shingle_ids] = doc_ids
        is_shared[shingle_ids[doc_by_shingle[shingle_ids] != doc_ids]] = True
        shared_counts = np.diff(offsets(is_shared[shingle_ids])[starts])

        def is_near_duplicate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            max_overlap = np.minimum(shared_counts[a], shared_counts[b])
            passed = (max_overlap > 0) & self._reaches(
                max_overlap, sizes[a] + sizes[b] - max_overlap
            )
            a, b = a[passed], b[passed]
            overlap = np.zeros(len(a), np.int64)
            for pair_slice in slice_by_weight(sizes[a], _SHINGLE_BATCH_SIZE):
                counts = sizes[a[pair_slice]]
                probe_keys = shingle_ids[concat_ranges(starts[a[pair_slice]], counts)]
                probe_keys += np.repeat(b[pair_slice] * len(vocab), counts)
                found = keys[np.searchsorted(keys, probe_keys)] == probe_keys
                overlap[pair_slice] = np.diff(offsets(found)[offsets(counts)])
            passed[passed] = self._reaches(overlap, sizes[a] + sizes[b] - overlap)
            return passed

        return is_near_duplicate

    def _reaches(self, overlap: np.ndarray, union: np.ndarray) -> np.ndarray:
        return 100 * overlap >= self.min_percent * union


def _quantise_hashes(values: np.ndarray) -> np.ndarray:
    """Quantise hashes to order-preserving 16-bit float codes. Collisions only raise estimates."""
    exponent_and_mantissa = (
        np.maximum(values, 1).astype(np.float32).view(np.uint32) >> 13
    )
    return (exponent_and_mantissa - (127 << 10)).astype(np.uint16)


def _binomial_pmf(trials: int, probability: float) -> np.ndarray:
    successes = np.arange(trials + 1)
    coefficients = np.cumprod(np.append(1.0, (trials - successes[:-1]) / successes[1:]))
    return (
        coefficients
        * probability**successes
        * (1 - probability) ** (trials - successes)
    )
