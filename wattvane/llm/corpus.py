"""Corpus table access and helpers shared by all corpus operators."""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattvane.llm.batches import limit_arrow_batches, limit_scan_batches
from wattvane.operators.joins import broadcast_if_small
from wattvane.sources.tables import table_path

NUM_FOLDS = 5


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``pages``, ``conversations`` or ``embeddings``."""
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out() -> Column:
    """Check whether ``doc_id`` is in the held-out fold (one of five), never used for training."""
    return F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0


def sanitise_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit(""))).alias(column)


def select_id_and_text(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select only ``doc_id``, ``text`` and ``extra_columns`` to avoid column name collisions.

    Every text operator calls this first, so it also limits the session's scan and Arrow batch
    sizes.
    """
    limit_scan_batches(docs.sparkSession)
    limit_arrow_batches(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), sanitise_text(), *extra_columns)


def sample_per_class(df: DataFrame, label_column: str, size: int) -> DataFrame:
    """Sample up to ``size`` rows per class by ``doc_id`` hash, deduplicated on ``doc_id``.

    Each class is first downsampled to slightly more than ``size`` ids, which bounds the number of
    rows that any task has to rank.
    """
    ids = df.select("doc_id", label_column)
    with_counts = ids.join(
        broadcast_if_small(ids.groupBy(label_column).count()), label_column
    )
    candidates = with_counts.where(
        F.pmod(F.xxhash64("doc_id"), "count") < size + 6 * math.sqrt(size)
    )
    window = Window.partitionBy(label_column).orderBy(F.xxhash64("doc_id"))
    ranked = candidates.distinct().withColumn("rank", F.row_number().over(window))
    sampled_ids = broadcast_if_small(ranked.where(F.col("rank") <= size))
    return df.join(sampled_ids, ["doc_id", label_column], "left_semi").dropDuplicates(
        ["doc_id"]
    )


def aggregate_slot_counts(
    df: DataFrame,
    count_fn: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    n_slots: int,
) -> np.ndarray:
    """Sum the per-partition (``slot``, ``n``) counts from ``count_fn`` into a fixed-size array."""
    sums = (
        df.mapInArrow(count_fn, "slot LONG, n LONG")
        .groupBy("slot")
        .agg(F.sum("n").alias("n"))
    )
    collected = sums.toArrow()
    totals = np.zeros(n_slots, np.int64)
    totals[collected["slot"].to_numpy()] = collected["n"].to_numpy()
    return totals
