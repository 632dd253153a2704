"""Resample sources to target weights using Poisson sampling with replacement.

A document's expected copy count is its source's sampling rate: the target character count divided
by the actual character count. Counts are drawn by evaluating the inverse Poisson CDF at a hash of
the document id, so they are deterministic across partitionings and task retries.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattvane.operators.joins import broadcast_if_small
from wattvane.storage import materialize

_RANDOM_BITS = 53
# Beyond this many standard deviations, the tail probability is far below the sampling resolution.
_TAIL_DEVIATIONS = 12


def compute_source_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Compute ``chars``, ``target_share`` and the sampling ``rate`` for each ``source``.

    ``weights`` are relative, and unlisted sources get zero weight. By default, a source's weight
    is its size to the power ``1 / temperature``, which upsamples small sources. The mix targets
    ``epochs`` times the input character count. Null is treated as a separate source, keyed by
    ``None``. Sources with no text get zero weight, and their share is redistributed to the others.
    """
    values_to_validate = [epochs, *(weights or {}).values()]
    if not temperature > 0 or not all(
        0 <= value < math.inf for value in values_to_validate
    ):
        raise ValueError(
            "weights and epochs must not be negative, and temperature must be positive"
        )
    chars = F.coalesce(F.sum(F.length("text")), F.lit(0)).alias("chars")
    weight = (
        F.pow("chars", 1 / temperature)
        if weights is None
        else _configured_weight(weights)
    )
    source_stats = materialize(
        docs.groupBy("source")
        .agg(chars)
        .withColumn("weight", F.when(F.col("chars") > 0, weight).otherwise(0.0))
    )
    total_chars, total_weight = source_stats.agg(
        F.sum("chars"), F.sum("weight")
    ).first()
    share = F.col("weight") / (total_weight or 1.0)
    rate = share * (epochs * (total_chars or 0)) / F.greatest("chars", F.lit(1))
    return source_stats.select(
        "source", "chars", share.alias("target_share"), rate.alias("rate")
    )


def _configured_weight(weights: Mapping[str | None, float]) -> Column:
    entries = [
        (name, float(weight)) for name, weight in weights.items() if name is not None
    ]
    weight_map = F.create_map(*map(F.lit, chain.from_iterable(entries))).cast(
        "map<string, double>"
    )
    return F.when(F.col("source").isNull(), float(weights.get(None, 0))).otherwise(
        F.coalesce(F.try_element_at(weight_map, "source"), F.lit(0.0))
    )


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Resample documents at the ``rate`` of their ``source`` and shuffle the result globally.

    Returns the columns of ``docs`` plus ``rate``, ``n_copies``, ``copy_no`` (0-based) and
    ``shuffle_key``, sorted by ``shuffle_key``. Existing columns with those names are replaced.

    Documents sampled zero times, or whose source has no rate, are dropped. Null and empty texts
    are sampled normally. Rows with the same ``doc_id`` get the same random draw and are adjacent
    in the output; rows with a null id are hashed by text. Empty input returns no rows.
    """
    cdf_tables = rates.select(
        F.col("source").cast("string"), F.col("rate").cast("double")
    )
    cdf_tables = cdf_tables.where(F.col("rate") > 0).mapInArrow(
        _with_poisson_cdf,
        "source STRING, rate DOUBLE, least LONG, cumulative ARRAY<DOUBLE>",
    )
    with_rates = docs.select(F.struct("*").alias("doc")).join(
        broadcast_if_small(cdf_tables), F.col("doc.source").eqNullSafe(F.col("source"))
    )
    hash_cols = ("doc.doc_id", F.when(F.col("doc.doc_id").isNull(), F.col("doc.text")))
    random_bits = F.shiftrightunsigned(
        F.xxhash64(*hash_cols, F.lit(seed)), 64 - _RANDOM_BITS
    )
    with_draws = with_rates.withColumn("draw", random_bits / float(2**_RANDOM_BITS))
    n_copies = F.col("least") + F.size(
        F.filter("cumulative", lambda p: p <= F.col("draw"))
    )
    with_counts = with_draws.select("doc", "rate", n_copies.alias("n_copies"))
    copy_indices = F.when(
        F.col("n_copies") > 0, F.sequence(F.lit(0), F.col("n_copies") - 1)
    )
    copies = with_counts.withColumn("copy_no", F.explode(copy_indices)).withColumn(
        "shuffle_key", F.xxhash64(*hash_cols, "copy_no", F.lit(seed))
    )
    new_cols = copies.columns[1:]
    doc_cols = [
        F.col("doc")[c].alias(c) for c in docs.columns if c.lower() not in new_cols
    ]
    # Break ties by input partition id so a heavily duplicated doc_id does not skew the sort.
    return copies.select(*doc_cols, *new_cols).orderBy(
        "shuffle_key", F.spark_partition_id()
    )


def poisson_table(rate: float) -> tuple[int, np.ndarray]:
    """Return the minimum count that can be sampled and the Poisson CDF starting at that count.

    Probabilities are built from successive ratios in log space to avoid underflow at large rates.
    """
    half_width = _TAIL_DEVIATIONS * (math.sqrt(rate) + 1)
    min_count = max(0, math.floor(rate - half_width))
    log_ratios = math.log(rate) - np.log(
        np.arange(min_count + 1, math.ceil(rate + half_width) + 1)
    )
    log_weights = np.concatenate([[0.0], np.cumsum(log_ratios)])
    cumulative = np.cumsum(np.exp(log_weights - log_weights.max()))
    return min_count, cumulative / cumulative[-1]


def _with_poisson_cdf(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        min_counts, cdfs = zip(*map(poisson_table, batch["rate"].to_pylist()))
        yield batch.append_column("least", pa.array(min_counts)).append_column(
            "cumulative", pa.array(cdfs)
        )
