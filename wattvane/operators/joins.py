"""Join helpers for cases where Spark's default plan performs poorly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattvane.session import repartition_for_compute
from wattvane.storage import materialize

MAX_BROADCAST_ROWS = 500_000


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to an aggregated lookup table with one row per key.

    Adaptive query execution splits a hot key across tasks only if both sides come directly from a
    shuffle. An aggregate on the join key does not, so the rebalance hint adds a shuffle after it.
    """
    return df.join(lookup.hint("rebalance"), list(on), how)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Choose the strategy for joining a narrow, derived DataFrame to a much larger one.

    Materializes and counts ``df``, then hints a broadcast join if it is small and a sort-merge join
    otherwise. Without a hint, Spark may broadcast the larger side, because it estimates the size of
    rows exploded from arrays or JSON from the size of their source file.
    """
    materialized = materialize(df)
    return materialized.hint(
        "broadcast" if materialized.count() <= MAX_BROADCAST_ROWS else "merge"
    )


def partitioned_cross_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Cross join two DataFrames, such as stations and polls, using a salted equi-join.

    Use only when the full Cartesian product is required. Rows of ``left`` are hashed into buckets
    and ``right`` is replicated to every bucket, so tasks are balanced and neither side has to fit
    on one executor.
    """
    n_buckets = 4 * left.sparkSession.sparkContext.defaultParallelism
    salted_left = left.withColumn(
        "lane", F.pmod(F.hash(*left.columns), F.lit(n_buckets))
    )
    replicated_right = right.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))
    )
    return (
        repartition_for_compute(salted_left, "lane")
        .join(repartition_for_compute(replicated_right, "lane"), "lane")
        .drop("lane")
    )
