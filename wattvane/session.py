"""Spark session configuration and helpers for repartitioning, caching and concurrent actions."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

# These two affect correctness or performance, so code that needs them sets them on any session.
TIMESTAMP_TYPE_CONF = "spark.sql.parquet.outputTimestampType"
DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

SETTINGS = {
    # No job depends on the session time zone; UTC only makes displayed timestamps match the data.
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has Parquet statistics, which lookups use for pruning.
    TIMESTAMP_TYPE_CONF: "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Allow adaptive execution to coalesce the partitions of small cached results.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Keep the last value of a duplicate JSON key instead of treating the object as malformed.
    DUPLICATE_KEYS_CONF: "true",
}

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"


def build_session(app_name: str = "wattvane") -> SparkSession:
    """Get or create a session with ``SETTINGS``; ``spark-submit`` sets the master and resources."""
    spark = SparkSession.builder.appName(app_name).config(map=SETTINGS).getOrCreate()
    sc = spark.sparkContext
    # In local mode, the default 200 partitions would give a stream 200 state stores to maintain.
    if (
        sc.master.startswith("local")
        and spark.conf.get(_SHUFFLE_PARTITIONS_CONF, None) is None
    ):
        spark.conf.set(_SHUFFLE_PARTITIONS_CONF, sc.defaultParallelism)
    return spark


def apply_setting(spark: SparkSession, conf_key: str) -> None:
    """Apply a session config from ``SETTINGS`` that has no equivalent reader or writer option."""
    spark.conf.set(conf_key, SETTINGS[conf_key])


def repartition_for_compute(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores before a compute-intensive transformation.

    The partition count is explicit because adaptive execution coalesces by size in bytes, and
    would put a small table of expensive rows into one task.
    """
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS_CONF, "1"))
    return rows.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def repartition_for_aggregation(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by a subset of the grouping keys to co-locate rows for the downstream step.

    Each task then runs the partial and final aggregation as well as that step, so the partition
    count is tripled to reduce the rows per task.
    """
    return rows.repartition(
        3 * int(rows.sparkSession.conf.get(_SHUFFLE_PARTITIONS_CONF)), *keys
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the context. Lineage is preserved, so lost blocks are recomputed.

    The cache is populated eagerly so that joins are planned using its actual size.
    """
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    Every action runs to completion even if another fails; the first failure is raised afterwards.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
