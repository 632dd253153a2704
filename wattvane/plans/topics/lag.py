"""Consumer group lag, computed from periodic checks of end and committed offsets."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattvane.functions.numbers import floor_div
from wattvane.functions.times import DAY, SECOND, elapsed
from wattvane.jobs import job
from wattvane.operators.joins import lookup_join
from wattvane.operators.series import merge_intervals, with_adjacent_rows
from wattvane.options import DEFAULTS, JobOptions
from wattvane.sources.tables import read_table
from wattvane.sources.topics import MESSAGE_ID, read_messages
from wattvane.storage import materialize

CHECK_KEY = ("checked_at", "topic", "consumer_group")

# Count messages in blocks of this many offsets so no task processes an entire topic partition.
OFFSETS_PER_BLOCK = 4096


def partition_offsets(offsets: DataFrame) -> DataFrame:
    """Pivot offsets per check and partition. ``end_offset`` is nullable; commits default to 0."""

    def max_offset(kind: str) -> Column:
        return F.max(F.when(F.col("offset_kind") == kind, F.col("log_offset")))

    return offsets.groupBy(*CHECK_KEY, "partition_no").agg(
        max_offset("end").alias("end_offset"),
        F.greatest(max_offset("committed"), F.lit(0)).alias("committed_offset"),
    )


def _backlog() -> Column:
    return F.greatest("end_offset", "committed_offset") - F.col("committed_offset")


def aggregate_lag_by_check(offsets: DataFrame) -> DataFrame:
    """Aggregate lag per check. Partitions without a committed offset count as zero lag."""
    lag = F.when(F.col("committed_offset") > 0, _backlog()).otherwise(0)
    return (
        partition_offsets(offsets)
        .groupBy(*CHECK_KEY)
        .agg(
            F.count("end_offset").alias("n_partitions"),
            F.count_if(lag > 0).alias("lagging_partitions"),
            F.sum(lag).alias("total_lag"),
        )
    )


@job
def partition_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each partition's backlog at every check that recorded its end offset."""
    partitions = partition_offsets(read_table(spark, data_dir, "topic_offsets"))
    return partitions.where(F.col("end_offset").isNotNull()).withColumn(
        "backlog", _backlog()
    )


@job
def consumer_lag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each group's total lag and lagging partition count per check, for consumer scaling."""
    totals = aggregate_lag_by_check(read_table(spark, data_dir, "topic_offsets"))
    return totals.where(F.col("n_partitions") > 0)


@job
def lag_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive checks in which a consumer group was lagging.

    ``recovered_at`` is the time of the first check with zero lag, or null for an ongoing episode.
    """
    consumer_key = ["topic", "consumer_group"]
    checks = aggregate_lag_by_check(
        read_table(spark, data_dir, "topic_offsets")
    ).select(*CHECK_KEY, "total_lag")
    # Each interval ends at the next check, so consecutive lagging checks merge into one episode.
    lag_intervals = (
        with_adjacent_rows(checks, consumer_key, "checked_at")
        .where(F.col("total_lag") > 0)
        .select(
            *consumer_key,
            F.col("checked_at").alias("start"),
            F.coalesce("next.checked_at", "checked_at").alias("end"),
            F.col("checked_at").alias("last_at"),
            F.lit(1).alias("n_checks"),
            F.col("total_lag").alias("peak_backlog"),
        )
    )
    aggregations = {"last_at": F.max, "n_checks": F.sum, "peak_backlog": F.max}
    return merge_intervals(lag_intervals, consumer_key, aggregations, width=DAY).select(
        *consumer_key,
        F.col("start").alias("started_at"),
        *aggregations,
        F.nullif("end", "last_at").alias("recovered_at"),
    )


def log_positions(messages: DataFrame, probes: DataFrame) -> DataFrame:
    """Count the messages at or after each probe offset (``n_from``) and find the ``first`` one.

    Probes are unioned with the messages, then running counts are computed in descending offset
    order: first within offset blocks, then across block totals. This avoids a range join.
    """
    partition_key = ["topic", "partition_no"]
    offsets = (
        messages.select(*MESSAGE_ID, "appended_at", F.lit(False).alias("probed"))
        .union(probes.select(*MESSAGE_ID, F.lit(None), F.lit(True)))
        .groupBy(*MESSAGE_ID)
        .agg(
            F.min("appended_at").alias("appended_at"),
            F.bool_or("probed").alias("probed"),
        )
        .withColumn("block", floor_div(F.col("msg_offset"), OFFSETS_PER_BLOCK))
    )
    message = F.when(
        F.col("appended_at").isNotNull(), F.struct("msg_offset", "appended_at")
    )
    offset_desc_window = Window.partitionBy(*partition_key, "block").orderBy(
        F.desc("msg_offset")
    )
    in_block_counts = offsets.select(
        *MESSAGE_ID,
        "block",
        "probed",
        F.count("appended_at").over(offset_desc_window).alias("n_from"),
        F.last(message, ignorenulls=True).over(offset_desc_window).alias("first"),
        F.lead("msg_offset").over(offset_desc_window).isNull().alias("opens_block"),
    )
    in_block_counts = materialize(
        in_block_counts.where(F.col("probed") | F.col("opens_block"))
    )

    later_blocks_window = Window.partitionBy(*partition_key).orderBy(F.desc("block"))
    later_blocks_window = later_blocks_window.rowsBetween(Window.unboundedPreceding, -1)
    later_block_counts = in_block_counts.where("opens_block").select(
        *partition_key,
        "block",
        F.sum("n_from").over(later_blocks_window).alias("n_later"),
        F.last("first", ignorenulls=True)
        .over(later_blocks_window)
        .alias("first_later"),
    )
    return (
        in_block_counts.where("probed")
        .join(later_block_counts, [*partition_key, "block"])
        .select(
            *MESSAGE_ID,
            (F.col("n_from") + F.zeroifnull("n_later")).alias("n_from"),
            F.coalesce("first", "first_later").alias("first"),
        )
    )


@job
def consumer_time_lag(
    spark: SparkSession, data_dir: str, options: JobOptions = DEFAULTS
) -> DataFrame:
    """Report each partition's pending message count and the age of its oldest pending message.

    Offsets can have gaps, so the count may be less than the end offset minus the committed offset.
    """
    lags = partition_lag(spark, data_dir)
    probes = lags.withColumn(
        "msg_offset", F.explode(F.array("committed_offset", "end_offset"))
    )
    positions = log_positions(read_messages(spark, data_dir, options), probes)
    for offset_kind in ("committed", "end"):
        position_lookup = positions.select(
            "topic",
            "partition_no",
            F.col("msg_offset").alias(f"{offset_kind}_offset"),
            F.struct("n_from", "first").alias(f"at_{offset_kind}"),
        )
        lags = lookup_join(
            lags, position_lookup, ["topic", "partition_no", f"{offset_kind}_offset"]
        )

    n_waiting = F.greatest(
        F.col("at_committed.n_from") - F.col("at_end.n_from"), F.lit(0)
    )
    age = F.greatest(
        elapsed("at_committed.first.appended_at", "checked_at", SECOND), F.lit(0)
    )
    return lags.select(
        *CHECK_KEY,
        "partition_no",
        n_waiting.alias("n_waiting"),
        F.when(n_waiting > 0, F.col("at_committed.first.msg_offset")).alias(
            "oldest_offset"
        ),
        F.when(n_waiting > 0, age).alias("wait_seconds"),
    )
