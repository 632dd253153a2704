"""Batch reads of entire topics to compute message and key statistics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattvane.functions.text import try_decode_utf8
from wattvane.functions.times import utc_date
from wattvane.jobs import job
from wattvane.options import DEFAULTS, JobOptions
from wattvane.sources.topics import MESSAGE_ID, keyed_messages, read_messages

# 2**14 registers give a standard error of 0.8 percent using at most 16 KB per sketch.
_SKETCH_BITS = 14


@job
def topic_replay(
    spark: SparkSession, data_dir: str, options: JobOptions = DEFAULTS
) -> DataFrame:
    """Count messages per topic and key, with the first and last append timestamps.

    ``n_values`` above 1 indicates a key that was published with different payloads.
    """
    # Compare values by SHA-256 digest to avoid shuffling large payloads.
    messages = (
        keyed_messages(read_messages(spark, data_dir, options))
        .select(
            *MESSAGE_ID,
            "appended_at",
            try_decode_utf8("msg_key").alias("record_key"),
            F.unhex(F.sha2("msg_value", 256)).alias("digest"),
        )
        .where(F.col("record_key").isNotNull())
        .distinct()
    )
    return messages.groupBy("topic", "record_key").agg(
        F.count("*").alias("n_messages"),
        F.count_distinct("digest").alias("n_values"),
        F.min("appended_at").alias("first_at"),
        F.max("appended_at").alias("last_at"),
    )


@job
def approx_distinct_topic_keys(
    spark: SparkSession, data_dir: str, options: JobOptions = DEFAULTS
) -> DataFrame:
    """Estimate the daily and cumulative distinct key counts for each topic.

    Far more messages than keys indicates republishing. The cumulative count helps size a
    deduplication store, and merges the daily HyperLogLog sketches instead of rescanning keys.
    """
    daily_sketches = (
        keyed_messages(read_messages(spark, data_dir, options))
        .withColumns(
            {"log_date": utc_date("appended_at"), "key": F.xxhash64("msg_key")}
        )
        .select(*MESSAGE_ID, "log_date", "key")
        .distinct()
        .groupBy("topic", "log_date")
        .agg(
            F.count("*").alias("n_messages"),
            F.hll_sketch_agg("key", _SKETCH_BITS).alias("sketch"),
        )
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("topic").orderBy("log_date")
    )
    return daily_sketches.select(
        "topic",
        "log_date",
        "n_messages",
        F.hll_sketch_estimate("sketch").alias("keys_today"),
        F.hll_sketch_estimate(cumulative_sketch).alias("keys_so_far"),
    )
