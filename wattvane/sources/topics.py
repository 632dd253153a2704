"""Read topic messages from Kafka, a publisher's Parquet output or the ``topic_messages`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattvane.options import JobOptions
from wattvane.sources.tables import SCHEMAS, read_table, stream_folder, stream_table

CONNECTOR = "kafka"
MESSAGE_ID = ("topic", "partition_no", "msg_offset")

_MESSAGES_TABLE = "topic_messages"


def read_messages(
    spark: SparkSession, data_dir: str, options: JobOptions, topic: str | None = None
) -> DataFrame:
    """Batch-read ``topic`` (all topics by default) from the earliest to the latest offset."""
    if options.brokers is not None:
        return _kafka_records_to_messages(
            spark.read.format(CONNECTOR).load(**_kafka_source_options(options, topic))
        )
    if options.topics_dir is not None:
        reader = spark.read.schema(SCHEMAS[_MESSAGES_TABLE]).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(_topic_folder(options, topic))
    return _filter_by_topic(read_table(spark, data_dir, _MESSAGES_TABLE), topic)


def stream_messages(
    spark: SparkSession, data_dir: str, options: JobOptions, topic: str | None = None
) -> DataFrame:
    """Stream messages from ``topic`` (all topics by default)."""
    if options.brokers is not None:
        reader = spark.readStream.format(CONNECTOR).options(
            startingOffsets=options.starting_offsets,
            maxOffsetsPerTrigger=options.messages_per_batch,
        )
        return _kafka_records_to_messages(
            reader.load(**_kafka_source_options(options, topic))
        )
    if options.topics_dir is not None:
        return stream_folder(
            spark, _topic_folder(options, topic), _MESSAGES_TABLE, options
        )
    return _filter_by_topic(
        stream_table(spark, data_dir, _MESSAGES_TABLE, options), topic
    )


def keyed_messages(messages: DataFrame) -> DataFrame:
    """Filter out messages with a null key or value."""
    return messages.where(F.col("msg_key").isNotNull() & F.col("msg_value").isNotNull())


def _filter_by_topic(messages: DataFrame, topic: str | None) -> DataFrame:
    return messages if topic is None else messages.where(F.col("topic") == topic)


def _topic_folder(options: JobOptions, topic: str | None) -> str:
    return f"{options.topics_dir}/{topic or ''}".rstrip("/")


def _kafka_source_options(options: JobOptions, topic: str | None) -> dict[str, str]:
    # The pattern excludes Kafka's internal topics, which start with an underscore.
    subscription = (
        {"subscribePattern": "[^_].*"} if topic is None else {"subscribe": topic}
    )
    group_options = (
        {"kafka.group.id": options.consumer_group} if options.consumer_group else {}
    )
    return {**options.kafka_settings(), **group_options, **subscription}


def _kafka_records_to_messages(records: DataFrame) -> DataFrame:
    return records.select(
        "topic",
        F.col("partition").cast("long").alias("partition_no"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("appended_at"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )
