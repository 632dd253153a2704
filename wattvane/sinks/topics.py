"""Keyed topic sinks, backed by Kafka or a Parquet directory with the ``topic_messages`` schema."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattvane.functions.avro import check_record_schema, is_encodable, to_framed_avro
from wattvane.sinks.tables import Table

CONNECTOR = "kafka"

# Enable compression, acknowledgement from all in-sync replicas, and retries.
_PRODUCER_OPTIONS = {
    "kafka.compression.type": "lz4",
    "kafka.acks": "all",
    "kafka.retries": "5",
}
# In a Parquet-backed topic, each write task is a partition. Offsets store the row number in this
# many low bits and the batch ID in the bits above.
_ROW_BITS = 33


@dataclass(frozen=True)
class Topic:
    """A sink for messages with a UTF-8 ``key`` and a binary ``value``.

    Without ``kafka`` settings, messages are written to ``folder`` exactly once. Kafka delivery is
    at-least-once, since a batch replayed after a restart is resent with the same keys. Values are
    serialized as framed Avro if the topic has a registered ``schema_id``, and as JSON otherwise.
    """

    name: str
    folder: Table
    set_aside: Table
    kafka: Mapping[str, str] = field(default_factory=dict, repr=False)
    schema_id: int | None = None

    def publish(
        self, df: DataFrame, key: Column, record: Column, batch_id: int | None = None
    ) -> None:
        """Serialize each row's ``record`` struct and publish it with ``key``.

        Records that do not conform to the Avro schema go to the ``set_aside`` dead-letter table.
        They are never sent as null values, which a compacted topic would treat as tombstones.
        """
        keyed_df = df.select(key.alias("key"), record.alias("record"))
        record = F.col("record")
        if self.schema_id is None:
            value = F.to_json(record).cast("binary")
        else:
            check_record_schema(keyed_df.schema["record"].dataType)
            is_valid = is_encodable(record, keyed_df.schema["record"].dataType)
            if not (invalid_df := keyed_df.where(~is_valid)).isEmpty():
                reason = F.lit("a field is missing or of the wrong type")
                self.set_aside.append(invalid_df.withColumn("reason", reason), batch_id)
            keyed_df = keyed_df.where(is_valid)
            value = to_framed_avro(record, self.schema_id)
        self.send(
            keyed_df.select(F.col("key").cast("binary"), value.alias("value")), batch_id
        )

    def send(self, messages: DataFrame, batch_id: int | None = None) -> None:
        """Send serialized messages. On Kafka, an optional ``partition`` column routes each one."""
        if not self.kafka:
            batch_id = (
                max(self.folder.batches(), default=-1) + 1
                if batch_id is None
                else batch_id
            )
            self.folder.append(self._as_stored(messages, batch_id), batch_id)
            return
        messages = messages.select(
            "key", "value", *{"partition"}.intersection(messages.columns)
        )
        options = {**_PRODUCER_OPTIONS, **self.kafka, "topic": self.name}
        messages.write.format(CONNECTOR).options(**options).mode("append").save()

    def _as_stored(self, messages: DataFrame, batch_id: int) -> DataFrame:
        row_index = F.monotonically_increasing_id().bitwiseAND(2**_ROW_BITS - 1)
        return messages.select(
            F.lit(self.name).alias("topic"),
            F.spark_partition_id().cast("long").alias("partition_no"),
            (row_index + (batch_id << _ROW_BITS)).alias("msg_offset"),
            F.current_timestamp().alias("appended_at"),
            F.col("key").alias("msg_key"),
            F.col("value").alias("msg_value"),
        )
