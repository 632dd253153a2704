"""Test topic serialization formats and Kafka I/O using a fake Spark Kafka connector."""

import pickle
import uuid
from functools import partial
from pathlib import Path

from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    DataSourceWriter,
    InputPartition,
    WriterCommitMessage,
)

from tests.support import assert_same_rows, at, published
from tests.wire import unframed
from wattvane.options import JobOptions
from wattvane.plans.market.audit import price_topic_reconcile
from wattvane.plans.topics.replay import topic_replay
from wattvane.streaming.polls import live_zone_averages
from wattvane.streaming.prices import price_topic_to_table, stream_price_dedup


class FakeKafka(DataSource, DataSourceReader, DataSourceWriter):
    """A file-backed data source that mimics the Kafka connector's options and schema.

    The ``kafka.bootstrap.servers`` option is treated as a directory path.
    """

    def schema(self):
        return """key BINARY, value BINARY, topic STRING, partition INT, offset LONG,
            timestamp TIMESTAMP"""

    def reader(self, schema):
        return self

    def streamReader(self, schema):
        assert self.options["maxOffsetsPerTrigger"] == "500"
        return SingleBatchStream(self)

    def writer(self, schema, overwrite):
        return self

    def write(self, iterator):
        assert self.options["kafka.client.id"] == "made-up"
        broker_dir = Path(self.options["kafka.bootstrap.servers"])
        topic = self.options["topic"]
        (broker_dir / f"{topic}.{uuid.uuid4().hex}").write_bytes(
            pickle.dumps(list(iterator))
        )
        return WriterCommitMessage()

    def read(self, partition):
        assert (self.options["kafka.client.id"], self.options["kafka.group.id"]) == (
            "made-up",
            "g",
        )
        broker_dir = Path(self.options["kafka.bootstrap.servers"])
        topic_pattern = (
            "*" if "subscribePattern" in self.options else self.options["subscribe"]
        )
        for partition_id, file in enumerate(
            sorted(broker_dir.glob(f"{topic_pattern}.*"))
        ):
            for offset, (key, value) in enumerate(pickle.loads(file.read_bytes())):
                yield key, value, file.stem, partition_id, offset, at(
                    "2024-10-25T00:00"
                )


class SingleBatchStream(DataSourceStreamReader):
    """A stream reader that emits all rows from a batch reader as a single micro-batch."""

    def __init__(self, source: DataSourceReader):
        self.source = source

    def initialOffset(self):
        return {"batches": 0}

    def latestOffset(self):
        return {"batches": 1}

    def partitions(self, start, end):
        return [InputPartition(0)]

    def read(self, partition):
        return self.source.read(partition)


def test_prices_round_trip_through_kafka_with_custom_schema_id(
    spark, awkward_dir, tmp_path, monkeypatch
):
    spark.dataSource.register(FakeKafka)
    for package in ("sources", "sinks"):
        monkeypatch.setattr(f"wattvane.{package}.topics.CONNECTOR", FakeKafka.name())
    options = JobOptions(
        brokers=str(tmp_path),
        schema_ids={"price_records": 41},
        messages_per_batch=500,
        consumer_group="g",
        client_options={"client.id": "made-up"},
    )

    produced_df = stream_price_dedup(spark, awkward_dir, options)

    replayed_df = topic_replay(spark, awkward_dir, options).where(
        "topic = 'price_records'"
    )
    assert_same_rows(replayed_df.select("record_key"), produced_df.select("record_key"))
    assert price_topic_reconcile(spark, awkward_dir, options).collect() == []
    string_cols = ["hour_utc", "hour_dk", "price_area"]
    consumed_df = price_topic_to_table(spark, awkward_dir, options)
    assert_same_rows(consumed_df.select(string_cols), produced_df.select(string_cols))


def test_schema_id_switches_topic_from_json_to_avro(spark, awkward_dir, tmp_path):
    options = JobOptions(output=str(tmp_path), schema_ids={"zone_observations": 9})
    means_df = live_zone_averages(spark, awkward_dir, options).dropna()

    decode = partial(unframed, 9, ("string", "string", *["double"] * 5))
    messages = published(spark, tmp_path, "zone_observations", decode)
    produced = [(zone, key, *values) for key, (zone, _, *values) in messages]
    assert_same_rows(produced, means_df.drop("polled_at", "n_stations"))


def test_file_backed_topic_can_be_consumed(spark, awkward_dir, tmp_path):
    produced_df = stream_price_dedup(
        spark, awkward_dir, JobOptions(output=str(tmp_path))
    )
    consumed_df = price_topic_to_table(
        spark, awkward_dir, JobOptions(topics_dir=f"{tmp_path}/topics")
    )
    string_cols = ["hour_utc", "hour_dk", "price_area"]
    assert_same_rows(consumed_df.select(string_cols), produced_df.select(string_cols))
