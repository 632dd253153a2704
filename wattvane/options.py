"""Runtime options for job output, streaming, Kafka and HTTP access."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal

from pyspark.sql import DataFrame

from wattvane.sources.http import HttpGet, Service, Transport, fetch


@dataclass(frozen=True)
class JobOptions:
    """Runtime settings for a job, separate from its transformation parameters.

    Attributes:
        output: The job's directory for tables, topics and its checkpoint. Reusing a directory
            resumes the job. Defaults to a new directory per run under ``spark.checkpoint.dir``.
        every: Streaming trigger interval, such as ``"10 minutes"``. If set, the stream runs until
            stopped. By default it processes the available data and terminates.
        files_per_batch: Maximum micro-batch size, measured in input files' worth of rows.
        messages_per_batch: Maximum number of Kafka messages per micro-batch.
        brokers: Kafka bootstrap servers. If unset, topics are written to Parquet directories in
            ``topics`` under ``output``, and read from the ``topic_messages`` table.
        topics_dir: A producer job's ``topics`` directory to read instead of ``topic_messages``.
        consumer_group: The Kafka consumer group. By default Spark generates one for each query.
        client_options: Additional Kafka client settings, such as ``security.protocol``.
        starting_offsets: Where a Kafka stream starts reading on its first run.
        schema_ids: Registered Avro schema IDs by topic name. The price and address topics have
            default IDs; any other topic without one is published as JSON.
        transport: HTTP transport used by the collector jobs, including any credentials.
        service: DataFrame-level replacement for ``transport`` for poll, listing and page
            requests, such as a cache.
    """

    output: str | None = None
    every: str | None = None
    files_per_batch: int = 1000
    messages_per_batch: int = 10_000_000
    brokers: str | None = None
    topics_dir: str | None = None
    consumer_group: str | None = None
    client_options: Mapping[str, str] = field(default_factory=dict, repr=False)
    starting_offsets: Literal["earliest", "latest"] = "earliest"
    schema_ids: Mapping[str, int] = field(default_factory=dict)
    transport: Transport = field(default_factory=HttpGet)
    service: Service | None = None

    def ask(self, requests: DataFrame) -> DataFrame:
        """Fetch each row's ``url`` and add the response's ``http_status`` and ``content``."""
        return (
            self.service(requests) if self.service else fetch(requests, self.transport)
        )

    def kafka_settings(self) -> dict[str, str]:
        """Return the Spark Kafka connector options shared by producers and consumers, if any."""
        if self.brokers is None:
            return {}
        settings = {"bootstrap.servers": self.brokers, **self.client_options}
        return {f"kafka.{name}": value for name, value in settings.items()}


DEFAULTS = JobOptions()
