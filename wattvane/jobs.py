"""Job registry and output workspaces.

A job is a function ``(spark, data_dir) -> DataFrame``. It reads the input tables in ``data_dir``,
writes any outputs, and returns its result. Jobs that write data or connect to external systems
take ``JobOptions`` as their third argument. Job-specific parameters are keyword-only.
"""

import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession

from wattvane import storage
from wattvane.options import JobOptions
from wattvane.sinks.current import CurrentTable
from wattvane.sinks.models import ModelStore
from wattvane.sinks.tables import Table, UpsertTable
from wattvane.sinks.topics import Topic

_log = logging.getLogger(__name__)

_JOB_PACKAGES = ("wattvane.plans", "wattvane.streaming")
_JOBS: dict[str, Callable[..., DataFrame]] = {}


def job[Function: Callable[..., DataFrame]](function: Function) -> Function:
    """Register a function as a job that the CLI can run by name."""
    _JOBS[function.__name__] = function
    return function


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Import all job modules and return the registered jobs, keyed by name."""
    for package in _JOB_PACKAGES:
        for module in pkgutil.walk_packages(
            importlib.import_module(package).__path__, f"{package}."
        ):
            importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))


def takes_options(function: Callable[..., DataFrame]) -> bool:
    """Return whether a job accepts ``JobOptions``."""
    return "options" in inspect.signature(function).parameters


class Workspace:
    """A job's output directory, with factory methods for its sinks."""

    def __init__(self, spark: SparkSession, job_name: str, options: JobOptions):
        self.spark = spark
        self.job_name = job_name
        self.options = options
        self.root = options.output or storage.scratch_folder(spark, job_name)
        _log.info("%s writes to %s", job_name, self.root)

    def path(self, name: str) -> str:
        """Return a path under the workspace root."""
        return f"{self.root}/{name}"

    def subfolder(self, name: str) -> "Workspace":
        """Return a nested workspace for a step with its own outputs."""
        return Workspace(
            self.spark, self.job_name, replace(self.options, output=self.path(name))
        )

    def table(
        self, name: str, key: Sequence[str] = (), prune_by: str | None = None
    ) -> Table:
        """Return an append-only table."""
        return Table(self.spark, self.path(name), key, prune_by)

    def upsert_table(
        self, name: str, key: Sequence[str], prune_by: str | None = None
    ) -> UpsertTable:
        """Return a table that supports upserts by key."""
        return UpsertTable(self.spark, self.path(name), key, prune_by)

    def current_table(
        self, name: str, key: Sequence[str] = (), period: Column | None = None
    ) -> CurrentTable:
        """Return a table that stores only the current state."""
        return CurrentTable(self.spark, self.path(name), key, period)

    def models(self) -> ModelStore:
        """Return the job's model store."""
        return ModelStore(self.spark, self.path("model"))

    def topic(self, name: str, schema_id: int | None = None) -> Topic:
        """Return a topic sink, which uses Avro if a schema ID is set here or in the options."""
        schema_id = self.options.schema_ids.get(name, schema_id)
        topic_table = self.table(f"topics/{name}")
        dead_letter_table = self.table(f"unpublished/{name}")
        return Topic(
            name,
            topic_table,
            dead_letter_table,
            self.options.kafka_settings(),
            schema_id,
        )

    def as_consumer(self) -> JobOptions:
        """Return options for a downstream stage to consume this workspace's topics."""
        return replace(self.options, topics_dir=self.path("topics"))
