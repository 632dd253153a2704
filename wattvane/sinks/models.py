"""Versioned storage for MLlib pipeline models. Retraining adds a version and never overwrites."""

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from wattvane import storage

_VERSION_PREFIX = "version="


class ModelStore:
    """Stores models in ``version=<n>`` directories, each loadable with ``PipelineModel.load``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def versions(self) -> list[int]:
        """Return the saved version numbers in ascending order."""
        return storage.list_numbers(self.spark, self.path, _VERSION_PREFIX)

    def save(self, model: PipelineModel) -> None:
        """Save ``model`` as the next version, staging it so a partial write is never visible."""
        staging_path = f"{self.path}/_staging-{uuid.uuid4().hex}"
        model.save(staging_path)
        version = max(self.versions(), default=-1) + 1
        storage.rename(
            self.spark, staging_path, f"{self.path}/{_VERSION_PREFIX}{version}"
        )

    def load(self) -> PipelineModel | None:
        """Load the latest version, or return ``None`` if no model has been saved."""
        versions = self.versions()
        return (
            PipelineModel.load(f"{self.path}/{_VERSION_PREFIX}{versions[-1]}")
            if versions
            else None
        )
