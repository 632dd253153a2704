"""Parquet tables that store only the current version of each row, for direct reads by consumers.

A table is partitioned by time into ``period=<name>`` directories, and a write replaces only the
affected partitions. New partitions are fully staged under ``_pending`` before being swapped in, so
the next write can complete an interrupted swap. Replaced partitions are archived in ``_history``.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattvane import storage
from wattvane.session import TIMESTAMP_TYPE_CONF, cached, apply_setting

_PARTITION_PREFIX = "period="


@dataclass(frozen=True, eq=False)
class CurrentTable:
    """A current-state table partitioned by ``period``.

    ``period`` must derive a partition value of letters, digits and dashes from the ``key`` columns.
    """

    spark: SparkSession
    path: str
    key: Sequence[str] = ()
    period: Column | None = None

    def upsert(self, df: DataFrame, judged: DataFrame | None = None) -> None:
        """Upsert ``df`` by key. The operation is idempotent.

        If ``judged`` is given, all of its keys are replaced: those missing from ``df`` are deleted.
        """
        if not (existing_periods := self._periods()):
            self._swap_in(df, set())
            return
        keys_df = (df if judged is None else judged).select(*self.key)
        affected_periods = self._periods_of(keys_df.select(self._period()))
        unchanged_df = self._read(df, affected_periods & existing_periods).join(
            keys_df, list(self.key), "left_anti"
        )
        if affected_periods:
            self._swap_in(df.unionByName(unchanged_df), affected_periods)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return it. Unchanged partitions are not rewritten."""
        if not (existing_periods := self._periods()):
            self._swap_in(df, set())
            return self.read(df)
        with cached(df):
            new_digests = self._digests(df)
            old_digests = self._digests(self._read(df, existing_periods))
            diff_df = (
                new_digests.union(old_digests)
                .groupBy(*new_digests.columns)
                .count()
                .where(F.col("count") == 1)
            )
            if changed_periods := self._periods_of(diff_df):
                self._swap_in(
                    df.where(self._period().isin(changed_periods)), changed_periods
                )
        return self.read(df)

    def read(self, schema_df: DataFrame | None = None) -> DataFrame:
        """Read the table with the schema of ``schema_df``, or infer the schema if it is omitted."""
        reader = (
            self.spark.read
            if schema_df is None
            else self.spark.read.schema(schema_df.schema)
        )
        return reader.parquet(self.path, recursiveFileLookup=True)

    def _period(self) -> Column:
        return (
            F.lit("all") if self.period is None else self.period.cast("string")
        ).alias("period")

    def _periods(self) -> set[str]:
        self._finish_swap()
        return self._periods_in(self.path)

    def _periods_in(self, folder: str) -> set[str]:
        names = storage.list_names(self.spark, folder)
        return {
            name.removeprefix(_PARTITION_PREFIX)
            for name in names
            if name.startswith(_PARTITION_PREFIX)
        }

    def _periods_of(self, df: DataFrame) -> set[str]:
        return {row.period for row in df.select("period").distinct().collect()}

    def _read(self, schema_df: DataFrame, periods: set[str]) -> DataFrame:
        partition_paths = [
            f"{self.path}/{_PARTITION_PREFIX}{period}" for period in periods
        ]
        return self.spark.read.schema(schema_df.schema).parquet(*partition_paths)

    def _digests(self, df: DataFrame) -> DataFrame:
        null_flags = (F.col(name).isNull() for name in df.columns)
        digest = F.sum(F.xxhash64(*df.columns, *null_flags).cast("decimal(20)")).alias(
            "digest"
        )
        return df.groupBy(self._period()).agg(digest)

    def _swap_in(self, df: DataFrame, periods: set[str]) -> None:
        """Overwrite the partitions present in ``df`` and truncate any others in ``periods``."""
        apply_setting(df.sparkSession, TIMESTAMP_TYPE_CONF)
        staging_path = f"{self.path}/_staging-{uuid.uuid4().hex}"
        df.select("*", self._period()).write.partitionBy("period").parquet(staging_path)
        written_periods = self._periods_in(staging_path)
        if not written_periods:
            # Write an empty file so the schema can still be inferred.
            df.limit(0).write.parquet(
                f"{staging_path}/{_PARTITION_PREFIX}{min(periods, default='all')}"
            )
        for period in periods - written_periods:
            storage.make_folder(
                self.spark, f"{staging_path}/{_PARTITION_PREFIX}{period}"
            )
        storage.rename(self.spark, staging_path, f"{self.path}/_pending")
        self._finish_swap()

    def _finish_swap(self) -> None:
        pending_path = f"{self.path}/_pending"
        history_path = f"{self.path}/_history"
        if not storage.exists(self.spark, pending_path):
            return
        for period in self._periods_in(pending_path):
            partition_path = f"{self.path}/{_PARTITION_PREFIX}{period}"
            if storage.exists(self.spark, partition_path):
                storage.rename(
                    self.spark, partition_path, f"{pending_path}/replaced={period}"
                )
            storage.rename(
                self.spark,
                f"{pending_path}/{_PARTITION_PREFIX}{period}",
                partition_path,
            )
        storage.make_folder(self.spark, history_path)
        storage.rename(self.spark, pending_path, f"{history_path}/{uuid.uuid4().hex}")
