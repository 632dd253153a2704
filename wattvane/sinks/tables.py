"""Parquet tables with atomic, idempotent batch writes that are safe to retry after a failure.

Each write goes to a hidden staging directory that is then renamed to ``batch=<n>``. Readers never
see a partial batch, a committed batch is not written twice, and nothing is ever overwritten. The
result is a standard partitioned Parquet directory. This requires a single writer at a time and a
file system with atomic directory renames, such as HDFS.

Every ten batches are also compacted into a hidden copy called a summary, every ten summaries into a
larger one, and so on. Lookups read the largest available summaries, so the number of files they
open grows logarithmically with the number of batches.
"""

import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType, TimestampType

from wattvane import storage
from wattvane.operators.dedup import last_per_key
from wattvane.operators.joins import lookup_join
from wattvane.session import TIMESTAMP_TYPE_CONF, cached, apply_setting

_BATCH_PREFIX = "batch="
_SUMMARIES_FOLDER = "_summaries"
_PARTS_PER_SUMMARY = 10


class Table:
    """An append-only table.

    ``key`` lists the columns that identify a row. ``prune_by`` names a column, usually a timestamp,
    that is constant for each key and spans a narrow range within a batch. Files are sorted by it,
    so lookups can skip row groups outside the requested range.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        prune_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.prune_by = prune_by
        self.is_looked_up = bool(key or prune_by)
        self._schema: StructType | None = None

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return storage.list_numbers(self.spark, self.path, _BATCH_PREFIX)

    def append(self, df: DataFrame, batch: int | None = None) -> DataFrame:
        """Write ``df`` as the given batch (by default the next one) and return that batch's rows.

        An existing batch, such as one replayed after a stream restart, is left unchanged.
        """
        committed_ids = self.batches()
        if batch is None:
            batch = max(committed_ids, default=-1) + 1
        self._schema = df.schema
        if batch not in committed_ids:
            self._write(df, f"{_BATCH_PREFIX}{batch}")
        # Exclude this batch from compaction so it can still read the row versions it replaced.
        self._summarise([batch_id for batch_id in committed_ids if batch_id < batch])
        return self.read_batch(batch)

    def insert_new(
        self, df: DataFrame, batch: int | None = None, first_by: str | None = None
    ) -> DataFrame:
        """Append and return the rows of ``df`` whose key is not already in the table.

        ``first_by`` names an ID column whose lowest value takes precedence for each key. It is an
        error for a row to arrive after one with a higher ID was stored for its key, because the
        stored row may already have been published.
        """
        if not self.batches():
            return self.append(df, batch)
        self._schema = df.schema
        with cached(df):
            return self.append(self.unseen(df, first_by), batch)

    def unseen(self, df: DataFrame, first_by: str | None = None) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table, using null-safe equality.

        See ``insert_new`` for ``first_by``.
        """
        if not self.batches():
            return df
        min_id = F.min(first_by or F.lit(0)).alias("_winner")
        stored_df = self._scan().where(self._in_range_of(df))
        stored_df = stored_df.groupBy(F.struct(*self.key).alias("_key")).agg(min_id)
        is_new = F.col("_key").isNull()
        if first_by:
            error_template = (
                f"{first_by} %s arrived after %s had been stored for the key %s"
            )
            error_message = F.format_string(
                error_template, first_by, "_winner", F.to_json("_key")
            )
            is_new = F.when(
                F.col(first_by) < F.col("_winner"), F.raise_error(error_message)
            ).otherwise(is_new)
        joined_df = df.join(stored_df, F.struct(*self.key) == F.col("_key"), "left")
        return joined_df.where(is_new).select(*df.columns)

    def from_first_missing(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` starting at the lowest ID that is not yet in the table.

        The table must be keyed by a single increasing ID. Only IDs are read to find the start, and
        the filter is pushed down to the scan, so skipping old rows is cheap. Rows after that point
        are returned even if they are already stored.
        """
        if not self.batches():
            return df
        (id_column,) = self.key
        missing_ids_df = df.select(id_column).join(self._scan(), id_column, "left_anti")
        return df.where(
            F.col(id_column) >= missing_ids_df.agg(F.min(id_column)).first()[0]
        )

    def read(self) -> DataFrame:
        """Read the table's current rows."""
        return self._current(self._scan())

    def read_batch(self, batch: int) -> DataFrame:
        """Read the rows written by a single batch."""
        return self._reader().parquet(f"{self.path}/{_BATCH_PREFIX}{batch}")

    def matching(
        self, df: DataFrame, join_keys: Sequence[str], among: Column | None = None
    ) -> DataFrame:
        """Return the stored rows that match a row of ``df`` on ``join_keys`` (a semi join).

        The join columns must be immutable for each table key. ``among`` filters the stored rows
        before the join and may reference their columns or ``batch``.
        """
        stored_df = self._scan()
        if self.prune_by in join_keys:
            stored_df = stored_df.where(self._in_range_of(df))
        if among is not None:
            stored_df = stored_df.where(among)
        matched_df = lookup_join(
            stored_df, df.select(*join_keys).distinct(), join_keys, "left_semi"
        )
        return self._current(matched_df.select(*stored_df.columns))

    def groups_touched_by(self, batch: int, group_columns: Sequence[str]) -> DataFrame:
        """Return all rows of the groups affected by ``batch``, for recomputing aggregates."""
        if self.batches() == [batch]:
            return self.read_batch(batch)
        return self.matching(self.read_batch(batch), group_columns)

    def _write(self, df: DataFrame, name: str) -> None:
        apply_setting(df.sparkSession, TIMESTAMP_TYPE_CONF)
        staging_path = f"{self.path}/_staging-{uuid.uuid4().hex}"
        sorted_df = df.sortWithinPartitions(self.prune_by) if self.prune_by else df
        sorted_df.write.parquet(staging_path, compression="snappy")
        storage.rename(self.spark, staging_path, f"{self.path}/{name}")

    def _summarise(self, batch_ids: list[int]) -> None:
        """Compact batches into a summary if one is due to end at the last of ``batch_ids``.

        ``batch_ids`` must be a prefix of the table's batches. A summary is named after the index
        range it covers in that list. The first batch, usually a bulk load, is never compacted.
        """
        size, n_batches = 1, len(batch_ids)
        while n_batches > 1 and (n_batches - 1) % (size * _PARTS_PER_SUMMARY) == 0:
            size *= _PARTS_PER_SUMMARY
        name = f"{_SUMMARIES_FOLDER}/{n_batches - size}-{n_batches}"
        if (
            size > 1
            and self.is_looked_up
            and not storage.exists(self.spark, f"{self.path}/{name}")
        ):
            storage.make_folder(self.spark, f"{self.path}/{_SUMMARIES_FOLDER}")
            compacted_df = self._condensed(self._scan_from(n_batches - size, batch_ids))
            self._write(
                compacted_df.repartitionByRange(
                    *filter(None, [self.prune_by, *self.key])
                ),
                name,
            )

    def _scan(self) -> DataFrame:
        return self._scan_from(0, self.batches())

    def _scan_from(self, index: int, batch_ids: list[int]) -> DataFrame:
        """Read ``batch_ids[index:]`` with a ``batch`` column, opening as few files as possible."""
        names = storage.list_names(self.spark, f"{self.path}/{_SUMMARIES_FOLDER}")
        summary_ends = dict(sorted(tuple(map(int, name.split("-"))) for name in names))
        batch_paths, summary_paths = [], []
        while index < len(batch_ids):
            if index in summary_ends:
                summary_paths.append(
                    f"{self.path}/{_SUMMARIES_FOLDER}/{index}-{summary_ends[index]}"
                )
            else:
                batch_paths.append(f"{self.path}/{_BATCH_PREFIX}{batch_ids[index]}")
            index = summary_ends.get(index, index + 1)
        batch_field = StructField("batch", IntegerType())
        dfs = [
            self._reader(batch_field)
            .option("basePath", self.path)
            .parquet(*batch_paths)
        ]
        dfs += (
            [self._reader(batch_field).parquet(*summary_paths)] if summary_paths else []
        )
        return reduce(DataFrame.unionByName, dfs)

    def _reader(self, *extra_fields: StructField) -> DataFrameReader:
        reader = self.spark.read
        return (
            reader.schema(StructType([*self._schema, *extra_fields]))
            if self._schema
            else reader
        )

    def _in_range_of(self, df: DataFrame) -> Column:
        """Build a predicate that checks whether ``prune_by`` is within its min/max range in ``df``.

        The predicate is never null, so its negation selects all other rows and is also pushed down.
        """
        if self.prune_by is None:
            return F.lit(True)
        # Parquet predicate pushdown requires literals. Collect timestamps as epoch microseconds to
        # avoid time zone conversion.
        is_timestamp = isinstance(df.schema[self.prune_by].dataType, TimestampType)
        value = F.unix_micros(self.prune_by) if is_timestamp else F.col(self.prune_by)
        bounds = map(F.lit, df.agg(F.min(value), F.max(value)).first())
        low, high = map(F.timestamp_micros, bounds) if is_timestamp else bounds
        column = F.col(self.prune_by)
        return low.isNotNull() & column.isNotNull() & column.between(low, high)

    def _current(self, stored_df: DataFrame) -> DataFrame:
        return stored_df.drop("batch")

    def _condensed(self, stored_df: DataFrame) -> DataFrame:
        return stored_df


class UpsertTable(Table):
    """A merge-on-read table in which the latest batch's row for a key supersedes earlier versions.

    A batch must contain at most one row per key. Only changed rows are written, so the directory is
    a change log. For a table that consumers can read directly, see ``CurrentTable``.
    """

    def merge(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        batch: int | None = None,
    ) -> DataFrame:
        """Merge ``df`` with the stored rows by key and return the new row versions.

        ``combine`` reduces any number of rows per key to one row with the same schema.
        """
        changes_df = combine(df)
        if not self.batches():
            return self.append(changes_df, batch)
        self._schema = changes_df.schema
        with cached(changes_df):
            merged_df = combine(
                changes_df.unionByName(self.matching(changes_df, self.key))
            )
            return self.append(merged_df, batch)

    def _current(self, stored_df: DataFrame) -> DataFrame:
        # The first batch is usually by far the largest, so avoid aggregating it and join only the
        # rows that fall within the prune_by range of the changes.
        first_batch, *later_batches = self.batches()
        base_df = stored_df.where(F.col("batch") == first_batch)
        if later_batches:
            changes_df = stored_df.where(F.col("batch") > first_batch)
            in_range = self._in_range_of(changes_df)
            unchanged_df = base_df.where(in_range).join(
                changes_df.select(*self.key), self.key, "left_anti"
            )
            unchanged_df = unchanged_df.unionByName(base_df.where(~in_range))
            base_df = last_per_key(changes_df, self.key, "batch").unionByName(
                unchanged_df
            )
        return base_df.drop("batch")

    def _condensed(self, stored_df: DataFrame) -> DataFrame:
        return last_per_key(stored_df, self.key, "batch")
