"""Run streaming queries in micro-batches that write to a job's output directory."""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattvane import storage
from wattvane.jobs import Workspace
from wattvane.sources.tables import SCHEMAS, stream_file_names, table_schema


def run_stream(
    workspace: Workspace,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    output_mode: str = "append",
) -> None:
    """Call ``process_batch(df, batch_id)`` for each micro-batch until the query terminates.

    Spark commits a batch only after ``process_batch`` returns, and replays an uncommitted batch
    with the same ID. ``process_batch`` must pass that ID to every write to make it idempotent.
    Temporary tables are dropped after each batch so they don't accumulate in long-running streams.
    """
    checkpoint = workspace.path("_checkpoint")
    interval = workspace.options.every
    # Without the checkpoint, batch IDs would reset and new data would be skipped as already written.
    if not storage.exists(workspace.spark, checkpoint) and _has_tables(workspace):
        raise ValueError(
            f"{workspace.root} holds tables but no checkpoint; choose a new output folder"
        )

    query = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(storage.temporary_tables()(process_batch))
        .option("checkpointLocation", checkpoint)
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()

    # A source with no files triggers no batch, so create the tables with an empty one before batch 0.
    if not storage.list_names(workspace.spark, f"{checkpoint}/offsets"):
        process_batch(workspace.spark.createDataFrame([], stream_df.schema), -1)


def run_in_order(
    workspace: Workspace,
    data_dir: str,
    tables: Sequence[str],
    process_batch: Callable[..., object],
) -> None:
    """Like ``run_stream``, but order batches by the ID in each table's first column.

    ``process_batch`` receives one DataFrame per table, followed by the batch ID. Files that arrive
    together may have overlapping ID ranges, so batching by file would not preserve ID order.
    Instead, each trigger collects all new file paths and splits their rows by ID range.
    """
    spark = workspace.spark
    path_streams = (
        stream_file_names(spark, data_dir, table).withColumn("table", F.lit(table))
        for table in tables
    )

    def process_files(files_df: DataFrame, trigger_id: int) -> None:
        new_files = files_df.collect()
        paths = {
            table: [file.path for file in new_files if file.table == table]
            for table in tables
        }
        num_batches = -(
            -max(map(len, paths.values())) // workspace.options.files_per_batch
        )
        batch_ids = _allocate_batch_numbers(workspace, trigger_id, max(num_batches, 1))
        splits = (
            _split_by_id_range(spark, table, paths[table], len(batch_ids))
            for table in tables
        )
        for batch_args in zip(*splits, batch_ids):
            with storage.temporary_tables():
                process_batch(*batch_args)

    run_stream(workspace, reduce(DataFrame.union, path_streams), process_files)


def _allocate_batch_numbers(
    workspace: Workspace, trigger_id: int, num_batches: int
) -> range:
    """Allocate a trigger's batch IDs, persisting a marker directory so retries reuse them."""
    if trigger_id < 0:
        return range(trigger_id, 0)

    def list_end_markers(trigger: int) -> list[int]:
        return storage.list_numbers(
            workspace.spark, workspace.path(f"_batches/{trigger}"), "end="
        )

    (start,) = list_end_markers(trigger_id - 1) if trigger_id else [0]
    if not list_end_markers(trigger_id):
        storage.make_folder(
            workspace.spark,
            workspace.path(f"_batches/{trigger_id}/end={start + num_batches}"),
        )
    return range(start, *list_end_markers(trigger_id))


def _split_by_id_range(
    spark: SparkSession, table: str, paths: list[str], n: int
) -> list[DataFrame]:
    """Split rows into ``n`` ID ranges of similar row count, each reading only overlapping files."""

    def read_parquet(files: list[str]) -> DataFrame:
        return spark.read.schema(SCHEMAS[table]).parquet(*files)

    if n == 1 or not paths:
        return [read_parquet(paths)] * n
    id_col = F.col(table_schema(table).names[0])
    df = read_parquet(paths)
    path_col = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    file_stats = df.groupBy(path_col).agg(F.min(id_col), F.max(id_col)).collect()
    if not file_stats:
        return [df] * n
    (quantiles,) = df.agg(
        F.percentile_approx(id_col, [i / n for i in range(1, n)])
    ).first()
    bounds = [
        min(low for _, low, _ in file_stats) - 1,
        *quantiles,
        max(high for _, _, high in file_stats),
    ]
    return [
        read_parquet(
            [path for path, low, high in file_stats if low <= end and high > prev_end]
        ).where(id_col.between(prev_end + 1, end))
        for prev_end, end in pairwise(bounds)
    ]


def _has_tables(workspace: Workspace) -> bool:
    names = storage.list_names(workspace.spark, workspace.root)
    return any(workspace.table(name).batches() for name in names)
