"""Append streaming data to copies of the input tables so that batch jobs can read live data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattvane.jobs import Workspace, job
from wattvane.operators.dedup import first_per_key
from wattvane.operators.ranking import with_row_index
from wattvane.options import DEFAULTS, JobOptions
from wattvane.plans.observations.replies import FEATURE_ARRIVAL_ORDER, parse_readings
from wattvane.session import cached, run_concurrently
from wattvane.sinks.tables import Table
from wattvane.sources.tables import read_table, table_path, table_schema
from wattvane.streaming.runner import run_in_order

# Reserve an ID range per batch so that assigning IDs never requires reading earlier batches.
_IDS_PER_BATCH = 2**36


class History:
    """A copy of input table ``name`` in a job's directory, which can then serve as a ``data_dir``.

    The ``origin`` column distinguishes the copied rows (``stored``) from those appended later.
    """

    def __init__(
        self,
        workspace: Workspace,
        data_dir: str,
        name: str,
        key: Sequence[str],
        prune_by: str,
    ):
        self.table = Table(
            workspace.spark, table_path(workspace.root, name), key, prune_by
        )
        source_df = read_table(workspace.spark, data_dir, name).withColumn(
            "origin", F.lit("stored")
        )
        max_seq_df = self.table.append(source_df, 0).agg(
            F.zeroifnull(F.max("seq")).alias("seq")
        )
        self._first_id = (
            workspace.table("last_stored_id").append(max_seq_df, 0).first().seq + 1
        )
        self._columns = source_df.columns

    def extend(
        self, df: DataFrame, order_by: Sequence[str], origin: str, batch_id: int
    ) -> None:
        """Append the first row for each new key, assigning ``seq`` in ``order_by`` order."""
        new_rows = self.table.unseen(first_per_key(df, self.table.key, *order_by))
        seq = F.col("position") + (self._first_id + batch_id * _IDS_PER_BATCH)
        with cached(new_rows):
            indexed_df = with_row_index(new_rows, *order_by).withColumns(
                {"seq": seq, "origin": F.lit(origin)}
            )
        # Offset by 2: stream batch IDs can start at -1, and table batch 0 holds the initial copy.
        self.table.append(indexed_df.select(*self._columns), batch_id + 2)


def append_polls(workspace: Workspace, data_dir: str) -> DataFrame:
    """Run ``poll_history_append`` in the given workspace."""
    dedup_key = table_schema("observations").names[1:]
    history = History(
        workspace, data_dir, "observations", dedup_key, prune_by="observed"
    )
    poll_workspace = workspace.subfolder("polls")
    is_valid = F.col("missing_fields") == ""

    def append_batch(responses: DataFrame, batch_id: int) -> None:
        with cached(parse_readings(responses)) as features:
            run_concurrently(
                workspace.spark,
                lambda: history.extend(
                    features.where(is_valid), FEATURE_ARRIVAL_ORDER, "polled", batch_id
                ),
                lambda: poll_workspace.table("rejects").append(
                    features.where(~is_valid), batch_id
                ),
            )

    run_in_order(poll_workspace, data_dir, ["observation_replies"], append_batch)
    return history.table.read()


@job
def poll_history_append(
    spark: SparkSession, data_dir: str, options: JobOptions = DEFAULTS
) -> DataFrame:
    """Append each poll's new readings to a copy of the history, ``observations.parquet``.

    Polls repeat a station's latest reading until there is a newer one, so exact duplicates of
    existing rows are skipped. Corrections, late readings and unknown stations are retained.
    Features missing either ID or either timestamp go to ``polls/rejects``.
    """
    return append_polls(Workspace(spark, "poll_history_append", options), data_dir)
