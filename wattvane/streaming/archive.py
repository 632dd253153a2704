"""Long-term archive of the topics, which have short retention."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattvane.jobs import Workspace, job
from wattvane.options import DEFAULTS, JobOptions
from wattvane.session import run_concurrently
from wattvane.sources.topics import MESSAGE_ID, stream_messages
from wattvane.streaming.runner import run_stream


@job
def raw_topic_archive(
    spark: SparkSession, data_dir: str, options: JobOptions = DEFAULTS
) -> DataFrame:
    """Append the raw text payload of every message to the ``messages`` table.

    Values that are not valid UTF-8 are stored as bytes in ``not_text``. Null values are skipped.
    """
    workspace = Workspace(spark, "raw_topic_archive", options)
    text_table = workspace.table("messages", MESSAGE_ID, prune_by="appended_at")
    binary_table = workspace.table("not_text", MESSAGE_ID, prune_by="appended_at")
    is_utf8 = F.is_valid_utf8(F.col("msg_value").cast("string"))
    payload = F.col("msg_value").cast("string").alias("payload")

    def write_batch(messages: DataFrame, batch_id: int) -> None:
        text_df = messages.where(is_utf8).select(*MESSAGE_ID, "appended_at", payload)
        run_concurrently(
            spark,
            lambda: text_table.insert_new(text_df.distinct(), batch_id),
            lambda: binary_table.insert_new(
                messages.where(~is_utf8).distinct(), batch_id
            ),
        )

    messages = stream_messages(spark, data_dir, options)
    run_stream(
        workspace, messages.select(*MESSAGE_ID, "appended_at", "msg_value"), write_batch
    )
    return text_table.read()
