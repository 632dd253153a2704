"""Forecast download tracking: the pending queue, audit log and file reconciliation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattvane.functions.geo import BoundingBox
from wattvane.functions.text import record_key, try_decode_utf8
from wattvane.functions.times import iso_seconds
from wattvane.jobs import Workspace, job
from wattvane.operators.dedup import first_per_key
from wattvane.operators.joins import lookup_join
from wattvane.options import DEFAULTS, JobOptions
from wattvane.plans.forecasts.catalogue import RUN, parse_listing_features
from wattvane.plans.forecasts.grids import LAYERS, has_layers
from wattvane.plans.topics.formats import FORECAST_URLS
from wattvane.sources.http import is_ok
from wattvane.sources.tables import read_table
from wattvane.sources.topics import read_messages


def classify_downloads(files: DataFrame) -> DataFrame:
    """Classify each download independently as failed, expired, empty, incomplete or usable."""
    present_layers = F.array_intersect(
        F.lit(list(LAYERS.values())), "layers.layer_name"
    )
    outcome = (
        F.when(F.col("http_status").isNull(), "failed")
        .when(~is_ok(), "expired")
        .when(~has_layers(), "empty")
        .when(F.col("n_layers") < len(LAYERS), "incomplete")
        .otherwise("usable")
    )
    return files.withColumn(
        "n_layers", F.zeroifnull(F.array_size(present_layers))
    ).select(
        "download_id",
        "file_name",
        record_key(iso_seconds("model_run"), iso_seconds("valid_time")).alias(
            "log_key"
        ),
        "n_layers",
        outcome.alias("outcome"),
    )


@job
def forecast_download_audit(
    spark: SparkSession, data_dir: str, options: JobOptions = DEFAULTS
) -> DataFrame:
    """Log each download's outcome, marking a file's usable copies after the first as ``repeated``.

    Appends only new downloads to the ``download_log`` table.
    """
    outcomes = classify_downloads(read_table(spark, data_dir, "forecast_files"))
    is_usable = F.col("outcome") == "usable"
    first_downloads = (
        outcomes.where(is_usable)
        .groupBy("file_name")
        .agg(F.min("download_id").alias("first_id"))
    )
    is_duplicate = is_usable & (F.col("download_id") > F.col("first_id"))
    audited = lookup_join(outcomes, first_downloads, ["file_name"], "left").withColumn(
        "outcome", F.when(is_duplicate, "repeated").otherwise(F.col("outcome"))
    )
    workspace = Workspace(spark, "forecast_download_audit", options)
    log_table = workspace.table("download_log", ["download_id"])
    log_table.insert_new(audited.select(*outcomes.columns))
    return log_table.read()


@job
def forecast_download_queue(
    spark: SparkSession, data_dir: str, options: JobOptions = DEFAULTS
) -> DataFrame:
    """List the published file URLs that have no HTTP response yet.

    Uses the first valid message per file. A download with no response leaves the file queued,
    while an error response means that the URL has expired.
    """
    arrival_order = ["appended_at", "partition_no", "msg_offset"]
    files = read_table(spark, data_dir, "forecast_files")
    processed = (
        files.where(F.col("http_status").isNotNull()).select("file_name").distinct()
    )
    valid_messages = (
        read_messages(spark, data_dir, options, FORECAST_URLS.topic)
        .withColumn("file_name", try_decode_utf8("msg_key"))
        .where(F.col("file_name").isNotNull())
        .withColumn("record", FORECAST_URLS.as_registered(options).decode("msg_value"))
        .select("file_name", *arrival_order, "record")
        .where(F.col("record").isNotNull())
    )
    return (
        first_per_key(valid_messages, ["file_name"], *arrival_order)
        .join(processed, "file_name", "left_anti")
        .select(
            "file_name",
            "record.url",
            "record.properties.created",
            F.col("record.properties.datetime").alias("valid_time"),
            F.col("record.properties.modelRun").alias("model_run"),
            *(
                F.get("record.bbox", index).alias(side)
                for index, side in enumerate(BoundingBox._fields)
            ),
        )
    )


@job
def forecast_file_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's listed files that were received, failed or were never attempted.

    ``n_unlisted`` counts files that have a download attempt but appear in no listing.
    """
    listings = read_table(spark, data_dir, "forecast_listings")
    files = read_table(spark, data_dir, "forecast_files")
    true_lit, false_lit = F.lit(True), F.lit(False)
    file_statuses = (
        parse_listing_features(listings)
        .where(F.col("file_name").isNotNull())
        .select(
            *RUN,
            "file_name",
            true_lit.alias("listed"),
            false_lit.alias("tried"),
            false_lit.alias("received"),
        )
        .union(files.select(*RUN, "file_name", false_lit, true_lit, has_layers()))
        # Include every requested run in the report, even if it has no files.
        .union(listings.select(*RUN, F.lit(None), false_lit, false_lit, false_lit))
    )
    flags = ("listed", "tried", "received")
    is_listed, is_attempted, is_received = map(F.col, flags)
    return (
        file_statuses.groupBy(*RUN, "file_name")
        .agg(*(F.bool_or(flag).alias(flag) for flag in flags))
        .groupBy(*RUN)
        .agg(
            F.count_if(is_listed).alias("n_listed"),
            F.count_if(is_listed & is_received).alias("n_received"),
            F.count_if(is_listed & is_attempted & ~is_received).alias("n_failed"),
            F.count_if(is_listed & ~is_attempted).alias("n_waiting"),
            F.count_if(is_attempted & ~is_listed).alias("n_unlisted"),
        )
    )
