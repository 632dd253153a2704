"""Tracking of published model runs and the runs to backfill after downtime."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattvane.functions.model_runs import (
    RUN_INTERVAL,
    RUN_RETENTION,
    current_run,
    extract_model_domain,
    earliest_retained_run,
    next_run,
    run_of_file,
)
from wattvane.functions.text import try_decode_utf8
from wattvane.functions.times import shift
from wattvane.jobs import job
from wattvane.options import DEFAULTS, JobOptions
from wattvane.plans.topics.formats import FORECAST_URLS
from wattvane.sources.tables import read_table
from wattvane.sources.topics import keyed_messages, read_messages


def get_latest_runs(file_names: DataFrame) -> DataFrame:
    """Derive each domain's latest run, its file count and the number of runs from ``file_name``."""
    file_name = F.col("file_name")
    return (
        file_names.select(file_name)
        .distinct()
        .select(
            extract_model_domain(file_name).alias("model_domain"),
            run_of_file(file_name).alias("model_run"),
        )
        .groupBy("model_domain", "model_run")
        .count()
        .groupBy("model_domain")
        .agg(
            F.max("model_run").alias("latest_run"),
            F.max_by("count", "model_run").alias("n_files"),
            F.count("model_run").alias("n_runs"),
        )
        .where(F.col("n_runs") > 0)
    )


def get_runs_to_fetch(
    latest_runs: DataFrame, domains: DataFrame, now: Column
) -> DataFrame:
    """Return the runs after each domain's latest run that have started and are within retention.

    A domain with no previous run starts from the earliest run that the provider retains.
    """
    current_run_time = current_run(now)
    first_run_time = next_run(
        F.coalesce("latest_run", earliest_retained_run(current_run_time)), now
    )
    run_offsets = F.sequence(F.lit(0), F.lit(RUN_RETENTION // RUN_INTERVAL))
    return (
        latest_runs.join(
            domains.select("model_domain").distinct(), "model_domain", "full"
        )
        .withColumn("step", F.explode(run_offsets))
        .select(
            "model_domain",
            shift(first_run_time, RUN_INTERVAL, F.col("step")).alias("model_run"),
        )
        .where(F.col("model_run") <= current_run_time)
        .withColumn("is_current", F.col("model_run") == current_run_time)
    )


@job
def latest_model_run(
    spark: SparkSession, data_dir: str, options: JobOptions = DEFAULTS
) -> DataFrame:
    """Find each domain's latest published run from the file names on the forecast URL topic.

    Keys that are not valid file names are skipped. The result does not depend on message order.
    """
    messages = keyed_messages(
        read_messages(spark, data_dir, options, FORECAST_URLS.topic)
    )
    return get_latest_runs(
        messages.select(try_decode_utf8("msg_key").alias("file_name"))
    )


@job
def pending_model_runs(
    spark: SparkSession,
    data_dir: str,
    options: JobOptions = DEFAULTS,
    *,
    now: datetime,
) -> DataFrame:
    """List the runs still to be fetched for each domain as of ``now``.

    Gaps before a domain's latest published run are not backfilled.
    """
    domains = read_table(spark, data_dir, "forecast_listings")
    return get_runs_to_fetch(
        latest_model_run(spark, data_dir, options), domains, F.lit(now)
    )
