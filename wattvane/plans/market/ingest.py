"""Ingest market pages into tables deduplicated by key."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattvane.functions.text import record_key
from wattvane.jobs import Workspace, job
from wattvane.operators.dedup import first_per_key
from wattvane.options import DEFAULTS, JobOptions
from wattvane.plans.market.datasets import DATASETS, PRICES, PRODUCTION, Dataset
from wattvane.plans.market.records import (
    ARRIVAL_ORDER,
    invalid_records,
    matches_dataset_filter,
    is_valid,
    parse_page_records,
)
from wattvane.session import cached, run_concurrently
from wattvane.sources.tables import read_table


def load_dataset(
    pages: DataFrame,
    dataset: Dataset,
    workspace: Workspace,
    unique_by: Sequence[str] | None = None,
) -> DataFrame:
    """Insert the first valid record for each new key and return the full table.

    Validation runs before deduplication, so an invalid record never displaces a valid one.
    ``unique_by`` overrides the dataset key as the deduplication key.

    Writes ``<name>`` and ``<name>_rejects``, then ``<name>_pages``, which logs every page with its
    error, if any, and serves as the checkpoint for the next run. All writes are idempotent, so an
    interrupted run is safe to retry.
    """
    unique_by = unique_by or dataset.key
    table = workspace.table(dataset.name, unique_by, prune_by=unique_by[0])
    rejects = workspace.table(f"{dataset.name}_rejects", ARRIVAL_ORDER)
    page_log = workspace.table(f"{dataset.name}_pages", ["page_id"])
    pages = page_log.from_first_missing(pages.where(F.col("dataset") == dataset.name))

    casts = {f.column: F.col(f.column).cast(f.stored_as) for f in dataset.fields}
    value_columns = [column for column in dataset.columns if column not in dataset.key]
    with cached(parse_page_records(pages, dataset)) as records:
        accepted = (
            records.where(is_valid(dataset) & matches_dataset_filter(dataset))
            .withColumns(casts)
            .select(
                *dataset.key,
                record_key(*dataset.key).alias("record_key"),
                *value_columns,
                *ARRIVAL_ORDER,
            )
        )
        run_concurrently(
            workspace.spark,
            lambda: table.insert_new(
                first_per_key(accepted, unique_by, *ARRIVAL_ORDER)
            ),
            lambda: rejects.insert_new(invalid_records(records, dataset)),
        )
        page_entries = records.where(F.zeroifnull("record_pos") == 0)
        page_log.insert_new(page_entries.select("page_id", "fetch_id", "page_problem"))
    return table.read()


@job
def spot_price_ingest(
    spark: SparkSession, data_dir: str, options: JobOptions = DEFAULTS
) -> DataFrame:
    """Load the hourly spot prices of the two main areas; later revisions are ignored."""
    workspace = Workspace(spark, "spot_price_ingest", options)
    pages = read_table(spark, data_dir, "market_pages")
    return load_dataset(pages, PRICES, workspace).drop(*ARRIVAL_ORDER)


@job
def production_forecast_ingest(
    spark: SparkSession, data_dir: str, options: JobOptions = DEFAULTS
) -> DataFrame:
    """Load five-minute wind and solar production forecasts, keeping each key's first record."""
    workspace = Workspace(spark, "production_forecast_ingest", options)
    pages = read_table(spark, data_dir, "market_pages")
    return load_dataset(pages, PRODUCTION, workspace).drop(*ARRIVAL_ORDER)


@job
def market_datasets_ingest(
    spark: SparkSession,
    data_dir: str,
    options: JobOptions = DEFAULTS,
    *,
    datasets: Sequence[Dataset] = DATASETS,
) -> DataFrame:
    """Load each dataset into its own table and return the stored keys with their lineage.

    Datasets load concurrently, and a failure in one does not interrupt the others.
    """
    if len({dataset.name for dataset in datasets}) < len(datasets):
        raise ValueError("two datasets have the same name")
    workspace = Workspace(spark, "market_datasets_ingest", options)
    pages = read_table(spark, data_dir, "market_pages")

    def load(dataset: Dataset) -> DataFrame:
        stored = load_dataset(pages, dataset, workspace, unique_by=["record_key"])
        return stored.select(
            F.lit(dataset.name).alias("dataset"), "record_key", *ARRIVAL_ORDER
        )

    return reduce(
        DataFrame.union,
        run_concurrently(spark, *(partial(load, dataset) for dataset in datasets)),
    )


@job
def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the failed pages and the new, duplicate and invalid price records per fetch.

    A record counts as new in the fetch with the earliest page containing its hour and area.
    """
    is_valid_record = is_valid(PRICES)
    metrics = {
        "n_failed_pages": F.count("page_problem"),
        "n_records": F.count("record_pos"),
        "n_invalid": F.count_if(F.col("record_pos").isNotNull() & ~F.col("valid")),
    }
    # In a single scan, grouping sets yield totals per fetch and a row per key with null fetch_id.
    counts = (
        parse_page_records(read_table(spark, data_dir, "market_pages"), PRICES)
        .withColumns(
            {
                "valid": is_valid_record,
                "valid_in": F.when(is_valid_record, F.struct("page_id", "fetch_id")),
            }
        )
        .groupingSets([["fetch_id"], PRICES.key], "fetch_id", *PRICES.key)
        .agg(
            F.min_by("valid_in.fetch_id", "valid_in.page_id").alias("first_fetch_id"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .withColumn("is_key", F.col("fetch_id").isNull())
    )
    return (
        counts.groupBy(F.coalesce("fetch_id", "first_fetch_id").alias("fetch_id"))
        .agg(
            *(
                F.sum(F.when(~F.col("is_key"), F.col(name))).alias(name)
                for name in metrics
            ),
            F.count_if("is_key").alias("n_new"),
        )
        .where(F.col("fetch_id").isNotNull())
        .withColumn(
            "n_repeated", F.col("n_records") - F.col("n_invalid") - F.col("n_new")
        )
    )
