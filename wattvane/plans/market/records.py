"""Parse raw market API pages into typed, validated records."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattvane.functions.evaluation import with_columns_no_pushdown
from wattvane.functions.json_values import json_number, json_string, with_parsed_json
from wattvane.operators.validation import missing_fields
from wattvane.plans.market.datasets import Dataset
from wattvane.sources.http import body_if_ok, is_ok

# Sort key that orders records by arrival.
ARRIVAL_ORDER = ("page_id", "record_pos")


def parse_page_records(
    pages: DataFrame, dataset: Dataset, *extra_page_cols: str
) -> DataFrame:
    """Parse the dataset's pages and explode them into one row per record.

    Fields with the wrong JSON type become null, and numbers are parsed as doubles. A page without
    records yields one row with a null ``record_pos``. ``page_problem`` holds the failure reason
    for an unreadable page. ``extra_page_cols`` lists additional page columns to keep.
    """
    fields_ddl = ", ".join(f"`{field.source}` VARIANT" for field in dataset.fields)
    parsers = {"string": json_string, "double": json_number, "float": json_number}
    parsed_cols = {
        f.column: parsers[f.stored_as](F.col("record")[f.source])
        for f in dataset.fields
    }
    page_problem = (
        F.when(F.col("http_status").isNull(), "no_reply")
        .when(~is_ok(), "error_status")
        .when(~F.col("well_formed"), "malformed")
    )
    dataset_pages = pages.where(F.col("dataset") == dataset.name)
    records = (
        with_parsed_json(
            dataset_pages, body_if_ok(), f"records ARRAY<STRUCT<{fields_ddl}>>"
        )
        .withColumn("page_problem", page_problem)
        .select(
            "*", F.posexplode_outer("document.records").alias("record_pos", "record")
        )
    )
    page_cols = ("fetch_id", *extra_page_cols, "page_problem")
    return with_columns_no_pushdown(records, parsed_cols).select(
        *page_cols, *ARRIVAL_ORDER, *parsed_cols
    )


def is_valid(dataset: Dataset) -> Column:
    """Return a predicate for ``parse_page_records`` rows that have all required fields."""
    return reduce(
        and_, (F.col(f.column).isNotNull() for f in dataset.fields if f.required)
    )


def matches_dataset_filter(dataset: Dataset) -> Column:
    """Return a predicate for records that match the dataset's filter."""
    predicates = (
        F.col(column).isin(*values) for column, values in dataset.keep.items()
    )
    return reduce(and_, predicates, F.lit(True))


def valid_records(pages: DataFrame, dataset: Dataset) -> DataFrame:
    """Return valid records and their arrival order, before deduplication and the dataset filter."""
    return (
        parse_page_records(pages, dataset)
        .where(is_valid(dataset))
        .select(*ARRIVAL_ORDER, *dataset.columns)
    )


def invalid_records(records: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the invalid records from ``parse_page_records``, each with a ``reason``."""
    missing = missing_fields(
        {f.source: F.col(f.column) for f in dataset.fields if f.required}
    )
    reason = F.concat(F.lit("missing or mistyped: "), missing).alias("reason")
    invalid = records.where(F.col("record_pos").isNotNull() & ~is_valid(dataset))
    return invalid.select(*ARRIVAL_ORDER, *dataset.columns, reason)
