"""Forecast catalogue parsing and the release rule for a model run's files.

A run's files are published over several hours. The current run is held until a listing reports
exactly the expected file count. Once the next run is due, it is released even if incomplete.
Only the first qualifying listing is used.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattvane.functions.json_values import json_integer, json_string, with_parsed_json
from wattvane.functions.model_runs import FILES_PER_RUN, RUN_INTERVAL
from wattvane.functions.times import shift, utc_date
from wattvane.jobs import Workspace, job
from wattvane.operators.dedup import first_per_key
from wattvane.operators.joins import lookup_join
from wattvane.operators.validation import missing_fields
from wattvane.options import DEFAULTS, JobOptions
from wattvane.session import repartition_for_compute
from wattvane.sources.http import body_if_ok
from wattvane.sources.tables import read_table

RUN = ("model_domain", "model_run")
RELEASING_OUTCOMES = ("complete", "released_as_is")

_FEATURES_SCHEMA = """features ARRAY<STRUCT<
    id VARIANT,
    bbox VARIANT,
    asset STRUCT<data STRUCT<href VARIANT>>,
    properties STRUCT<created VARIANT, datetime VARIANT, modelRun VARIANT>>>"""
_NUMERIC_ARRAY_PATTERN = r"^\[[-+.,0-9eE]*\]\z"
_TEXT_FIELDS = {
    "file_name": "feature.id",
    "url": "feature.asset.data.href",
    "created": "feature.properties.created",
    "valid_time": "feature.properties.datetime",
    "run_text": "feature.properties.modelRun",
}


def classify_listings(listings: DataFrame) -> DataFrame:
    """Return each listing's ``n_files`` and ``outcome``, ignoring earlier listings of its run."""
    n_files = F.col("n_files")
    is_past_run = F.col("requested_at") >= shift("model_run", RUN_INTERVAL)
    outcome = (
        F.when(n_files == FILES_PER_RUN, "complete")
        .when(n_files <= 0, "unavailable")
        .when(is_past_run, "released_as_is")
        .otherwise("held")
    )
    return (
        with_parsed_json(listings, body_if_ok(), "numberReturned VARIANT")
        .withColumn(
            "n_files", F.zeroifnull(json_integer(F.col("document.numberReturned")))
        )
        .select("listing_id", "requested_at", *RUN, "n_files", outcome.alias("outcome"))
    )


def is_releasable() -> Column:
    """Return whether a classified listing's outcome allows its files to be released."""
    return F.col("outcome").isin(*RELEASING_OUTCOMES)


def get_releasing_listings(classified: DataFrame) -> DataFrame:
    """Return the first releasable ``listing_id`` for each released run."""
    return (
        classified.where(is_releasable())
        .groupBy(*RUN)
        .agg(F.min("listing_id").alias("listing_id"))
    )


def parse_listing_features(listings: DataFrame, strict: bool = False) -> DataFrame:
    """Explode valid listings into one row per feature, reporting any missing required fields.

    ``bbox`` is null unless it is a numeric array. A malformed ``bbox`` or a text field that is not
    a JSON string counts as missing only when ``strict`` is set.
    """
    to_string = json_string if strict else lambda value: value.try_cast("string")
    text_fields = {name: to_string(F.col(path)) for name, path in _TEXT_FIELDS.items()}
    raw_bbox = F.col("feature.bbox").try_cast("string")
    bbox = F.when(
        raw_bbox.rlike(_NUMERIC_ARRAY_PATTERN),
        F.col("feature.bbox").try_cast("array<double>"),
    )
    missing = missing_fields({**text_fields, "bbox": bbox if strict else raw_bbox})
    features = F.posexplode("document.features").alias("feature_pos", "feature")
    return (
        with_parsed_json(listings, body_if_ok(), _FEATURES_SCHEMA)
        .select(*RUN, "listing_id", features)
        .withColumns({**text_fields, "bbox": bbox, "missing_fields": missing})
        .drop("feature")
    )


def manifest(features: DataFrame) -> DataFrame:
    """Return the first feature with no missing fields for each run and file name."""
    complete = features.where(F.col("missing_fields") == "").drop("missing_fields")
    return first_per_key(complete, [*RUN, "file_name"], "listing_id", "feature_pos")


def released_files(listings: DataFrame) -> DataFrame:
    """Return the file manifest for all released runs."""
    releasing_listings = get_releasing_listings(classify_listings(listings))
    # Repartition listings by run before exploding, to avoid shuffling the larger feature rows.
    listings_by_run = repartition_for_compute(
        listings.join(releasing_listings, "listing_id", "left_semi"), *RUN
    )
    return manifest(parse_listing_features(listings_by_run))


@job
def manifest_audit_log(
    spark: SparkSession, data_dir: str, options: JobOptions = DEFAULTS
) -> DataFrame:
    """Report each run's outcome: ``complete``, ``released_as_is``, ``held`` or ``unavailable``.

    The outcome comes from the listing that released the run, falling back to its latest listing.
    ``n_tries`` counts the listings up to and including that one. Refreshes the ``run_log`` table.
    """
    listings = read_table(spark, data_dir, "forecast_listings")
    listing = F.struct("listing_id", *RUN, "outcome", "n_files", "requested_at")
    deciding_listing = F.coalesce(
        F.min(F.when(is_releasable(), listing)), F.max(listing)
    ).alias("deciding")
    decisions = classify_listings(listings).groupBy(*RUN).agg(deciding_listing)
    outcomes = (
        lookup_join(listings.select(*RUN, "listing_id"), decisions, RUN)
        .groupBy("deciding")
        .agg(
            F.count_if(F.col("listing_id") <= F.col("deciding.listing_id")).alias(
                "n_tries"
            )
        )
        .select(
            *(f"deciding.{name}" for name in (*RUN, "outcome")),
            F.col("deciding.n_files").try_cast("int").alias("n_files"),
            "n_tries",
            F.col("deciding.requested_at").alias("decided_at"),
        )
    )
    workspace = Workspace(spark, "manifest_audit_log", options)
    return workspace.current_table("run_log", period=utc_date("model_run")).replace(
        outcomes
    )
