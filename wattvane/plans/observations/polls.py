"""Aggregate each poll's features into one validated record per station.

Features are first reduced to a *poll state* per station, holding the first feature's timestamps and
the latest reading of each measure, each with its arrival order. States for the same station and
poll can be merged, so the result does not depend on how responses are split across batches.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattvane.functions.text import record_key
from wattvane.functions.times import utc_date
from wattvane.functions.weather import MEASURES
from wattvane.jobs import Workspace, job
from wattvane.operators.validation import missing_fields
from wattvane.options import DEFAULTS, JobOptions
from wattvane.plans.observations.replies import parse_reply_features
from wattvane.sources.tables import read_table

STATION_POLL_KEY = ("polled_at", "station_id")


def feature_states(replies: DataFrame) -> DataFrame:
    """Build an initial poll state for each feature that has a station ID."""
    arrival_order = ("reply_id", "feature_pos")
    reading = F.struct(*arrival_order, "reading")
    return (
        parse_reply_features(replies)
        .where(F.col("station_id").isNotNull())
        .select(
            *STATION_POLL_KEY,
            F.struct(*arrival_order, "observed", "created").alias("first"),
            *(
                F.when(F.col("parameter_id") == name, reading).alias(name)
                for name in MEASURES
            ),
        )
    )


def fold_states(states: DataFrame) -> DataFrame:
    """Merge partial states into one state per poll and station."""
    latest_readings = (F.max(name).alias(name) for name in MEASURES)
    return states.groupBy(*STATION_POLL_KEY).agg(
        F.min("first").alias("first"), *latest_readings
    )


def poll_values(states: DataFrame) -> DataFrame:
    """Flatten merged states into timestamp and measure columns."""
    measures = (F.col(name)["reading"].alias(name) for name in MEASURES)
    return states.select(
        *STATION_POLL_KEY, "first.observed", "first.created", *measures
    )


def validate_poll_records(states: DataFrame, stations: DataFrame) -> DataFrame:
    """Join poll values to station metadata and set a rejection ``reason`` on invalid records."""
    station_metadata = stations.select(
        "station_id", "municipality", "energy_grid", "lat", "lon"
    )
    required_cols = {name: F.col(name) for name in ("observed", "created", *MEASURES)}
    reason = F.when(F.col("energy_grid").isNull(), "unknown_station").when(
        F.col("missing_fields") != "", "missing_fields"
    )
    return (
        poll_values(states)
        .join(station_metadata, "station_id", "left")
        .withColumn("missing_fields", missing_fields(required_cols))
        .withColumn("reason", reason)
    )


def filter_publishable(validated: DataFrame) -> DataFrame:
    """Return complete records from known stations, each with a ``record_key``."""
    return validated.where(F.col("reason").isNull()).select(
        *STATION_POLL_KEY,
        record_key("station_id", "observed").alias("record_key"),
        *("municipality", "energy_grid", "lat", "lon", "observed", "created"),
        *MEASURES,
    )


def rejected(validated: DataFrame) -> DataFrame:
    """Return the records that failed validation, with their rejection reasons."""
    invalid = validated.where(F.col("reason").isNotNull())
    return invalid.select(*STATION_POLL_KEY, "reason", "missing_fields")


@job
def observation_rejects(
    spark: SparkSession, data_dir: str, options: JobOptions = DEFAULTS
) -> DataFrame:
    """Quarantine station records that have missing fields or come from an unknown station.

    Refreshes the ``quarantine`` table, removing records completed by late-arriving responses.
    """
    workspace = Workspace(spark, "observation_rejects", options)
    quarantine = workspace.current_table("quarantine", period=utc_date("polled_at"))
    states = fold_states(
        feature_states(read_table(spark, data_dir, "observation_replies"))
    )
    validated = validate_poll_records(states, read_table(spark, data_dir, "stations"))
    return quarantine.replace(rejected(validated))
