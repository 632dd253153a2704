"""Deduplicated views of the observation table, which may contain repeated or corrected readings.

A reading's current version is its finite value with the highest ``seq``. Each view is a single
aggregation by station and time, so high-frequency stations do not cause partition skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattvane.functions.numbers import is_finite
from wattvane.functions.times import HOUR, floor_time

READING_KEY = ("station_id", "parameter_id", "observed")


def filter_finite_readings(
    observations: DataFrame, parameters: Sequence[str] | None = None
) -> DataFrame:
    """Return rows with a finite reading, optionally filtered to the given parameters."""
    finite_df = observations.where(is_finite("reading"))
    return (
        finite_df
        if parameters is None
        else finite_df.where(F.col("parameter_id").isin(*parameters))
    )


def current_readings(
    observations: DataFrame, parameters: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate to the current ``reading`` per station, parameter and observation time."""
    latest = F.max_by("reading", "seq").alias("reading")
    return (
        filter_finite_readings(observations, parameters)
        .groupBy(*READING_KEY)
        .agg(latest)
    )


def pivot_readings(observations: DataFrame, parameters: Sequence[str]) -> DataFrame:
    """Pivot to one row per station and observation time, with a column for each parameter."""
    columns = (
        F.max_by("reading", F.when(F.col("parameter_id") == name, F.col("seq"))).alias(
            name
        )
        for name in parameters
    )
    return (
        filter_finite_readings(observations, parameters)
        .groupBy("station_id", "observed")
        .agg(*columns)
    )


def latest_reading_agg(parameter: str) -> Column:
    """Build an aggregate for a parameter's latest ``(observed, seq, reading)`` struct."""
    version = F.struct("observed", "seq", "reading")
    return F.max(F.when(F.col("parameter_id") == parameter, version))


def station_hours(observations: DataFrame, parameters: Sequence[str]) -> DataFrame:
    """Return one row per station and UTC ``hour_start``, with each parameter's latest reading."""
    columns = (latest_reading_agg(name)["reading"].alias(name) for name in parameters)
    hour_start = floor_time("observed", HOUR).alias("hour_start")
    return (
        filter_finite_readings(observations, parameters)
        .groupBy("station_id", hour_start)
        .agg(*columns)
    )
