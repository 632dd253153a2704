"""Expressions for the weather model's run schedule and for parsing its file names."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattvane.functions.times import elapsed, floor_time, shift

# Model run interval, provider retention period, and files per run (lead hours 0 to 60).
RUN_INTERVAL = timedelta(hours=3)
RUN_RETENTION = timedelta(hours=48)
FILES_PER_RUN = 61

# Matches a timestamp in a file name, such as 2024-10-25T030000Z.
_COMPACT_TIME_PATTERN = r"^(\d{4}-\d\d-\d\dT\d\d)(\d\d)(\d\d)Z\z"


def current_run(now: Column) -> Column:
    """Return the start time of the most recent model run."""
    return floor_time(now, RUN_INTERVAL)


def earliest_retained_run(timestamp: Column) -> Column:
    """Return the provider's retention cutoff for model runs as of ``timestamp``."""
    return shift(timestamp, -RUN_RETENTION)


def next_run(latest: Column, now: Column) -> Column:
    """Return the first run after ``latest`` that is within the provider's retention period."""
    intervals_to_cutoff = -elapsed(earliest_retained_run(now), latest, RUN_INTERVAL)
    return shift(latest, RUN_INTERVAL, F.greatest(intervals_to_cutoff, F.lit(1)))


def extract_model_domain(file_name: Column) -> Column:
    """Extract the model domain from a file name like ``MODEL_DOMAIN_SF_RUN_VALID.grib``."""
    return F.split_part(file_name, F.lit("_"), F.lit(2))


def run_of_file(file_name: Column) -> Column:
    """Extract the model run timestamp from a file name, or null if it is missing or invalid."""
    compact_time = F.split_part(file_name, F.lit("_"), F.lit(4))
    iso_time = F.regexp_replace(compact_time, _COMPACT_TIME_PATTERN, "$1:$2:$3Z")
    return F.when(
        compact_time.rlike(_COMPACT_TIME_PATTERN), iso_time.try_cast("timestamp_ltz")
    )
