"""Resample irregular station time series to the ten-minute polling interval."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattvane.functions.times import (
    DAY,
    HOUR,
    MICROSECOND,
    TEN_MINUTES,
    ceil_time,
    elapsed,
    period_boundaries_between,
    to_micros,
    period_number,
    shift,
)
from wattvane.functions.weather import MEASURES
from wattvane.jobs import job
from wattvane.operators.series import with_lookback
from wattvane.plans.observations.readings import (
    filter_finite_readings,
    latest_reading_agg,
)
from wattvane.sources.tables import read_table


@job
def observation_gap_fill(
    spark: SparkSession,
    data_dir: str,
    *,
    parameters: Sequence[str] = ("temp_dry", "wind_speed"),
    max_gap: timedelta = 3 * HOUR,
) -> DataFrame:
    """Resample each series to ten-minute boundaries, linearly interpolating gaps up to ``max_gap``.

    ``is_filled`` flags interpolated values. Longer gaps are not filled.
    """
    series_key = ("station_id", "parameter_id")

    # Only the first and last reading of a slot can be adjacent to a boundary. Taking the bitwise
    # complement of seq makes min() select the version of a reading with the highest seq.
    slots = (
        filter_finite_readings(read_table(spark, data_dir, "observations"), parameters)
        .groupBy(*series_key, period_number("observed", TEN_MINUTES).alias("slot"))
        .agg(
            F.min(F.struct("observed", F.bitwise_not("seq"), "reading")).alias("first"),
            F.max(F.struct("observed", "seq", "reading")).alias("last"),
        )
    )
    slot_window = Window.partitionBy(*series_key, "slice").orderBy("slot")
    intervals = (
        with_lookback(slots, "last.observed", reach=max_gap, width=7 * DAY)
        .withColumn("before", F.lag("last").over(slot_window))
        .where(~F.col("borrowed"))
    )

    # Each slot emits the boundaries after the previous reading, through its own first reading.
    gap = elapsed("before.observed", "first.observed")
    start = F.when(gap <= to_micros(max_gap), shift("before.observed", MICROSECOND))
    boundaries = period_boundaries_between(
        F.coalesce(start, "first.observed"),
        shift("first.observed", MICROSECOND),
        TEN_MINUTES,
    )
    is_filled = F.col("mark_time") != F.col("first.observed")
    delta = F.col("first.reading") - F.col("before.reading")
    interpolated = F.col("before.reading") + delta * (
        elapsed("before.observed", "mark_time") / gap
    )
    return (
        intervals.withColumn("mark", F.explode(boundaries))
        .withColumn("mark_time", F.timestamp_micros("mark"))
        .select(
            *series_key,
            "mark_time",
            F.when(is_filled, interpolated)
            .otherwise(F.col("first.reading"))
            .alias("reading"),
            is_filled.alias("is_filled"),
        )
    )


@job
def poll_snapshot_replay(
    spark: SparkSession, data_dir: str, *, max_age: timedelta = 2 * HOUR
) -> DataFrame:
    """Rebuild a point-in-time snapshot of every station for each ten-minute poll.

    A reading is visible from the first poll at which it is both observed and published, until it
    is ``max_age`` old. Each measure uses the visible reading with the latest observation time.
    """
    arrivals = (
        filter_finite_readings(read_table(spark, data_dir, "observations"), MEASURES)
        .withColumn(
            "seen_at", ceil_time(F.greatest("observed", "created"), TEN_MINUTES)
        )
        .where(F.col("seen_at") < shift("observed", max_age))
        .groupBy("station_id", "seen_at")
        .agg(*(latest_reading_agg(name).alias(name) for name in MEASURES))
    )

    # The latest reading is also the last to expire, so a running maximum is the only state
    # needed. Each state is valid until the next arrival or the end of the time slice.
    slice_width = 7 * DAY
    arrival_window = Window.partitionBy("station_id", "slice").orderBy("seen_at")
    running_window = arrival_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    slice_start = F.timestamp_micros(F.col("slice") * to_micros(slice_width))
    states = (
        with_lookback(arrivals, "seen_at", reach=max_age, width=slice_width)
        .select(
            "station_id",
            F.greatest("seen_at", slice_start).alias("start"),
            F.least(
                F.lead("seen_at").over(arrival_window), shift(slice_start, slice_width)
            ).alias("end"),
            *(F.max(name).over(running_window).alias(name) for name in MEASURES),
        )
        .withColumn(
            "newest_observed", F.greatest(*(f"{name}.observed" for name in MEASURES))
        )
    )
    poll_times = period_boundaries_between(
        "start", F.least("end", shift("newest_observed", max_age)), TEN_MINUTES
    )
    visible_readings = (
        F.when(
            F.col("polled_at") < shift(f"{m}.observed", max_age), F.col(m)["reading"]
        ).alias(m)
        for m in MEASURES
    )
    return (
        states.withColumn("poll", F.explode(poll_times))
        .withColumn("polled_at", F.timestamp_micros("poll"))
        .select("station_id", "polled_at", "newest_observed", *visible_readings)
    )
