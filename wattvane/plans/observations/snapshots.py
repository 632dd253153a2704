"""Point-in-time weather snapshots that exclude readings published after the snapshot time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattvane.functions.times import HOUR, MICROSECOND, period_number, shift
from wattvane.operators.joins import broadcast_if_small
from wattvane.operators.ranking import with_row_index
from wattvane.plans.observations.readings import filter_finite_readings
from wattvane.plans.zones import with_zone


def zone_weather_at(
    polls: DataFrame,
    observations: DataFrame,
    stations: DataFrame,
    parameters: Sequence[str],
) -> DataFrame:
    """Average the latest known station readings per zone as of each distinct ``polled_at``.

    A reading is known from the first poll by which it was both observed and created, and is
    forward-filled until one with a later observation time is known. Readings are pre-aggregated
    per series and poll, so the poll count bounds the window size even for high-frequency stations.
    """
    polls = with_row_index(
        polls.select("polled_at").distinct(), "polled_at", name="poll_no"
    )
    first_poll, n_polls = polls.agg(
        F.unix_micros(F.min("polled_at")), F.count("*")
    ).first()
    known_at = F.greatest(
        "observed", "created", F.timestamp_micros(F.lit(first_poll).cast("long"))
    )

    series_key = ("station_id", "parameter_id")
    updates = (
        filter_finite_readings(observations, parameters)
        .withColumn("hour", period_number(known_at, HOUR))
        .join(broadcast_if_small(_explode_poll_intervals(polls)), "hour")
        .where(known_at.between(F.col("since"), F.col("polled_at")))
        .groupBy(*series_key, "poll_no")
        .agg(F.max(F.struct("observed", "seq", "reading")).alias("latest"))
    )
    poll_window = Window.partitionBy(*series_key).orderBy("poll_no")
    valid_until = F.coalesce(F.lead("poll_no").over(poll_window), F.lit(n_polls)) - 1
    states = updates.withColumns(
        {"reading": F.max("latest").over(poll_window)["reading"], "until": valid_until}
    )
    means = (
        F.avg(F.when(F.col("parameter_id") == name, F.col("reading"))).alias(name)
        for name in parameters
    )
    return (
        with_zone(states, stations)
        .withColumn("poll_no", F.explode(F.sequence("poll_no", "until")))
        .groupBy("poll_no", "energy_grid")
        .agg(*means)
        .join(polls, "poll_no")
        .select("polled_at", "energy_grid", *parameters)
    )


def _explode_poll_intervals(polls: DataFrame) -> DataFrame:
    """Explode each poll's interval ``since`` the previous poll into one row per ``hour`` bucket."""
    interval_start = shift("polled_at", MICROSECOND).alias("since")
    next_poll_starts = polls.select(
        (F.col("poll_no") + 1).alias("poll_no"), interval_start
    )
    hours = F.sequence(period_number("since", HOUR), period_number("polled_at", HOUR))
    return (
        polls.join(next_poll_starts, "poll_no", "left")
        .withColumn("since", F.coalesce("since", "polled_at"))
        .withColumn("hour", F.explode(hours))
    )
