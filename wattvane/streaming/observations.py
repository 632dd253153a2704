"""Tables updated incrementally from the stream of station readings, with no limit on lateness."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattvane.functions.numbers import finite_or_null
from wattvane.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    TEN_MINUTES,
    floor_time,
    period_number,
    shift,
    utc_date,
)
from wattvane.functions.weather import MEASURES
from wattvane.jobs import Workspace, job
from wattvane.operators.dedup import last_per_key
from wattvane.operators.joins import lookup_join
from wattvane.operators.series import merge_intervals
from wattvane.options import DEFAULTS, JobOptions
from wattvane.plans.market.price_store import hourly_prices
from wattvane.plans.observations.readings import filter_finite_readings
from wattvane.plans.zones import with_zone
from wattvane.session import run_concurrently
from wattvane.sinks.tables import UpsertTable
from wattvane.sources.tables import read_table, stream_table
from wattvane.streaming.runner import run_in_order, run_stream


@job
def stream_latest_readings(
    spark: SparkSession, data_dir: str, options: JobOptions = DEFAULTS
) -> DataFrame:
    """Maintain the latest finite reading per station and parameter in ``latest_readings``.

    A correction replaces that reading; a late row with an earlier event time does not. State is
    bounded at one row per series, so it is kept in Spark's state store.
    """
    workspace = Workspace(spark, "stream_latest_readings", options)
    table = workspace.upsert_table("latest_readings", ["station_id", "parameter_id"])
    readings = filter_finite_readings(
        stream_table(spark, data_dir, "observations", options)
    )
    run_stream(
        workspace,
        last_per_key(readings, table.key, "observed", "seq"),
        table.append,
        "update",
    )
    return table.read().select(*table.key, "seq", "observed", "created", "reading")


@job
def stream_zone_weather(
    spark: SparkSession, data_dir: str, options: JobOptions = DEFAULTS
) -> DataFrame:
    """Maintain ten-minute windows in ``station_windows`` and their zone means in ``zone_windows``.

    Each station window uses the last row to arrive per measure; if its reading is not finite, the
    measure is set to null. Unknown stations are excluded. Means are recomputed only for the
    windows affected by a batch.
    """
    workspace = Workspace(spark, "stream_zone_weather", options)
    window_col = "window_start"
    station_table = workspace.upsert_table(
        "station_windows", ["station_id", window_col], prune_by=window_col
    )
    zone_table = workspace.current_table(
        "zone_windows", ["energy_grid", window_col], utc_date(window_col)
    )

    def get_latest_measures(df: DataFrame) -> DataFrame:
        return df.groupBy(*station_table.key).agg(
            *(F.max_by(name, f"{name}_seq").alias(name) for name in MEASURES),
            *(F.max(f"{name}_seq").alias(f"{name}_seq") for name in MEASURES),
        )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        stations = read_table(spark, data_dir, "stations")
        station_table.merge(
            batch_df.join(stations, "station_id", "left_semi"),
            get_latest_measures,
            batch_id,
        )
        affected_windows = station_table.groups_touched_by(batch_id, [window_col])
        means = (
            with_zone(affected_windows, stations)
            .groupBy(*zone_table.key)
            .agg(
                F.count(F.coalesce(*MEASURES)).alias("n_stations"),
                *(F.avg(name).alias(name) for name in MEASURES),
            )
        )
        # Delete a zone's row if all of its readings in the window are now null.
        zone_table.upsert(means.where(F.col("n_stations") > 0), judged=means)

    readings = stream_table(spark, data_dir, "observations", options)
    windowed_df = readings.where(F.col("parameter_id").isin(*MEASURES)).select(
        "station_id",
        floor_time("observed", TEN_MINUTES).alias(window_col),
        *(finite_or_null(F.col("reading")).alias(name) for name in MEASURES),
        *(
            F.when(F.col("parameter_id") == m, F.col("seq")).alias(f"{m}_seq")
            for m in MEASURES
        ),
    )
    run_stream(workspace, windowed_df, upsert_batch)
    return zone_table.read()


@job
def stream_station_sessions(
    spark: SparkSession,
    data_dir: str,
    options: JobOptions = DEFAULTS,
    *,
    max_silence: timedelta = 90 * MINUTE,
) -> DataFrame:
    """Sessionize each station's readings into ``sessions``; gaps between sessions are outages.

    A late row may extend a session or merge two. A session whose start is superseded is
    soft-deleted with the ``absorbed`` flag. ``seen_times`` deduplicates timestamps across batches.
    """
    workspace = Workspace(spark, "stream_station_sessions", options)
    dedup_table = workspace.table(
        "seen_times", ["station_id", "observed"], prune_by="observed"
    )
    session_table = workspace.upsert_table("sessions", ["station_id", "start"])

    def update_sessions(event_times: DataFrame, batch_id: int) -> None:
        new_times = dedup_table.insert_new(event_times.distinct(), batch_id)
        session_table.append(
            _session_changes(new_times, session_table, max_silence), batch_id
        )

    readings = stream_table(spark, data_dir, "observations", options)
    run_stream(workspace, readings.select(*dedup_table.key), update_sessions)
    column_mapping = {"start": "session_start", "end": "session_end"}
    return _active_sessions(session_table.read()).withColumnsRenamed(column_mapping)


def _active_sessions(sessions: DataFrame) -> DataFrame:
    return sessions.where(~F.col("absorbed")).drop("absorbed")


def _session_changes(
    new_times: DataFrame, session_table: UpsertTable, max_silence: timedelta
) -> DataFrame:
    """Return new and updated sessions, plus soft deletes for the stored sessions they supersede."""
    # Pre-aggregate into buckets of max_silence, since timestamps in one bucket share a session.
    partial_sessions = (
        new_times.groupBy(
            "station_id", period_number("observed", max_silence).alias("period")
        )
        .agg(
            F.min("observed").alias("start"),
            F.max("observed").alias("end"),
            F.count("*").alias("n_times"),
        )
        .drop("period")
    )
    existing_df = partial_sessions.limit(0)
    if session_table.batches():
        # A session's end never decreases, so filtering on it cannot expose a stale version.
        (cutoff_micros,) = new_times.agg(
            F.unix_micros(shift(F.min("observed"), -max_silence))
        ).first()
        is_recent = F.col("end") >= F.timestamp_micros(
            F.lit(cutoff_micros).cast("long")
        )
        existing_df = _active_sessions(
            session_table.matching(new_times, ["station_id"], among=is_recent)
        )
    merged_df = merge_intervals(
        partial_sessions.unionByName(existing_df),
        ["station_id"],
        {"n_times": F.sum},
        28 * DAY,
        max_silence,
    )
    changed_df = merged_df.join(
        existing_df, existing_df.columns, "left_anti"
    ).withColumn("absorbed", F.lit(False))
    superseded_df = existing_df.join(
        merged_df, session_table.key, "left_anti"
    ).withColumn("absorbed", F.lit(True))
    return changed_df.unionByName(superseded_df)


@job
def stream_weather_price_join(
    spark: SparkSession, data_dir: str, options: JobOptions = DEFAULTS
) -> DataFrame:
    """Append each wind reading to ``priced_wind`` as soon as its zone's hourly price is available.

    Spark's stream-stream join would keep both histories in the state store, with all readings for
    a zone and hour under one key. Instead, both sides are stored as tables: each batch joins its
    new readings to the known prices, and its new prices to previously unmatched readings.
    """
    workspace = Workspace(spark, "stream_weather_price_join", options)
    join_keys = ["energy_grid", "hour_start"]
    wind_table = workspace.table("wind", ["seq"], prune_by="hour_start")
    price_table = workspace.table("prices", join_keys, prune_by="hour_start")
    output_table = workspace.table("priced_wind")

    def insert_wind_readings(observations: DataFrame, batch_id: int) -> DataFrame:
        readings = (
            filter_finite_readings(observations, ["wind_speed"])
            .select(
                "seq", "station_id", "observed", F.col("reading").alias("wind_speed")
            )
            .distinct()
        )
        readings_with_zone = with_zone(
            readings, read_table(spark, data_dir, "stations")
        )
        return wind_table.insert_new(
            readings_with_zone.withColumn("hour_start", floor_time("observed", HOUR)),
            batch_id,
        )

    def insert_prices(spot_prices: DataFrame, batch_id: int) -> DataFrame:
        hourly_df = hourly_prices(spot_prices, F.min("seq").alias("price_seq"))
        zone_prices = hourly_df.withColumnRenamed("price_area", "energy_grid")
        return price_table.insert_new(zone_prices, batch_id, first_by="price_seq")

    def join_batch(
        observations: DataFrame, spot_prices: DataFrame, batch_id: int
    ) -> None:
        new_wind, new_prices = run_concurrently(
            spark,
            lambda: insert_wind_readings(observations, batch_id),
            lambda: insert_prices(spot_prices, batch_id),
        )
        if batch_id > 0:
            known_prices = price_table.matching(new_wind, join_keys)
            pending_wind = wind_table.matching(
                new_prices, ["hour_start"], among=F.col("batch") < batch_id
            )
            joined_df = lookup_join(new_wind, known_prices, join_keys)
            joined_df = joined_df.unionByName(pending_wind.join(new_prices, join_keys))
        else:
            joined_df = new_wind.join(new_prices, join_keys)
        output_cols = (
            "seq",
            "station_id",
            "energy_grid",
            "observed",
            "wind_speed",
            "price",
        )
        output_table.append(joined_df.select(*output_cols), batch_id)

    run_in_order(workspace, data_dir, ["observations", "spot_prices"], join_batch)
    return output_table.read()
