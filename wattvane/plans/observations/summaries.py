"""Weather observations aggregated by zone, municipality and day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattvane.functions.numbers import is_finite
from wattvane.functions.times import utc_date
from wattvane.functions.weather import MEASURES
from wattvane.jobs import job
from wattvane.operators.joins import partitioned_cross_join
from wattvane.operators.nearest import knn_join
from wattvane.plans.observations.readings import current_readings, station_hours
from wattvane.plans.zones import with_zone, zone_means
from wattvane.sources.tables import read_table
from wattvane.storage import materialize


def hourly_zone_means(
    observations: DataFrame, stations: DataFrame, parameters: Sequence[str]
) -> DataFrame:
    """Take each station's latest reading per UTC hour and average by zone."""
    hourly_readings = with_zone(station_hours(observations, parameters), stations)
    return zone_means(hourly_readings, ["hour_start"], parameters)


@job
def hourly_zone_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly mean weather per price zone over the full history.

    Stations are weighted equally regardless of reporting frequency. Wind direction uses an
    arithmetic mean, as in the published records; ``zone_wind_circular_mean`` treats it as an angle.
    """
    observations = read_table(spark, data_dir, "observations")
    return hourly_zone_means(
        observations, read_table(spark, data_dir, "stations"), MEASURES
    )


@job
def zone_wind_circular_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's hourly wind direction as the mean of its stations' unit vectors.

    ``steadiness`` is the mean resultant length: 1 if all stations report the same direction, and
    0 if the vectors cancel out, in which case the direction is null.
    """
    hourly_readings = station_hours(
        read_table(spark, data_dir, "observations"), ["wind_dir"]
    )
    angle = F.radians(F.pmod("wind_dir", F.lit(360.0)))
    east = F.avg(F.sin(angle))
    north = F.avg(F.cos(angle))
    steadiness = F.round(F.hypot(east, north), 6)
    direction = F.round(F.pmod(F.degrees(F.atan2(east, north)), F.lit(360.0)), 3) % 360
    return (
        with_zone(hourly_readings, read_table(spark, data_dir, "stations"))
        .groupBy("energy_grid", "hour_start")
        .agg(
            F.count("*").alias("n_stations"),
            F.when(steadiness > 0, direction).alias("wind_dir"),
            steadiness.alias("steadiness"),
        )
    )


def daily_station_stats(
    observations: DataFrame, parameters: Sequence[str] | None = None
) -> DataFrame:
    """Compute the count, min, max and sum of readings per station, parameter and UTC date."""
    return (
        current_readings(observations, parameters)
        .groupBy("station_id", "parameter_id", utc_date("observed").alias("obs_date"))
        .agg(
            F.count("*").alias("n_readings"),
            F.min("reading").alias("min_reading"),
            F.max("reading").alias("max_reading"),
            F.sum("reading").alias("sum_reading"),
        )
    )


@job
def weather_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise every parameter per day at three grains: ``station``, ``zone`` and ``all``.

    The coarser grains are rolled up from the station rows, so the readings are aggregated once.
    """
    daily_stats = daily_station_stats(read_table(spark, data_dir, "observations"))
    group_cols = ["obs_date", "parameter_id", "energy_grid", "station_id"]
    grain = (
        F.when(F.col("energy_grid").isNull(), "all")
        .when(F.col("station_id").isNull(), "zone")
        .otherwise("station")
    )
    totals = (
        with_zone(daily_stats, read_table(spark, data_dir, "stations"))
        .groupingSets([group_cols, group_cols[:3], group_cols[:2]], *group_cols)
        .agg(
            F.count("*").alias("n_stations"),
            F.sum("n_readings").alias("n_readings"),
            F.min("min_reading").alias("min_reading"),
            F.max("max_reading").alias("max_reading"),
            (F.sum("sum_reading") / F.sum("n_readings")).alias("mean_reading"),
        )
    )
    return totals.select(*totals.columns[:2], grain.alias("grain"), *totals.columns[2:])


@job
def municipality_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily temperature statistics for each municipality from its nearest reporting station.

    The station is selected per day, so a station outage does not leave a gap.
    """
    stations = read_table(spark, data_dir, "stations").select(
        "station_id", "lat", "lon"
    )
    daily_stats = daily_station_stats(
        read_table(spark, data_dir, "observations"), ["temp_dry"]
    )
    station_days = materialize(
        daily_stats.join(stations.where(is_finite("lat", "lon")), "station_id")
    )
    municipalities = read_table(spark, data_dir, "municipalities").drop("energy_grid")
    municipality_days = partitioned_cross_join(
        municipalities, station_days.select("obs_date").distinct()
    )
    matches = knn_join(
        municipality_days, station_days, tie_break=["station_id"], within=["obs_date"]
    )
    return municipalities.join(matches, ["lat", "lon"]).select(
        "municipality",
        "obs_date",
        "match.station_id",
        "distance_km",
        "match.n_readings",
        F.col("match.min_reading").alias("min_temp"),
        F.col("match.max_reading").alias("max_temp"),
        (F.col("match.sum_reading") / F.col("match.n_readings")).alias("mean_temp"),
    )
