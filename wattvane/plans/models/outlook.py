"""Point-in-time joins of zone weather forecasts to prices, and forecast-based price outlooks."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattvane.functions.times import HOUR, shift
from wattvane.jobs import job
from wattvane.plans.forecasts.grids import FORECAST_TIME_KEY
from wattvane.plans.forecasts.sampling import (
    GRID_POINT,
    TEMPERATURE_AND_WIND,
    join_samples_to_stations,
    get_latest_forecasts,
    sample_grid_points,
    station_forecasts,
)
from wattvane.plans.market.price_store import hourly_prices
from wattvane.plans.models.features import read_training, filter_complete_rows
from wattvane.plans.models.linear import fit_price_model, score
from wattvane.plans.zones import zone_means
from wattvane.session import cached
from wattvane.sources.tables import read_table


@job
def forecast_price_asof(
    spark: SparkSession, data_dir: str, *, notice: timedelta = 12 * HOUR
) -> DataFrame:
    """Join each zone's hourly price to the latest forecast available ``notice`` before that hour.

    Availability is based on download time rather than model run time to avoid look-ahead bias.
    """
    stations = read_table(spark, data_dir, "stations")
    files = read_table(spark, data_dir, "forecast_files")
    available_files = files.where(shift("fetched_at", notice) <= F.col("valid_time"))
    latest = get_latest_forecasts(
        sample_grid_points(available_files, stations, TEMPERATURE_AND_WIND), GRID_POINT
    )
    latest_run = F.max("model_run").alias("newest_run")
    samples = join_samples_to_stations(latest, stations)
    zone_forecasts = zone_means(
        samples, ["valid_time"], TEMPERATURE_AND_WIND, latest_run
    )
    prices = hourly_prices(
        read_table(spark, data_dir, "spot_prices")
    ).withColumnsRenamed({"price_area": "energy_grid", "hour_start": "valid_time"})
    return zone_forecasts.join(prices, ["energy_grid", "valid_time"], "left")


@job
def forecast_price_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict hourly prices per zone for every weather model run.

    Forecasts do not include sunshine or rain, so the price model uses only temperature and wind.
    """
    features = {"temperature": F.col("temp_dry"), "wind": F.col("wind_speed")}
    training = read_training(spark, data_dir, list(features)).select(*features, "price")
    with cached(filter_complete_rows(training, list(features))) as complete_rows:
        model = (
            None
            if complete_rows.isEmpty()
            else fit_price_model(complete_rows, list(features))
        )

    files = read_table(spark, data_dir, "forecast_files")
    stations = read_table(spark, data_dir, "stations")
    samples = station_forecasts(files, stations, TEMPERATURE_AND_WIND)
    zone_forecasts = zone_means(samples, FORECAST_TIME_KEY, TEMPERATURE_AND_WIND).drop(
        "n_stations"
    )
    return score(model, zone_forecasts.withColumns(features)).drop(*features)
