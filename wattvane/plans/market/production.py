"""Forecast error and revenue metrics for five-minute wind and solar production."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattvane.functions.evaluation import with_columns_no_pushdown
from wattvane.functions.numbers import mean_absolute_error, root_mean_squared_error
from wattvane.functions.times import HOUR, floor_time, parse_iso_time, utc_date
from wattvane.jobs import job
from wattvane.operators.dedup import last_per_key
from wattvane.plans.market.datasets import PRODUCTION
from wattvane.plans.market.price_store import hourly_prices
from wattvane.plans.market.records import ARRIVAL_ORDER, valid_records
from wattvane.plans.observations.summaries import hourly_zone_means
from wattvane.sources.tables import read_table

# Maps each forecast horizon's report label to its column. Excludes the current forecast.
HORIZONS = {
    "day_ahead": "forecast_day_ahead",
    "5_hour": "forecast_5_hour",
    "1_hour": "forecast_1_hour",
}
STEPS_PER_HOUR = 12
WIND_TYPES = ("Onshore Wind", "Offshore Wind")

_SERIES_KEY = ("price_area", "forecast_type")


def production_steps(pages: DataFrame, *forecast_cols: str) -> DataFrame:
    """Return ``forecast_cols`` from the latest record per area, type and ``step_start``."""
    selected_fields = [
        field
        for field in PRODUCTION.fields
        if field.column in (*PRODUCTION.key, *forecast_cols)
    ]
    records = valid_records(pages, replace(PRODUCTION, fields=selected_fields))
    steps = (
        with_columns_no_pushdown(
            records, {"step_start": parse_iso_time(F.col("minutes5_utc"))}
        )
        .where(F.col("step_start").isNotNull())
        .drop("minutes5_utc")
    )
    return last_per_key(steps, ["step_start", *_SERIES_KEY], *ARRIVAL_ORDER).drop(
        *ARRIVAL_ORDER
    )


@job
def production_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily MAE and RMSE of each horizon against the current forecast, in MW."""
    pages = read_table(spark, data_dir, "market_pages")
    errors = (
        F.struct(
            F.lit(horizon).alias("horizon"),
            (F.col(column) - F.col("forecast_current")).alias("error"),
        )
        for horizon, column in HORIZONS.items()
    )
    return (
        production_steps(pages, "forecast_current", *HORIZONS.values())
        .select(
            *_SERIES_KEY,
            utc_date("step_start").alias("forecast_date"),
            F.inline(F.array(*errors))
        )
        .where(F.col("error").isNotNull())
        .groupBy(*_SERIES_KEY, "forecast_date", "horizon")
        .agg(
            F.count("*").alias("n_pairs"),
            mean_absolute_error(F.col("error")).alias("mae"),
            root_mean_squared_error(F.col("error")).alias("rmse"),
        )
    )


@job
def production_capture_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily production revenue and capture price from hourly spot prices.

    The capture price is revenue per MWh. It falls below the base price when a type produces most
    while prices are low. Time steps without a price are excluded.
    """
    steps = production_steps(
        read_table(spark, data_dir, "market_pages"), "forecast_current"
    )
    prices = hourly_prices(read_table(spark, data_dir, "spot_prices"))
    energy = F.col("forecast_current") / STEPS_PER_HOUR
    # Force a sort-merge join to prevent a broadcast: Spark greatly underestimates exploded JSON.
    return (
        steps.where(F.col("forecast_current").isNotNull())
        .withColumn("hour_start", floor_time("step_start", HOUR))
        .join(prices.hint("merge"), ["price_area", "hour_start"])
        .groupBy(*_SERIES_KEY, utc_date("step_start").alias("production_date"))
        .agg(
            F.count("*").alias("n_steps"),
            F.sum(energy).alias("energy_mwh"),
            F.sum(energy * F.col("price")).alias("revenue_eur"),
        )
        .withColumn("capture_price", F.try_divide("revenue_eur", "energy_mwh"))
    )


@job
def wind_production_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each area's hourly wind power by observed wind speed, in 1 m/s bins.

    Hourly power is the mean of the current forecasts. Wind speed is averaged across stations.
    """
    steps = production_steps(
        read_table(spark, data_dir, "market_pages"), "forecast_current"
    )
    power = (
        steps.where(
            F.col("forecast_type").isin(*WIND_TYPES)
            & F.col("forecast_current").isNotNull()
        )
        .groupBy(*_SERIES_KEY, floor_time("step_start", HOUR).alias("hour_start"))
        .agg(F.avg("forecast_current").alias("mw"))
    )
    observations = read_table(spark, data_dir, "observations")
    wind = hourly_zone_means(
        observations, read_table(spark, data_dir, "stations"), ["wind_speed"]
    ).select(
        F.col("energy_grid").alias("price_area"),
        "hour_start",
        # Round first so that floating-point summation order cannot change the bin.
        F.floor(F.round("wind_speed", 6)).alias("wind_class"),
    )
    return (
        power.join(wind, ["price_area", "hour_start"])
        .groupBy(*_SERIES_KEY, "wind_class")
        .agg(
            F.count("*").alias("n_hours"),
            F.avg("mw").alias("mean_mw"),
            F.min("mw").alias("min_mw"),
            F.max("mw").alias("max_mw"),
        )
    )
