"""Statistics of the hourly price history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattvane.functions.numbers import mean_absolute_error
from wattvane.functions.times import (
    DAY,
    HOUR,
    elapsed,
    hours_in_day,
    shift,
    utc_month,
    wall_clock,
)
from wattvane.jobs import job
from wattvane.operators.series import merge_intervals, with_trailing_statistics
from wattvane.plans.market.datasets import MARKET_TIME_ZONE
from wattvane.plans.market.price_store import hourly_prices
from wattvane.sources.tables import read_table

# Local start times of the first and last peak-load hours (both inclusive).
PEAK_HOURS = (8, 19)


def _read_hourly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_prices(read_table(spark, data_dir, "spot_prices"))


@job
def daily_price_summary(
    spark: SparkSession, data_dir: str, *, time_zone: str = MARKET_TIME_ZONE
) -> DataFrame:
    """Compute each area's base price, peak price and cheapest hour per local delivery day.

    A complete day has 24 prices, or 23 or 25 on daylight saving time transitions.
    """
    local_time = wall_clock("hour_start", time_zone)
    is_peak = F.hour("local").between(*PEAK_HOURS)
    return (
        _read_hourly_prices(spark, data_dir)
        .withColumn("local", local_time)
        .withColumn("local_date", F.col("local").cast("date"))
        .groupBy("price_area", "local_date")
        .agg(
            F.count("*").alias("n_hours"),
            (F.count("*") == hours_in_day("local_date", time_zone)).alias(
                "is_complete"
            ),
            F.avg("price").alias("base_price"),
            F.avg(F.when(is_peak, F.col("price"))).alias("peak_price"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.min(F.struct("price", "hour_start"))["hour_start"].alias("cheapest_hour"),
        )
    )


@job
def zone_price_spread(
    spark: SparkSession, data_dir: str, *, base_area: str = "DK1"
) -> DataFrame:
    """Aggregate the hourly price spread of each other area against the base area by month.

    Equal prices mean that the interconnector between the areas was uncongested in that hour.
    """
    prices = _read_hourly_prices(spark, data_dir)
    is_base = F.col("price_area") == base_area
    base_prices = prices.where(is_base).select(
        "hour_start", F.col("price").alias("base_price")
    )
    spread = F.col("price") - F.col("base_price")
    return (
        prices.where(~is_base)
        .join(base_prices, "hour_start")
        .groupBy("price_area", utc_month("hour_start").alias("month_start"))
        .agg(
            F.count("*").alias("n_hours"),
            F.count_if(spread == 0).alias("n_equal"),
            F.count_if(spread > 0).alias("n_higher"),
            mean_absolute_error(spread).alias("mean_abs_spread"),
            F.min(spread).alias("min_spread"),
            F.max(spread).alias("max_spread"),
        )
    )


@job
def rolling_price_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    min_history: int = 24,
    max_deviations: float = 3.0
) -> DataFrame:
    """Compute rolling statistics over each area's preceding 168 hours and flag price spikes.

    A spike is more than ``max_deviations`` standard deviations from the rolling mean. Prices are
    not flagged if the window has fewer than ``min_history`` values.
    """
    prices = with_trailing_statistics(
        _read_hourly_prices(spark, data_dir),
        ["price_area"],
        "hour_start",
        "price",
        span=7 * DAY,
        lag=DAY,
    )
    week_stats = F.col("trailing")
    is_outlier = (
        F.abs(F.col("price") - week_stats["mean"])
        > max_deviations * week_stats["stddev"]
    )
    return prices.select(
        "price_area",
        "hour_start",
        "price",
        week_stats["count"].alias("n_history"),
        week_stats["mean"].alias("week_mean"),
        week_stats["stddev"].alias("week_stddev"),
        week_stats["lagged"].alias("price_day_before"),
        ((week_stats["count"] >= min_history) & is_outlier.eqNullSafe(True)).alias(
            "is_spike"
        ),
    )


@job
def negative_price_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each area's runs of consecutive hours with negative prices.

    A missing hour ends a run, since its price is unknown.
    """
    negative_prices = _read_hourly_prices(spark, data_dir).where(F.col("price") < 0)
    intervals = negative_prices.select(
        "price_area",
        F.col("hour_start").alias("start"),
        shift("hour_start", HOUR).alias("end"),
        F.col("price").alias("min_price"),
        F.col("price").alias("sum_price"),
    )
    aggregations = {"min_price": F.min, "sum_price": F.sum}
    n_hours = elapsed("start", "end", HOUR)
    return merge_intervals(
        intervals, ["price_area"], aggregations, width=28 * DAY
    ).select(
        "price_area",
        F.col("start").alias("spell_start"),
        F.col("end").alias("spell_end"),
        n_hours.alias("n_hours"),
        "min_price",
        (F.col("sum_price") / n_hours).alias("mean_price"),
    )


@job
def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of each area's prices per UTC month.

    Each estimate is an actual price from that month, with a relative rank error of at most 0.001.
    """
    quantiles = F.percentile_approx("price", [0.05, 0.5, 0.95], accuracy=1000)
    return (
        _read_hourly_prices(spark, data_dir)
        .groupBy("price_area", utc_month("hour_start").alias("month_start"))
        .agg(
            F.count("*").alias("n_hours"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(("p05", "p50", "p95"))
            ),
        )
    )
