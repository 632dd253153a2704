"""Forecast verification and bias correction against station observations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattvane.functions.numbers import mean_absolute_error, root_mean_squared_error
from wattvane.functions.times import HOUR, elapsed
from wattvane.jobs import job
from wattvane.plans.forecasts.grids import FORECAST_TIME_KEY
from wattvane.plans.forecasts.sampling import TEMPERATURE_AND_WIND, station_forecasts
from wattvane.plans.observations.readings import pivot_readings
from wattvane.sources.tables import read_table


def _join_forecasts_to_readings(
    spark: SparkSession, data_dir: str, measures: Sequence[str]
) -> DataFrame:
    """Join each measure's ``forecast`` to the station's ``reading`` at the exact valid time."""
    stations = read_table(spark, data_dir, "stations")
    forecasts = station_forecasts(
        read_table(spark, data_dir, "forecast_files"), stations, measures
    )
    readings = pivot_readings(
        read_table(spark, data_dir, "observations"), measures
    ).select(
        "station_id",
        F.col("observed").alias("valid_time"),
        F.struct(*measures).alias("measured"),
    )
    measure_structs = (
        F.struct(
            F.lit(name).alias("parameter_id"),
            F.col(name).alias("forecast"),
            F.col("measured")[name].alias("reading"),
        )
        for name in measures
    )
    # Avoid a broadcast join: both sides grow with the history and far exceed their size on disk.
    return (
        forecasts.join(readings.hint("merge"), ["station_id", "valid_time"])
        .select(
            "station_id",
            "energy_grid",
            *FORECAST_TIME_KEY,
            F.inline(F.array(*measure_structs)),
        )
        .where(F.col("reading").isNotNull())
        .withColumn("error", F.col("forecast") - F.col("reading"))
    )


@job
def forecast_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for temperature and wind forecasts by zone and lead time in hours.

    A positive ``bias`` means that forecasts are too high. Outliers are not removed.
    """
    error = F.col("error")
    metrics = {
        "bias": F.avg(error),
        "mae": mean_absolute_error(error),
        "rmse": root_mean_squared_error(error),
    }
    return (
        _join_forecasts_to_readings(spark, data_dir, TEMPERATURE_AND_WIND)
        .withColumn("lead_hours", elapsed("model_run", "valid_time", HOUR).cast("int"))
        .groupBy("energy_grid", "parameter_id", "lead_hours")
        .agg(
            F.count("*").alias("n_pairs"),
            *(F.round(metric, 9).alias(name) for name, metric in metrics.items()),
        )
    )


@job
def forecast_bias_correction(
    spark: SparkSession, data_dir: str, *, max_error: float = 15.0, min_pairs: int = 10
) -> DataFrame:
    """Fit a linear regression of observed on forecast temperature for each station.

    Pairs that differ by more than ``max_error`` are treated as sensor faults and excluded.
    """
    regr_columns = ("reading", "forecast")
    residual_ss = F.regr_syy(*regr_columns) - F.regr_slope(*regr_columns) * F.regr_sxy(
        *regr_columns
    )
    rmse_before = root_mean_squared_error(F.col("error"))
    rmse_after = F.sqrt(F.greatest(residual_ss, F.lit(0.0)) / F.count("*"))
    return (
        _join_forecasts_to_readings(spark, data_dir, ["temp_dry"])
        .where(F.abs("error") <= max_error)
        .groupBy("station_id")
        .agg(
            F.count("*").alias("n_pairs"),
            F.regr_intercept(*regr_columns).alias("intercept"),
            F.regr_slope(*regr_columns).alias("slope"),
            rmse_before.alias("rmse_before"),
            F.least(rmse_after, rmse_before).alias("rmse_after"),
            (F.min("forecast") < F.max("forecast")).alias("varies"),
        )
        .where((F.col("n_pairs") >= min_pairs) & F.col("varies"))
        .drop("varies")
    )
