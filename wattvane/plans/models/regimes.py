"""Cluster weather observations into regimes for price analysis."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattvane.jobs import job
from wattvane.operators.clustering import fit_kmeans, nearest_centre
from wattvane.plans.observations.readings import station_hours
from wattvane.sources.tables import read_table
from wattvane.storage import materialize


class Axis(NamedTuple):
    """A feature's valid range and the divisor that scales it for distance calculations."""

    low: float
    high: float
    unit: float


AXES = {
    "temp_dry": Axis(low=-60, high=60, unit=3),
    "wind_speed": Axis(low=0, high=75, unit=3),
    "cloud_cover": Axis(low=0, high=100, unit=30),
}


@job
def weather_regime_clusters(
    spark: SparkSession, data_dir: str, *, regimes: int = 6
) -> DataFrame:
    """Cluster hourly station readings into regimes by k-means on temperature, wind and cloud cover.

    Rows with a missing or out-of-range feature are excluded.
    """
    hourly_readings = station_hours(
        read_table(spark, data_dir, "observations"), list(AXES)
    )
    for name, axis in AXES.items():
        hourly_readings = hourly_readings.where(
            F.col(name).between(axis.low, axis.high)
        )
    scaled_cols = {
        f"scaled_{name}": F.col(name) / axis.unit for name, axis in AXES.items()
    }
    points = materialize(hourly_readings).withColumns(scaled_cols)
    centroids = fit_kmeans(points, list(scaled_cols), regimes)
    return points.select(
        *hourly_readings.columns,
        nearest_centre(list(scaled_cols), centroids).alias("regime"),
    )
