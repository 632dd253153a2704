"""Helpers for averaging observed and forecast weather by price zone."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_zone(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Add each row's ``energy_grid``, dropping rows from unknown stations."""
    return df.join(stations.select("station_id", "energy_grid"), "station_id")


def zone_means(
    station_rows: DataFrame,
    group_cols: Sequence[str],
    measures: Sequence[str],
    *extra_aggs: Column
) -> DataFrame:
    """Compute ``n_stations`` and the unweighted mean of each measure by zone and ``group_cols``.

    ``station_rows`` must have one row per station in each group so that stations are weighted
    equally. A station with a null measure still contributes to the other means.
    """
    means = (F.avg(name).alias(name) for name in measures)
    n_stations = F.count("*").alias("n_stations")
    return station_rows.groupBy("energy_grid", *group_cols).agg(
        n_stations, *extra_aggs, *means
    )
