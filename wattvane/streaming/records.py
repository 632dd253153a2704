"""Nested struct definitions for published records."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattvane.functions.times import iso_seconds
from wattvane.functions.weather import MEASURES
from wattvane.plans.market.datasets import PRICES


def _measures_struct() -> Column:
    return F.struct(*MEASURES).alias("values")


def station_observation() -> Column:
    """Build a struct of a station's five weather measures from one poll."""
    return F.struct(
        F.col("station_id").alias("stationId"),
        "municipality",
        F.col("energy_grid").alias("energyGrid"),
        F.array("lat", "lon").alias("coordinates"),
        F.struct("created", "observed").alias("properties"),
        _measures_struct(),
    )


def station_forecast() -> Column:
    """Build a struct of a station's five measures and grid coordinates from one forecast file."""
    time_cols = {
        "created": "created",
        "datetime": "valid_time",
        "modelRun": "model_run",
    }
    properties = F.struct(
        *(iso_seconds(column).alias(name) for name, column in time_cols.items())
    )
    return F.struct(
        "municipality",
        F.col("station_id").alias("stationId"),
        F.col("energy_grid").alias("energyGrid"),
        F.array("grid_lat", "grid_lon").alias("coordinates"),
        properties.alias("properties"),
        _measures_struct(),
    )


def zone_weather(time_col: str) -> Column:
    """Build a struct of a zone's five observed or forecast means, timestamped by ``time_col``."""
    return F.struct(
        F.col("energy_grid").alias("energyGrid"),
        iso_seconds(time_col).alias("observed"),
        _measures_struct(),
    )


def forecast_address() -> Column:
    """Build a struct of a released forecast file's download URL, bounding box and timestamps."""
    properties = F.struct(
        "created",
        F.col("valid_time").alias("datetime"),
        F.col("run_text").alias("modelRun"),
    )
    return F.struct("url", "bbox", properties.alias("properties"))


def spot_price() -> Column:
    """Build a struct of an area's hourly spot price, using the provider's field names."""
    return F.struct(
        *(F.col(f.column).cast(f.stored_as).alias(f.source) for f in PRICES.fields)
    )
