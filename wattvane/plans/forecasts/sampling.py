"""Sample forecast values at each station's stored grid point, without interpolation.

Cell positions are computed once per distinct grid, and each file is read at those positions only.
Downloads are deduplicated per grid point and stations are joined last, so the work is not repeated
for stations that share a grid point.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattvane.functions.numbers import is_finite
from wattvane.functions.weather import kelvin_to_celsius, total_cloud_cover
from wattvane.operators.dedup import first_per_key, last_per_key
from wattvane.operators.joins import broadcast_if_small, lookup_join
from wattvane.plans.forecasts.grids import (
    FORECAST_TIME_KEY,
    LAYERS,
    explode_cells,
    first_layer,
)
from wattvane.session import repartition_for_aggregation
from wattvane.sources.http import is_ok

GRID_POINT = ("grid_lat", "grid_lon")
TEMPERATURE_AND_WIND = ("temp_dry", "wind_speed")

# Salt by forecast time to reduce skew: a grid point with many stations then spans several tasks.
_SALT_BUCKETS = 8
_SALTED_JOIN_KEY = ("point", "lane")

# Formula and input layers for each derived measure. Other measures map directly to a layer.
# Forecast humidity remains specific humidity and is not comparable with observed relative humidity.
_DERIVED_MEASURES = {
    "temp_dry": (kelvin_to_celsius, ["temperature"]),
    "cloud_cover": (total_cloud_cover, ["low_cloud", "medium_cloud", "high_cloud"]),
}


def sample_grid_points(
    files: DataFrame,
    stations: DataFrame,
    measures: Sequence[str],
    among: DataFrame | None = None,
) -> DataFrame:
    """Return the measures per download and station grid point where all input layers are finite.

    If ``among`` is given, only files whose ``file_name`` appears in it are sampled.
    """
    formulas = {
        name: _DERIVED_MEASURES.get(name, (lambda layer: layer, [name]))
        for name in measures
    }
    layers = [layer for _, inputs in formulas.values() for layer in inputs]
    file_columns = ["download_id", *FORECAST_TIME_KEY, "created"]
    ok_files = files.where(is_ok()).withColumn("grid", _grid_id())
    layer_arrays = (
        first_layer(LAYERS[name])["cell_values"].alias(name) for name in layers
    )
    point_values = (F.get(name, F.col("cell_pos")).alias(name) for name in layers)
    measure_values = (
        formula(*map(F.col, inputs)).alias(name)
        for name, (formula, inputs) in formulas.items()
    )
    selected_files = ok_files.select("*", *layer_arrays)
    if among is not None:
        # Avoid a semi join: Spark would push it below the layer projection and shuffle whole files.
        selected_files = lookup_join(
            selected_files, among.select("file_name").distinct(), ["file_name"]
        )
    return (
        selected_files.select(*file_columns, "grid", *layers)
        .join(broadcast_if_small(_sampled_positions(ok_files, stations)), "grid")
        .select(*file_columns, *GRID_POINT, *point_values)
        .where(is_finite(*layers))
        .select(*file_columns, *GRID_POINT, *measure_values)
    )


def _grid_id() -> Column:
    # xxhash64 skips nulls, so grids that differ only in their null positions would collide.
    filled_axes = (
        F.transform(axis, lambda x: F.coalesce(x, F.lit(math.nan)))
        for axis in ("lats", "lons")
    )
    return F.xxhash64(*filled_axes, F.array_size("lats"))


def _sampled_positions(files: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the first ``cell_pos`` of each station grid point in each distinct ``grid``."""
    return (
        explode_cells(files.select("grid", "lats", "lons").distinct(), {})
        .withColumnsRenamed(dict(zip(("lat", "lon"), GRID_POINT)))
        .join(stations.select(*GRID_POINT), list(GRID_POINT), "left_semi")
        .groupBy("grid", *GRID_POINT)
        .agg(F.min("cell_pos").alias("cell_pos"))
    )


def join_samples_to_stations(
    samples: DataFrame, stations: DataFrame, join_key: Sequence[str] = GRID_POINT
) -> DataFrame:
    """Join each grid point's samples to all stations mapped to that point.

    ``join_key`` lists the columns that identify the grid point on both sides.
    """
    columns = dict.fromkeys(
        ["station_id", "municipality", "energy_grid", *GRID_POINT, *join_key]
    )
    return stations.select(*columns).join(samples, list(join_key))


def _salt_join_inputs(
    samples: DataFrame, stations: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Repartition samples by ``point`` and salt (``lane``), and replicate stations per salt."""
    # Use a string key, as Spark always reshuffles to join on floats. Adding 0.0 normalises -0.0.
    lat, lon = ((F.col(axis) + 0.0).cast("string") for axis in GRID_POINT)
    point_key = F.concat(lat, F.lit(" "), lon)
    salt = F.pmod(F.hash(*FORECAST_TIME_KEY), F.lit(_SALT_BUCKETS))
    all_salts = F.explode(F.sequence(F.lit(0), F.lit(_SALT_BUCKETS - 1)))
    samples = samples.withColumns({"point": point_key, "lane": salt}).drop(*GRID_POINT)
    stations = stations.withColumn("point", point_key).withColumn("lane", all_salts)
    return repartition_for_aggregation(samples, *_SALTED_JOIN_KEY), stations.hint(
        "shuffle_hash"
    )


def station_forecasts(
    files: DataFrame,
    stations: DataFrame,
    measures: Sequence[str],
    among: DataFrame | None = None,
    bulk: bool = False,
) -> DataFrame:
    """Return the first downloaded sample for each station, model run and valid time.

    With ``bulk``, deduplication and the station join share a single shuffle. Its partitions are
    never coalesced, so using it for streaming micro-batches would produce many small files.
    """
    samples = sample_grid_points(files, stations, measures, among)
    join_key = GRID_POINT
    if bulk:
        samples, stations = _salt_join_inputs(samples, stations)
        join_key = _SALTED_JOIN_KEY
    deduplicated = first_per_key(
        samples, [*join_key, *FORECAST_TIME_KEY], "download_id"
    )
    return join_samples_to_stations(deduplicated, stations, join_key).select(
        *("station_id", *FORECAST_TIME_KEY, "download_id", "created"),
        *("municipality", "energy_grid", *GRID_POINT),
        *measures,
    )


def get_latest_forecasts(samples: DataFrame, location_key: Sequence[str]) -> DataFrame:
    """Return the first download of the latest model run for each location and valid time."""
    return last_per_key(
        samples,
        [*location_key, "valid_time"],
        "model_run",
        F.bitwise_not("download_id"),
    )
