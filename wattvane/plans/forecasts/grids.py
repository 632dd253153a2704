"""Transformations that flatten forecast files into tables of grid cells.

A file holds parallel arrays: index ``i`` of ``lats``, ``lons`` and each layer's values describes
one cell. Cells are keyed by coordinates because their array index varies between files.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattvane.functions.geo import FORECAST_BOX, BoundingBox
from wattvane.functions.numbers import is_finite
from wattvane.functions.weather import kelvin_to_celsius
from wattvane.jobs import Workspace, job
from wattvane.operators.dedup import first_per_key
from wattvane.operators.joins import broadcast_if_small
from wattvane.operators.nearest import knn_join
from wattvane.options import DEFAULTS, JobOptions
from wattvane.sources.http import is_ok
from wattvane.sources.tables import read_table

# Layers required to derive the measures, mapping each column name to its source layer name.
LAYERS = {
    "temperature": "2 metre temperature",
    "humidity": "2 metre specific humidity",
    "wind_dir": "10 metre wind direction",
    "wind_speed": "10 metre wind speed",
    "low_cloud": "Low cloud cover",
    "medium_cloud": "Medium cloud cover",
    "high_cloud": "High cloud cover",
}

FORECAST_TIME_KEY = ("model_run", "valid_time")


def first_layer(layer_name: str) -> Column:
    """Return a file's first layer named ``layer_name``, or null if there is none."""
    return F.get(
        "layers", (F.array_position("layers.layer_name", layer_name) - 1).cast("int")
    )


def has_layers() -> Column:
    """Return whether a download succeeded and contains at least one layer."""
    return (is_ok() & (F.array_size("layers") > 0)).eqNullSafe(True)


def explode_cells(
    files: DataFrame, value_arrays: dict[str, Column], keep_empty: bool = False
) -> DataFrame:
    """Explode files into one row per cell, padding missing or short ``value_arrays`` with nulls."""
    explode_fn = F.posexplode_outer if keep_empty else F.posexplode
    arrays = (
        F.coalesce(array, F.array()).alias(name) for name, array in value_arrays.items()
    )
    zipped = F.arrays_zip(
        F.col("lats").alias("lat"), F.col("lons").alias("lon"), *arrays
    )
    cells = files.select("*", explode_fn(zipped).alias("cell_pos", "cell"))
    return cells.select("*", "cell.*").drop("lats", "lons", "layers", "cell")


def grid_cells(files: DataFrame, layers: Sequence[str] = ()) -> DataFrame:
    """Explode successful downloads into cells with ``cell_pos``, ``lat``, ``lon`` and layers."""
    value_arrays = {name: first_layer(LAYERS[name])["cell_values"] for name in layers}
    return explode_cells(files.where(is_ok()), value_arrays)


def distinct_cells(files: DataFrame) -> DataFrame:
    """Return the distinct ``lat`` and ``lon`` pairs across all successful downloads."""
    return grid_cells(files).select("lat", "lon").distinct()


def cell_forecasts(files: DataFrame, layers: Sequence[str]) -> DataFrame:
    """Return the first downloaded row with all-finite values per cell, run and valid time."""
    key = ["lat", "lon", *FORECAST_TIME_KEY]
    arrival_order = ["download_id", "cell_pos"]
    cells = grid_cells(files, layers).where(is_finite("lat", "lon", *layers))
    return first_per_key(
        cells.select(*key, *arrival_order, *layers), key, *arrival_order
    ).drop(*arrival_order)


@job
def grid_box_cells(
    spark: SparkSession,
    data_dir: str,
    options: JobOptions = DEFAULTS,
    *,
    box: BoundingBox = FORECAST_BOX
) -> DataFrame:
    """Store each download's seven required layers, cropped to ``box``, one row per layer and cell.

    Writes the ``cells`` table in the source units. Reruns append only new downloads.
    """
    table = Workspace(spark, "grid_box_cells", options).table("cells")
    files = read_table(spark, data_dir, "forecast_files").where(is_ok())
    if table.batches():
        existing_ids = table.read().select("download_id").distinct()
        files = files.join(existing_ids, "download_id", "left_anti")
    layers = files.withColumn(
        "layer", F.explode(F.array(*map(first_layer, LAYERS.values())))
    )
    layers = layers.where(F.col("layer").isNotNull()).select("*", "layer.layer_name")
    cells = explode_cells(layers, {"cell_value": F.col("layer.cell_values")}).where(
        box.contains()
    )
    columns = (
        "download_id",
        "layer_name",
        "cell_pos",
        *FORECAST_TIME_KEY,
        "lat",
        "lon",
        "cell_value",
    )
    table.append(cells.select(*columns))
    return table.read()


@job
def forecast_run_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the wind speed spread across model runs for each cell and valid time.

    Excludes groups covered by only one run.
    """
    key = ("lat", "lon", "valid_time")
    # Window partitions are small: one row per run covering the valid time, about twenty in total.
    newest_first_window = Window.partitionBy(*key).orderBy(F.desc("model_run"))
    return (
        cell_forecasts(read_table(spark, data_dir, "forecast_files"), ["wind_speed"])
        .withColumn("speed_before", F.lead("wind_speed").over(newest_first_window))
        .groupBy(*key)
        .agg(
            F.count("*").alias("n_runs"),
            F.avg("wind_speed").alias("mean_speed"),
            F.min("wind_speed").alias("min_speed"),
            F.max("wind_speed").alias("max_speed"),
            F.max_by("wind_speed", "model_run").alias("latest_speed"),
            F.max_by("speed_before", "model_run").alias("previous_speed"),
        )
        .where(F.col("n_runs") >= 2)
    )


@job
def municipality_grid_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average temperature and wind by municipality, assigning each cell to the nearest one.

    The nearest-neighbour search runs once per distinct cell, not once per forecast.
    """
    files = read_table(spark, data_dir, "forecast_files")
    municipalities = read_table(spark, data_dir, "municipalities")
    municipality_lookup = knn_join(
        grid_cells(files), municipalities, tie_break=["municipality"]
    )
    municipality_lookup = municipality_lookup.select(
        "lat", "lon", "match.municipality", "match.energy_grid"
    )
    return (
        cell_forecasts(files, ["temperature", "wind_speed"])
        .join(broadcast_if_small(municipality_lookup), ["lat", "lon"])
        .groupBy("municipality", *FORECAST_TIME_KEY, "energy_grid")
        .agg(
            F.count("*").alias("n_cells"),
            kelvin_to_celsius(F.avg("temperature")).alias("temp_dry"),
            F.avg("wind_speed").alias("wind_speed"),
            F.max("wind_speed").alias("max_wind_speed"),
        )
    )
