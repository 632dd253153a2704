"""Match stations to municipalities, grid cells and each other by distance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattvane.functions.geo import FORECAST_BOX, BoundingBox
from wattvane.jobs import Workspace, job
from wattvane.operators.joins import lookup_join
from wattvane.operators.nearest import knn_join
from wattvane.operators.proximity import cluster_by_proximity
from wattvane.options import DEFAULTS, JobOptions
from wattvane.plans.forecasts.grids import distinct_cells
from wattvane.sources.tables import read_table


def nearest_cells(
    stations: DataFrame, forecast_files: DataFrame, box: BoundingBox
) -> DataFrame:
    """Find the nearest grid cell inside the bounding box for each station position."""
    return knn_join(
        stations,
        distinct_cells(forecast_files).where(box.contains()),
        tie_break=["lat", "lon"],
    )


@job
def nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest weather station to each municipality, regardless of zone or distance."""
    municipalities = read_table(spark, data_dir, "municipalities")
    stations = read_table(spark, data_dir, "stations").select(
        "station_id", "lat", "lon"
    )
    matches = knn_join(municipalities, stations, tie_break=["station_id"])
    return municipalities.join(matches, ["lat", "lon"]).select(
        "municipality",
        "energy_grid",
        "match.station_id",
        F.col("match.lat").alias("station_lat"),
        F.col("match.lon").alias("station_lon"),
        "distance_km",
    )


@job
def nearest_grid_cell(
    spark: SparkSession,
    data_dir: str,
    options: JobOptions = DEFAULTS,
    *,
    box: BoundingBox = FORECAST_BOX
) -> DataFrame:
    """Find each station's nearest grid cell and flag whether it matches the stored grid point.

    Precomputing the mapping lets the forecast jobs use a plain equi-join. Overwrites the
    ``station_cells`` table.
    """
    stations = read_table(spark, data_dir, "stations")
    matches = nearest_cells(
        stations, read_table(spark, data_dir, "forecast_files"), box
    )
    cell = F.col("match")
    is_stored = (F.col("grid_lat") == cell["lat"]) & (F.col("grid_lon") == cell["lon"])
    cells = stations.join(matches, ["lat", "lon"]).select(
        "station_id",
        cell["lat"].alias("cell_lat"),
        cell["lon"].alias("cell_lon"),
        "distance_km",
        is_stored.eqNullSafe(True).alias("is_stored"),
    )
    workspace = Workspace(spark, "nearest_grid_cell", options)
    return workspace.current_table("station_cells").replace(cells)


@job
def station_site_groups(
    spark: SparkSession, data_dir: str, *, link_km: float = 0.3
) -> DataFrame:
    """Cluster stations into sites so that co-located stations can be counted once.

    A site is a connected component of stations linked by distances of at most ``link_km``. Its ID
    is the smallest station ID in the component.
    """
    stations = read_table(spark, data_dir, "stations")
    members = stations.join(
        cluster_by_proximity(stations, link_km), ["lat", "lon"], "left"
    )
    sites = members.groupBy("group").agg(
        F.min("station_id").alias("site_id"),
        F.count("*").alias("n_stations"),
        F.count_distinct("energy_grid").alias("n_zones"),
    )
    # A station without valid coordinates has no cluster, so it becomes a single-station site.
    return lookup_join(members, sites, ["group"], "left").select(
        "station_id",
        F.coalesce("site_id", "station_id").alias("site_id"),
        F.coalesce("n_stations", F.lit(1)).alias("n_stations"),
        F.coalesce("n_zones", F.lit(1)).alias("n_zones"),
    )
