"""Build and validate the station dimension table used by the weather jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattvane.functions.geo import FORECAST_BOX, BoundingBox
from wattvane.functions.times import HOUR, period_number
from wattvane.functions.weather import MEASURES
from wattvane.jobs import Workspace, job
from wattvane.operators.joins import lookup_join
from wattvane.operators.nearest import knn_join
from wattvane.operators.validation import require_unique
from wattvane.options import DEFAULTS, JobOptions
from wattvane.plans.forecasts.grids import distinct_cells
from wattvane.plans.observations.readings import filter_finite_readings
from wattvane.plans.stations.matching import nearest_cells
from wattvane.session import run_concurrently
from wattvane.sources.tables import read_table


def offers_all_measures() -> Column:
    """Check whether a station's catalogue entry lists every published measure."""
    return F.array_size(F.array_except(F.lit(list(MEASURES)), "parameter_ids")) == 0


@job
def capable_stations(
    spark: SparkSession, data_dir: str, *, box: BoundingBox = FORECAST_BOX
) -> DataFrame:
    """List stations that offer all five measures, flagging those in the forecast bounding box."""
    return (
        read_table(spark, data_dir, "stations")
        .where(offers_all_measures())
        .select(
            "station_id",
            "lat",
            "lon",
            F.array_size(F.array_distinct(F.array_compact("parameter_ids"))).alias(
                "n_parameters"
            ),
            box.contains().alias("in_box"),
        )
    )


@job
def station_parameter_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each station's catalogue parameters with those it actually reports.

    Station selection uses the catalogue, so a ``silent`` parameter leaves records permanently
    incomplete, and an ``unlisted`` one may cause the station to be excluded. ``n_hours`` counts
    the UTC hours with a finite reading.
    """
    series_key = ["station_id", "parameter_id"]
    stations = read_table(spark, data_dir, "stations")
    parameters = F.explode(F.array_distinct(F.array_compact("parameter_ids"))).alias(
        "parameter_id"
    )
    listed = stations.select("station_id", parameters, F.lit(True).alias("is_listed"))
    reported = (
        filter_finite_readings(read_table(spark, data_dir, "observations"))
        .groupBy(*series_key)
        .agg(
            F.count_distinct(period_number("observed", HOUR)).alias("n_hours"),
            F.max("observed").alias("last_observed"),
        )
        .join(stations.select("station_id"), "station_id")
    )
    status = (
        F.when(F.col("n_hours").isNull(), "silent")
        .when(F.col("is_listed"), "reporting")
        .otherwise("unlisted")
    )
    return listed.join(reported, series_key, "full").select(
        *series_key,
        status.alias("status"),
        F.zeroifnull("n_hours").alias("n_hours"),
        "last_observed"
    )


@job
def station_registry_build(
    spark: SparkSession,
    data_dir: str,
    options: JobOptions = DEFAULTS,
    *,
    box: BoundingBox = FORECAST_BOX
) -> DataFrame:
    """Rebuild the station table from station coordinates.

    Each station in the bounding box that offers all measures is assigned the nearest municipality,
    that municipality's zone and the nearest grid cell. Overwrites the ``stations`` table.
    """
    stations = read_table(spark, data_dir, "stations").where(
        offers_all_measures() & box.contains()
    )
    municipalities = read_table(spark, data_dir, "municipalities")
    municipality_matches, cell_matches = run_concurrently(
        spark,
        lambda: knn_join(stations, municipalities, tie_break=["municipality"]),
        lambda: nearest_cells(
            stations, read_table(spark, data_dir, "forecast_files"), box
        ),
    )
    join_key = ["lat", "lon"]
    municipality_matches = municipality_matches.select(
        *join_key, "match.municipality", "match.energy_grid"
    )
    cell_matches = cell_matches.select(
        *join_key,
        F.col("match.lat").alias("grid_lat"),
        F.col("match.lon").alias("grid_lon")
    )
    positions = stations.select("station_id", *join_key)
    registry = lookup_join(
        positions,
        municipality_matches.join(cell_matches, join_key, "full"),
        join_key,
        "left",
    ).select(*positions.columns, "municipality", "energy_grid", "grid_lat", "grid_lon")
    workspace = Workspace(spark, "station_registry_build", options)
    return workspace.current_table("stations").replace(registry)


@job
def station_dimension_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the referential integrity of each station's municipality, zone and grid point.

    A grid point is ``unset``, ``found`` in a forecast file, or ``off_grid``, in which case the
    station never gets a forecast. Raises ``ValueError`` on duplicate stations or municipalities.
    """
    stations, municipalities = run_concurrently(
        spark,
        lambda: require_unique(read_table(spark, data_dir, "stations"), "station_id"),
        lambda: require_unique(
            read_table(spark, data_dir, "municipalities"), "municipality"
        ),
    )
    grid_key = ["grid_lat", "grid_lon"]
    zones = municipalities.select(
        "municipality", F.col("energy_grid").alias("municipal_zone")
    )
    cells = distinct_cells(read_table(spark, data_dir, "forecast_files")).toDF(
        *grid_key
    )
    grid_points = (
        stations.groupBy(*grid_key)
        .agg(F.count("*").alias("n_sharing"))
        .join(cells.withColumn("found", F.lit(True)), grid_key, "left")
    )
    grid_point_status = (
        F.when(F.col("n_sharing").isNull(), "unset")
        .when(F.col("found"), "found")
        .otherwise("off_grid")
    )
    stations_with_zone = stations.join(zones, "municipality", "left")
    return lookup_join(stations_with_zone, grid_points, grid_key, "left").select(
        "station_id",
        F.col("municipal_zone").isNotNull().alias("municipality_known"),
        (F.col("municipal_zone") == F.col("energy_grid")).alias("zone_agrees"),
        grid_point_status.alias("grid_point"),
        "n_sharing",
    )
