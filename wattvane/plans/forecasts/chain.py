"""The end-to-end forecast pipeline as one batch job: catalogue, files, stations and zones."""

from pyspark.sql import DataFrame, SparkSession

from wattvane.functions.times import format_utc_hour
from wattvane.jobs import Workspace, job
from wattvane.options import DEFAULTS, JobOptions
from wattvane.plans.forecasts.catalogue import RUN, released_files
from wattvane.plans.forecasts.grids import FORECAST_TIME_KEY
from wattvane.plans.forecasts.sampling import TEMPERATURE_AND_WIND, station_forecasts
from wattvane.plans.zones import zone_means
from wattvane.sources.tables import read_table


@job
def forecast_catalog_to_zones(
    spark: SparkSession, data_dir: str, options: JobOptions = DEFAULTS
) -> DataFrame:
    """Release listed runs, sample their downloaded files at each station and average by zone.

    Writes the ``released_files``, ``station_forecasts`` and ``zone_forecasts`` tables. Each stage
    incrementally processes the previous stage's stored output, so the job can be safely restarted
    at any point. The ``averaged`` table tracks which station batches have been aggregated.
    """
    workspace = Workspace(spark, "forecast_catalog_to_zones", options)
    zone_key = ["energy_grid", *FORECAST_TIME_KEY]
    released_table = workspace.table("released_files", [*RUN, "file_name"])
    station_table = workspace.upsert_table(
        "station_forecasts", ["station_id", *FORECAST_TIME_KEY], "model_run"
    )
    zone_table = workspace.current_table(
        "zone_forecasts", zone_key, format_utc_hour("model_run")
    )
    progress_table = workspace.table("averaged")

    released_table.insert_new(
        released_files(read_table(spark, data_dir, "forecast_listings"))
    )

    files = read_table(spark, data_dir, "forecast_files")
    stations = read_table(spark, data_dir, "stations")
    samples = station_forecasts(
        files, stations, TEMPERATURE_AND_WIND, among=released_table.read(), bulk=True
    )
    if station_table.batches():
        new_samples = samples.join(
            station_table.read(), [*station_table.key, "download_id"], "left_anti"
        )
        samples = new_samples.select(*samples.columns)
    station_table.append(samples)

    for batch in sorted(set(station_table.batches()) - set(progress_table.batches())):
        affected_rows = station_table.groups_touched_by(batch, zone_key)
        zone_table.upsert(
            zone_means(affected_rows, FORECAST_TIME_KEY, TEMPERATURE_AND_WIND)
        )
        progress_table.append(station_table.read_batch(batch).groupBy().count(), batch)
    return zone_table.read()
