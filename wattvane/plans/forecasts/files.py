"""Jobs that download binary forecast files to shared storage and decode them into grid cells."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattvane.jobs import Workspace, job
from wattvane.operators.dedup import last_per_key
from wattvane.options import DEFAULTS, JobOptions
from wattvane.plans.forecasts.catalogue import parse_listing_features
from wattvane.plans.forecasts.grids import explode_cells
from wattvane.sources.grid_files import (
    Decoder,
    decode_files,
    download_files,
    list_files,
)
from wattvane.sources.tables import read_table

FILES_FOLDER = "files"


@job
def collect_listed_files(
    spark: SparkSession, data_dir: str, options: JobOptions = DEFAULTS
) -> DataFrame:
    """Download every listed file from its latest URL into the ``files`` directory.

    Skips files that already exist or are marked as expired in the ``download_log`` table.
    Returns the rows that this run appended to the log.
    """
    workspace = Workspace(spark, "collect_listed_files", options)
    log_table = workspace.table("download_log")
    listings = read_table(spark, data_dir, "forecast_listings")
    file_urls = parse_listing_features(listings).select(
        "file_name", "url", "listing_id", "feature_pos"
    )
    requests = last_per_key(
        file_urls.dropna(), ["file_name"], "listing_id", "feature_pos"
    )
    if log_table.batches():
        expired = log_table.read().where(F.col("outcome") == "expired")
        requests = requests.join(expired, "file_name", "left_anti")
    return log_table.append(
        download_files(requests, workspace.path(FILES_FOLDER), options.transport)
    )


@job
def grib_folder_cells(
    spark: SparkSession, data_dir: str, *, decoder: Decoder
) -> DataFrame:
    """Read a directory of GRIB files as one row per file, layer and cell.

    A file with no cells still produces one row, with ``problem`` set if decoding failed.
    """
    files = decode_files(list_files(spark, data_dir), data_dir, decoder)
    layers = files.select("*", F.posexplode_outer("layers").alias("layer_pos", "layer"))
    cells = explode_cells(
        layers, {"cell_value": F.col("layer.cell_values")}, keep_empty=True
    )
    layer_cols = ("layer_pos", "layer.layer_name")
    cell_cols = ("cell_pos", "lat", "lon", "cell_value")
    return cells.select(
        F.col("stored_name").alias("file_name"), *layer_cols, *cell_cols, "problem"
    )
