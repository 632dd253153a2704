"""Input table schemas and readers. Each table is a Parquet file or directory ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from wattvane import storage
from wattvane.options import JobOptions

SCHEMAS = {
    "stations": """
        station_id STRING, municipality STRING, energy_grid STRING, lat DOUBLE, lon DOUBLE,
        grid_lat DOUBLE, grid_lon DOUBLE, parameter_ids ARRAY<STRING>""",
    "municipalities": """
        municipality STRING, lat DOUBLE, lon DOUBLE, energy_grid STRING""",
    "observations": """
        seq BIGINT, station_id STRING, parameter_id STRING, observed TIMESTAMP,
        created TIMESTAMP, reading DOUBLE""",
    "observation_replies": """
        reply_id BIGINT, polled_at TIMESTAMP, station_id STRING, parameter_id STRING,
        http_status INT, body STRING""",
    "observation_archives": """
        archive_id BIGINT, archive_name STRING, fetched_at TIMESTAMP, http_status INT,
        zip_bytes BINARY""",
    "forecast_listings": """
        listing_id BIGINT, requested_at TIMESTAMP, model_domain STRING, model_run TIMESTAMP,
        http_status INT, body STRING""",
    "forecast_files": """
        download_id BIGINT, file_name STRING, model_domain STRING, model_run TIMESTAMP,
        valid_time TIMESTAMP, created TIMESTAMP, fetched_at TIMESTAMP, http_status INT,
        lats ARRAY<DOUBLE>, lons ARRAY<DOUBLE>,
        layers ARRAY<STRUCT<layer_name STRING, cell_values ARRAY<DOUBLE>>>""",
    "market_pages": """
        page_id BIGINT, fetch_id BIGINT, dataset STRING, fetched_at TIMESTAMP,
        window_start TIMESTAMP, window_end TIMESTAMP, page_offset INT, page_limit INT,
        http_status INT, body STRING""",
    "spot_prices": """
        seq BIGINT, received_at TIMESTAMP, hour_utc STRING, hour_dk STRING, price_area STRING,
        spot_price_dkk DOUBLE, spot_price_eur DOUBLE""",
    "price_training": """
        sample_id BIGINT, hour_start TIMESTAMP, price_area STRING, temperature STRING,
        wind STRING, sunshine STRING, rain STRING, price DOUBLE""",
    "topic_messages": """
        topic STRING, partition_no BIGINT, msg_offset BIGINT, appended_at TIMESTAMP,
        msg_key BINARY, msg_value BINARY""",
    "topic_offsets": """
        checked_at TIMESTAMP, topic STRING, consumer_group STRING, partition_no BIGINT,
        offset_kind STRING, log_offset BIGINT""",
}

_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length LONG, content BINARY"
)


def table_schema(name: str) -> StructType:
    """Return the declared schema of an input table."""
    return StructType.fromDDL(SCHEMAS[name])


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the current contents of an input table as a batch DataFrame."""
    reader = spark.read.schema(SCHEMAS[name]).option("recursiveFileLookup", True)
    return reader.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, options: JobOptions
) -> DataFrame:
    """Read an input table as a file stream, oldest file first, regardless of row order."""
    return stream_folder(spark, table_path(data_dir, name), name, options)


def stream_folder(
    spark: SparkSession, path: str, name: str, options: JobOptions
) -> DataFrame:
    """Stream the files at ``path`` like ``stream_table``, using the schema of table ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    return _load_file_stream(
        spark,
        reader.option("maxFilesPerTrigger", options.files_per_batch),
        path,
        "parquet",
    )


def stream_file_names(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream the ``path`` of each file in an input table without reading its content."""
    return _load_file_stream(
        spark,
        spark.readStream.schema(_BINARY_FILE_SCHEMA),
        table_path(data_dir, name),
        "binaryFile",
    ).select("path")


def _load_file_stream(
    spark: SparkSession, reader: DataStreamReader, path: str, file_format: str
) -> DataFrame:
    if not storage.exists(spark, path):
        raise FileNotFoundError(path)
    # A file stream accepts a single file only if its path is a glob pattern, hence the braces.
    parent, _, name = path.rpartition("/")
    return reader.option("recursiveFileLookup", True).load(
        f"{parent}/{{{name}}}", file_format
    )
