"""Parse raw observation service replies. Each poll sends one request per station and parameter."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattvane.functions.evaluation import with_columns_no_pushdown
from wattvane.functions.geo import great_circle_km
from wattvane.functions.json_values import json_number, json_string, with_parsed_json
from wattvane.functions.numbers import is_finite
from wattvane.functions.times import parse_iso_time
from wattvane.functions.weather import MEASURES
from wattvane.jobs import job
from wattvane.operators.joins import partitioned_cross_join
from wattvane.operators.validation import missing_fields
from wattvane.sources.http import body_if_ok
from wattvane.sources.tables import read_table

# Sort key that orders features by arrival.
FEATURE_ARRIVAL_ORDER = ("reply_id", "feature_pos")

_READING_SCHEMA = """properties STRUCT<
    stationId STRING, parameterId STRING, value VARIANT, observed STRING, created STRING>"""
_POSITION_SCHEMA = (
    "properties STRUCT<stationId STRING>, geometry STRUCT<coordinates ARRAY<VARIANT>>"
)


def _explode_features(replies: DataFrame, feature_schema: str) -> DataFrame:
    parsed = with_parsed_json(
        replies, body_if_ok(), f"features ARRAY<STRUCT<{feature_schema}>>"
    )
    features = F.posexplode("document.features").alias("feature_pos", "feature")
    return parsed.select("reply_id", "polled_at", features)


def parse_reply_features(replies: DataFrame) -> DataFrame:
    """Return one row per GeoJSON feature, with timestamps as strings. Skips failed requests."""
    properties = F.col("feature.properties")
    return _explode_features(replies, _READING_SCHEMA).select(
        "polled_at",
        "reply_id",
        "feature_pos",
        properties["stationId"].alias("station_id"),
        properties["parameterId"].alias("parameter_id"),
        json_number(properties["value"]).alias("reading"),
        properties["observed"].alias("observed"),
        properties["created"].alias("created"),
    )


def parse_readings(replies: DataFrame) -> DataFrame:
    """Parse each feature into an ``observations``-style row and list its ``missing_fields``.

    IDs that are not JSON strings and unparseable timestamps count as missing.
    """
    properties = F.col("feature.properties")
    required = {
        "station_id": json_string(properties["stationId"]),
        "parameter_id": json_string(properties["parameterId"]),
        **{
            name: parse_iso_time(json_string(properties[name]))
            for name in ("observed", "created")
        },
    }
    features = with_columns_no_pushdown(
        _explode_features(replies, _READING_SCHEMA.replace("STRING", "VARIANT")),
        required,
    )
    return features.select(
        *FEATURE_ARRIVAL_ORDER,
        *required,
        json_number(properties["value"]).alias("reading"),
        missing_fields({name: F.col(name) for name in required}).alias(
            "missing_fields"
        ),
    )


def build_poll_requests(stations: DataFrame) -> DataFrame:
    """Explode each row by measure and add the ``query_text`` that requests its latest value."""
    query_template = "period=latest&parameterId=%s&stationId=%s"
    return stations.withColumn(
        "parameter_id", F.explode(F.lit(list(MEASURES)))
    ).withColumn(
        "query_text", F.format_string(query_template, "parameter_id", "station_id")
    )


@job
def observation_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten raw replies into a typed, long-format time series with one row per feature.

    Non-numeric values and unparseable timestamps become null; their rows are retained.
    """
    features = parse_reply_features(read_table(spark, data_dir, "observation_replies"))
    timestamp_cols = {
        name: parse_iso_time(F.col(name)) for name in ("observed", "created")
    }
    return features.withColumns(timestamp_cols).drop("polled_at")


@job
def observation_request_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the expected requests for each poll, with the best outcome across their replies.

    The outcome is ``answered``, ``empty`` (a valid reply without features), ``failed`` or
    ``unsent``. This distinguishes a non-reporting station from a service or poller failure.
    """
    request_key = ["polled_at", "station_id", "parameter_id"]
    replies = read_table(spark, data_dir, "observation_replies")
    stations = read_table(spark, data_dir, "stations").select("station_id")
    expected = build_poll_requests(
        partitioned_cross_join(stations, replies.select("polled_at").distinct())
    )
    received = (
        with_parsed_json(replies, body_if_ok(), "features ARRAY<VARIANT>")
        .groupBy(*request_key)
        .agg(
            F.count("*").alias("n_replies"),
            F.max(F.array_size("document.features")).alias("n_features"),
        )
    )
    outcome = (
        F.when(F.col("n_features") > 0, "answered")
        .when(F.col("n_features") == 0, "empty")
        .when(F.col("n_replies") > 0, "failed")
        .otherwise("unsent")
    )
    # Avoid a broadcast join: both sides grow with polls and stations, far beyond their file sizes.
    return expected.join(received.hint("merge"), request_key, "left").select(
        *request_key,
        "query_text",
        F.zeroifnull("n_replies").alias("n_replies"),
        outcome.alias("outcome"),
    )


@job
def station_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's latest reported position with its registered position.

    ``n_positions`` above 1 or a large ``offset_km`` indicates that the station has been moved.
    """
    coordinates = F.col("feature.geometry.coordinates")
    reported = _explode_features(
        read_table(spark, data_dir, "observation_replies"), _POSITION_SCHEMA
    ).select(
        F.col("feature.properties.stationId").alias("station_id"),
        json_number(F.get(coordinates, 1)).alias("lat"),
        json_number(F.get(coordinates, 0)).alias("lon"),
        F.struct("reply_id", "feature_pos").alias("arrival"),
    )
    latest = (
        reported.dropna()
        .groupBy("station_id", "lat", "lon")
        .agg(F.max("arrival").alias("arrival"))
        .groupBy("station_id")
        .agg(
            F.max_by("lat", "arrival").alias("lat"),
            F.max_by("lon", "arrival").alias("lon"),
            F.count("*").alias("n_positions"),
        )
    )
    registered = read_table(spark, data_dir, "stations").select(
        "station_id",
        F.col("lat").alias("registered_lat"),
        F.col("lon").alias("registered_lon"),
    )
    coord_cols = ("lat", "lon", "registered_lat", "registered_lon")
    offset_km = F.when(is_finite(*coord_cols), great_circle_km(*coord_cols)).alias(
        "offset_km"
    )
    return latest.join(registered, "station_id", "left").select(
        *latest.columns, offset_km
    )
