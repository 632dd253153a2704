"""Ingestion jobs that call the provider APIs and append the raw responses to the input tables.

Each run sends one batch of requests, so schedule each job to match its source's update frequency.
Responses are stored unmodified, including failures, for downstream jobs to interpret. Endpoints are
passed as parameters, and credentials are configured in ``JobOptions.transport``.
"""

import json
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from urllib.parse import urlencode

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattvane import storage
from wattvane.functions.geo import FORECAST_BOX, BoundingBox
from wattvane.functions.times import (
    MINUTE,
    TEN_MINUTES,
    floor_time,
    iso_minutes,
    iso_seconds,
    parse_iso_time,
)
from wattvane.jobs import Workspace, job
from wattvane.operators.ranking import with_row_index
from wattvane.options import DEFAULTS, JobOptions
from wattvane.plans.forecasts.catalogue import (
    RUN,
    classify_listings,
    released_files,
    is_releasable,
)
from wattvane.plans.forecasts.files import FILES_FOLDER
from wattvane.plans.forecasts.grids import LAYERS
from wattvane.plans.forecasts.runs import get_runs_to_fetch
from wattvane.plans.market.backfill import request_windows
from wattvane.plans.market.datasets import PRICES, Dataset
from wattvane.plans.observations.replies import build_poll_requests
from wattvane.sinks.tables import Table
from wattvane.sources.grid_files import Decoder, decode_files, download_files
from wattvane.sources.http import fetch, fetch_pages, is_ok, with_body
from wattvane.sources.tables import read_table, table_path, table_schema


@job
def collect_observation_poll(
    spark: SparkSession,
    data_dir: str,
    options: JobOptions = DEFAULTS,
    *,
    endpoint: str,
    now: datetime | None = None,
) -> DataFrame:
    """Ingest the latest value of every measure at every station into ``observation_replies``."""
    polled_at = floor_time(_timestamp_or_now(now), TEN_MINUTES).alias("polled_at")
    polls = read_table(spark, data_dir, "stations").select("station_id", polled_at)
    return record_polls(polls, endpoint, options, data_dir)


def record_polls(
    polls: DataFrame, endpoint: str, options: JobOptions, data_dir: str
) -> DataFrame:
    """Request every measure for each ``polled_at`` and ``station_id``, and store the responses."""
    requests = build_poll_requests(polls).withColumn(
        "url", _build_url(endpoint, F.col("query_text"))
    )
    request_key = ["polled_at", "parameter_id", "station_id"]
    return _append_replies(
        with_body(options.ask(requests)), data_dir, "observation_replies", request_key
    )


@job
def collect_observation_archives(
    spark: SparkSession,
    data_dir: str,
    options: JobOptions = DEFAULTS,
    *,
    endpoint: str,
    names: Sequence[str],
    now: datetime | None = None,
) -> DataFrame:
    """Download the named ZIP archives of historical observations into ``observation_archives``."""
    archive_urls = [(name, f"{endpoint}/{name}") for name in set(names)]
    requests = spark.createDataFrame(archive_urls, "archive_name STRING, url STRING")
    responses = fetch(requests, options.transport, in_flight=1).withColumns(
        {"zip_bytes": F.col("content"), "fetched_at": _timestamp_or_now(now)}
    )
    return _append_replies(responses, data_dir, "observation_archives", ["url"])


@job
def collect_forecast_listings(
    spark: SparkSession,
    data_dir: str,
    options: JobOptions = DEFAULTS,
    *,
    endpoint: str,
    domains: Sequence[str],
    box: BoundingBox = FORECAST_BOX,
    now: datetime | None = None,
) -> DataFrame:
    """Ingest listings for runs after each domain's latest released run into ``forecast_listings``.

    Runs that are still held are requested again each time. The ``{domain}`` placeholder in
    ``endpoint`` is replaced with the model domain.
    """
    released = classify_listings(
        _read_table_or_empty(spark, data_dir, "forecast_listings")
    ).where(is_releasable())
    latest_runs = released.groupBy("model_domain").agg(
        F.max("model_run").alias("latest_run")
    )
    tracked_domains = spark.createDataFrame(
        [(domain,) for domain in domains], ["model_domain"]
    )
    runs = get_runs_to_fetch(
        latest_runs.join(tracked_domains, "model_domain", "left_semi"),
        tracked_domains,
        _timestamp_or_now(now),
    )
    return record_listings(
        runs.withColumn("requested_at", _timestamp_or_now(now)),
        endpoint,
        box,
        options,
        data_dir,
    )


def record_listings(
    runs: DataFrame, endpoint: str, box: BoundingBox, options: JobOptions, data_dir: str
) -> DataFrame:
    """Request each run's file listing for ``box``, and store the response with ``requested_at``."""
    query = F.format_string(
        f"modelRun=%s&bbox={','.join(map(str, box))}", iso_seconds("model_run")
    )
    url = F.replace(
        _build_url(endpoint, query), F.lit("{domain}"), F.col("model_domain")
    )
    responses = with_body(options.ask(runs.withColumn("url", url)))
    return _append_replies(responses, data_dir, "forecast_listings", list(RUN))


@job
def collect_forecast_files(
    spark: SparkSession,
    data_dir: str,
    options: JobOptions = DEFAULTS,
    *,
    decoder: Decoder,
    box: BoundingBox = FORECAST_BOX,
    now: datetime | None = None,
) -> DataFrame:
    """Download and decode the released files that are still pending into ``forecast_files``.

    Keeps only the required layers, cropped to ``box``. Raw files stay in the ``files`` directory.
    Retryable download failures are recorded with a null status, so they remain pending. The same
    applies to files that fail to decode, which are also logged in ``undecodable``.
    """
    workspace = Workspace(spark, "collect_forecast_files", options)
    download_dir = workspace.path(FILES_FOLDER)
    processed = _read_table_or_empty(spark, data_dir, "forecast_files").where(
        F.col("http_status").isNotNull()
    )
    released = released_files(read_table(spark, data_dir, "forecast_listings"))
    timestamps = {
        name: parse_iso_time(F.col(name)) for name in ("valid_time", "created")
    }
    pending = released.withColumns(timestamps).dropna().dropDuplicates(["file_name"])
    pending = storage.materialize(pending.join(processed, "file_name", "left_anti"))

    downloads = storage.materialize(
        download_files(pending, download_dir, options.transport)
    )
    grids = decode_files(
        downloads.where(is_ok()), download_dir, decoder, set(LAYERS.values()), box
    )
    grids = storage.materialize(grids)
    decode_errors = grids.select("stored_name", "problem").dropna()
    workspace.table("undecodable", ["stored_name"]).insert_new(decode_errors)

    is_final = (F.col("outcome") != "failed") & F.col("problem").isNull()
    final_status = F.when(is_final, F.col("http_status"))
    files = pending.join(downloads, "file_name").join(
        grids.hint("merge"), "stored_name", "left"
    )
    files = files.withColumns(
        {"http_status": final_status, "fetched_at": _timestamp_or_now(now)}
    )
    return _append_replies(
        files, data_dir, "forecast_files", ["model_run", "file_name"]
    )


@job
def collect_market_pages(
    spark: SparkSession,
    data_dir: str,
    options: JobOptions = DEFAULTS,
    *,
    endpoint: str,
    dataset: Dataset = PRICES,
    history: timedelta = timedelta(0),
    windows: str | None = None,
    page_size: int = 10_000,
    now: datetime | None = None,
) -> DataFrame:
    """Ingest the pages for a dataset's last two hours and any ``history`` into ``market_pages``.

    Each week of history is fetched separately to parallelize backfills across the cluster. The API
    applies the dataset's filter and sorts by its first field, newest first. ``windows`` is the path
    of a table of windows to fetch instead, such as ``requests`` from ``market_refetch_windows``.
    """
    if windows is None:
        dataset_names = spark.range(1).select(F.lit(dataset.name).alias("dataset"))
        pending_windows = request_windows(
            dataset_names, floor_time(_timestamp_or_now(now), MINUTE), history
        )
    else:
        dataset_windows = spark.read.parquet(windows).where(
            F.col("dataset") == dataset.name
        )
        pending_windows = with_row_index(
            dataset_windows, F.desc("window_start"), name="window_no"
        )
    first_fetch_id = _next_id(
        _read_table_or_empty(spark, data_dir, "market_pages"), "fetch_id"
    )
    fetches = pending_windows.withColumns(
        {
            "fetch_id": F.col("window_no").cast("long") + first_fetch_id,
            "fetched_at": _timestamp_or_now(now),
            "page_limit": F.lit(page_size),
        }
    )
    return record_pages(fetches, endpoint, [dataset], options, data_dir)


def record_pages(
    fetches: DataFrame,
    endpoint: str,
    datasets: Sequence[Dataset],
    options: JobOptions,
    data_dir: str,
) -> DataFrame:
    """Fetch and store the pages of one time window per ``fetch_id``.

    ``fetches`` uses the column names of ``market_pages``. Requests for any of ``datasets`` use that
    dataset's filter and sort order. ``{dataset}`` in ``endpoint`` is replaced with the dataset name.
    """
    range_query = F.format_string(
        "start=%s&end=%s", *map(iso_minutes, ("window_start", "window_end"))
    )
    dataset_queries = (
        F.when(F.col("dataset") == dataset.name, _build_dataset_query(dataset))
        for dataset in datasets
    )
    url = _build_url(endpoint, F.concat_ws("&", range_query, *dataset_queries))
    windows = fetches.withColumn(
        "address", F.replace(url, F.lit("{dataset}"), F.col("dataset"))
    )
    pages = fetch_pages(windows, options.ask)
    return _append_replies(pages, data_dir, "market_pages", ["fetch_id", "page_offset"])


def _build_dataset_query(dataset: Dataset) -> str:
    filters = {
        f.source: dataset.keep[f.column]
        for f in dataset.fields
        if f.column in dataset.keep
    }
    return urlencode(
        {"filter": json.dumps(filters), "sort": f"{dataset.fields[0].source} desc"}
    )


def _timestamp_or_now(now: datetime | None) -> Column:
    return F.lit(now or datetime.now(UTC))


def _build_url(endpoint: str, query: Column) -> Column:
    return F.concat(F.lit(endpoint + ("&" if "?" in endpoint else "?")), query)


def _read_table_or_empty(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    if storage.exists(spark, table_path(data_dir, table_name)):
        return read_table(spark, data_dir, table_name)
    return spark.createDataFrame([], table_schema(table_name))


def _next_id(df: DataFrame, id_col: str) -> int:
    return df.agg(F.zeroifnull(F.max(id_col))).first()[0] + 1


def _append_replies(
    responses: DataFrame, data_dir: str, table_name: str, request_key: list[str]
) -> DataFrame:
    """Append responses to an input table, assigning sequential IDs in ``request_key`` order."""
    spark = responses.sparkSession
    id_col, *columns = table_schema(table_name).names
    # Materialize first: row indexing reads its input twice, and requests must be sent only once.
    responses = storage.materialize(
        responses.select(*dict.fromkeys([*columns, *request_key]))
    )
    new_id = F.col("position") + _next_id(
        _read_table_or_empty(spark, data_dir, table_name), id_col
    )
    ids = with_row_index(responses.select(*request_key), *request_key).withColumn(
        id_col, new_id
    )
    new_rows = responses.join(ids, request_key).select(id_col, *columns)
    return Table(spark, table_path(data_dir, table_name)).append(new_rows)
