"""Streaming jobs that process forecast catalogue listings and downloaded files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattvane.functions.model_runs import FILES_PER_RUN
from wattvane.functions.text import record_key
from wattvane.functions.times import (
    HOUR,
    elapsed,
    iso_seconds,
    shift,
    utc_date,
    format_utc_hour,
)
from wattvane.functions.weather import MEASURES
from wattvane.jobs import Workspace, job
from wattvane.operators.joins import lookup_join
from wattvane.options import DEFAULTS, JobOptions
from wattvane.plans.forecasts.catalogue import (
    RUN,
    classify_listings,
    parse_listing_features,
    manifest,
    is_releasable,
    get_releasing_listings,
)
from wattvane.plans.forecasts.downloads import classify_downloads
from wattvane.plans.forecasts.grids import FORECAST_TIME_KEY, has_layers
from wattvane.plans.forecasts.sampling import (
    GRID_POINT,
    TEMPERATURE_AND_WIND,
    join_samples_to_stations,
    get_latest_forecasts,
    sample_grid_points,
    station_forecasts,
)
from wattvane.plans.topics.formats import FORECAST_URLS
from wattvane.plans.zones import zone_means
from wattvane.session import cached, run_concurrently
from wattvane.sinks.tables import Table
from wattvane.sources.tables import read_table, stream_table
from wattvane.streaming import records
from wattvane.streaming.runner import run_in_order, run_stream


@job
def forecast_manifest_feed(
    spark: SparkSession, data_dir: str, options: JobOptions = DEFAULTS
) -> DataFrame:
    """Publish each model run's file URLs once, when a listing releases the run.

    Every listing is recorded in ``run_log``, which also tracks the runs already released.
    URLs go to the ``manifest`` table and the URL topic; incomplete entries go to ``rejects``.
    An entry whose bounding box is not a numeric array is released but routed to ``unpublished``.
    """
    workspace = Workspace(spark, "forecast_manifest_feed", options)
    manifest_table = workspace.table("manifest")
    rejects_table = workspace.table("rejects")
    topic = workspace.topic(FORECAST_URLS.topic, FORECAST_URLS.schema_id)

    def publish_batch(listings: DataFrame, batch_id: int) -> None:
        with cached(
            parse_listing_features(log_releases(listings, workspace, batch_id))
        ) as features:
            new_urls = manifest_table.append(manifest(features), batch_id)
            run_concurrently(
                spark,
                lambda: topic.publish(
                    new_urls, F.col("file_name"), records.forecast_address(), batch_id
                ),
                lambda: rejects_table.append(
                    features.where(F.col("missing_fields") != ""), batch_id
                ),
            )

    run_in_order(workspace, data_dir, ["forecast_listings"], publish_batch)
    return manifest_table.read().select(
        *RUN, "file_name", "listing_id", "url", "created", "valid_time"
    )


def log_releases(listings: DataFrame, workspace: Workspace, batch_id: int) -> DataFrame:
    """Record a batch of listings in ``run_log`` and return those that release a run."""
    run_log = workspace.table("run_log", prune_by="model_run")
    with cached(classify_listings(listings)) as classified_df:
        releases = run_log.append(
            _build_run_log_entries(classified_df, run_log), batch_id
        ).where(is_releasable())
    return listings.join(releases, "listing_id", "left_semi")


def _build_run_log_entries(classified_df: DataFrame, run_log: Table) -> DataFrame:
    """Mark classified listings that come after their run's release as ``already_released``."""
    releases = get_releasing_listings(classified_df).withColumnRenamed(
        "listing_id", "released_by"
    )
    is_already_released = F.col("listing_id") > F.col("released_by")
    entries = lookup_join(classified_df, releases, RUN, "left")
    if run_log.batches():
        previous_releases = run_log.matching(classified_df, RUN).where(is_releasable())
        entries = entries.join(
            previous_releases.select(*RUN, F.col("listing_id").alias("out")),
            list(RUN),
            "left",
        )
        error_message = F.format_string(
            "listing_id %s arrived after %s had released its run", "released_by", "out"
        )
        is_already_released = F.when(
            F.col("released_by") < F.col("out"), F.raise_error(error_message)
        ).otherwise(is_already_released | F.col("out").isNotNull())
    outcome = F.when(is_already_released, "already_released").otherwise(
        F.col("outcome")
    )
    return entries.withColumn("outcome", outcome).select(*classified_df.columns)


def _sample_table(workspace: Workspace) -> Table:
    return workspace.table(
        "station_forecasts", ["station_id", *FORECAST_TIME_KEY], prune_by="model_run"
    )


def _build_file_log(files: DataFrame, new_samples: DataFrame) -> DataFrame:
    """Return each download's outcome and the number of station records it added."""
    record_counts = new_samples.groupBy("download_id").agg(
        F.count("*").alias("n_records")
    )
    return (
        classify_downloads(files)
        .join(record_counts, "download_id", "left")
        .fillna(0, "n_records")
    )


@job
def forecast_station_publish(
    spark: SparkSession, data_dir: str, options: JobOptions = DEFAULTS
) -> DataFrame:
    """Sample each downloaded grid at every station and publish only the new records.

    Records go to the ``station_forecasts`` table and topic. ``file_log`` records whether each
    download was usable and how many records it added.
    """
    workspace = Workspace(spark, "forecast_station_publish", options)
    sample_table = _sample_table(workspace)
    topic = workspace.topic("station_forecasts")
    message_key = record_key("station_id", *map(iso_seconds, FORECAST_TIME_KEY))

    def publish_batch(files: DataFrame, batch_id: int) -> None:
        stations = read_table(spark, data_dir, "stations")
        new_samples = sample_table.insert_new(
            station_forecasts(files, stations, MEASURES), batch_id, "download_id"
        )
        run_concurrently(
            spark,
            lambda: topic.publish(
                new_samples, message_key, records.station_forecast(), batch_id
            ),
            lambda: workspace.table("file_log").append(
                _build_file_log(files, new_samples), batch_id
            ),
        )

    run_in_order(workspace, data_dir, ["forecast_files"], publish_batch)
    return sample_table.read()


@job
def forecast_zone_publish(
    spark: SparkSession, data_dir: str, options: JobOptions = DEFAULTS
) -> DataFrame:
    """Publish each zone's mean forecast per run and valid time.

    A zone may span several grids, so station samples are persisted and each additional file upserts
    the zone's row in the ``zone_forecasts`` table. Updates are published under the same key to the
    topic of the same name, which should use log compaction.
    ``key_log`` records the keys published by each batch, and ``file_log`` records the downloads.
    """
    workspace = Workspace(spark, "forecast_zone_publish", options)
    sample_table = _sample_table(workspace)
    topic = workspace.topic("zone_forecasts")
    zone_key = ["energy_grid", *FORECAST_TIME_KEY]
    zone_table = workspace.current_table(
        "zone_forecasts", zone_key, format_utc_hour("model_run")
    )
    message_key = record_key("energy_grid", *map(iso_seconds, FORECAST_TIME_KEY)).alias(
        "record_key"
    )

    def publish_batch(files: DataFrame, batch_id: int) -> None:
        stations = read_table(spark, data_dir, "stations")
        new_samples = sample_table.insert_new(
            station_forecasts(files, stations, MEASURES), batch_id, "download_id"
        )
        affected_samples = sample_table.groups_touched_by(batch_id, zone_table.key)
        with cached(zone_means(affected_samples, FORECAST_TIME_KEY, MEASURES)) as means:
            run_concurrently(
                spark,
                lambda: zone_table.upsert(means),
                lambda: topic.publish(
                    means, message_key, records.zone_weather("valid_time"), batch_id
                ),
                lambda: workspace.table("key_log").append(
                    means.select(message_key, "n_stations"), batch_id
                ),
                lambda: workspace.table("file_log").append(
                    _build_file_log(files, new_samples), batch_id
                ),
            )

    run_in_order(workspace, data_dir, ["forecast_files"], publish_batch)
    return zone_table.read()


@job
def latest_forecast_upsert(
    spark: SparkSession, data_dir: str, options: JobOptions = DEFAULTS
) -> DataFrame:
    """Upsert the latest run's forecast per station and valid time into ``latest_forecasts``.

    Rows are ordered by model run, not arrival time, so a late file never overwrites a newer run.
    """
    workspace = Workspace(spark, "latest_forecast_upsert", options)
    table = workspace.upsert_table(
        "latest_forecasts", ["station_id", "valid_time"], "valid_time"
    )

    def upsert_batch(files: DataFrame, batch_id: int) -> None:
        stations = read_table(spark, data_dir, "stations")
        latest_samples = get_latest_forecasts(
            sample_grid_points(files, stations, TEMPERATURE_AND_WIND), GRID_POINT
        )
        updates = join_samples_to_stations(latest_samples, stations)
        updates = updates.select(
            *table.key, "model_run", "download_id", *TEMPERATURE_AND_WIND
        )
        table.merge(
            updates,
            lambda versions: get_latest_forecasts(versions, ["station_id"]),
            batch_id,
        )

    downloads = stream_table(spark, data_dir, "forecast_files", options)
    run_stream(workspace, downloads, upsert_batch)
    return table.read()


@job
def stream_run_completeness(
    spark: SparkSession, data_dir: str, options: JobOptions = DEFAULTS
) -> DataFrame:
    """Track each run's hourly file arrivals and completion time in ``run_states``.

    ``run_steps`` stores the first valid download per run and forecast hour. Downloads that are
    invalid or match no forecast hour are counted under step -1.
    """
    workspace = Workspace(spark, "stream_run_completeness", options)
    step_table = workspace.upsert_table(
        "run_steps", [*RUN, "step"], prune_by="model_run"
    )
    state_table = workspace.current_table("run_states", RUN, utc_date("model_run"))

    def aggregate_downloads(downloads: DataFrame) -> DataFrame:
        return downloads.groupBy(*step_table.key).agg(
            F.sum("n_downloads").alias("n_downloads"),
            F.min("download_id").alias("download_id"),
            F.min_by("fetched_at", "download_id").alias("fetched_at"),
        )

    def upsert_batch(downloads: DataFrame, batch_id: int) -> None:
        step_table.merge(downloads, aggregate_downloads, batch_id)
        state_table.upsert(
            _aggregate_run_states(step_table.groups_touched_by(batch_id, RUN))
        )

    lead_hours = elapsed("model_run", "valid_time", HOUR)
    is_whole_hour = shift("model_run", HOUR, lead_hours) == F.col("valid_time")
    is_valid_step = is_whole_hour & lead_hours.between(0, FILES_PER_RUN - 1)
    downloads = stream_table(spark, data_dir, "forecast_files", options).select(
        *RUN,
        F.when(has_layers() & is_valid_step, lead_hours)
        .otherwise(-1)
        .cast("int")
        .alias("step"),
        F.lit(1).alias("n_downloads"),
        "download_id",
        "fetched_at",
    )
    run_stream(workspace, downloads, upsert_batch)
    return state_table.read()


def _aggregate_run_states(steps: DataFrame) -> DataFrame:
    """Aggregate steps by run. The input has one row per step, so at most 62 rows per run."""
    is_valid_step = F.col("step") >= 0
    expected_steps = F.sequence(F.lit(0), F.lit(FILES_PER_RUN - 1))
    first_missing = F.array_min(F.array_except(expected_steps, F.collect_list("step")))
    last_fetched_at = F.max_by(
        "fetched_at", F.when(is_valid_step, F.col("download_id"))
    )
    return steps.groupBy(*RUN).agg(
        F.sum("n_downloads").alias("n_downloads"),
        F.count_if(is_valid_step).cast("int").alias("n_steps"),
        first_missing.alias("first_missing_step"),
        F.when(first_missing.isNull(), last_fetched_at).alias("completed_at"),
    )
