"""Test that job results are independent of batch boundaries, restarts and failure points."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    append_rows,
    assert_same_rows,
    read_input_table,
    published,
    run_sql,
)
from tests.wire import ADDRESS_LAYOUT, PRICE_LAYOUT, unframed
from wattvane import storage
from wattvane.functions.weather import MEASURES
from wattvane.jobs import all_jobs
from wattvane.options import JobOptions
from wattvane.sources.tables import SCHEMAS
from wattvane.statements import render_statement

JOBS = all_jobs()

# Maps each incremental job to the input tables that receive new rows between runs.
INCREMENTAL_TABLES = {
    "live_station_records": ["observation_replies"],
    "live_zone_averages": ["observation_replies"],
    "stream_latest_readings": ["observations"],
    "stream_zone_weather": ["observations"],
    "stream_station_sessions": ["observations"],
    "stream_weather_price_join": ["observations", "spot_prices"],
    "forecast_manifest_feed": ["forecast_listings"],
    "forecast_station_publish": ["forecast_files"],
    "forecast_zone_publish": ["forecast_files"],
    "latest_forecast_upsert": ["forecast_files"],
    "stream_run_completeness": ["forecast_files"],
    "stream_price_dedup": ["spot_prices"],
    "price_topic_to_table": ["topic_messages"],
    "stream_price_prediction": ["topic_messages"],
    "raw_topic_archive": ["topic_messages"],
    "forecast_catalog_to_zones": ["forecast_listings", "forecast_files"],
    "forecast_download_audit": ["forecast_files"],
    "grid_box_cells": ["forecast_files"],
    "market_datasets_ingest": ["market_pages"],
    "price_table_append": ["market_pages"],
    "price_message_encode": ["spot_prices"],
    "history_archive_extract": ["observation_archives"],
    "observation_rejects": ["observation_replies"],
    "poll_history_append": ["observation_replies"],
    "polls_to_price_predictions": ["observation_replies"],
    "price_pages_to_store": ["market_pages"],
    "forecast_catalog_to_queue": ["forecast_listings"],
}

NUM_INCREMENTS = 3


class Outage(OSError):
    """A simulated storage failure."""


def write_increment(
    source_dir: str, data_dir: Path, tables: list[str], increment: int
) -> None:
    for name in SCHEMAS:
        rows = read_input_table(source_dir, name)
        if name in tables:
            size = -(-len(rows) // NUM_INCREMENTS)
            append_rows(data_dir, name, rows.slice(increment * size, size))
        elif increment == 0:
            append_rows(data_dir, name, rows)


def run_with_retries(spark, name: str, work_dir: Path):
    options = JobOptions(output=str(work_dir / "out"), files_per_batch=1)
    while True:
        try:
            return JOBS[name](spark, str(work_dir / "in"), options).toArrow()
        except (Outage, StreamingQueryException) as error:
            if "Outage" not in repr(error) + str(error):
                raise


@pytest.fixture(scope="module")
def runs(spark, awkward_dir, tmp_path_factory):
    """Map each job to a future of (output directory, incremental result, baseline result).

    The incremental result follows three input increments; the baseline is one uninterrupted run.
    Each write of the second batch fails once, after its files are written but before the commit.
    Each partition swap in a current-state table also fails once.
    """
    original_rename = storage.rename
    failed_paths = set()

    def flaky_rename(session, source: str, target: str) -> None:
        is_failure_point = target.endswith("batch=1") or "/period=" in target
        if is_failure_point and target not in failed_paths and "/out/" in target:
            failed_paths.add(target)
            raise Outage(target)
        original_rename(session, source, target)

    def run_job(name: str, work_dir: Path):
        for increment in range(NUM_INCREMENTS):
            write_increment(
                awkward_dir, work_dir / "in", INCREMENTAL_TABLES[name], increment
            )
            resumed = run_with_retries(spark, name, work_dir)
        assert any(target.startswith(str(work_dir)) for target in list(failed_paths))
        return work_dir / "out", resumed, JOBS[name](spark, awkward_dir).toArrow()

    with patch.object(storage, "rename", flaky_rename), ThreadPoolExecutor(8) as pool:
        return {
            name: pool.submit(run_job, name, tmp_path_factory.mktemp(name))
            for name in INCREMENTAL_TABLES
        }


@pytest.mark.parametrize("name", INCREMENTAL_TABLES)
def test_resumed_run_matches_uninterrupted_run(runs, name):
    _, resumed, baseline = runs[name].result()
    assert len(baseline) > 0
    assert resumed.schema.names == baseline.schema.names
    if name in ("poll_history_append", "price_pages_to_store"):
        # Sequence numbers depend on the batch in which each row was ingested.
        assert len(resumed["seq"].unique()) == len(baseline["seq"].unique())
        resumed = resumed.drop("seq")
        baseline = baseline.drop("seq")
    assert_same_rows(resumed, baseline)


def format_iso_time(timestamp) -> str:
    return f"{timestamp:%Y-%m-%dT%H:%M:%SZ}"


def extract_measures(row: dict) -> dict:
    return {name: row[name] for name in MEASURES}


def sort_by_key(messages) -> list:
    return sorted(messages, key=lambda message: message[0])


def test_station_observations_are_published_as_nested_records(spark, runs):
    output, result, _ = runs["live_station_records"].result()
    messages = published(spark, output, "station_observations")
    for row in result.to_pylist():
        expected = {
            "stationId": row["station_id"],
            "municipality": row["municipality"],
            "energyGrid": row["energy_grid"],
            "coordinates": pytest.approx([row["lat"], row["lon"]], nan_ok=True),
            "properties": {"created": row["created"], "observed": row["observed"]},
            "values": extract_measures(row),
        }
        produced = [value for key, value in messages if key == row["record_key"]]
        assert expected in [
            {**value, "coordinates": list(map(float, value["coordinates"]))}
            for value in produced
        ]
    reasons = {row.reason for row in spark.read.parquet(f"{output}/rejects").collect()}
    assert reasons == {"unknown_station", "missing_fields"}


def test_latest_zone_observation_per_key_matches_final_mean(spark, runs):
    output, result, _ = runs["live_zone_averages"].result()
    latest_by_key = dict(published(spark, output, "zone_observations"))
    for row in result.drop_null().to_pylist():
        record = {
            "energyGrid": row["energy_grid"],
            "observed": format_iso_time(row["polled_at"]),
        }
        assert latest_by_key[row["record_key"]] == {
            **record,
            "values": extract_measures(row),
        }
    assert all(len(record["values"]) == 5 for record in latest_by_key.values())


def test_each_forecast_url_is_published_once(spark, runs, awkward_dir):
    output, result, _ = runs["forecast_manifest_feed"].result()
    messages = published(
        spark, output, "forecast_urls", partial(unframed, 2, ADDRESS_LAYOUT)
    )
    produced = [
        (key, url, created, valid_time)
        for key, (url, _, created, valid_time, _) in messages
    ]
    assert_same_rows(
        produced, result.select(["file_name", "url", "created", "valid_time"])
    )
    log_df = spark.read.parquet(f"{output}/run_log").select("listing_id")
    assert_same_rows(
        log_df,
        read_input_table(awkward_dir, "forecast_listings").select(["listing_id"]),
    )


def test_each_station_forecast_is_published_once(spark, runs, awkward_dir):
    output, result, _ = runs["forecast_station_publish"].result()
    expected = (
        (
            f"{row['station_id']}_{format_iso_time(row['model_run'])}_{format_iso_time(row['valid_time'])}",
            {
                "municipality": row["municipality"],
                "stationId": row["station_id"],
                "energyGrid": row["energy_grid"],
                "coordinates": [row["grid_lat"], row["grid_lon"]],
                "properties": {
                    "created": format_iso_time(row["created"]),
                    "datetime": format_iso_time(row["valid_time"]),
                    "modelRun": format_iso_time(row["model_run"]),
                },
                "values": extract_measures(row),
            },
        )
        for row in result.to_pylist()
    )
    assert sort_by_key(published(spark, output, "station_forecasts")) == sort_by_key(
        expected
    )
    log_entries = spark.read.parquet(f"{output}/file_log").collect()
    assert len(log_entries) == len(read_input_table(awkward_dir, "forecast_files"))
    assert sum(entry.n_records for entry in log_entries) == len(result)


def test_latest_zone_forecast_per_key_matches_final_mean(spark, runs):
    output, result, _ = runs["forecast_zone_publish"].result()
    expected = {
        f"{row['energy_grid']}_{format_iso_time(row['model_run'])}_{format_iso_time(row['valid_time'])}": {
            "energyGrid": row["energy_grid"],
            "observed": format_iso_time(row["valid_time"]),
            "values": extract_measures(row),
        }
        for row in result.to_pylist()
    }
    assert dict(published(spark, output, "zone_forecasts")) == expected
    log_entries = spark.read.parquet(f"{output}/key_log").collect()
    assert {entry.record_key for entry in log_entries} == set(expected)


def test_each_price_is_published_once(spark, runs):
    output, result, _ = runs["stream_price_dedup"].result()
    messages = published(
        spark, output, "price_records", partial(unframed, 1, PRICE_LAYOUT)
    )
    produced = [(key, *record[:3]) for key, record in messages]
    assert_same_rows(
        produced, result.select(["record_key", "hour_utc", "hour_dk", "price_area"])
    )


@pytest.mark.parametrize("job", ["price_revision_upsert", "history_observation_merge"])
@pytest.mark.parametrize("data_dir", ["awkward_dir"], indirect=True)
def test_merge_is_idempotent(spark, job, run, data_dir, tmp_path):
    options = JobOptions(output=str(shutil.copytree(run.output, tmp_path / "copy")))
    assert_same_rows(JOBS[job](spark, data_dir, options), run.result)


def test_each_encoded_price_is_published_once(spark, runs):
    output, result, _ = runs["price_message_encode"].result()
    produced = published(
        spark, output, "price_records", lambda value: value.hex().upper()
    )
    assert_same_rows(produced, result.drop("seq"))


def test_stream_can_start_with_empty_source_directory(spark, awkward_dir, tmp_path):
    job = JOBS["stream_run_completeness"]
    options = JobOptions(output=f"{tmp_path}/out")
    (tmp_path / "forecast_files.parquet").mkdir()
    assert job(spark, str(tmp_path), options).collect() == []
    append_rows(
        tmp_path, "forecast_files", read_input_table(awkward_dir, "forecast_files")
    )
    assert_same_rows(job(spark, str(tmp_path), options), job(spark, awkward_dir))


def test_stream_rejects_existing_tables_without_checkpoint(
    spark, awkward_dir, tmp_path
):
    (tmp_path / "messages" / "batch=0").mkdir(parents=True)
    with pytest.raises(ValueError, match="no checkpoint"):
        JOBS["raw_topic_archive"](spark, awkward_dir, JobOptions(output=str(tmp_path)))


KEEP_FIRST_JOBS = (
    "stream_price_dedup",
    "forecast_manifest_feed",
    "forecast_station_publish",
    "forecast_zone_publish",
    "stream_weather_price_join",
)


@pytest.fixture(scope="module")
def interleaved_runs(spark, awkward_dir, tmp_path_factory):
    """Run the keep-first jobs with ``files_per_batch=1`` and IDs interleaved across input files."""
    work_dir = tmp_path_factory.mktemp("interleaved") / "a b+c"
    for name in SCHEMAS:
        rows = read_input_table(awkward_dir, name)
        for offset in reversed(range(NUM_INCREMENTS)):
            append_rows(work_dir, name, rows[offset::NUM_INCREMENTS])

    def run_job(name: str):
        options = JobOptions(output=str(work_dir / name), files_per_batch=1)
        return work_dir / name, JOBS[name](spark, str(work_dir), options).toArrow()

    with ThreadPoolExecutor(len(KEEP_FIRST_JOBS)) as pool:
        return {name: pool.submit(run_job, name) for name in KEEP_FIRST_JOBS}


@pytest.mark.parametrize("name", KEEP_FIRST_JOBS)
def test_dedup_keeps_lowest_id_regardless_of_file_order(
    interleaved_runs, awkward_dir, name
):
    output, result = interleaved_runs[name].result()
    assert_same_rows(result, run_sql(awkward_dir, render_statement(name)))
    assert list(output.glob(f"*/batch={NUM_INCREMENTS - 1}"))


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("observation_rejects", "quarantine"),
        ("live_zone_averages", "zone_means"),
        ("stream_zone_weather", "zone_windows"),
        ("forecast_zone_publish", "zone_forecasts"),
        ("forecast_catalog_to_zones", "zone_forecasts"),
        ("stream_run_completeness", "run_states"),
        ("polls_to_price_predictions", "predictions"),
    ],
)
def test_direct_parquet_read_returns_only_current_rows_after_late_batches(
    spark, runs, name, table
):
    output, _, baseline = runs[name].result()
    assert_same_rows(spark.read.parquet(f"{output}/{table}").drop("period"), baseline)


def test_completed_record_is_removed_from_rejects(spark, runs):
    output, _, _ = runs["live_station_records"].result()
    rejects_df = spark.read.parquet(f"{output}/rejects").drop("period")
    assert_same_rows(rejects_df, runs["observation_rejects"].result()[2])


def test_only_known_stations_have_windows(spark, runs, awkward_dir):
    output, _, _ = runs["stream_zone_weather"].result()
    stored_ids = {
        row.station_id
        for row in spark.read.parquet(f"{output}/station_windows").collect()
    }
    assert stored_ids <= set(
        read_input_table(awkward_dir, "stations")["station_id"].to_pylist()
    )


@pytest.mark.parametrize("data_dir", ["awkward_dir"], indirect=True)
@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("weather_price_features", "training_rows"),
        ("training_feature_cleaning", "feature_vectors"),
        ("batch_price_scoring", "predictions"),
        ("zone_price_models", "zone_models"),
        ("nearest_grid_cell", "station_cells"),
        ("station_registry_build", "stations"),
        ("manifest_audit_log", "run_log"),
    ],
)
def test_rerun_does_not_duplicate_output_rows(
    spark, job, table, run, data_dir, tmp_path
):
    output = shutil.copytree(run.output, tmp_path / "copy")
    initial_count = spark.read.parquet(f"{output}/{table}").count()
    assert_same_rows(
        JOBS[job](spark, data_dir, JobOptions(output=str(output))), run.result
    )
    assert spark.read.parquet(f"{output}/{table}").count() == initial_count > 0
