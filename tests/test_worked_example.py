"""Tests against hand-computed results, to catch bugs shared by a job and its SQL statement."""

import math
from collections.abc import Callable
from typing import NamedTuple

import pytest

from tests.support import TABLE_JOBS, assert_same_rows, at, parametrize_job, published
from tests.worked_example import (
    MIDNIGHT,
    NEW_RUN,
    OLD_RUN,
    TABLES,
    make_download_row,
    reading,
    make_reply_row,
    text,
    time,
    write_tables,
)
from wattvane.functions.times import HOUR
from wattvane.options import JobOptions
from wattvane.statements import has_statement

KM_PER_DEGREE = 6371 * math.pi / 180
ONE, TWO, THREE, FIVE, SIX, EIGHT = (MIDNIGHT + n * HOUR for n in (1, 2, 3, 5, 6, 8))
CHECK, NEXT_CHECK = time("00:05"), time("00:10")


class Case(NamedTuple):
    """Expected rows of a job's result after filtering by ``where`` and selecting ``columns``."""

    columns: str
    rows: list[tuple]
    where: Callable[[dict], bool] = bool


def make_row_filter(**values) -> Callable[[dict], bool]:
    return lambda row: values.items() <= row.items()


EXPECTED_ZONE_WEATHER = [
    (MIDNIGHT, 2, 12.0, 180.0),
    (ONE, 1, 30.0, None),
    (TWO, 1, 11.0, None),
]

STATION_CASES = {
    "capable_stations": Case("station_id n_parameters in_box", [("A", 5, True)]),
    "nearest_station": Case(
        "municipality station_id distance_km",
        [("North", "B", 0.248 * KM_PER_DEGREE), ("South", "C", 0.25 * KM_PER_DEGREE)],
    ),
    "nearest_grid_cell": Case(
        "station_id cell_lat distance_km is_stored",
        [
            ("A", 56.0, 0.0, True),
            ("B", 56.0, 0.002 * KM_PER_DEGREE, False),
            ("C", 56.0, KM_PER_DEGREE, False),
        ],
    ),
    "station_dimension_check": Case(
        "station_id municipality_known zone_agrees grid_point",
        [
            ("A", True, True, "found"),
            ("B", True, True, "found"),
            ("C", False, None, "unset"),
        ],
    ),
    "station_parameter_coverage": Case(
        "parameter_id status n_hours",
        [
            ("temp_dry", "reporting", 1),
            ("wind_dir", "unlisted", 1),
            ("rain", "silent", 0),
        ],
        make_row_filter(station_id="B"),
    ),
    "station_positions": Case(
        "station_id offset_km",
        [("A", 0.5 * KM_PER_DEGREE), ("B", 0.498 * KM_PER_DEGREE), ("X", None)],
    ),
    "station_registry_build": Case(
        "station_id municipality grid_lat", [("A", "North", 56.0)]
    ),
    "station_site_groups": Case(
        "station_id site_id n_stations", [("A", "A", 2), ("B", "A", 2), ("C", "C", 1)]
    ),
}

POLL_CASES = {
    "live_station_records": Case("record_key temp_dry", [(f"A_{text('09:50Z')}", 1.0)]),
    "live_zone_averages": Case(
        "record_key n_stations temp_dry humidity",
        [(f"DK1_{text('10:00:00Z')}", 2, 2.0, 3.0)],
    ),
    "observation_flatten": Case(
        "station_id reading observed",
        [
            ("A", 1.0, time("09:50")),
            ("B", 3.0, time("09:50")),
            ("X", None, time("09:50")),
        ],
        make_row_filter(parameter_id="temp_dry"),
    ),
    "observation_rejects": Case(
        "station_id reason missing_fields",
        [
            ("B", "missing_fields", "cloud_cover,humidity,wind_dir,wind_speed"),
            (
                "X",
                "unknown_station",
                "cloud_cover,humidity,temp_dry,wind_dir,wind_speed",
            ),
        ],
    ),
    "observation_request_matrix": Case(
        "parameter_id outcome",
        [
            ("temp_dry", "answered"),
            ("cloud_cover", "unsent"),
            ("humidity", "failed"),
            ("wind_dir", "empty"),
            ("wind_speed", "unsent"),
        ],
        make_row_filter(station_id="B"),
    ),
}

READING_CASES = {
    "hourly_zone_weather": Case(
        "hour_start n_stations temp_dry wind_dir", EXPECTED_ZONE_WEATHER
    ),
    "stream_zone_weather": Case(
        "window_start n_stations temp_dry wind_dir", EXPECTED_ZONE_WEATHER
    ),
    "zone_wind_circular_mean": Case(
        "n_stations wind_dir steadiness", [(2, 0.0, 0.984808)]
    ),
    "weather_rollup": Case(
        "grain n_stations n_readings mean_reading",
        [
            ("station", 1, 3, 17.0),
            ("station", 1, 1, 14.0),
            ("zone", 2, 4, 16.25),
            ("all", 2, 4, 16.25),
        ],
        make_row_filter(parameter_id="temp_dry"),
    ),
    "municipality_daily_weather": Case(
        "municipality station_id mean_temp",
        [("North", "B", 14.0), ("South", "A", 17.0)],
    ),
    "neighbour_temperature_check": Case(
        "station_id median_temp neighbour_temp", [("A", 11.0, 14.0), ("B", 14.0, 11.0)]
    ),
    "observation_gap_fill": Case(
        "reading is_filled",
        [(10 + 20 / 6, True)],
        make_row_filter(mark_time=time("00:10")),
    ),
    "observation_spike_flags": Case(
        "observed reading next_reading", [(ONE, 30.0, 11.0)]
    ),
    "poll_snapshot_replay": Case(
        "station_id temp_dry wind_speed",
        [("A", 11.0, None)],
        make_row_filter(polled_at=TWO),
    ),
    "stream_latest_readings": Case(
        "station_id seq",
        [("A", 4), ("B", 5), ("X", 9)],
        make_row_filter(parameter_id="temp_dry"),
    ),
    "stream_station_sessions": Case(
        "station_id session_end n_times",
        [("A", TWO, 3), ("B", MIDNIGHT, 1), ("B", FIVE, 1), ("X", MIDNIGHT, 1)],
    ),
}

FORECAST_CASES = {
    "manifest_audit_log": Case(
        "outcome n_files n_tries", [("released_as_is", 4, 2), ("held", 1, 1)]
    ),
    "forecast_manifest_feed": Case(
        "file_name listing_id", [(f"f{n}", 2) for n in (1, 2, 3, 5)]
    ),
    "forecast_catalog_to_queue": Case(
        "file_name west south east", [("f3", 7.0, 54.0, None)]
    ),
    "forecast_catalog_to_zones": Case(
        "model_run temp_dry wind_speed", [(OLD_RUN, 14.0, 5.0)]
    ),
    "forecast_download_audit": Case(
        "download_id outcome",
        [(1, "usable"), (2, "repeated"), (3, "incomplete"), (4, "expired")],
    ),
    "forecast_file_reconcile": Case(
        "n_listed n_received n_failed n_waiting n_unlisted",
        [(4, 1, 1, 2, 0), (1, 1, 0, 0, 0)],
    ),
    "stream_run_completeness": Case(
        "model_run n_downloads n_steps first_missing_step",
        [(OLD_RUN, 3, 1, 0), (NEW_RUN, 1, 1, 0)],
    ),
    "grid_box_cells": Case(
        "cell_pos cell_value",
        [(0, 285.15), (1, None)],
        make_row_filter(download_id=3, layer_name="2 metre temperature"),
    ),
    "forecast_station_publish": Case(
        "station_id download_id temp_dry cloud_cover",
        [("A", 1, 11.0, 80.0), ("B", 1, 17.0, 80.0)],
    ),
    "forecast_zone_publish": Case("n_stations temp_dry wind_dir", [(2, 14.0, 180.0)]),
    "latest_forecast_upsert": Case(
        "station_id model_run temp_dry", [("A", NEW_RUN, 12.0), ("B", OLD_RUN, 17.0)]
    ),
    "forecast_run_spread": Case(
        "n_runs mean_speed latest_speed previous_speed",
        [(2, 6.0, 8.0, 4.0)],
        make_row_filter(lat=56.0),
    ),
    "municipality_grid_forecast": Case(
        "municipality n_cells temp_dry max_wind_speed",
        [("North", 3, 29 / 3, 6.0), ("North", 2, 6.5, 8.0)],
    ),
    "forecast_verification": Case(
        "lead_hours n_pairs bias rmse",
        [(24, 2, 2.0, math.sqrt(5)), (3, 1, 2.0, 2.0)],
        make_row_filter(parameter_id="temp_dry"),
    ),
    "latest_model_run": Case(
        "latest_run n_files n_runs", [(at("2024-10-26T09:00"), 1, 1)]
    ),
    "pending_model_runs": Case(
        "model_run is_current",
        [(at("2024-10-26T12:00"), False), (at("2024-10-26T15:00"), True)],
    ),
}

MARKET_PAGE_CASES = {
    "paged_window_scan": Case(
        "outcome stop_offset n_pages n_records",
        [("complete", 3, 2, 5), ("failed", 0, 0, 0), ("missing", 3, 1, 3)],
    ),
    "market_refetch_windows": Case(
        "dataset window_start window_end",
        [("prices", THREE, EIGHT), ("production", SIX, EIGHT)],
    ),
    "ingest_counts": Case(
        "n_failed_pages n_invalid n_new n_repeated", [(0, 1, 3, 1), (1, 0, 0, 0)]
    ),
    "spot_price_ingest": Case(
        "hour_utc spot_price_eur", [(text("00:00"), 8.0), (text("03:00"), 1.5)]
    ),
    "production_forecast_ingest": Case("forecast_current", [(100.0,), (120.0,)]),
    "market_datasets_ingest": Case(
        "page_id record_pos", [(1, 0), (1, 2), (4, 0), (4, 1)]
    ),
    "price_table_append": Case(
        "price_area spot_price_eur",
        [("DK1", 1.5), ("SE3", 3.0)],
        make_row_filter(origin="fetched"),
    ),
    "price_revision_upsert": Case(
        "price_area spot_price_eur previous_eur outcome",
        [
            ("DK1", 8.0, 5.0, "updated"),
            ("DK1", 2.0, None, "inserted"),
            ("SE3", 3.0, None, "inserted"),
        ],
        lambda row: row["outcome"] != "kept",
    ),
    "production_forecast_error": Case(
        "horizon mae rmse", [("day_ahead", 3.5, math.sqrt(12.5))]
    ),
    "production_capture_price": Case(
        "energy_mwh revenue_eur capture_price", [(30.0, -360.0, -12.0)]
    ),
    "wind_production_curve": Case("wind_class n_hours mean_mw", [(4, 1, 180.0)]),
}

PRICE_CASES = {
    "area_time_filter": Case("seq", [(seq,) for seq in range(1, 7)]),
    "stream_price_dedup": Case("seq", [(seq,) for seq in (1, 2, 3, 5, 6, 7)]),
    "sorted_price_pages": Case("row_pos seq", list(enumerate([5, 3, 2, 1, 4, 6, 7]))),
    "backfill_windows": Case(
        "price_area window_start n_stored",
        [("DK1", "2024-10-18T12:00", 4), ("DK2", "2024-10-18T12:00", 1)],
        lambda row: row["n_stored"] > 0,
    ),
    "price_gap_ranges": Case(
        "price_area gap_start gap_end n_hours", [("DK1", THREE, SIX, 3)]
    ),
    "price_store_audit": Case(
        "n_rows n_unreadable n_hours n_revised_hours", [(5, 0, 4, 1), (2, 1, 1, 0)]
    ),
    "daily_price_summary": Case(
        "n_hours base_price peak_price cheapest_hour",
        [(4, -8.25, 20.0, ONE), (1, -12.0, None, MIDNIGHT)],
    ),
    "negative_price_spells": Case(
        "spell_end n_hours min_price", [(THREE, 3, -30.0), (ONE, 1, -12.0)]
    ),
    "rolling_price_stats": Case(
        "n_history week_mean week_stddev",
        [(2, -21.0, math.sqrt(162))],
        make_row_filter(hour_start=TWO),
    ),
    "zone_price_spread": Case(
        "price_area n_hours n_equal max_spread", [("DK2", 1, 1, 0.0)]
    ),
}

WEATHER_PRICE_CASES = {
    "weather_price_features": Case(
        "temperature wind price",
        [(12.0, 4.5, -12.0), (30.0, None, -30.0), (11.0, None, -11.0)],
    ),
    "weather_price_correlation": Case(
        "parameter_id lag_hours correlation", [("temp_dry", 0, -1.0)]
    ),
    "stream_weather_price_join": Case("seq wind_speed price", [(8, 4.5, -12.0)]),
    "forecast_price_asof": Case("newest_run temp_dry price", [(OLD_RUN, 14.0, -12.0)]),
    "training_feature_cleaning": Case(
        "temperature sunshine rain price first_bad",
        [(12.5, 10.0, 0.0, 40.0, None), (None, 1.0, None, None, "temperature")],
    ),
}

TOPIC_CASES = {
    "partition_lag": Case(
        "checked_at committed_offset backlog",
        [(CHECK, 1, 3), (CHECK, 0, 7), (NEXT_CHECK, 4, 0)],
    ),
    "consumer_lag_summary": Case(
        "n_partitions lagging_partitions total_lag", [(2, 1, 3), (1, 0, 0)]
    ),
    "consumer_time_lag": Case(
        "n_waiting oldest_offset wait_seconds",
        [(2, 2, 240), (0, None, None), (0, None, None)],
    ),
    "lag_episodes": Case(
        "started_at peak_backlog recovered_at", [(CHECK, 3, NEXT_CHECK)]
    ),
    "raw_topic_archive": Case("msg_offset payload", [(0, "a"), (3, "note")]),
    "topic_replay": Case("n_messages n_values last_at", [(2, 2, time("00:01"))]),
}

CASES = (
    STATION_CASES
    | POLL_CASES
    | READING_CASES
    | FORECAST_CASES
    | MARKET_PAGE_CASES
    | PRICE_CASES
    | WEATHER_PRICE_CASES
    | TOPIC_CASES
)

with_example_data = pytest.mark.parametrize("data_dir", ["example_dir"], indirect=True)


@with_example_data
@pytest.mark.parametrize("job", CASES)
def test_job_matches_hand_computed_result(job, run):
    columns, expected_rows, row_filter = CASES[job]
    actual_rows = filter(row_filter, run.result.to_pylist())
    assert_same_rows(
        [tuple(row[name] for name in columns.split()) for row in actual_rows],
        expected_rows,
    )


def test_every_job_with_sql_statement_has_test_case():
    assert set(filter(has_statement, TABLE_JOBS)) == {
        *CASES,
        "forecast_bias_correction",
    }


def test_bias_correction_fully_corrects_constant_scale_error(spark, tmp_path):
    downloads = [
        make_download_row(n, "f", OLD_RUN, temperature=[273.15 + n]) for n in range(10)
    ]
    data_dir = write_tables(
        tmp_path,
        stations=TABLES["stations"],
        observations=[
            reading(n, "A", "temp_dry", f"0{n}:00", 2 * n) for n in range(10)
        ],
        forecast_files=[
            (*row[:4], MIDNIGHT + n * HOUR, *row[5:]) for n, row in enumerate(downloads)
        ],
    )
    expected = [("A", 10, 0.0, 2.0, math.sqrt(28.5), 0.0)]
    assert_same_rows(
        TABLE_JOBS["forecast_bias_correction"](spark, data_dir), expected, 1e-6
    )


def test_constant_price_is_not_flagged_as_spike_until_it_changes(spark, tmp_path):
    hours = [f"{MIDNIGHT + n * HOUR:%Y-%m-%dT%H:%M}" for n in range(401)]
    prices = [49.99] * 400 + [50.0]
    rows = [
        (n, MIDNIGHT, hours[n], "", "DK1", 0.0, price) for n, price in enumerate(prices)
    ]
    result_df = TABLE_JOBS["rolling_price_stats"](
        spark, write_tables(tmp_path, spot_prices=rows)
    )
    spikes_df = result_df.where("is_spike").select("price", "week_mean", "week_stddev")
    assert spikes_df.collect() == [(50.0, 49.99, 0.0)]


def test_page_with_duplicate_json_key_loads_in_default_session(spark, example_dir):
    assert TABLE_JOBS["spot_price_ingest"](spark.newSession(), example_dir).count() == 2


@with_example_data
@parametrize_job("forecast_manifest_feed")
def test_url_with_invalid_bbox_is_quarantined_not_published_as_null(spark, run):
    messages = dict(published(spark, run.output, "forecast_urls", bytes))
    quarantined_rows = spark.read.parquet(
        f"{run.output}/unpublished/forecast_urls"
    ).collect()
    assert (set(messages), {row.key for row in quarantined_rows}) == (
        {"f1", "f3"},
        {"f2", "f5"},
    )


def test_late_reply_clears_reject_and_duplicate_is_not_republished(spark, tmp_path):
    *early_replies, late_reply = TABLES["observation_replies"][:5]
    data_dir = write_tables(tmp_path, stations=TABLES["stations"])
    options = JobOptions(output=f"{tmp_path}/out")
    counts = []
    for replies in (
        early_replies,
        [late_reply],
        [make_reply_row(6, "A", "temp_dry", 1)],
    ):
        write_tables(tmp_path, observation_replies=replies)
        TABLE_JOBS["live_station_records"](spark, data_dir, options)
        n_rejects = spark.read.parquet(f"{options.output}/rejects").count()
        counts.append(
            (n_rejects, len(published(spark, options.output, "station_observations")))
        )
    assert counts == [(1, 0), (0, 1), (0, 1)]
