"""Tests for null keys, duplicate IDs and other edge cases, using synthetic data."""

import json
import math

from tests.support import TABLE_JOBS, assert_same_rows
from tests.wire import build_zip
from tests.worked_example import (
    MIDNIGHT,
    NEW_RUN,
    OLD_RUN,
    make_listing_row,
    text,
    time,
    write_tables,
)
from wattvane.options import JobOptions
from wattvane.plans.forecasts.catalogue import released_files
from wattvane.plans.forecasts.grids import LAYERS
from wattvane.sources.tables import read_table


def test_forecast_pipeline_joins_edge_case_file_names_and_coordinates(spark, tmp_path):
    def make_file_row(
        download_id: int, file_name: str | None, model_run, wind_speeds: list
    ) -> tuple:
        layers = [
            (LAYERS["temperature"], [274.15] * 4),
            (LAYERS["wind_speed"], wind_speeds),
        ]
        grid = ([-0.0, math.nan, None, 0.1 + 0.2], [10.0] * 4, layers)
        return (
            download_id,
            file_name,
            "D1",
            model_run,
            MIDNIGHT,
            MIDNIGHT,
            MIDNIGHT,
            200,
            *grid,
        )

    def make_station_row(zone: str, grid_lat: float | None) -> tuple:
        return zone, "North", zone, 0.0, 10.0, grid_lat, 10.0

    bbox = [7, 54, 16, 58]
    data_dir = write_tables(
        tmp_path,
        forecast_listings=[
            make_listing_row(1, OLD_RUN, 3, f=bbox),
            make_listing_row(2, NEW_RUN, 3, f=bbox, g=bbox),
        ],
        forecast_files=[
            make_file_row(1, None, OLD_RUN, [99] * 4),
            make_file_row(2, "unreleased", OLD_RUN, [99] * 4),
            *[make_file_row(3, "f", OLD_RUN, [1, 2, 3, None])] * 2,
            make_file_row(4, "g", OLD_RUN, [5, 6, 7, 8]),
            make_file_row(5, "g", None, [9]),
        ],
        stations=[
            *[make_station_row("zero", 0.0)] * 2,
            make_station_row("nan", math.nan),
            make_station_row("null", None),
            make_station_row("exact", 0.1 + 0.2),
            make_station_row("nearly", 0.3),
        ],
    )

    assert_same_rows(
        TABLE_JOBS["forecast_catalog_to_zones"](spark, data_dir),
        [
            ("zero", OLD_RUN, MIDNIGHT, 2, 1.0, 1.0),
            ("zero", None, MIDNIGHT, 2, 1.0, 9.0),
            ("nan", OLD_RUN, MIDNIGHT, 1, 1.0, 2.0),
            ("exact", OLD_RUN, MIDNIGHT, 1, 1.0, 8.0),
        ],
    )


def test_released_files_are_deduplicated_with_duplicate_ids_and_null_keys(
    spark, tmp_path
):
    bbox = [7, 54, 16, 58]
    listings = [
        *[make_listing_row(1, OLD_RUN, 3, f=bbox)] * 2,
        make_listing_row(2, OLD_RUN, 3, f=bbox, g=bbox),
        make_listing_row(2, NEW_RUN, 3, f=bbox),
        tuple(
            None if value == "D1" else value
            for value in make_listing_row(3, OLD_RUN, 3, f=bbox)
        ),
        (4, MIDNIGHT, "D2", OLD_RUN, 200, None),
    ]
    data_dir = write_tables(tmp_path, forecast_listings=listings)

    released_df = released_files(read_table(spark, data_dir, "forecast_listings"))

    assert_same_rows(
        released_df.select("model_domain", "model_run", "file_name", "listing_id"),
        [
            ("D1", OLD_RUN, "f", 1),
            ("D1", OLD_RUN, "g", 2),
            ("D1", NEW_RUN, "f", 2),
            (None, OLD_RUN, "f", 3),
        ],
    )


def test_merge_preserves_null_keys_and_quarantines_bad_archives_and_lines_separately(
    spark, tmp_path
):
    def make_json_line(station_id: str | None, value: float) -> str:
        ids = {"stationId": station_id, "parameterId": "rain"}
        timestamps = {"observed": text("00:00"), "created": text("05:00")}
        return json.dumps({"properties": {**ids, **timestamps, "value": value}})

    lines = [
        make_json_line("A", 2),
        make_json_line("A", 2),
        "",
        make_json_line("B", 3),
        make_json_line(None, 4),
        "cut {",
    ]
    data_dir = write_tables(
        tmp_path,
        observations=[
            *[(1, "A", "rain", MIDNIGHT, MIDNIGHT, 1.0)] * 2,
            (2, None, "rain", MIDNIGHT, MIDNIGHT, None),
            (3, "A", "rain", None, MIDNIGHT, 7.0),
        ],
        observation_archives=[
            (
                1,
                "sound",
                MIDNIGHT,
                200,
                build_zip(("day", "\r\n".join(lines).encode())),
            ),
            (2, "empty", MIDNIGHT, 200, build_zip()),
            (3, None, MIDNIGHT, 200, b"no archive"),
            *[(4, "lost", MIDNIGHT, None, None)] * 2,
        ],
    )

    for _ in range(2):
        options = JobOptions(output=f"{tmp_path}/out")
        assert_same_rows(
            TABLE_JOBS["history_observation_merge"](spark, data_dir, options),
            [
                ("A", "rain", MIDNIGHT, 2.0, time("05:00"), "updated"),
                ("B", "rain", MIDNIGHT, 3.0, time("05:00"), "inserted"),
                (None, "rain", MIDNIGHT, None, MIDNIGHT, "kept"),
                ("A", "rain", None, 7.0, MIDNIGHT, "kept"),
            ],
        )
        bad_lines_df = spark.read.parquet(f"{tmp_path}/out/bad_lines")
        assert_same_rows(
            bad_lines_df.select("line_no", "line"), [(5, lines[4]), (6, lines[5])]
        )
        bad_archives_df = spark.read.parquet(f"{tmp_path}/out/bad_archives").drop(
            "problem", "batch"
        )
        assert_same_rows(bad_archives_df, [(3, None), (4, "lost"), (4, "lost")])
