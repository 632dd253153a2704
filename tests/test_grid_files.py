"""Tests for GRIB decoding and downloads, using synthetic files, URLs and responses."""

import json
from pathlib import Path

import pytest

from tests.grib_files import TEMPERATURE, decode, build_grib_file
from tests.support import append_rows
from wattvane.functions.geo import BoundingBox
from wattvane.options import JobOptions
from wattvane.plans.forecasts.files import collect_listed_files, grib_folder_cells
from wattvane.sources.grib2 import split_messages
from wattvane.sources.grid_files import decode_files, list_files
from wattvane.sources.http import Reply

LAYERS = {TEMPERATURE: [280.1, None, 279.3, 281.0, 290.7, 280.1], "Gusts": [-3.0] * 6}
GRIB_FILE = build_grib_file([56.0] * 3 + [55.5] * 3, [-1.0, 0.0, 1.0] * 2, LAYERS)


def test_splits_complete_messages_and_rejects_truncated_input():
    message = b"GRIB\0\0\0\2" + (24).to_bytes(8) + b"data7777"
    assert list(split_messages(2 * message)) == [message, message]
    for length in range(1, len(message)):
        with pytest.raises(ValueError):
            list(split_messages(message + message[:length]))


def test_decodes_directory_to_cells_with_one_error_row_per_corrupt_file(
    spark, tmp_path
):
    (tmp_path / "a+b ø.grib").write_bytes(GRIB_FILE)
    (tmp_path / "cut.grib").write_bytes(GRIB_FILE[:-9])

    cells = grib_folder_cells(spark, str(tmp_path), decoder=decode).collect()

    assert [cell.file_name for cell in cells if cell.problem] == ["cut.grib"]
    assert len(cells) == 13
    assert ("a+b ø.grib", 0, "2 metre temperature", 1, 56.0, 0.0, None, None) in cells
    assert ("a+b ø.grib", 1, "Gusts", 5, 55.5, 1.0, -3.0, None) in cells


def test_decoding_filters_by_layer_and_bounding_box(spark, tmp_path):
    (tmp_path / "one.grib").write_bytes(GRIB_FILE)
    grib_dir = str(tmp_path)
    bbox = BoundingBox(west=0, south=55.6, east=1, north=56)
    decoded_df = decode_files(
        list_files(spark, grib_dir), grib_dir, decode, {TEMPERATURE}, bbox
    )
    assert decoded_df.first()[2:] == (
        [56.0, 56.0],
        [0.0, 1.0],
        [("2 metre temperature", [None, 279.3])],
    )


def test_rerun_retries_only_failed_downloads(spark, tmp_path):
    statuses = {
        "good.grib": 200,
        "../_odd:name": 200,
        "old.grib": 404,
        "busy.grib": 503,
        "mute": None,
    }
    features = [{"id": name, "asset": {"data": {"href": name}}} for name in statuses]
    body = json.dumps({"features": [*features, features[0], {"id": "no address"}]})
    append_rows(
        tmp_path,
        "forecast_listings",
        [{"listing_id": 1, "http_status": 200, "body": body}],
    )

    def run_downloads(transport):
        options = JobOptions(output=str(tmp_path), transport=transport)
        download_log_df = collect_listed_files(spark, str(tmp_path), options)
        return dict(download_log_df.select("file_name", "outcome").collect())

    assert run_downloads(lambda url: Reply(statuses[url], b"first")) == {
        **dict.fromkeys(["good.grib", "../_odd:name"], "downloaded"),
        **dict.fromkeys(["busy.grib", "mute"], "failed"),
        "old.grib": "expired",
    }
    assert run_downloads(lambda url: Reply(200, b"second")) == {
        **dict.fromkeys(["good.grib", "../_odd:name"], "present"),
        **dict.fromkeys(["busy.grib", "mute"], "downloaded"),
    }
    assert Path(tmp_path, "files", "good.grib").read_bytes() == b"first"
    stored_names = {
        row.stored_name for row in list_files(spark, f"{tmp_path}/files").collect()
    }
    assert stored_names == {"good.grib", "%2E.%2F_odd%3Aname", "busy.grib", "mute"}
