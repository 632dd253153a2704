"""End-to-end collector tests against fake HTTP services, with no network access."""

import io
import json
from datetime import datetime, timedelta
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qsl, urlsplit

import pytest

from tests.grib_files import TEMPERATURE, WIND_SPEED, decode, build_grib_file
from tests.support import append_rows, assert_same_rows, at
from tests.wire import build_zip
from wattvane.functions.times import DAY, HOUR, MINUTE
from wattvane.options import JobOptions
from wattvane.plans import collectors
from wattvane.plans.forecasts.chain import forecast_catalog_to_zones
from wattvane.plans.market.backfill import paged_window_scan, tail_window_number
from wattvane.plans.market.ingest import spot_price_ingest
from wattvane.plans.observations.history import history_archive_extract
from wattvane.sources import http
from wattvane.sources.http import HttpGet, Reply
from wattvane.streaming.polls import live_station_records

NOW = at("2024-11-16T17:34:20")
ENDPOINT = "https://service.example/items"


@pytest.fixture
def tables(spark, tmp_path) -> str:
    location = {
        "municipality": "Ærø",
        "energy_grid": "DK1",
        "lat": 55.1,
        "lon": 10.1,
        "grid_lat": 55.0,
    }
    stations = [
        {"station_id": "001", "grid_lon": 10.0},
        {"station_id": "002", "grid_lon": 15.0},
    ]
    append_rows(tmp_path, "stations", [location | station for station in stations])
    return str(tmp_path)


def test_collected_polls_produce_station_records(spark, tables):
    def fake_transport(url: str) -> Reply:
        query = dict(parse_qsl(urlsplit(url).query))
        if (query["stationId"], query["parameterId"]) == ("002", "humidity"):
            return Reply(None, None)
        properties = {**query, "value": 4.5, "observed": "then", "created": "later"}
        return Reply(
            200, json.dumps({"features": [{"properties": properties}]}).encode()
        )

    options = JobOptions(transport=fake_transport)
    for now in (NOW, NOW + 10 * MINUTE):
        responses_df = collectors.collect_observation_poll(
            spark, tables, options, endpoint=ENDPOINT, now=now
        )

    assert sorted(row.reply_id for row in responses_df.collect()) == list(range(11, 21))
    assert_same_rows(
        live_station_records(spark, tables).select(
            "polled_at", "record_key", "humidity"
        ),
        [
            (at("2024-11-16T17:30"), "001_then", 4.5),
            (at("2024-11-16T17:40"), "001_then", 4.5),
        ],
    )


def test_extracts_lines_from_collected_archives(spark, tables):
    archive = build_zip(("day.txt", b"one\ntwo\n"))
    options = JobOptions(
        transport=lambda url: Reply(200 if "2023" in url else 404, archive)
    )
    collectors.collect_observation_archives(
        spark, tables, options, endpoint=ENDPOINT, names=["2023.zip", "1850.zip"]
    )
    lines_df = history_archive_extract(spark, tables).select("archive_name", "line")
    assert_same_rows(lines_df, [("2023.zip", "one"), ("2023.zip", "two")])


def test_collected_listings_and_files_produce_zone_forecasts(spark, tables):
    layers = {TEMPERATURE: [280.0, 282.0, 0.0], WIND_SPEED: [3.0, 4.0, 0.0]}
    grib_bytes = build_grib_file([55.0] * 3, [10.0, 15.0, 20.0], layers)
    model_run = "2024-11-16T09:00:00Z"

    def fake_transport(url: str) -> Reply:
        if url.startswith("step"):
            responses = [
                Reply(200, grib_bytes),
                Reply(404, None),
                Reply(503, None),
                Reply(200, grib_bytes[:-1]),
            ]
            return responses[int(url.removeprefix("step"))]
        assert url.startswith("https://service.example/north/items?")
        assert "bbox=7.0,54.0,16.0,58.0" in url
        features = [
            {
                "id": f"step{step}.grib",
                "bbox": [7, 54, 16, 58],
                "asset": {"data": {"href": f"step{step}"}},
                "properties": {
                    "created": model_run,
                    "datetime": f"2024-11-16T1{step}:00Z",
                    "modelRun": model_run,
                },
            }
            for step in range(4 if model_run in url else 0)
        ]
        return Reply(
            200,
            json.dumps(
                {"numberReturned": len(features), "features": features}
            ).encode(),
        )

    options = JobOptions(transport=fake_transport)
    request = {
        "endpoint": "https://service.example/{domain}/items",
        "domains": ["north"],
        "now": NOW,
    }
    assert (
        collectors.collect_forecast_listings(spark, tables, options, **request).count()
        == 16
    )
    assert (
        collectors.collect_forecast_listings(spark, tables, options, **request).count()
        == 2
    )
    assert (
        collectors.collect_forecast_files(
            spark, tables, options, decoder=decode
        ).count()
        == 4
    )
    retried_df = collectors.collect_forecast_files(
        spark, tables, options, decoder=decode
    )
    expected_retries = [(5, "step2.grib"), (6, "step3.grib")]
    assert_same_rows(retried_df.select("download_id", "file_name"), expected_retries)
    assert_same_rows(
        forecast_catalog_to_zones(spark, tables),
        [("DK1", at(model_run), at(model_run) + HOUR, 2, 7.85, 3.5)],
    )


@pytest.mark.parametrize(("page_size", "pages_per_week"), [(100, 4), (168, 3)])
def test_paginated_backfill_loads_prices_without_gaps(
    spark, tables, page_size, pages_per_week
):
    def fake_transport(url: str) -> Reply:
        query = dict(parse_qsl(urlsplit(url).query))
        assert query["sort"] == "HourUTC desc"
        hours = (
            f"{datetime(2024, 11, 17) - timedelta(hours=hours_ago):%Y-%m-%dT%H:%M}"
            for hours_ago in range(999)
        )
        records = [
            {
                "HourUTC": hour,
                "HourDK": "",
                "PriceArea": area,
                "SpotPriceDKK": 7,
                "SpotPriceEUR": 1,
            }
            for hour in hours
            for area in json.loads(query["filter"])["PriceArea"]
            if query["start"] <= hour < query["end"]
        ]
        page = records[int(query["offset"]) :][: int(query["limit"])]
        return Reply(200, json.dumps({"records": page}).encode())

    request = {
        "endpoint": ENDPOINT,
        "history": 14 * DAY,
        "page_size": page_size,
        "now": NOW,
    }
    collectors.collect_market_pages(
        spark, tables, JobOptions(transport=fake_transport), **request
    )

    scans_df = paged_window_scan(spark, tables).select(
        "outcome", "n_pages", "n_records"
    )
    assert_same_rows(
        scans_df, [("complete", pages_per_week, 336)] * 2 + [("complete", 1, 4)]
    )
    assert spot_price_ingest(spark, tables).count() == 2 * 14 * 24


def test_backfill_history_rounds_up_to_whole_weeks():
    assert [tail_window_number(days * DAY) for days in (0, 14, 15, 8732)] == [
        0,
        2,
        3,
        1248,
    ]


class FakeResponse(io.BytesIO):
    status = 200


@pytest.fixture
def opened(monkeypatch):
    """Provide a helper that stubs ``urlopen`` with ordered outcomes and returns the requested URLs."""

    def patch_urlopen(*outcomes):
        requested_urls = []

        def fake_urlopen(url, timeout):
            requested_urls.append(url)
            if isinstance(outcome := outcomes[len(requested_urls) - 1], Exception):
                raise outcome
            return FakeResponse(outcome)

        monkeypatch.setattr(http, "urlopen", fake_urlopen)
        return requested_urls

    return patch_urlopen


def error(status: int) -> HTTPError:
    return HTTPError(ENDPOINT, status, "made up", None, None)


def test_retries_only_transient_failures(opened):
    http_get = HttpGet(backoff_seconds=0)
    opened(URLError("no route"), error(503), b"at last")
    assert http_get(ENDPOINT) == (200, b"at last")
    opened(error(429), error(429), error(429), b"too late")
    assert http_get(ENDPOINT) == (429, None)
    opened(error(404), b"never asked for")
    assert http_get(ENDPOINT) == (404, None)


def test_credentials_are_sent_only_to_matching_host(opened):
    # Dummy API key for this test.
    http_get = HttpGet(
        {"service.example": {"api-key": "not-a-real-key"}}, backoff_seconds=0
    )
    requested_urls = opened(b"", b"")
    for url in (
        f"{ENDPOINT}?a=1",
        "https://elsewhere.example/file",
        "file:///etc/hostname",
    ):
        http_get(url)
    assert requested_urls == [
        f"{ENDPOINT}?a=1&api-key=not-a-real-key",
        "https://elsewhere.example/file",
    ]
    assert "not-a-real-key" not in repr(JobOptions(transport=http_get))
