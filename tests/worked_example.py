"""Synthetic tables that are small enough to compute every job's result by hand.

All locations share one longitude, so distance depends only on the difference in latitude.
"""

import json
import math
from datetime import datetime
from pathlib import Path

from tests.support import append_rows, at
from wattvane.functions.times import HOUR
from wattvane.functions.weather import MEASURES
from wattvane.plans.forecasts.grids import LAYERS
from wattvane.sources.tables import table_schema


def text(time_of_day: str) -> str:
    """Return the ISO timestamp string for a time on the example date."""
    return f"2024-10-25T{time_of_day}"


def time(time_of_day: str) -> datetime:
    """Return the datetime for a time on the example date."""
    return at(text(time_of_day))


MIDNIGHT = time("00:00")
OLD_RUN = at("2024-10-24T00:00")
NEW_RUN = at("2024-10-24T21:00")


def reading(
    seq: int, station_id: str, parameter_id: str, time_of_day: str, value: float
) -> tuple:
    """Build an ``observations`` row with no publication delay."""
    return seq, station_id, parameter_id, time(time_of_day), time(time_of_day), value


def make_reply_row(
    number: int, station_id: str, parameter_id: str, *values, status: int = 200
) -> tuple:
    """Build an ``observation_replies`` row for the 10:00 poll, with one feature per value."""
    properties = {"stationId": station_id, "parameterId": parameter_id}
    properties |= dict.fromkeys(("observed", "created"), text("09:50Z"))
    features = [
        {
            "geometry": {"coordinates": [10, 56.5]},
            "properties": {**properties, "value": value},
        }
        for value in values
    ]
    return (
        number,
        time("10:00"),
        station_id,
        parameter_id,
        status,
        json.dumps({"features": features}),
    )


def make_listing_row(
    number: int, model_run: datetime, delay_hours: int, **bboxes
) -> tuple:
    """Build a ``forecast_listings`` row from bounding boxes keyed by file name."""
    common_fields = {
        "asset": {"data": {"href": "address"}},
        "properties": dict.fromkeys(("created", "datetime", "modelRun"), "then"),
    }
    features = [
        {"id": name, "bbox": bbox, **common_fields} for name, bbox in bboxes.items()
    ]
    body = json.dumps({"numberReturned": len(features), "features": features})
    return number, model_run + delay_hours * HOUR, "D1", model_run, 200, body


def make_download_row(
    number: int, name: str, model_run: datetime, status: int = 200, **layers
) -> tuple:
    """Build a midnight forecast row with three grid cells, the last outside the bounding box."""
    named_layers = [(LAYERS[layer], values) for layer, values in layers.items()]
    grid = ([56.0, 56.5, 59.0], [10.0] * 3, named_layers)
    return (
        number,
        name,
        "D1",
        model_run,
        MIDNIGHT,
        model_run,
        model_run + 2 * HOUR,
        status,
        *grid,
    )


def _make_stored_price_row(seq: int, area: str, hour: str, price_eur: float) -> tuple:
    return seq, time("12:00:30"), hour, "local", area, 7.0 * price_eur, price_eur


def _make_page_row(
    number: int, fetch_id: int, dataset: str, offset: int, *records, status: int = 200
) -> tuple:
    # The duplicate JSON key is in a field that no job reads and must not break parsing.
    body = f'{{"note": 1, "note": 2, "records": {json.dumps(records)}}}'
    window = (time("06:00"), time("08:00"))
    return number, fetch_id, dataset, time("08:00"), *window, offset, 3, status, body


def _make_price_record(area: str, time_of_day: str, price_eur) -> dict:
    time_fields = {"HourUTC": text(time_of_day), "HourDK": "local"}
    return {
        **time_fields,
        "PriceArea": area,
        "SpotPriceDKK": 0,
        "SpotPriceEUR": price_eur,
    }


def _make_power_record(time_of_day: str, current: float, day_ahead: float) -> dict:
    time_fields = {"Minutes5UTC": text(time_of_day), "Minutes5DK": "local"}
    series_key = {"PriceArea": "DK1", "ForecastType": "Onshore Wind"}
    return {
        **time_fields,
        **series_key,
        "ForecastCurrent": current,
        "ForecastDayAhead": day_ahead,
    }


_OTHER_LAYERS = {
    "wind_speed": [4, 6, 2],
    "wind_dir": [350, 10, 0],
    "humidity": [0.5] * 3,
    "low_cloud": [50] * 3,
    "medium_cloud": [50] * 3,
    "high_cloud": [20] * 3,
}
_FIRST_PRICES = [
    _make_price_record("DK1", *args)
    for args in (("00:00", 8), ("03:00", "n/a"), ("03:00", 1.5))
]
_POWER_RECORDS = [
    _make_power_record("00:00", 100, 90),
    _make_power_record("00:05", 120, 124),
    _make_power_record("00:00", 240, 243),
]
_FILE_KEY = b"M_D1_SF_2024-10-26T090000Z_2024-10-26T100000Z.grib"

TABLES = {
    "stations": [
        ("A", "North", "DK1", 56.0, 10.0, 56.0, 10.0, list(MEASURES)),
        ("B", "North", "DK1", 56.002, 10.0, 56.5, 10.0, ["temp_dry", "rain"]),
        ("C", "south", "DK2", 55.0, 10.0),
    ],
    "municipalities": [("North", 56.25, 10.0, "DK1"), ("South", 55.25, 10.0, "DK2")],
    "observations": [
        reading(1, "A", "temp_dry", "00:00", 10),
        reading(2, "A", "temp_dry", "01:00", 99),
        reading(3, "A", "temp_dry", "01:00", 30),
        reading(4, "A", "temp_dry", "02:00", 11),
        reading(5, "B", "temp_dry", "00:00", 14),
        reading(6, "A", "wind_dir", "00:00", 350),
        reading(7, "B", "wind_dir", "00:00", 10),
        reading(8, "A", "wind_speed", "00:00", 4.5),
        reading(9, "X", "temp_dry", "00:00", 1),
        reading(10, "B", "temp_dry", "05:00", math.nan),
    ],
    "observation_replies": [
        *(
            make_reply_row(number, "A", name, number)
            for number, name in enumerate(MEASURES, 1)
        ),
        make_reply_row(6, "B", "temp_dry", 3),
        make_reply_row(7, "B", "humidity", 80, status=500),
        make_reply_row(8, "B", "wind_dir"),
        make_reply_row(9, "X", "temp_dry", "warm"),
    ],
    "forecast_listings": [
        make_listing_row(1, OLD_RUN, 1, f1=[7, 54, 16, 58]),
        make_listing_row(
            2, OLD_RUN, 3, f1=[7, 54, 16, 58], f2=[1, None, 3, 4], f3=[7, 54], f5="wide"
        ),
        make_listing_row(3, NEW_RUN, 1, f4=[7, 54, 16, 58]),
    ],
    "forecast_files": [
        make_download_row(
            1, "f1", OLD_RUN, temperature=[284.15, 290.15, 274.15], **_OTHER_LAYERS
        ),
        make_download_row(2, "f1", OLD_RUN, temperature=[300] * 3, **_OTHER_LAYERS),
        make_download_row(
            3, "f4", NEW_RUN, temperature=[285.15, None, 274.15], wind_speed=[8, 6, 2]
        ),
        make_download_row(4, "f2", OLD_RUN, status=404),
    ],
    "spot_prices": [
        _make_stored_price_row(1, "DK1", text("00:00"), -12),
        _make_stored_price_row(2, "DK1", text("01:00:00Z"), -30),
        _make_stored_price_row(3, "DK1", text("02:00"), -11),
        _make_stored_price_row(4, "DK1", text("00:00"), 5),
        _make_stored_price_row(5, "DK1", text("06:00"), 20),
        _make_stored_price_row(6, "DK2", text("00:00"), -12),
        _make_stored_price_row(7, "DK2", "soon", 1),
    ],
    "market_pages": [
        _make_page_row(1, 1, "prices", 0, *_FIRST_PRICES),
        _make_page_row(
            2,
            1,
            "prices",
            3,
            _make_price_record("DK1", "03:00", 2),
            _make_price_record("SE3", "03:00", 3),
        ),
        _make_page_row(3, 2, "prices", 0, status=500),
        _make_page_row(4, 3, "production", 0, *_POWER_RECORDS),
    ],
    "price_training": [
        (1, MIDNIGHT, "DK1", "12,5", "3", "1e1", " 0 ", 40.0),
        (2, MIDNIGHT, "DK1", "1.234,5", "3", "1", "NaN", math.nan),
    ],
    "topic_messages": [
        ("forecast_urls", 0, 0, time("00:00"), _FILE_KEY, b"a"),
        ("forecast_urls", 0, 2, time("00:01"), _FILE_KEY, b"\xff"),
        ("forecast_urls", 0, 3, time("00:02"), None, b"note"),
    ],
    "topic_offsets": [
        (time("00:05"), "forecast_urls", "readers", 0, "end", 4),
        (time("00:05"), "forecast_urls", "readers", 0, "committed", 1),
        (time("00:05"), "forecast_urls", "readers", 1, "end", 7),
        (time("00:10"), "forecast_urls", "readers", 0, "end", 4),
        (time("00:10"), "forecast_urls", "readers", 0, "committed", 4),
    ],
}


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Append rows (tuples in schema order) to the input tables and return the data directory."""
    for name, rows in tables.items():
        append_rows(
            data_dir, name, [dict(zip(table_schema(name).names, row)) for row in rows]
        )
    return str(data_dir)
