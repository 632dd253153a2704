"""Small synthetic input tables covering the edge cases that the schemas allow.

Values are sampled from short lists, so ties, duplicates and exact boundary values are common.
Timestamps span a daylight saving transition and the boundaries of the jobs' time slices.
"""

import json
import math
import random
from datetime import timedelta
from pathlib import Path

from tests.support import append_rows, at
from tests.wire import ADDRESS_LAYOUT, PRICE_LAYOUT, encode_framed_avro, build_zip
from wattvane.functions.times import HOUR, MICROSECOND, MINUTE
from wattvane.functions.weather import MEASURES
from wattvane.plans.forecasts.grids import LAYERS
from wattvane.sources.tables import SCHEMAS

ABSENT = object()
NON_FINITE_VALUES = (math.nan, math.inf, -math.inf)

# Six hours before Thursday 00:00, a boundary shared by one-day, one-week and four-week slices.
START = at("2024-10-09T18:00")
STATION_IDS = [f"{number:03}" for number in range(40)]
AREAS = ("DK1", "DK1", "DK2", "Ø_3", "dk1", "DK1 ")
CELLS = [
    (54.0 + 0.37 * row, 6.59 + 0.41 * column) for row in range(3) for column in range(3)
]
CELLS += [(58.0, 16.0), (58.01, 12.0)]
FEATURE_TEXTS = (
    None,
    "",
    "NaN",
    "Infinity",
    "1.234,5",
    "4,5 mm",
    "−3",
    "1e99",
    "1f",
    "0x1p3",
    "-",
)


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> None:
    """Generate all input tables and write them to ``data_dir``."""
    generator = _TableGenerator(seed)
    for name in SCHEMAS:
        append_rows(data_dir, name, getattr(generator, name)())


def _drop_absent_fields(**fields) -> dict:
    return {name: value for name, value in fields.items() if value is not ABSENT}


def _file_name(domain: str, model_run, valid_time) -> str:
    return f"MODEL_{domain}_SF_{model_run:%Y-%m-%dT%H%M%SZ}_{valid_time:%Y-%m-%dT%H%M%SZ}.grib"


class _TableGenerator(random.Random):
    def mostly(self, default, *edge_cases, share: float = 0.1):
        return self.choice(edge_cases) if self.random() < share else default

    def status(self):
        return self.mostly(200, None, 404, 503)

    def time_text(self, time) -> str:
        text = f"{time:%Y-%m-%dT%H:%M}"
        variants = [text + suffix for suffix in ("", "Z", ":00Z", ":00.000Z", ":30.5")]
        unparseable = (
            "",
            f"{text}:00+02:00",
            text.replace("T", " "),
            "2024-02-30T00:00",
            f"{text}\n",
        )
        return self.mostly(f"{text}:00", *variants, *unparseable, share=0.15)

    def json_number(self, number, share: float = 0.1):
        return self.mostly(
            number, None, ABSENT, "n/a", str(number), True, [1], 7, share=share
        )

    def json_text(self, text: str, share: float = 0.05):
        return self.mostly(text, None, ABSENT, 12, share=share)

    def element(self, value):
        return self.mostly(value, None, 5, "word", [], {}, share=0.03)

    def body(self, document: dict):
        text = json.dumps(document, ensure_ascii=False)
        malformed = (
            None,
            "",
            text[:-2],
            f"{text} junk",
            text + text,
            f"{text}]",
            text.replace('"', "'"),
        )
        return self.mostly(
            text, *malformed, f" {text}\n", "[]", "null", "{}", share=0.12
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self.choices(rows, k=len(rows) // 10)

    def stations(self):
        remote = [
            (90.0, 0.0),
            (89.999, 120.0),
            (70.0, 179.999),
            (70.0, -179.999),
            (-55.0, -170.0),
        ]
        clustered = [
            (55.0 + 0.0026 * step + 1e-5 * step * step, 8.0) for step in range(8)
        ]
        edge_cases = [
            *remote,
            *clustered,
            (math.nan, 9.0),
            (55.0, math.inf),
            (54.0, 7.0),
            (54.0, 7.0),
        ]
        typical = [(self.uniform(53.8, 55), self.uniform(6.5, 8)) for _ in range(12)]
        positions = edge_cases + self.choices(
            typical, k=len(STATION_IDS) - len(edge_cases)
        )
        self.shuffle(positions)
        parameter_lists = (
            None,
            [],
            list(MEASURES[1:]),
            [*MEASURES, None, "rain", "rain"],
            ["TEMP_DRY"],
        )
        for station_id, (lat, lon) in zip(STATION_IDS, positions):
            cell = self.mostly(
                self.choice(CELLS), (None, None), (54.0, None), (1.0, 2.0), share=0.2
            )
            yield {
                "station_id": station_id,
                "municipality": self.mostly(
                    f"Ærø {self.randrange(9)}", "ÆRØ 1", " Ærø 1"
                ),
                "energy_grid": self.choice(AREAS[:4]),
                "lat": lat,
                "lon": lon,
                "grid_lat": cell[0],
                "grid_lon": cell[1],
                "parameter_ids": self.mostly(
                    list(MEASURES), *parameter_lists, share=0.4
                ),
            }

    def municipalities(self):
        positions = [
            (54.4, 7.1),
            (54.4, 7.1),
            (math.nan, 8.0),
            (69.0, -179.5),
            (-89.0, 3.0),
        ]
        positions += [(self.uniform(53.5, 56), self.uniform(6, 9)) for _ in range(15)]
        for i, (lat, lon) in enumerate(positions):
            zone = self.choice(AREAS[:4])
            yield {
                "municipality": f"Ærø {i}",
                "lat": lat,
                "lon": lon,
                "energy_grid": zone,
            }

    def observations(self):
        rows = []
        for seq in range(-500, 7500, 2):
            time_slot = self.choice(
                [*range(12), 24, 33, 34, 35, 37, 38, 56, 57, 58, 77, 87, 88]
            )
            jitter = self.mostly(
                timedelta(0), MICROSECOND, -MICROSECOND, 3 * MINUTE, share=0.2
            )
            observed = START + time_slot * 10 * MINUTE + jitter
            delay = self.choice([0, 0, 1, 10, -5, 110, 119, 120, 2000]) * MINUTE
            reading = self.choice(
                [0.0, 10.0, 15.0, 15.5, 190.0, 350.0, round(self.uniform(0, 20), 1)]
            )
            rows.append(
                {
                    "seq": seq,
                    "station_id": self.mostly(
                        self.choice(STATION_IDS[:8]), *STATION_IDS, "1", share=0.3
                    ),
                    "parameter_id": self.choice(
                        [*MEASURES, "temp_dry", "sunshine", "rain", "RAIN"]
                    ),
                    "observed": observed,
                    "created": START + time_slot * 10 * MINUTE + delay,
                    "reading": self.mostly(reading, None, -999.0, *NON_FINITE_VALUES),
                }
            )
        return self.with_copies(rows)

    def feature(self, station_id: str, parameter: str, observed) -> dict:
        coordinates = self.mostly(
            [8.0, 55.0], [8.5, 55, 3], [8.0], ["8", 55.0], [None, 1], None
        )
        properties = _drop_absent_fields(
            stationId=self.mostly(station_id, None, ABSENT, "1", share=0.03),
            parameterId=self.mostly(parameter, None, "rain", share=0.02),
            value=self.json_number(self.randrange(40) / 2, share=0.05),
            observed=self.mostly(self.time_text(observed), None, ABSENT, share=0.05),
            created=self.mostly(
                self.time_text(observed + self.randrange(3) * MINUTE), None, ABSENT
            ),
        )
        return self.element(
            {"geometry": {"coordinates": coordinates}, "properties": properties}
        )

    def observation_replies(self):
        for reply_id in range(900):
            polled_at = START + self.randrange(4) * 10 * MINUTE
            station_id, parameter = self.choice(
                [*STATION_IDS[:14], "999"]
            ), self.choice(MEASURES)
            count = self.choice([0, 1, 1, 1, 2])
            features = [
                self.feature(station_id, parameter, polled_at) for _ in range(count)
            ]
            yield {
                "reply_id": reply_id,
                "polled_at": polled_at,
                "station_id": station_id,
                "parameter_id": parameter,
                "http_status": self.status(),
                "body": self.body(
                    {"features": self.mostly(features, None, 3, share=0.03)}
                ),
            }

    def observation_archives(self):
        def build_member() -> bytes:
            features = (
                self.feature(
                    self.choice(STATION_IDS[:3]), "temp_dry", START + step * 10 * MINUTE
                )
                for step in self.choices(range(-6, 6), k=30)
            )
            lines = [(self.body(feature) or "").encode() for feature in features]
            lines += [
                b"  ",
                b"\r",
                b"two\r\r",
                b"bad \xff\xe2\x82 bytes",
                b"form\x0cfeed\xc2\x85",
            ]
            return self.choice([b"\n", b"\r\n"]).join(lines) + self.choice([b"", b"\n"])

        valid_zip = build_zip(
            ("days/", b""),
            ("days/æ.txt", build_member()),
            ("empty", b""),
            ("b", build_member()),
        )
        responses = [
            (200, valid_zip),
            (200, valid_zip),
            (200, build_zip(("twice", build_member()), ("twice", build_member()))),
            (
                200,
                build_zip(("first", build_member()), ("second", b"intact")).replace(
                    b"intact", b"broken"
                ),
            ),
            (200, valid_zip[:-30]),
            (200, build_zip()),
            (200, b""),
            (200, None),
            (404, build_zip(("refused", build_member()))),
            (None, None),
        ]
        for archive_id, (status, content) in enumerate(responses):
            yield {
                "archive_id": archive_id,
                "archive_name": f"{archive_id // 2}.zip",
                "fetched_at": START,
                "http_status": status,
                "zip_bytes": content,
            }

    def forecast_listings(self):
        for listing_id in range(60):
            domain, model_run = (
                self.choice("ABCDE"),
                START - self.randrange(5) * 3 * HOUR,
            )
            count = self.choice([0, 7, 60, 61, 62])
            features = [
                _drop_absent_fields(
                    id=self.mostly(
                        _file_name(domain, model_run, model_run + step % 59 * HOUR),
                        None,
                        share=0.03,
                    ),
                    bbox=self.mostly([7, 54.0, 16, 58.0], None, ABSENT, [], share=0.05),
                    asset=self.mostly(
                        {"data": {"href": f"https://files.example/{step}"}}, {}, None
                    ),
                    properties={
                        name: self.mostly(f"{name} {listing_id}", None, share=0.02)
                        for name in ("created", "datetime", "modelRun")
                    },
                )
                for step in range(count)
            ]
            document = _drop_absent_fields(
                numberReturned=self.mostly(
                    count, "61", 60.5, None, ABSENT, -1, True, share=0.15
                ),
                features=self.mostly(
                    [self.element(feature) for feature in features], ABSENT
                ),
            )
            yield {
                "listing_id": listing_id,
                "requested_at": model_run
                + self.choice([HOUR, 3 * HOUR - MICROSECOND, 3 * HOUR]),
                "model_domain": domain,
                "model_run": model_run,
                "http_status": self.status(),
                "body": self.body(document),
            }

    def layer(self, name: str | None, n_cells: int):
        base = 280.0 if name == LAYERS["temperature"] else 0.0
        values = [
            self.mostly(
                base + self.randrange(120) / 10, None, *NON_FINITE_VALUES, share=0.02
            )
            for _ in range(self.mostly(n_cells, 0, 3, n_cells + 2, share=0.04))
        ]
        layer = {
            "layer_name": name,
            "cell_values": self.mostly(values, None, share=0.02),
        }
        return self.mostly(layer, None, share=0.02)

    def forecast_files(self):
        file_specs = [("A", START - 15 * HOUR, step * HOUR, True) for step in range(61)]
        for _ in range(200):
            lead_time = self.mostly(
                self.randrange(18) * HOUR, 90 * MINUTE, -30 * MINUTE, 61 * HOUR
            )
            file_specs.append(
                (
                    self.choice("ABF"),
                    START - self.randrange(6) * 3 * HOUR,
                    lead_time,
                    False,
                )
            )
        self.shuffle(file_specs)
        for download_id, (domain, model_run, lead_time, force_success) in enumerate(
            file_specs
        ):
            cells = self.choices([*CELLS, (None, 7.0), (math.nan, 7.0)], k=10)
            names = [
                *LAYERS.values(),
                self.choice([*LAYERS.values(), "Surface pressure", None]),
            ]
            layers = [
                self.layer(name, len(cells)) for name in self.sample(names, len(names))
            ]
            lats, lons = map(list, zip(*cells))
            yield {
                "download_id": download_id,
                "file_name": _file_name(domain, model_run, model_run + lead_time),
                "model_domain": domain,
                "model_run": model_run,
                "valid_time": model_run + lead_time,
                "created": model_run + self.randrange(90) * MINUTE,
                "fetched_at": model_run
                + self.randrange(3) * HOUR
                + self.choice([0, 0, 1]) * MICROSECOND,
                "http_status": 200 if force_success else self.status(),
                "lats": self.mostly(lats, None, lats[:4], share=0.05),
                "lons": self.mostly(lons, None, lons[:4], share=0.05),
                "layers": (
                    layers
                    if force_success
                    else self.mostly(layers, None, [], layers[:5])
                ),
            }

    def market_record(self, dataset: str) -> dict:
        area = self.json_text(self.choice(AREAS))
        if dataset == "production":
            time = self.time_text(
                START + self.choice([0, 1, 11, 12, 71, 72]) * 5 * MINUTE
            )
            horizons = ("DayAhead", "5Hour", "1Hour", "Current")
            return _drop_absent_fields(
                Minutes5UTC=self.json_text(time),
                Minutes5DK=self.json_text("local"),
                PriceArea=area,
                ForecastType=self.json_text(self.choice(["Solar", "Onshore Wind"])),
                TimestampUTC=self.json_text(time, share=0.3),
                **{
                    f"Forecast{name}": self.json_number(self.randrange(3) * 1.5)
                    for name in horizons
                },
            )
        return _drop_absent_fields(
            HourUTC=self.json_text(
                self.time_text(START + self.randrange(-12, 12) * HOUR)
            ),
            HourDK=self.json_text(f"local {self.randrange(9)}"),
            PriceArea=area,
            SpotPriceDKK=self.json_number(self.choice([7.1, -0.0, 1e-3])),
            SpotPriceEUR=self.json_number(self.choice([-1.5, 0, 40.1])),
            spotpriceeur=1,
        )

    def market_pages(self):
        for page_id in range(400):
            fetch_id = self.randrange(30)
            limit = self.mostly(2, 4, 6, 0, -2, share=0.3)
            dataset = self.mostly(
                ("prices", "production")[fetch_id % 2], "other", share=0.03
            )
            count = self.mostly(limit, 0, 1, 9, share=0.15)
            records = [self.element(self.market_record(dataset)) for _ in range(count)]
            yield {
                "page_id": page_id,
                "fetch_id": fetch_id,
                "dataset": dataset,
                **dict.fromkeys(("fetched_at", "window_start", "window_end"), START),
                "page_offset": self.mostly(2 * self.randrange(6), -2, 3),
                "page_limit": limit,
                "http_status": self.status(),
                "body": self.body(
                    {"records": self.mostly(records, None, {}, share=0.02)}
                ),
            }

    def spot_prices(self):
        start_times = (
            START - 8 * HOUR,
            at("2024-10-26T20:00"),
            at("2024-03-30T22:00"),
            at("2024-09-29T20:00"),
        )
        for seq in range(3000):
            hour = self.choice(start_times) + self.randrange(32) * HOUR
            hour = self.mostly(
                hour, hour + 168 * HOUR, at("1999-01-01T00:00"), share=0.05
            )
            price = self.choice(
                [-1.5, -1.5, -20.0, 0.0, 40.1, round(self.uniform(-30, 90), 2)]
            )
            yield {
                "seq": seq,
                "received_at": at("2024-10-27T22:00:59") - self.randrange(9) * HOUR,
                "hour_utc": self.time_text(hour),
                "hour_dk": self.mostly("local", "", "æ" * 200, "😀"),
                "price_area": self.mostly(self.choice(AREAS[:4]), *AREAS[4:]),
                "spot_price_dkk": self.mostly(7.1, 0.0, 1e39, *NON_FINITE_VALUES),
                "spot_price_eur": self.mostly(price, 3000.0, *NON_FINITE_VALUES),
            }

    def feature_text(self, number: float):
        variants = (
            f"{number:.1f}",
            f" {number:.1f}\t",
            f"{number:+.2e}".replace(".", ","),
            ",5",
            "5.",
        )
        text = self.mostly(f"{number:.1f}".replace(".", ","), *variants)
        return self.mostly(text, *FEATURE_TEXTS, share=0.04)

    def price_training(self):
        rows = []
        for sample_id in range(900):
            hour = at("2024-03-01T00:00") + self.randrange(184 * 24) * HOUR
            weather = {
                name: self.uniform(0, 15)
                for name in ("temperature", "wind", "sunshine", "rain")
            }
            price = (
                90
                - weather["temperature"]
                - 0.4 * weather["wind"] ** 2
                + self.gauss(0, 3)
            )
            price += 25 * math.cos((hour.hour - 6) * math.pi / 6)
            rows.append(
                {
                    "sample_id": sample_id,
                    "hour_start": self.mostly(
                        hour, None, at("2024-07-01T00:00"), share=0.03
                    ),
                    "price_area": self.mostly(
                        self.choice(AREAS[:4]), None, "rare", share=0.03
                    ),
                    **{
                        name: self.feature_text(value)
                        for name, value in weather.items()
                    },
                    "price": self.mostly(
                        price, None, price + 900, *NON_FINITE_VALUES, share=0.05
                    ),
                }
            )
        return self.with_copies(rows)

    def message(self, topic: str) -> tuple[bytes, bytes]:
        if topic == "price_records":
            record = [
                "2024-10-09T18:00",
                self.choice(["", "æ" * 99]),
                self.choice(AREAS),
                0.1,
                -7.5,
            ]
            return record[2].encode(), encode_framed_avro(1, PRICE_LAYOUT, record)
        if topic == "forecast_urls":
            domain, hours_back = self.choice(
                [("A", 3), ("A", 9), ("B", 200), ("C", 0), ("G", 49), ("H", -6)]
            )
            model_run = at("2024-10-26T15:00") - hours_back * HOUR
            name = _file_name(domain, model_run, model_run + self.randrange(4) * HOUR)
            downloaded_name = _file_name("A", START - 15 * HOUR, START)
            name = self.mostly(
                name,
                downloaded_name,
                "probe",
                "M_X_SF_2024-13-01T000000Z",
                "M_X_SF_2024-10-01T000000Z.grib",
            )
            bbox = [7.0, 54.0, 16.0, 58.0, 1.0][: self.mostly(4, 0, 2, 5, share=0.3)]
            url_record = [
                f"https://files.example/{self.randrange(99)}",
                bbox,
                "created",
                "valid",
                "run",
            ]
            return name.encode(), encode_framed_avro(2, ADDRESS_LAYOUT, url_record)
        if topic == "weather_features":
            features = {
                name: self.mostly(
                    self.feature_text(self.uniform(0, 15)),
                    3,
                    2.5,
                    1e-7,
                    True,
                    ABSENT,
                    [1],
                )
                for name in ("Temperature", "Wind", "Sunshine", "Rain", "rain")
            }
            return (
                b"",
                (self.body(_drop_absent_fields(**features, Mast="Ø")) or "").encode(),
            )
        return b"log", self.choice(
            [b"", b" ", b"\x00\x01", "grüß\n".encode(), b"\xed\xa0\x80", b"\xc0\xaf"]
        )

    def topic_messages(self):
        rows = []
        for i in range(600):
            topic = self.choice(
                ["price_records", "forecast_urls", "weather_features", "log"]
            )
            key, value = self.message(topic)
            time = START + i // 4 * 5 * MINUTE
            corrupted = (
                value[:-1],
                value + b"\0",
                b"\1" + value[1:],
                value.replace(b"\xc3", b"\xff"),
            )
            rows.append(
                {
                    "topic": topic,
                    "partition_no": self.choice([0, 0, 1]),
                    "msg_offset": 2**32 + i * 256,
                    "appended_at": time + self.choice([0, 1]) * MICROSECOND,
                    "msg_key": self.mostly(key, None, b"\xff" + key),
                    "msg_value": self.mostly(value, None, b"", *corrupted, share=0.25),
                }
            )
        return self.with_copies(rows)

    def topic_offsets(self):
        rows = {}
        for _ in range(1500):
            check_index = self.randrange(40)
            kind = self.choice(["end", "committed"])
            row = {
                "checked_at": START
                + check_index * self.choice([20 * MINUTE, 17 * HOUR]),
                "topic": self.choice(["log", "unused"]),
                "consumer_group": self.choice(["a", "A"]),
                "partition_no": self.randrange(2),
                "offset_kind": self.mostly(kind, "END", share=0.02),
            }
            lag = self.choice([0, 0, 1, 300, 40_000, -5]) if kind == "committed" else 0
            offset = self.mostly(2**32 + check_index * 4096 - lag, None, 0, -1001)
            rows[tuple(row.values())] = {**row, "log_offset": offset}
        return self.with_copies(list(rows.values()))
