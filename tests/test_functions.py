"""Unit tests for column expressions against hand-computed values."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import as_tuples, at
from wattvane.functions import geo, model_runs, numbers, text, times, weather
from wattvane.functions.json_values import (
    json_integer,
    json_number,
    json_string,
    with_parsed_json,
)


@pytest.fixture
def evaluate(spark):
    """Apply an expression builder to each tuple of literal arguments."""

    def evaluate_cases(build_expr, cases):
        arguments = (case if isinstance(case, tuple) else (case,) for case in cases)
        columns = [
            build_expr(*map(F.lit, case)).alias(f"c{i}")
            for i, case in enumerate(arguments)
        ]
        return dict(zip(cases, as_tuples(spark.range(1).select(columns))[0]))

    return evaluate_cases


def test_great_circle_distance(evaluate):
    expected = {
        (55.657, 12.353, 55.871, 12.350): 23.796454,
        (0.0, 0.0, 0.0, 180.0): math.pi * 6371,
        (0.0, 179.5, 0.0, -179.5): math.pi * 6371 / 180,
        (90.0, 10.0, 90.0, -70.0): 0.0,
    }
    assert evaluate(geo.great_circle_km, expected) == pytest.approx(expected, abs=1e-6)


def test_total_cloud_cover(evaluate):
    expected = {
        (0, 0, 0): 0,
        (50, 50, 50): 87.5,
        (20, 30, 40): 66.4,
        (100, 30, 70): 100,
    }
    assert evaluate(weather.total_cloud_cover, expected) == pytest.approx(expected)


def test_kelvin_to_celsius(evaluate):
    expected = {273.15: 0.0, 283.15: 10.0}
    assert evaluate(weather.kelvin_to_celsius, expected) == pytest.approx(expected)


def test_decimal_comma_parses_only_plain_finite_numbers(evaluate):
    valid_cases = {
        "12,5": 12.5,
        "-0.25": -0.25,
        " 7\t": 7.0,
        "+1,5E2": 150.0,
        ",5": 0.5,
        "5,": 5.0,
    }
    invalid_inputs = (
        "1.234,5",
        "4,5 mm",
        "",
        "NaN",
        "Infinity",
        "1e39",
        "−3",
        "1f",
        "0x1p3",
        "٣",
    )
    expected = valid_cases | dict.fromkeys(invalid_inputs)
    assert evaluate(numbers.decimal_comma, expected) == expected


def test_floor_division_is_exact_and_rounds_down(evaluate):
    expected = {7: 2, -7: -3, 2**62 + 1: (2**62 + 1) // 3}
    assert evaluate(lambda n: numbers.floor_div(n, 3), expected) == expected


def test_supported_iso_formats_parse_to_same_timestamp(evaluate):
    # This time falls in a DST gap in the test session's time zone.
    base_time = "2024-03-10T02:30"
    valid_inputs = [
        base_time + suffix
        for suffix in ("", "Z", ":00", ":00Z", ":00.000Z", ":00.0000001")
    ]
    invalid_inputs = (
        "2024-03-10",
        "2024-03-10 02:30",
        "2024-02-30T00:00",
        f"{base_time}:00+01:00",
        "",
    )
    expected = dict.fromkeys(valid_inputs, at(base_time)) | dict.fromkeys(
        invalid_inputs
    )
    assert evaluate(times.parse_iso_time, expected) == expected


def test_timestamps_are_formatted_and_truncated_in_utc(evaluate):
    for iso_string in (
        "2024-03-10T02:30:07",
        "2024-11-03T04:15:00",
        "1969-12-31T23:59:59",
    ):
        timestamp = at(f"{iso_string}.9")
        assert evaluate(times.iso_seconds, [timestamp]) == {timestamp: f"{iso_string}Z"}
        assert evaluate(times.iso_minutes, [timestamp]) == {timestamp: iso_string[:16]}
        assert evaluate(times.utc_date, [timestamp]) == {timestamp: timestamp.date()}


def test_hours_in_day_handles_dst_transitions(evaluate):
    expected = {date(2024, 3, 31): 23, date(2024, 7, 1): 24, date(2024, 10, 27): 25}
    assert (
        evaluate(lambda day: times.hours_in_day(day, "Europe/Copenhagen"), expected)
        == expected
    )


def test_current_run(evaluate):
    expected = {
        at("2024-11-16T17:59:59"): at("2024-11-16T15:00"),
        at("2024-11-16T00:00:00"): at("2024-11-16T00:00"),
    }
    assert evaluate(model_runs.current_run, expected) == expected


def test_next_run_skips_runs_older_than_two_days(evaluate):
    expected = {
        (at("2024-11-16T12:00"), at("2024-11-16T17:30")): at("2024-11-16T15:00"),
        (at("2024-11-10T00:00"), at("2024-11-16T17:30")): at("2024-11-14T18:00"),
        (at("2024-11-10T00:00"), at("2024-11-16T15:00")): at("2024-11-14T15:00"),
    }
    assert evaluate(model_runs.next_run, expected) == expected


def test_parses_model_run_from_file_name(evaluate):
    expected = {
        "MODEL_NORTH_SF_2024-11-14T150000Z_2024-11-17T030000Z.grib": at(
            "2024-11-14T15:00"
        ),
        "MODEL_NORTH_SF_2024-11-14": None,
        "MODEL_NORTH_SF_2024-11-31T150000Z_x": None,
        "junk": None,
    }
    assert evaluate(model_runs.run_of_file, expected) == expected


def test_record_key_propagates_nulls(evaluate):
    expected = {("007", "t"): "007_t", ("007", None): None}
    assert evaluate(text.record_key, expected) == expected


def test_json_extractors_return_null_on_type_mismatch(spark):
    payloads = [
        '{"v": 3}',
        '{"v": 2.5}',
        '{"v": "3"}',
        '{"v": true}',
        '{"V": 3}',
        "[]",
        '{"v": 3} x',
    ]
    parsed_df = with_parsed_json(
        spark.createDataFrame(payloads, "string"), F.col("value"), "v VARIANT"
    )
    value = F.col("document.v")
    typed_df = parsed_df.select(
        "well_formed", json_integer(value), json_number(value), json_string(value)
    )
    assert as_tuples(typed_df) == [
        (True, 3, 3.0, None),
        (True, None, 2.5, None),
        (True, None, None, "3"),
        (True, None, None, None),
        (True, None, None, None),
        (True, None, None, None),
        (False, None, None, None),
    ]


def test_oversized_valid_json_raises(spark):
    body = F.concat(
        F.lit('{"a":"'), F.repeat(F.lit("x"), F.col("id").cast("int")), F.lit('"}')
    )
    parsed_df = with_parsed_json(
        spark.range(2**27, 2**27 + 1, numPartitions=1), body, "b STRING"
    )
    with pytest.raises(Exception, match="too large to parse"):
        parsed_df.collect()
