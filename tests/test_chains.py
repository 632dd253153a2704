"""Integration tests for the collection, storage, training and prediction pipelines."""

import json
from functools import partial
from urllib.parse import parse_qsl, urlsplit

import numpy as np
import pytest

from tests.support import (
    append_rows,
    assert_same_rows,
    at,
    read_input_table,
    parametrize_job,
    published,
    run_sql,
)
from tests.wire import PRICE_LAYOUT, unframed
from wattvane.options import JobOptions
from wattvane.plans.collectors import collect_market_pages
from wattvane.plans.market.backfill import market_refetch_windows
from wattvane.plans.market.price_analysis import daily_price_summary
from wattvane.plans.models.features import FEATURES
from wattvane.plans.models.linear import train_price_model
from wattvane.sources.http import Reply
from wattvane.sources.tables import read_table
from wattvane.statements import render_statement
from wattvane.streaming.chains import price_pages_to_store
from wattvane.streaming.prices import stream_price_prediction


@parametrize_job("poll_history_append")
def test_polls_are_appended_to_history_in_order(spark, run, data_dir):
    expected = run_sql(
        data_dir,
        f"SELECT * FROM ({render_statement('extended_history')}) ORDER BY place",
    )
    n_stored = len(read_input_table(data_dir, "observations"))
    result = run.result.sort_by("seq")

    assert_same_rows(
        result[:n_stored].drop("origin"), read_input_table(data_dir, "observations")
    )
    polled = expected[n_stored:].drop("place")
    assert result[n_stored:].drop("seq").to_pylist() == polled.to_pylist()
    assert len(result[n_stored - 1 :]["seq"].unique()) == len(result) - n_stored + 1 > 1
    assert read_table(spark, str(run.output), "observations").count() == len(result)


@parametrize_job("price_pages_to_store")
def test_new_prices_are_published_and_stored(spark, run, data_dir):
    new_prices_sql = f"""
        SELECT fetched_at, hour_utc, hour_dk, price_area,
            TRY_CAST(spot_price_dkk AS FLOAT) AS dkk, TRY_CAST(spot_price_eur AS FLOAT) AS eur
        FROM ({render_statement("price_records")}) JOIN market_pages USING (page_id)
        ANTI JOIN spot_prices USING (hour_utc, price_area)
        WHERE is_valid AND price_area IN ('DK1', 'DK2') AND isfinite(dkk) AND isfinite(eur)
        QUALIFY row_number() OVER (
            PARTITION BY hour_utc, price_area ORDER BY page_id, record_pos
        ) = 1"""
    stored = read_input_table(data_dir, "spot_prices")
    result = run.result.sort_by("seq")
    fetched = result[len(stored) :]

    assert_same_rows(result[: len(stored)].drop("origin"), stored)
    assert_same_rows(
        fetched.drop(["seq", "origin"]), run_sql(data_dir, new_prices_sql), tolerance=0
    )
    assert fetched["origin"].unique().to_pylist() == ["fetched"]
    decode = partial(unframed, 1, PRICE_LAYOUT)
    messages = published(spark, run.output / "publisher", "price_records", decode)
    string_columns = fetched.select(["hour_utc", "hour_dk", "price_area"])
    assert_same_rows([tuple(record[:3]) for _, record in messages], string_columns)


def design(df) -> np.ndarray:
    return np.column_stack([np.ones(len(df)), df[list(FEATURES)]])


@parametrize_job("polls_to_price_predictions")
def test_polls_are_scored_with_reusable_model(spark, run, data_dir):
    assert_same_rows(
        run.result.drop("prediction"),
        run_sql(data_dir, render_statement("polled_zone_weather")),
    )
    training_path = f"{run.output}/training_rows"
    train_df = spark.read.parquet(training_path).dropna().toPandas()
    coefs = (
        train_price_model(spark, data_dir, table=training_path)
        .toPandas()
        .coefficient.to_numpy()
    )
    expected_coefs = np.linalg.lstsq(design(train_df), train_df.price)[0]
    assert design(train_df) @ coefs == pytest.approx(
        design(train_df) @ expected_coefs, abs=1e-4
    )

    streamed_df = stream_price_prediction(
        spark, data_dir, model_dir=f"{run.output}/model"
    ).toPandas()
    for scored_df in (run.result.to_pandas(), streamed_df):
        assert len(scored_df) > 0
        assert scored_df.prediction.to_numpy() == pytest.approx(
            design(scored_df) @ coefs, 1e-5, 1e-4
        )


def test_gaps_and_failed_windows_are_backfilled_into_daily_summary(spark, tmp_path):
    def format_hour(hour: int) -> str:
        return f"2030-01-10T{hour:02}:00"

    def make_page(page_id: int, start: str, end: str, status: int) -> dict:
        page_metadata = {
            "page_id": page_id,
            "fetch_id": page_id,
            "page_offset": 0,
            "page_limit": 9,
        }
        window = {
            "window_start": at(start),
            "window_end": at(end),
            "fetched_at": at(end),
        }
        return {
            **page_metadata,
            **window,
            "dataset": "prices",
            "http_status": status,
            "body": '{"records":[]}',
        }

    def fake_transport(url: str) -> Reply:
        query = dict(parse_qsl(urlsplit(url).query))
        record = {
            "HourDK": "",
            "PriceArea": "DK1",
            "SpotPriceDKK": 7,
            "SpotPriceEUR": 1,
        }
        hours = [
            format_hour(n)
            for n in range(9)
            if query["start"] <= format_hour(n) < query["end"]
        ]
        return Reply(
            200,
            json.dumps({"records": [{"HourUTC": h, **record} for h in hours]}).encode(),
        )

    price_fields = {"price_area": "DK1", "spot_price_eur": 1.0}
    append_rows(
        tmp_path,
        "spot_prices",
        [{"seq": n, "hour_utc": format_hour(n), **price_fields} for n in (0, 1, 5, 8)],
    )
    append_rows(
        tmp_path,
        "market_pages",
        [
            make_page(1, "2030-01-01", format_hour(2), 500),
            make_page(2, "2030-01-01T06:00", "2030-01-02", 200),
            make_page(3, format_hour(7), format_hour(7), 500),
        ],
    )
    data_dir = str(tmp_path)
    options = JobOptions(output=f"{tmp_path}/plan", transport=fake_transport)

    expected_windows = [
        ("2030-01-01", "2030-01-01T06:00"),
        ("2030-01-02", "2030-01-03T05:00"),
        ("2030-01-03T05:00", format_hour(5)),
        (format_hour(6), format_hour(8)),
    ]
    expected = [("prices", at(start), at(end)) for start, end in expected_windows]
    assert_same_rows(market_refetch_windows(spark, data_dir, options), expected)
    windows_path = f"{tmp_path}/plan/requests"
    collect_market_pages(
        spark, data_dir, options, endpoint="https://a.example/", windows=windows_path
    )
    stored_df = price_pages_to_store(
        spark, data_dir, JobOptions(output=f"{tmp_path}/store")
    )

    assert_same_rows(
        stored_df.select("hour_utc"), [(format_hour(n),) for n in range(9)]
    )
    assert daily_price_summary(spark, f"{tmp_path}/store").first().n_hours == 9
