"""Tests for model jobs against NumPy reference implementations and holdout data."""

import json
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from tests.support import (
    append_rows,
    assert_same_rows,
    at,
    read_input_table,
    parametrize_job,
    published,
    run_sql,
)
from wattvane.functions.times import DAY
from wattvane.options import JobOptions
from wattvane.plans.models.features import FEATURES, training_feature_cleaning
from wattvane.plans.models.linear import train_price_model
from wattvane.plans.models.nonlinear import nonlinear_price_model
from wattvane.plans.models.observed import PARAMETER_TO_FEATURE
from wattvane.statements import render_statement
from wattvane.streaming.prices import stream_price_prediction

TERMS = ("intercept", *FEATURES)


def run_reference_query(data_dir: str, name: str) -> pd.DataFrame:
    return run_sql(data_dir, render_statement(name)).to_pandas()


def usable(data_dir: str, features=FEATURES) -> pd.DataFrame:
    return run_reference_query(data_dir, "training_numbers").dropna(
        subset=[*features, "price"]
    )


def design(df: pd.DataFrame, features=FEATURES) -> np.ndarray:
    return np.column_stack([np.ones(len(df)), df[list(features)].astype(float)])


def reference_least_squares(df: pd.DataFrame, features=FEATURES) -> np.ndarray:
    return np.linalg.lstsq(design(df, features), df.price)[0]


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(errors**2)))


def write_training_data(data_dir, rows) -> str:
    samples = (
        {
            "sample_id": sample_id,
            **dict(zip(FEATURES, map(str, features))),
            "price": float(price),
        }
        for sample_id, (*features, price) in enumerate(rows)
    )
    append_rows(data_dir, "price_training", samples)
    return str(data_dir)


@parametrize_job("train_price_model")
def test_trained_model_matches_least_squares(spark, run, data_dir):
    train_df = usable(data_dir)
    assert_same_rows(
        run.result,
        [
            (*term, len(train_df))
            for term in zip(TERMS, reference_least_squares(train_df))
        ],
    )
    saved_model = PipelineModel.load(f"{run.output}/model/version=0")
    assert saved_model.stages[0].getInputCols() == list(FEATURES)
    cleaning_sql = render_statement("training_feature_cleaning")
    row_counts_sql = f"SELECT first_bad, count(*) FROM ({cleaning_sql}) GROUP BY ALL"
    row_counts_df = spark.read.parquet(f"{run.output}/row_counts").drop("batch")
    assert_same_rows(row_counts_df, run_sql(data_dir, row_counts_sql))


@pytest.mark.parametrize(
    "rows",
    [
        [(n, n * n % 7, 0.1, 0, 100 - 2 * n + n % 3) for n in range(20)],
        [(n, 2 * n, n % 5, n % 2, 100 - 2 * n + n % 3) for n in range(20)],
        [(1, 2, 3, 4, 50), (2, 1, 0, 7, 60)],
        [(n, n % 3, n % 5, n % 7, 42) for n in range(20)],
        [(1, 2, 3, 4, 50)],
    ],
    ids=["constant features", "collinear", "two rows", "constant price", "one row"],
)
def test_training_on_degenerate_data_returns_least_squares_solution(
    spark, tmp_path, rows
):
    data_dir = write_training_data(tmp_path, rows)
    coefs = {
        row.term: row.coefficient
        for row in train_price_model(spark, data_dir).collect()
    }
    train_df = usable(data_dir)
    predictions = design(train_df) @ [coefs[term] for term in TERMS]
    assert predictions == pytest.approx(
        design(train_df) @ reference_least_squares(train_df), abs=1e-5
    )


def test_valid_rows_are_vectorized_in_feature_order(spark, tmp_path):
    data_dir = write_training_data(
        tmp_path, [("1,5", 2, 3, 4, 50), ("n/a", 2, 3, 4, 60)]
    )
    training_feature_cleaning(spark, data_dir, JobOptions(output=f"{tmp_path}/out"))
    (row,) = spark.read.parquet(f"{tmp_path}/out/feature_vectors").collect()
    assert (row.sample_id, list(row.features)) == (0, [1.5, 2, 3, 4])


@parametrize_job("batch_price_scoring")
def test_batch_scoring(run, data_dir):
    samples_df = (
        run_reference_query(data_dir, "training_numbers")
        .dropna(subset=list(FEATURES))
        .drop_duplicates()
    )
    predictions = design(samples_df) @ reference_least_squares(usable(data_dir))
    prices = [None if np.isnan(price) else price for price in samples_df.price]
    expected = list(zip(samples_df.sample_id, prices, predictions))
    assert_same_rows(run.result, expected)


def parse_message_features(payload: bytes | None) -> list[float] | None:
    try:
        fields = json.loads(payload.decode())
        feature_strings = [
            str(fields[name.title()]).replace(",", ".") for name in FEATURES
        ]
    except (AttributeError, KeyError, TypeError, ValueError):
        return None
    number_pattern = r"\s*[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?\s*"
    if all(
        re.fullmatch(number_pattern, text) and abs(float(text)) < 3e38
        for text in feature_strings
    ):
        return [float(np.float32(text)) for text in feature_strings]
    return None


@parametrize_job("stream_price_prediction")
def test_stream_prediction(run, data_dir):
    coefs = reference_least_squares(usable(data_dir))
    expected = {
        (
            message["partition_no"],
            message["msg_offset"],
            *features,
            coefs @ [1, *features],
        )
        for message in read_input_table(data_dir, "topic_messages").to_pylist()
        if message["topic"] == "weather_features"
        and (features := parse_message_features(message["msg_value"]))
    }
    assert expected
    assert_same_rows(run.result, list(expected))


@parametrize_job("stream_price_prediction")
def test_topic_sink_publishes_predictions_from_saved_model(
    spark, run, data_dir, tmp_path
):
    options = JobOptions(output=str(tmp_path))
    model_dir = f"{run.output}/training/model"
    result = stream_price_prediction(
        spark, data_dir, options, model_dir=model_dir, sink="topic"
    )
    assert_same_rows(result, run.result)
    assert len(published(spark, tmp_path, "price_predictions")) == len(run.result)


@parametrize_job("stream_price_prediction")
@pytest.mark.parametrize("data_dir", ["sample_dir"], indirect=True)
def test_console_sink_prints_all_predictions(spark, run, data_dir, capsys):
    model_dir = f"{run.output}/training/model"
    stream_price_prediction(spark, data_dir, model_dir=model_dir, sink="console")
    printed_rows = [
        (json.loads(line)["prediction"],)
        for line in capsys.readouterr().out.splitlines()
    ]
    assert len(printed_rows) > 20
    assert_same_rows(printed_rows, run.result.select(["prediction"]))


def test_stream_prediction_raises_when_model_is_missing(spark, awkward_dir, tmp_path):
    with pytest.raises(FileNotFoundError):
        stream_price_prediction(spark, awkward_dir, model_dir=str(tmp_path))


@parametrize_job("robust_price_model")
def test_robust_model_minimizes_huber_loss(run, data_dir):
    terms = {row.term: row for row in run.result.to_pandas().itertuples()}

    train_df = usable(data_dir)
    residuals = train_df.price.to_numpy() - design(train_df) @ [
        terms[term].coefficient for term in TERMS
    ]
    clipped_residuals = residuals.clip(-20, 20)
    assert design(train_df).T @ clipped_residuals / len(train_df) == pytest.approx(
        0, abs=1e-8
    )
    for term in terms.values():
        assert term.n_rows == len(train_df)
        assert term.mean_loss == pytest.approx(
            np.mean(clipped_residuals * (residuals - clipped_residuals / 2)), rel=1e-10
        )


@parametrize_job("zone_price_models")
def test_trains_one_model_per_area(run, data_dir):
    expected = []
    for area, area_df in usable(data_dir).groupby("price_area"):
        if len(area_df) >= 30:
            coefs = reference_least_squares(area_df)
            expected.append(
                (
                    area,
                    len(area_df),
                    *coefs,
                    rmse(design(area_df) @ coefs - area_df.price),
                )
            )
    assert_same_rows(run.result, expected)


@parametrize_job("price_model_backtest")
def test_backtest_trains_only_on_earlier_months(run, data_dir):
    samples_df = usable(data_dir).dropna(subset="hour_start")
    months = samples_df.hour_start.map(
        lambda timestamp: timestamp.date().replace(day=1)
    )
    expected = []
    for month, test_df in samples_df.groupby(months):
        if len(train_df := samples_df[months < month]) >= 100:
            errors = design(test_df) @ reference_least_squares(train_df) - test_df.price
            metrics = (
                rmse(errors),
                errors.abs().mean(),
                rmse(train_df.price.mean() - test_df.price),
            )
            expected.append((month, len(train_df), len(test_df), *metrics))
    assert_same_rows(run.result, expected)


@parametrize_job("observed_weather_price_model")
def test_model_from_observed_weather(run, data_dir):
    train_df = run_reference_query(data_dir, "weather_price_features").dropna()
    terms = zip(("intercept", *PARAMETER_TO_FEATURE), reference_least_squares(train_df))
    expected = [(*term, len(train_df)) for term in terms]
    assert_same_rows(run.result, expected)


@parametrize_job("forecast_price_outlook")
def test_price_outlook(run, data_dir):
    samples_sql = render_statement("first_samples").replace(
        "$1", "has_temperature_and_wind"
    )
    zones_df = run_sql(
        data_dir,
        f"""SELECT energy_grid, model_run, valid_time, avg(temp_dry) AS temperature,
            avg(wind_speed) AS wind FROM ({samples_sql}) GROUP BY ALL""",
    ).to_pandas()
    features = ("temperature", "wind")
    coefs = reference_least_squares(usable(data_dir, features), features)
    zones_df["prediction"] = design(zones_df, features) @ coefs
    assert_same_rows(run.result, list(zones_df.itertuples(index=False)))


@parametrize_job("nonlinear_price_model")
def test_nonlinear_model_outperforms_linear_baseline_on_holdout(spark, run, data_dir):
    samples_df = usable(data_dir)
    cutoff = at("2024-07-01T00:00")
    train_df = samples_df[samples_df.hour_start < cutoff]
    test_df = samples_df[samples_df.hour_start >= cutoff].drop_duplicates()
    linear_mae = np.abs(
        design(test_df) @ reference_least_squares(train_df) - test_df.price
    ).mean()
    scored_df = run.result.to_pandas()
    assert sorted(scored_df.sample_id) == sorted(test_df.sample_id)
    assert (
        np.abs(scored_df.prediction - scored_df.price).to_numpy().mean()
        < 0.9 * linear_mae
    )

    unlabeled_df = spark.createDataFrame(test_df.drop(columns="price"))
    rescored_df = PipelineModel.load(f"{run.output}/model/version=0").transform(
        unlabeled_df
    )
    assert_same_rows(
        rescored_df.select("sample_id", "prediction"), run.result.drop("price")
    )


def test_nonlinear_model_fits_many_area_offsets_despite_outliers(spark, tmp_path):
    start = at("2030-01-01")
    rng = np.random.default_rng(0)
    rows = []
    for sample_id in range(200 * 41):
        day, area = divmod(sample_id, 200)
        weather = dict(zip(FEATURES, rng.uniform(0, 9, 4).round(1)))
        spike = 5000 * (day == 7 and area % 20 == 0)
        sample = {
            "sample_id": sample_id,
            "hour_start": start + day * DAY,
            "price_area": f"Z{area}",
        }
        price = 3 * area - 2 * weather["wind"] + spike
        rows.append(
            {**sample, **{name: str(x) for name, x in weather.items()}, "price": price}
        )
    append_rows(tmp_path, "price_training", rows)

    scored_df = nonlinear_price_model(
        spark, str(tmp_path), test_from=start + 40 * DAY
    ).toPandas()

    assert (
        len(scored_df) == 200
        and np.abs(scored_df.prediction - scored_df.price).max() < 1
    )


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


@parametrize_job("weather_regime_clusters")
def test_clustering_cost_is_close_to_best_kmeans_restart(run, data_dir):
    hourly_weather_sql = f"""
        SELECT * FROM (
            PIVOT ({render_statement("station_hours")})
            ON parameter_id IN ('temp_dry', 'wind_speed', 'cloud_cover') USING max(reading)
        )
        WHERE abs(temp_dry) <= 60 AND wind_speed BETWEEN 0 AND 75
            AND cloud_cover BETWEEN 0 AND 100"""
    assert_same_rows(run.result.drop("regime"), run_sql(data_dir, hourly_weather_sql))

    points = np.column_stack(run.result.columns[2:5]) / [3, 3, 30]
    labels = run.result["regime"].to_numpy()
    assert set(labels) == set(range(6))
    sq_distances = squared_distances(
        points, pd.DataFrame(points).groupby(labels).mean().to_numpy()
    )
    assert np.mean(sq_distances.argmin(axis=1) == labels) >= 0.98

    rng, costs = np.random.default_rng(1), []
    for _ in range(30):
        centroids = rng.choice(points, 6, replace=False)
        for _ in range(30):
            assignments = squared_distances(points, centroids).argmin(axis=1)
            centroids = pd.DataFrame(points).groupby(assignments).mean().to_numpy()
        costs.append(squared_distances(points, centroids).min(axis=1).sum())
    assert sq_distances[np.arange(len(labels)), labels].sum() <= 1.02 * min(costs)
