"""Test the ordering, time series and model-fitting operators against plain Python and NumPy."""

import random
import statistics
from itertools import groupby, permutations, product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, at
from wattvane.functions.times import HOUR, MINUTE
from wattvane.operators.clustering import fit_kmeans, nearest_centre
from wattvane.operators.dedup import first_per_key, last_per_key
from wattvane.operators.ranking import exact_median, with_row_index
from wattvane.operators.regression import fit_huber, solve_least_squares, product_sums
from wattvane.operators.series import merge_intervals, with_adjacent_rows
from wattvane.operators.validation import require_unique
from wattvane.sources.tables import read_table

EPOCH = at("1970-01-01T00:00")


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small shuffles span multiple partitions."""
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, False)
    yield
    spark.conf.unset(conf_key)


@pytest.mark.parametrize("kind", ["INT", "STRING"])
def test_dedup_preserves_nulls_in_selected_row(spark, kind):
    df = spark.createDataFrame(
        [("k", 1, None), ("k", 2, 5), ("k", 3, None)], "k STRING, n INT, v INT"
    )
    df = df.withColumn("v", F.col("v").cast(kind))
    assert_same_rows(first_per_key(df, ["k"], "n"), [("k", 1, None)])
    assert_same_rows(last_per_key(df, ["k"], "n"), [("k", 3, None)])


@pytest.mark.parametrize("pick", [first_per_key, last_per_key])
def test_dedup_uses_hash_aggregate_without_sort(spark, example_dir, pick):
    readings_df = read_table(spark, example_dir, "observations")
    deduped_df = pick(readings_df, ["station_id", "parameter_id"], "observed", "seq")
    plan = deduped_df._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "Sort" not in plan and "ObjectHash" not in plan


@pytest.mark.parametrize(("pick", "best"), [(first_per_key, min), (last_per_key, max)])
def test_dedup_orders_boundary_values_by_timestamp_then_id_nulls_first(
    spark, pick, best
):
    year_1 = -62_135_596_800 * 10**6
    year_10000 = 253_402_300_800 * 10**6
    timestamps = [
        None,
        1 - 2**63,
        year_1,
        -1,
        0,
        year_10000 - 2,
        year_10000 - 1,
        2**63 - 1,
    ]
    sort_keys = list(product(timestamps, [None, -(2**63), -1, 0, 2**63 - 2, 2**63 - 1]))
    pairs = list(permutations(range(len(sort_keys)), 2))
    df = spark.createDataFrame(
        [(k, rank, *sort_keys[rank]) for k, pair in enumerate(pairs) for rank in pair],
        "k INT, place INT, t LONG, id LONG",
    )
    deduped_df = pick(df.withColumn("t", F.timestamp_micros("t")), ["k"], "t", "id")
    assert_same_rows(deduped_df.select("k", "place"), list(enumerate(map(best, pairs))))


def test_require_unique_rejects_duplicate_dimension_key(spark):
    with pytest.raises(ValueError, match="'007' occurs 2 times"):
        require_unique(spark.createDataFrame(["007", "7", "007"], "string"), "value")


def test_row_index_is_contiguous_across_partitions(spark, many_partitions):
    df = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("value"))
    indexed_df = with_row_index(df, F.desc("value"))
    assert_same_rows(indexed_df, [(value, 4999 - value) for value in range(5000)])


def test_exact_median_handles_groups_spanning_partitions(spark, many_partitions):
    rng = random.Random(1)
    sizes = {"one": 1, "two": 2, "odd": 7, "hot": 3000, "flat": 1001}
    values = {
        k: [4.0 if k == "flat" else rng.random() for _ in range(n)]
        for k, n in sizes.items()
    }
    rows = [(key, value, n) for key in values for n, value in enumerate(values[key])]

    medians_df = exact_median(
        spark.createDataFrame(rows, "k STRING, v DOUBLE, n INT"), ["k"], "v", "n"
    )

    assert_same_rows(
        medians_df, [(key, statistics.median(group)) for key, group in values.items()]
    )


@pytest.mark.parametrize("chunk", [1, 7])
def test_adjacent_rows_span_chunks_but_not_series(spark, monkeypatch, chunk):
    monkeypatch.setattr("wattvane.operators.series.ROWS_PER_CHUNK", chunk)
    minutes = sorted(random.Random(2).sample(range(-2000, 2000), 60))
    rows = [
        (key, EPOCH + minute * MINUTE, minute) for key in "ab" for minute in minutes
    ]
    series_df = spark.createDataFrame(rows, "k STRING, t TIMESTAMP, v INT")

    result_df = with_adjacent_rows(series_df, ["k"], "t", "v")

    triples = list(zip([None, *minutes], minutes, [*minutes[1:], None]))
    assert_same_rows(
        result_df.select("previous.v", "v", "next.v").toDF("a", "b", "c"), triples * 2
    )


@pytest.mark.parametrize("gap", [0, 5, 90])
def test_merge_intervals_matches_sequential_merge(spark, gap):
    rng = random.Random(gap)
    starts = [(rng.randrange(8), rng.randrange(-600, 600) * 5) for _ in range(400)]
    spans = sorted(
        (key, start, start + rng.choice([0, 5, 5, 30, 60, 400]))
        for key, start in starts
    )
    rows = [
        (key, EPOCH + start * MINUTE, EPOCH + end * MINUTE, 1)
        for key, start, end in spans
    ]
    intervals_df = spark.createDataFrame(
        rows, "k INT, start TIMESTAMP, end TIMESTAMP, n INT"
    )

    merged_df = merge_intervals(intervals_df, ["k"], {"n": F.sum}, HOUR, gap * MINUTE)

    expected = []
    for _, (first, *rest) in groupby(rows, key=lambda row: row[0]):
        expected.append(first)
        for key, start, end, _ in rest:
            _, current_start, current_end, count = expected[-1]
            if start <= current_end + gap * MINUTE:
                expected[-1] = (key, current_start, max(current_end, end), count + 1)
            else:
                expected.append((key, start, end, 1))
    assert_same_rows(merged_df, expected)


def build_design_matrices() -> dict[str, np.ndarray]:
    """Return named feature matrices; all but the first are rank-deficient (no unique fit)."""
    a, b, c = np.random.default_rng(3).normal(10, 4, (3, 300))
    return {
        "regular": np.column_stack([a, b, c]),
        "constant": np.column_stack([a, np.full(300, 0.1), np.zeros(300)]),
        "collinear": np.column_stack([a, b, a - 2 * b]),
        "two rows": np.column_stack([a, b, c])[:2],
    }


def create_training_data(spark, features: np.ndarray):
    noise = np.random.default_rng(4).standard_cauchy(len(features)) * 10
    labels = 50 + features @ [2.0, -3.0, 1.0] + noise
    df = spark.createDataFrame(
        pd.DataFrame(features, columns=[*"abc"]).assign(y=labels)
    )
    return df, np.column_stack([np.ones(len(labels)), features]), labels


@pytest.mark.parametrize("design", build_design_matrices())
def test_least_squares_from_sums_matches_numpy(spark, design):
    df, matrix, labels = create_training_data(spark, build_design_matrices()[design])

    sums_df = df.agg(F.array(product_sums("abc", F.col("y"))).alias("sums"))
    ((coefficients, rmse),) = sums_df.select(solve_least_squares(F.col("sums"))).first()

    expected = matrix @ np.linalg.lstsq(matrix, labels)[0]
    assert matrix @ coefficients == pytest.approx(expected, abs=1e-7)
    assert rmse == pytest.approx(np.sqrt(np.mean((expected - labels) ** 2)), abs=1e-5)


@pytest.mark.parametrize(
    ("design", "threshold"),
    [*((d, 20.0) for d in build_design_matrices()), ("regular", 0.5)],
)
def test_huber_fit_converges_to_zero_gradient(spark, design, threshold):
    df, matrix, labels = create_training_data(spark, build_design_matrices()[design])

    fit = fit_huber(df.coalesce(1).cache(), "abc", "y", threshold)

    residuals = labels - matrix @ fit.coefficients
    clipped = residuals.clip(-threshold, threshold)
    assert matrix.T @ clipped / len(labels) == pytest.approx(0, abs=1e-7)
    assert fit.mean_loss == pytest.approx(
        np.mean(clipped * (residuals - clipped / 2)), abs=1e-9
    )
    assert fit.n_rows == len(labels)


def get_cluster_labels(spark, points: np.ndarray, k: int) -> np.ndarray:
    df = spark.createDataFrame(pd.DataFrame(points, columns=["x", "y"])).cache()
    centres = fit_kmeans(df, ["x", "y"], k)
    return np.array(
        [row[0] for row in df.select(nearest_centre(["x", "y"], centres)).collect()]
    )


def test_kmeans_separates_imbalanced_clusters(spark):
    sizes = [3000, 300, 30, 3]
    true_labels = np.repeat(range(4), sizes)
    noise = np.random.default_rng(5).normal(size=(len(true_labels), 2))
    points = np.array([[0, 0], [30, 0], [0, 60], [200, 200]])[true_labels] + noise
    labels = get_cluster_labels(spark, points, k=4)
    assert len(set(zip(true_labels, labels))) == len(set(labels)) == 4


@pytest.mark.parametrize("distinct", [1, 3, 6])
def test_kmeans_assigns_one_cluster_per_distinct_point_up_to_k(spark, distinct):
    values = [0.0, 100.0, 1e-4, 2e-4, 3e-4, 4e-4][:distinct]
    labels = get_cluster_labels(
        spark, np.array([[value, 1.0] for value in values] * 5), k=6
    )
    assert len(set(labels)) == distinct
