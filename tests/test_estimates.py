"""Tests that approximate aggregations stay within their stated error bounds."""

from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F

from tests.support import as_tuples, parametrize_job, run_sql
from wattvane.plans.topics.replay import approx_distinct_topic_keys
from wattvane.sources.tables import table_path
from wattvane.statements import render_statement


def assert_quantiles(
    estimates, quantiles, sorted_values: list, rank_error: float
) -> None:
    assert list(estimates) == sorted(estimates)
    rank_tolerance = rank_error * len(sorted_values) + 1
    for estimate, quantile in zip(estimates, quantiles):
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        assert min_rank <= max_rank, "the estimate is none of the values"
        assert (
            min_rank - rank_tolerance
            <= quantile * len(sorted_values)
            <= max_rank + rank_tolerance
        )


def index_by_first_two_columns(result) -> dict[tuple, tuple]:
    return {row[:2]: row[2:] for row in as_tuples(result)}


@parametrize_job("approx_price_quantiles")
def test_price_quantiles(run, data_dir):
    monthly_prices_sql = f"""
        SELECT price_area, CAST(date_trunc('month', hour_start) AS DATE), list(price ORDER BY price)
        FROM ({render_statement("hourly_prices")}) GROUP BY ALL"""
    exact = index_by_first_two_columns(run_sql(data_dir, monthly_prices_sql))

    actual = index_by_first_two_columns(run.result)

    assert actual.keys() == exact.keys()
    for key, (n_hours, *estimates) in actual.items():
        (prices,) = exact[key]
        assert n_hours == len(prices)
        assert_quantiles(estimates, (0.05, 0.5, 0.95), prices, rank_error=0.01)


@parametrize_job("approx_observation_delay")
def test_observation_delays(run, data_dir):
    delays_sql = """
        SELECT energy_grid, parameter_id, list(delay ORDER BY delay)
        FROM (
            SELECT station_id, parameter_id, floor(epoch(min(created) - observed)) AS delay
            FROM observations GROUP BY station_id, parameter_id, observed
        ) JOIN stations USING (station_id) GROUP BY ALL"""
    exact = index_by_first_two_columns(run_sql(data_dir, delays_sql))

    actual = index_by_first_two_columns(run.result)

    assert actual.keys() == exact.keys()
    for key, (n_readings, max_delay, *estimates) in actual.items():
        (delays,) = exact[key]
        assert (n_readings, max_delay) == (len(delays), delays[-1])
        assert_quantiles(estimates, (0.5, 0.9, 0.99), delays, rank_error=0.001)


def assert_distinct_key_estimates(spark, data_dir: str) -> None:
    daily_counts_sql = """
        WITH messages AS (
            SELECT DISTINCT *, CAST(appended_at AS DATE) AS log_date FROM topic_messages
            WHERE msg_key IS NOT NULL AND msg_value IS NOT NULL
        )
        SELECT topic, log_date, count(*), count(DISTINCT msg_key), (
            SELECT count(DISTINCT msg_key) FROM messages earlier
            WHERE earlier.topic = today.topic AND earlier.log_date <= today.log_date
        )
        FROM messages today GROUP BY topic, log_date"""
    exact = index_by_first_two_columns(run_sql(data_dir, daily_counts_sql))

    actual = index_by_first_two_columns(approx_distinct_topic_keys(spark, data_dir))

    assert actual.keys() == exact.keys()
    for key, (n_messages, *estimates) in actual.items():
        assert n_messages == exact[key][0]
        for estimate, exact_count in zip(estimates, exact[key][1:]):
            assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2)


def test_distinct_topic_keys(spark, data_dir):
    assert_distinct_key_estimates(spark, data_dir)


def test_distinct_topic_keys_at_high_cardinality(spark, tmp_path):
    spark.range(300_000).select(
        F.lit("busy").alias("topic"),
        F.lit(0).cast("long").alias("partition_no"),
        F.col("id").alias("msg_offset"),
        F.timestamp_seconds("id").alias("appended_at"),
        (F.col("id") % 200_000).cast("string").cast("binary").alias("msg_key"),
        F.lit(b"").alias("msg_value"),
    ).write.parquet(table_path(str(tmp_path), "topic_messages"))
    assert_distinct_key_estimates(spark, str(tmp_path))
