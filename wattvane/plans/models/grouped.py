"""Grouped linear price models, fitted per price area or per backtest month."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattvane.functions.numbers import mean_absolute_error, root_mean_squared_error
from wattvane.functions.times import utc_month
from wattvane.jobs import Workspace, job
from wattvane.operators.joins import broadcast_if_small
from wattvane.operators.regression import (
    solve_least_squares,
    linear_prediction,
    product_sums,
)
from wattvane.options import DEFAULTS, JobOptions
from wattvane.plans.models.features import FEATURES, read_training, filter_complete_rows


@job
def zone_price_models(
    spark: SparkSession,
    data_dir: str,
    options: JobOptions = DEFAULTS,
    *,
    min_rows: int = 30,
) -> DataFrame:
    """Fit a linear price model for each area that has at least ``min_rows`` complete rows.

    Stores the coefficients in the ``zone_models`` table for lookup by area.
    """
    sums = product_sums(FEATURES, F.col("price"))
    coefficients = F.col("fit.coefficients")
    coefficient_names = ("intercept", *(f"coef_{feature}" for feature in FEATURES))
    models = (
        filter_complete_rows(read_training(spark, data_dir))
        .where(F.col("price_area").isNotNull())
        .groupBy("price_area")
        .agg(F.count("*").alias("n_rows"), F.array(sums).alias("sums"))
        .where(F.col("n_rows") >= min_rows)
        .withColumn("fit", solve_least_squares(F.col("sums")))
        .select(
            "price_area",
            "n_rows",
            *(
                coefficients[index].alias(name)
                for index, name in enumerate(coefficient_names)
            ),
            "fit.rmse",
        )
    )
    workspace = Workspace(spark, "zone_price_models", options)
    return workspace.current_table("zone_models").replace(models)


@job
def price_model_backtest(
    spark: SparkSession, data_dir: str, *, min_train: int = 100
) -> DataFrame:
    """Backtest each month with a linear model trained on all prior months (expanding window).

    ``baseline_rmse`` is the error of predicting the mean training price. All models are fitted
    from cumulative monthly sums, so the data is scanned twice regardless of the number of months.
    """
    samples = filter_complete_rows(read_training(spark, data_dir)).where(
        F.col("hour_start").isNotNull()
    )
    samples = samples.withColumn("month_start", utc_month("hour_start"))
    sums = product_sums(FEATURES, F.col("price"))
    monthly_stats = samples.groupBy("month_start").agg(
        F.count("*").alias("n_rows"),
        F.sum("price").alias("sum_price"),
        F.array(sums).alias("sums"),
    )
    # This window is unpartitioned, but it holds only one row per calendar month.
    train_window = Window.orderBy("month_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    cumulative_stats = monthly_stats.select(
        "month_start",
        F.sum("n_rows").over(train_window).alias("n_train"),
        (
            F.sum("sum_price").over(train_window) / F.sum("n_rows").over(train_window)
        ).alias("mean_price"),
        F.array(
            *(F.sum(F.col("sums")[i]).over(train_window) for i in range(len(sums)))
        ).alias("sums"),
    )
    models = (
        cumulative_stats.where(F.col("n_train") >= min_train)
        .withColumn("coefficients", solve_least_squares(F.col("sums"))["coefficients"])
        .drop("sums")
    )
    error = linear_prediction(F.col("coefficients"), FEATURES) - F.col("price")
    return (
        samples.join(broadcast_if_small(models), "month_start")
        .groupBy("month_start", "n_train")
        .agg(
            F.count("*").alias("n_test"),
            root_mean_squared_error(error).alias("rmse"),
            mean_absolute_error(error).alias("mae"),
            root_mean_squared_error(F.col("mean_price") - F.col("price")).alias(
                "baseline_rmse"
            ),
        )
    )
