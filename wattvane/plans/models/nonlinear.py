"""Additive price model with daily seasonality, a linear wind spline and per-area intercepts.

The model is linear in its expanded features, so it trains in a few passes where boosted trees take
hundreds. Feature expansion is part of the saved pipeline, so it loads without this package.
"""

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattvane.jobs import Workspace, job
from wattvane.options import DEFAULTS, JobOptions
from wattvane.plans.models.features import (
    FEATURES,
    feature_assembler,
    read_training,
    filter_complete_rows,
)
from wattvane.plans.models.linear import score
from wattvane.session import cached
from wattvane.sinks.tables import Table
from wattvane.storage import materialize

# Fourier terms with 24, 12 and 8 hour periods are enough to model morning and evening peaks.
DAILY_HARMONICS = (1, 2, 3)
# Wind speed quantiles used as spline knots.
WIND_KNOT_QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.97)
# Each iteration fits the shared curve, then the area intercepts, then updates the weights.
IRLS_ITERATIONS = 4


def fit_nonlinear_model(
    complete_rows: DataFrame, intercept_table: Table
) -> PipelineModel | None:
    """Fit the model on rows with features, area, hour and price. Return ``None`` for empty input.

    Minimizes Huber loss by iteratively reweighted least squares (IRLS). The loss is linear for
    residuals larger than the MAE, which limits the influence of price spikes. Area intercepts are
    appended as a new batch to ``intercept_table``, which the pipeline joins when scoring. Areas
    without an intercept fall back to the shared curve.
    """
    (knots,) = complete_rows.agg(
        F.percentile_approx("wind", WIND_KNOT_QUANTILES, 1000)
    ).first()
    if knots is None:
        return None
    feature_pipeline = _build_feature_pipeline(knots)
    # Light regularization prevents all-zero or collinear columns from making the fit singular.
    regression = LinearRegression(
        labelCol="target",
        weightCol="weight",
        predictionCol="curve",
        solver="normal",
        regParam=0.01,
    )
    price, weight = F.col("price"), F.col("weight")
    intercept = (F.sum(weight * (price - F.col("curve"))) / F.sum(weight)).alias(
        "level"
    )
    abs_error = F.abs(F.col("target") - F.col("curve"))

    with cached(
        feature_pipeline.transform(complete_rows).select(
            "price_area", "features", "price"
        )
    ) as samples:
        weighted = samples.withColumns({"target": price, "weight": F.lit(1.0)})
        for _ in range(IRLS_ITERATIONS):
            curve_model = regression.fit(weighted)
            area_intercepts = materialize(
                curve_model.transform(weighted).groupBy("price_area").agg(intercept)
            )
            fitted = curve_model.transform(samples).join(
                area_intercepts, "price_area", "left"
            )
            fitted = fitted.withColumn("target", price - F.zeroifnull("level"))
            threshold = fitted.agg(F.avg(abs_error)).first()[0] or 1.0
            weighted = fitted.withColumn(
                "weight", threshold / F.greatest(abs_error, F.lit(threshold))
            )
            weighted = weighted.drop("curve", "level")

    intercept_table.append(area_intercepts)
    prediction_sql = f"""
        SELECT this.*, curve + zeroifnull(level) AS prediction
        FROM __THIS__ AS this LEFT JOIN parquet.`{intercept_table.path}` AS areas
            ON areas.price_area = this.price_area AND areas.batch = {intercept_table.batches()[-1]}"""
    return PipelineModel(
        [
            *feature_pipeline.stages,
            curve_model,
            SQLTransformer(statement=prediction_sql),
        ]
    )


def _build_feature_pipeline(wind_knots: list[float]) -> PipelineModel:
    day_angle = "2 * pi() * pmod(unix_seconds(hour_start), 86400) / 86400"
    terms = {
        f"wind_above_{i}": f"greatest(wind - {knot}D, 0)"
        for i, knot in enumerate(wind_knots)
    }
    for n in DAILY_HARMONICS:
        terms |= {
            f"{trig_fn}_{n}": f"{trig_fn}({n} * {day_angle})"
            for trig_fn in ("sin", "cos")
        }
    terms_sql = ", ".join(f"{expr} AS {name}" for name, expr in terms.items())
    expansion_stage = SQLTransformer(statement=f"SELECT *, {terms_sql} FROM __THIS__")
    return PipelineModel([expansion_stage, feature_assembler([*FEATURES, *terms])])


@job
def nonlinear_price_model(
    spark: SparkSession,
    data_dir: str,
    options: JobOptions = DEFAULTS,
    *,
    test_from: datetime,
) -> DataFrame:
    """Train the additive model on the rows before ``test_from``, save it, and score the rest.

    The saved ``model`` reads its area intercepts from the workspace's ``area_levels`` table.
    """
    workspace = Workspace(spark, "nonlinear_price_model", options)
    samples = filter_complete_rows(read_training(spark, data_dir))
    with cached(samples.where(F.col("hour_start") < test_from)) as train_set:
        model = fit_nonlinear_model(train_set, workspace.table("area_levels"))
    test_set = samples.where(F.col("hour_start") >= test_from).distinct()
    if model is None:
        return score(None, test_set).select("sample_id", "price", "prediction")
    workspace.models().save(model)
    return model.transform(test_set).select("sample_id", "price", "prediction")
