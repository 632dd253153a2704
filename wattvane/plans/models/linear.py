"""Linear price model, saved as an MLlib pipeline that includes its feature order."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattvane.jobs import Workspace, job
from wattvane.operators.regression import fit_huber
from wattvane.options import DEFAULTS, JobOptions
from wattvane.plans.models.features import (
    FEATURES,
    feature_assembler,
    first_bad,
    read_samples,
    read_training,
    filter_complete_rows,
)
from wattvane.session import cached


def fit_price_model(
    complete_rows: DataFrame, features: Sequence[str] = FEATURES
) -> PipelineModel:
    """Fit ``price`` by ordinary least squares, with an intercept and no regularization."""
    # tol and maxIter only apply if collinear features make MLlib fall back to an iterative solver.
    regression = LinearRegression(
        labelCol="price", solver="normal", tol=1e-14, maxIter=1000
    )
    return Pipeline(stages=[feature_assembler(features), regression]).fit(complete_rows)


def train_and_save(
    training: DataFrame, workspace: Workspace, features: Sequence[str] = FEATURES
) -> int:
    """Fit on all complete rows, save a new ``model`` version and return the training row count.

    Excluded rows are counted by reason in ``row_counts``. No model is saved if no row is complete.
    """
    with cached(training.select(*features, "price")) as samples:
        counts_by_reason = samples.groupBy(
            first_bad(features).alias("first_bad")
        ).count()
        n_complete = dict(
            workspace.table("row_counts").append(counts_by_reason).collect()
        ).get(None, 0)
        if n_complete:
            workspace.models().save(
                fit_price_model(filter_complete_rows(samples, features), features)
            )
    return n_complete


def score(model: PipelineModel | None, df: DataFrame) -> DataFrame:
    """Add ``prediction``, dropping rows with missing features. Empty if ``model`` is ``None``."""
    if model is None:
        return df.where(F.lit(False)).withColumn(
            "prediction", F.lit(None).cast("double")
        )
    return model.transform(df.dropna(subset=model.stages[0].getInputCols())).drop(
        "features"
    )


def build_coefficient_table(
    spark: SparkSession, terms: dict[str, float], n_rows: int
) -> DataFrame:
    """Return one row per model ``term``, with its ``coefficient`` and the training row count."""
    columns = {
        "term": pa.array(list(terms), pa.string()),
        "coefficient": pa.array(list(terms.values()), pa.float64()),
        "n_rows": pa.array([n_rows] * len(terms), pa.int64()),
    }
    return spark.createDataFrame(pa.table(columns))


def train_and_describe(
    training: DataFrame, workspace: Workspace, features: Sequence[str]
) -> DataFrame:
    """Train, save and reload a model, and return its coefficients. Empty if no row is complete."""
    terms = {}
    if n_rows := train_and_save(training, workspace, features):
        assembler, regression = workspace.models().load().stages
        slopes = dict(zip(assembler.getInputCols(), regression.coefficients.toArray()))
        terms = {"intercept": regression.intercept, **slopes}
    return build_coefficient_table(workspace.spark, terms, n_rows)


@job
def train_price_model(
    spark: SparkSession,
    data_dir: str,
    options: JobOptions = DEFAULTS,
    *,
    table: str | None = None,
) -> DataFrame:
    """Regress price on temperature, wind, sunshine and rain over the full training table.

    Saves the model for other applications and returns the reloaded model's coefficients.
    ``table`` overrides the training data path, e.g. with the output of ``weather_price_features``.
    """
    workspace = Workspace(spark, "train_price_model", options)
    training = (
        read_training(spark, data_dir) if table is None else read_samples(spark, table)
    )
    return train_and_describe(training, workspace, FEATURES)


@job
def batch_price_scoring(
    spark: SparkSession, data_dir: str, options: JobOptions = DEFAULTS
) -> DataFrame:
    """Train and save the price model, then score every stored sample with the reloaded model.

    Samples without a price are also scored. Refreshes the ``predictions`` table.
    """
    workspace = Workspace(spark, "batch_price_scoring", options)
    training = read_training(spark, data_dir)
    model = workspace.models().load() if train_and_save(training, workspace) else None
    samples = training.select("sample_id", *FEATURES, "price").dropDuplicates(
        ["sample_id"]
    )
    predictions = score(model, samples).select("sample_id", "price", "prediction")
    return workspace.current_table("predictions").replace(predictions)


@job
def robust_price_model(
    spark: SparkSession, data_dir: str, *, threshold: float = 20.0
) -> DataFrame:
    """Fit the linear price model with Huber loss to limit the influence of price spikes.

    The loss is linear rather than quadratic for residuals larger than ``threshold`` euros.
    """
    with cached(
        filter_complete_rows(read_training(spark, data_dir)).select(*FEATURES, "price")
    ) as samples:
        fit = fit_huber(samples, FEATURES, "price", threshold)
    coefficients, n_rows, mean_loss = fit or ([], 0, 0.0)
    terms = dict(zip(("intercept", *FEATURES), coefficients))
    return build_coefficient_table(spark, terms, n_rows).withColumn(
        "mean_loss", F.lit(mean_loss)
    )
