"""Parse and assemble the price model's features, which arrive as strings with decimal commas."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattvane.functions.evaluation import with_columns_no_pushdown
from wattvane.functions.numbers import decimal_comma, finite_or_null
from wattvane.jobs import Workspace, job
from wattvane.options import DEFAULTS, JobOptions
from wattvane.sources.tables import table_path

# Input columns of the price model, in feature vector order.
FEATURES = ("temperature", "wind", "sunshine", "rain")


def read_training(
    spark: SparkSession, data_dir: str, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Read the ``price_training`` input table using ``read_samples``."""
    return read_samples(spark, table_path(data_dir, "price_training"), features)


def read_samples(
    spark: SparkSession, path: str, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Read prices and string or numeric features. Unparseable or non-finite values become null."""
    df = spark.read.parquet(path, recursiveFileLookup=True)
    parsers = {
        name: decimal_comma if dtype == "string" else finite_or_null
        for name, dtype in df.dtypes
    }
    parsed_cols = {name: parsers[name](F.col(name)) for name in features}
    return with_columns_no_pushdown(df, parsed_cols).withColumn(
        "price", finite_or_null(F.col("price"))
    )


def filter_complete_rows(
    training: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Drop rows with a missing feature or price."""
    return training.dropna(subset=[*features, "price"])


def first_bad(features: Sequence[str] = FEATURES) -> Column:
    """Return the name of the first null feature or price column, or null for a complete row."""
    return F.coalesce(
        *(F.when(F.col(name).isNull(), name) for name in (*features, "price"))
    )


def feature_assembler(features: Sequence[str] = FEATURES) -> VectorAssembler:
    """Build the stage that assembles the given columns, in order, into the ``features`` vector."""
    return VectorAssembler(inputCols=list(features), outputCol="features")


@job
def training_feature_cleaning(
    spark: SparkSession, data_dir: str, options: JobOptions = DEFAULTS
) -> DataFrame:
    """Parse the training features as numbers; ``first_bad`` names a row's first invalid column.

    Also refreshes the ``feature_vectors`` table from the complete rows.
    """
    training = read_training(spark, data_dir)
    cleaned = training.select(
        "sample_id", *FEATURES, "price", first_bad().alias("first_bad")
    )
    vectors = feature_assembler().transform(filter_complete_rows(cleaned))
    workspace = Workspace(spark, "training_feature_cleaning", options)
    workspace.current_table("feature_vectors").replace(
        vectors.select("sample_id", "features", "price")
    )
    return cleaned
