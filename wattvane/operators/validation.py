"""Data quality checks for records and dimension tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def missing_fields(required: Mapping[str, Column]) -> Column:
    """Return the sorted, comma-separated names of the null fields, or an empty string if none."""
    return F.concat_ws(
        ",", *(F.when(required[name].isNull(), name) for name in sorted(required))
    )


def require_unique(df: DataFrame, key: str) -> DataFrame:
    """Return ``df``, or raise ``ValueError`` on a duplicate key, which would cause join fan-out."""
    duplicate = df.groupBy(key).count().where(F.col("count") > 1).first()
    if duplicate is not None:
        raise ValueError(f"{key} {duplicate[key]!r} occurs {duplicate['count']} times")
    return df
