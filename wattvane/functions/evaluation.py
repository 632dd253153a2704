"""Helpers that prevent Spark from re-evaluating expensive expressions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns, such as parsed values, that later steps filter or join on.

    Predicate pushdown inlines a projection's expressions into the filter, so each would be
    evaluated two or more times per row. The single-row generator acts as a pushdown barrier.
    """
    extended_df = df.withColumns(dict(columns))
    passthrough_cols = [name for name in extended_df.columns if name not in columns]
    return extended_df.select(
        *passthrough_cols, F.inline(F.array(F.struct(*columns)))
    ).select(*extended_df.columns)
