"""Numeric expressions that return null instead of raising on invalid input."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with an optional sign, exponent and surrounding ASCII whitespace.
_DECIMAL_PATTERN = r"^\s*[+-]?(\d+([.,]\d*)?|[.,]\d+)([eE][+-]?\d+)?\s*\z"


def is_finite(*values: Column | str) -> Column:
    """Return true if all values are finite, false for NaN or infinity, and null for null."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return reduce(and_, (F.abs(value) < float("inf") for value in values))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinity with null."""
    return F.when(is_finite(value), value)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def decimal_comma(text: Column) -> Column:
    """Parse a number with a decimal comma or point as a finite 32-bit float, or null if invalid."""
    normalized = F.when(
        text.rlike(_DECIMAL_PATTERN), F.replace(text, F.lit(","), F.lit("."))
    )
    return finite_or_null(normalized.try_cast("float"))


def mean_absolute_error(error: Column) -> Column:
    """Aggregate an error column into the mean absolute error (MAE)."""
    return F.avg(F.abs(error))


def root_mean_squared_error(error: Column) -> Column:
    """Aggregate an error column into the root mean squared error (RMSE)."""
    return F.sqrt(F.avg(error * error))
