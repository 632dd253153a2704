"""String expressions for building record keys and decoding messages."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def record_key(first: Column | str, *others: Column | str) -> Column:
    """Concatenate key parts with ``_``. A null part makes the key null instead of being skipped."""
    return F.concat(first, *(expr for part in others for expr in (F.lit("_"), part)))


def try_decode_utf8(column_name: str) -> Column:
    """Decode a binary column as UTF-8, returning null for invalid input."""
    return F.try_validate_utf8(F.col(column_name).cast("string"))
