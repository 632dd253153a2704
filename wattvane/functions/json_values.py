"""Strict JSON parsing against a declared schema.

``from_json`` coerces numbers to strings, accepts trailing content and nulls an entire array if one
element has the wrong type. Parsing through VARIANT preserves each value's type, and a value that
does not match the schema becomes null without affecting other values.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattvane.functions.evaluation import with_columns_no_pushdown
from wattvane.session import DUPLICATE_KEYS_CONF, apply_setting

# Randomly generated so that input data cannot collide with the sentinel.
_END_SENTINEL = uuid.uuid4().hex
# A VARIANT is limited to 128 MiB; input smaller than an eighth of that cannot overflow it.
_OVERFLOW_THRESHOLD_BYTES = 16 * 1024**2


def with_parsed_json(df: DataFrame, json_col: Column, schema: str) -> DataFrame:
    """Parse ``json_col`` into a ``document`` struct of ``schema`` and add a ``well_formed`` flag.

    Field names are case-sensitive. Declare a field as VARIANT where its JSON type matters, and
    extract it with ``json_string``, ``json_number`` or ``json_integer``.

    Duplicate keys resolve to the last value. Valid JSON that is too large for a VARIANT raises an
    error instead of being reported as malformed.
    """
    apply_setting(df.sparkSession, DUPLICATE_KEYS_CONF)
    # The parser stops after one value, so wrap the input in an array to detect trailing content.
    # The sentinel is the second element only if the input is exactly one JSON value.
    wrapped_json = F.concat(F.lit("["), json_col, F.lit(f',"{_END_SENTINEL}"]'))
    may_overflow = (F.octet_length(json_col) > _OVERFLOW_THRESHOLD_BYTES) & (
        F.json_array_length(wrapped_json) == 2
    )
    overflow_error = F.when(
        may_overflow,
        F.raise_error("a JSON body is too large to parse; ask for smaller pages"),
    )
    wrapped_variant = F.coalesce(F.try_parse_json(wrapped_json), overflow_error)
    well_formed = F.try_variant_get("_wrapped", "$[1]", "string").eqNullSafe(
        _END_SENTINEL
    )
    document = F.when(
        well_formed, F.try_variant_get("_wrapped", "$[0]", f"STRUCT<{schema}>")
    )
    parsed_cols = {"well_formed": well_formed, "document": document}
    return with_columns_no_pushdown(
        df.withColumn("_wrapped", wrapped_variant), parsed_cols
    ).drop("_wrapped")


def json_string(value: Column) -> Column:
    """Return a VARIANT as a string if it is a JSON string, else null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_number(value: Column) -> Column:
    """Return a VARIANT as a double if it is a JSON number, else null."""
    return F.when(
        ~F.schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )


def json_integer(value: Column) -> Column:
    """Return a VARIANT as a long if it is a JSON number without fraction or exponent, else null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("long"))
