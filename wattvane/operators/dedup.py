"""Deduplicate rows by key using an explicit sort order.

Both operators are plain aggregations with map-side partial aggregation, so even a hot key with a
billion rows shuffles only one row per task.

If the non-key columns are fixed-width and the order is a single column or a timestamp and an id,
Spark uses hash aggregation and holds one entry per key, regardless of its row count. Otherwise it
falls back to sort aggregation and spills rows that do not fit in memory.
"""

from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

_FIXED_WIDTH_TYPES = BooleanType | DateType | NumericType | TimestampType
# In epoch microseconds (about 146,000 years). Timestamps within this bound can be packed into one
# decimal with any id.
_TIMESTAMP_SENTINEL = 2**62


def first_per_key(
    rows: DataFrame, key: Sequence[str], *order: Column | str
) -> DataFrame:
    """Return the first row per key, sorted by ``order``. Tied rows must be exact duplicates."""
    return _deduplicate_by_key(F.min_by, rows, key, order)


def last_per_key(
    rows: DataFrame, key: Sequence[str], *order: Column | str
) -> DataFrame:
    """Return the last row per key, sorted by ``order``. Tied rows must be exact duplicates."""
    return _deduplicate_by_key(F.max_by, rows, key, order)


def _deduplicate_by_key(
    agg_func: Callable[..., Column],
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
) -> DataFrame:
    value_cols = {
        field.name: field.dataType for field in rows.schema if field.name not in key
    }
    all_fixed_width = all(
        isinstance(dtype, _FIXED_WIDTH_TYPES) for dtype in value_cols.values()
    )
    if value_cols and all_fixed_width and (sort_key := _rank(rows, order)) is not None:
        # Fixed-width buffers allow hash aggregation; a struct would force sort aggregation.
        grouped = rows.withColumn("_rank", sort_key).groupBy(*key)
        deduplicated = grouped.agg(
            *(agg_func(name, "_rank").alias(name) for name in value_cols)
        )
    else:
        # Put the key hash first: Spark sorts fastest when the leading column distinguishes keys.
        selected_row = agg_func(F.struct(*value_cols), F.struct(*order)).alias(
            "_winner"
        )
        deduplicated = (
            rows.groupBy(F.xxhash64(*key), *key)
            .agg(selected_row)
            .select(*key, "_winner.*")
        )
    return deduplicated.select(*rows.columns)


def _rank(rows: DataFrame, order: Sequence[Column | str]) -> Column | None:
    """Build a single sort key equivalent to ``order``, or return ``None`` if unsupported.

    Supports one column, or a timestamp and a bigint id packed into the high and low digits of one
    decimal. As in struct ordering, nulls in either column sort first.
    """
    order_cols = [
        F.col(column) if isinstance(column, str) else column for column in order
    ]
    if len(order_cols) == 1:
        return order_cols[0]
    if [dtype for _, dtype in rows.select(*order_cols).dtypes] != [
        "timestamp",
        "bigint",
    ]:
        return None
    timestamp, row_id = order_cols
    # Clamp to avoid overflow: some writers use the min or max timestamp for open-ended intervals.
    micros = F.least(
        F.greatest(F.unix_micros(timestamp), F.lit(-_TIMESTAMP_SENTINEL)),
        F.lit(_TIMESTAMP_SENTINEL),
    )
    high = F.when(timestamp.isNull(), -_TIMESTAMP_SENTINEL - 1).otherwise(micros)
    low = F.coalesce(row_id, F.lit(Decimal(-(2**63) - 1)))
    return high * F.lit(Decimal(2**64 + 1)) + low
