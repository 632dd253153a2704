"""Global row numbering and exact medians without shuffling all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattvane.functions.numbers import floor_div
from wattvane.storage import materialize

# monotonically_increasing_id() stores the row number in this many low bits, and the partition id
# in the remaining high bits.
_ROW_BITS = 33


def with_row_index(
    df: DataFrame, *order: Column | str, name: str = "position"
) -> DataFrame:
    """Add a consecutive, zero-based row index in the given sort order.

    Rows are range-partitioned, sorted and numbered within each partition, then offset by the
    cumulative partition sizes. The sorted rows are materialized before counting because range
    boundaries are sampled and would change if the sort were recomputed.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    materialized = materialize(
        sorted_df.withColumn(name, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(name, _ROW_BITS).cast("int")
    row_counts = dict(materialized.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=0
    )
    offset = F.get(
        F.expr(f"array({', '.join(f'{start}L' for start in offsets)})"), partition_id
    )
    return materialized.withColumn(
        name, offset + F.col(name).bitwiseAND(2**_ROW_BITS - 1)
    )


def exact_median(
    df: DataFrame, key: Sequence[str], value_col: str, tie_break: str
) -> DataFrame:
    """Compute the exact ``median`` of ``value_col`` per key.

    For an even count, the two middle values are averaged. Spark's ``median`` holds a group's values
    in one task's memory, whereas here a group can span any number of tasks. ``tie_break``
    distinguishes rows within a group, so equal values can also be split across partitions.
    """
    indexed = with_row_index(
        df.select(*key, value_col, tie_break), *key, value_col, tie_break
    )
    endpoint_sums = indexed.groupBy(*key).agg(
        (F.min("position") + F.max("position")).alias("ends")
    )
    middle_indexes = F.array(
        floor_div(F.col("ends"), 2), floor_div(F.col("ends") + 1, 2)
    )
    median_positions = endpoint_sums.select(F.explode(middle_indexes).alias("position"))
    return (
        indexed.join(median_positions, "position", "left_semi")
        .groupBy(*key)
        .agg(F.avg(value_col).alias("median"))
    )
