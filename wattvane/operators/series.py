"""Window operations on time series with heavily skewed lengths.

Partitioning a window by series key alone sends the longest series to a single task. These operators
split each series into slices, process them independently, and share only the boundary rows.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattvane.functions.numbers import floor_div
from wattvane.functions.times import to_micros, period_number, shift
from wattvane.operators.ranking import with_row_index

ROWS_PER_CHUNK = 4096


def with_adjacent_rows(
    df: DataFrame, key: Sequence[str], time_col: str, *value_cols: str
) -> DataFrame:
    """Add ``previous`` and ``next`` structs with the timestamp and values of the adjacent rows.

    Timestamps must be unique within a series. Rows are indexed globally and chunked by row count,
    with one row of overlap, so even a burst of readings within one second is split across chunks.
    """
    position = F.col("position")
    first_chunk, own_chunk, last_chunk = (
        floor_div(position + offset, ROWS_PER_CHUNK) for offset in (-1, 0, 1)
    )
    chunk_window = Window.partitionBy("chunk").orderBy(position)

    def get_adjacent_row(offset_fn: Callable[[Column], Column]) -> Column:
        same_series = offset_fn(F.struct(*key)).over(chunk_window) == F.struct(*key)
        return F.when(
            same_series, offset_fn(F.struct(time_col, *value_cols)).over(chunk_window)
        )

    return (
        with_row_index(df, *key, time_col)
        .withColumn("chunk", F.explode(F.sequence(first_chunk, last_chunk)))
        .withColumns(
            {"previous": get_adjacent_row(F.lag), "next": get_adjacent_row(F.lead)}
        )
        .where(F.col("chunk") == own_chunk)
        .drop("position", "chunk")
    )


def with_lookback(
    df: DataFrame, time_col: str, reach: timedelta, width: timedelta
) -> DataFrame:
    """Add ``slice`` and replicate each row into the later slices whose lookback includes it.

    A window partitioned by series and ``slice`` then has ``reach`` of history for every original
    row. Replicas are flagged as ``borrowed`` and should be dropped once the window is computed.
    """
    own_slice = period_number(time_col, width)
    slices = F.sequence(own_slice, period_number(shift(time_col, reach), width))
    return df.withColumn("slice", F.explode(slices)).withColumn(
        "borrowed", F.col("slice") != own_slice
    )


def with_trailing_statistics(
    df: DataFrame,
    key: Sequence[str],
    time_col: str,
    value_col: str,
    span: timedelta,
    lag: timedelta,
) -> DataFrame:
    """Add a ``trailing`` struct with rolling statistics over ``[time_col - span, time_col)``.

    The struct holds ``count``, ``mean``, sample ``stddev`` and ``lagged``, the value exactly
    ``lag`` earlier. ``lag`` must not exceed ``span``. Timestamps must be unique within a series.

    Spark recomputes a sliding frame for every row. With slices as wide as the span, each frame is a
    suffix of one slice plus a prefix of the next, so two running aggregates can replace it. Their
    moments are combined as in Chan, Golub and LeVeque (1979).
    """
    slice_window = Window.partitionBy(*key, "slice")
    epoch_micros = F.unix_micros(time_col)
    is_replica = F.col("borrowed")
    slice_offset = F.pmod(epoch_micros, F.lit(to_micros(span)))

    def compute_running_stats(condition: Column, *order_by: Column) -> Column:
        preceding_window = slice_window.orderBy(*order_by).rowsBetween(
            Window.unboundedPreceding, -1
        )
        agg_fns = {
            "n": F.count,
            "mean": F.avg,
            "variance": F.var_pop,
            "min": F.min,
            "max": F.max,
        }
        values = F.when(condition, F.col(value_col))
        return F.struct(
            *(
                agg_fn(values).over(preceding_window).alias(name)
                for name, agg_fn in agg_fns.items()
            )
        )

    partial_stats = (
        with_lookback(df, time_col, reach=span, width=span)
        .withColumn("phase", slice_offset)
        .withColumns(
            {
                "old": compute_running_stats(
                    is_replica, F.desc("phase"), is_replica.desc()
                ),
                "new": compute_running_stats(~is_replica, F.asc("phase")),
                "lagged": F.max(value_col).over(
                    slice_window.orderBy(epoch_micros).rangeBetween(
                        -to_micros(lag), -to_micros(lag)
                    )
                ),
            }
        )
        .where(~is_replica)
    )
    old, new = F.col("old"), F.col("new")
    count = old["n"] + new["n"]
    mean_delta = new["mean"] - old["mean"]
    new_weight = F.try_divide(new["n"], count)
    cross_term = old["n"] * new_weight * mean_delta * mean_delta
    sum_sq_terms = (old["n"] * old["variance"], new["n"] * new["variance"], cross_term)
    mean = F.coalesce(old["mean"] + new_weight * mean_delta, old["mean"], new["mean"])
    stddev = F.sqrt(sum(map(F.zeroifnull, sum_sq_terms)) / (count - 1))
    # Special-case constant frames: rounding error would shift the mean despite zero variance.
    min_value = F.least(old["min"], new["min"])
    is_constant = min_value == F.greatest(old["max"], new["max"])
    trailing = F.struct(
        count.alias("count"),
        F.when(is_constant, min_value).otherwise(mean).alias("mean"),
        F.when(count > 1, F.when(is_constant, 0.0).otherwise(stddev)).alias("stddev"),
        "lagged",
    )
    return partial_stats.select(*df.columns, trailing.alias("trailing"))


def merge_intervals(
    intervals: DataFrame,
    key: Sequence[str],
    agg_fns: Mapping[str, Callable[[str], Column]],
    width: timedelta,
    max_gap: timedelta = timedelta(0),
) -> DataFrame:
    """Merge each series' intervals (``start``, ``end``) that overlap or are within ``max_gap``.

    ``agg_fns`` maps each additional column to its aggregate function, which must support
    re-aggregating partial results, as ``F.sum`` and ``F.max`` do.
    """

    def merge_within_slices(df: DataFrame) -> DataFrame:
        slice_window = Window.partitionBy(*key, "slice").orderBy("start", "end")
        prev_max_end = F.max("end").over(
            slice_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            df.withColumn("breaks", F.col("start") > shift(prev_max_end, max_gap))
            .withColumn("stretch", F.count_if("breaks").over(slice_window))
            .groupBy(*key, "slice", "stretch")
            .agg(
                F.min("start").alias("start"),
                F.max("end").alias("end"),
                *(agg_fn(name).alias(name) for name, agg_fn in agg_fns.items()),
            )
        )

    # Replicate each interval into the later slices it spans, with nulls to avoid double counting.
    # Merge per slice, then merge the boundary-crossing results (at most two per slice) together.
    first_slice = period_number("start", width)
    last_slice = period_number(shift("end", max_gap), width)
    replicated = intervals.withColumn(
        "slice", F.explode(F.sequence(first_slice, last_slice))
    )
    masked_values = {
        name: F.when(F.col("slice") == first_slice, F.col(name)) for name in agg_fns
    }
    partially_merged = merge_within_slices(replicated.withColumns(masked_values))
    regrouped = partially_merged.withColumn(
        "slice", F.when(first_slice == last_slice, F.col("slice"))
    )
    return merge_within_slices(regrouped).select(*key, "start", "end", *agg_fns)
