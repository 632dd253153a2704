"""Plan market backfill requests and find the windows that need to be refetched."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattvane.functions.evaluation import with_columns_no_pushdown
from wattvane.functions.json_values import with_parsed_json
from wattvane.functions.times import (
    DAY,
    HOUR,
    MICROSECOND,
    MINUTE,
    elapsed,
    floor_time,
    iso_minutes,
    parse_iso_time,
    period_number,
    shift,
)
from wattvane.jobs import Workspace, job
from wattvane.operators.dedup import first_per_key, last_per_key
from wattvane.operators.series import merge_intervals, with_adjacent_rows
from wattvane.options import DEFAULTS, JobOptions
from wattvane.plans.market.datasets import MAIN_AREAS, PRICES
from wattvane.plans.market.price_store import hourly_prices
from wattvane.sources.http import body_if_ok
from wattvane.sources.tables import read_table
from wattvane.storage import materialize

# The backfill lookback, the time span of one request, and the recent span the tail window rereads.
HISTORY = 8732 * DAY
WINDOW = 7 * DAY
TAIL = 2 * HOUR


def tail_window_number(history: timedelta) -> int:
    """Return the tail's ``window_no``, equal to the number of full windows covering ``history``."""
    return -(-history // WINDOW)


def request_windows(
    df: DataFrame, now: Column, history: timedelta = HISTORY
) -> DataFrame:
    """Explode each row into weekly request windows back from ``now``, plus the tail window."""
    window_no = F.col("window_no")
    is_tail = window_no == tail_window_number(history)
    window_numbers = F.explode(F.sequence(F.lit(0), F.lit(tail_window_number(history))))
    end = F.when(is_tail, now).otherwise(shift(now, -WINDOW, window_no))
    start = F.when(is_tail, shift(end, -TAIL)).otherwise(shift(end, -WINDOW))
    return df.withColumn("window_no", window_numbers).withColumns(
        {"window_start": start, "window_end": end}
    )


@job
def backfill_windows(
    spark: SparkSession, data_dir: str, *, history: timedelta = HISTORY
) -> DataFrame:
    """Plan each area's backfill windows and count the hours already stored for each window.

    Windows extend back from the latest ``received_at``, truncated to the minute.
    """
    prices = read_table(spark, data_dir, "spot_prices")
    (latest_micros,) = prices.agg(
        F.unix_micros(floor_time(F.max("received_at"), MINUTE))
    ).first()
    now = F.timestamp_micros(F.lit(latest_micros).cast("long"))

    time = F.col("time")
    week_no = elapsed(shift(time, MICROSECOND), now, WINDOW).cast("int")
    week_and_tail = F.when(
        time >= shift(now, -TAIL), F.array(week_no, F.lit(tail_window_number(history)))
    )
    stored_counts = (
        with_columns_no_pushdown(prices, {"time": parse_iso_time(F.col("hour_utc"))})
        .select("price_area", "time")
        .distinct()
        .where((time < now) & (week_no < tail_window_number(history)))
        .select(
            "price_area",
            F.explode(week_and_tail.otherwise(F.array(week_no))).alias("window_no"),
        )
        .groupBy("price_area", "window_no")
        .count()
    )
    return (
        request_windows(prices.select("price_area").distinct(), now, history)
        .join(stored_counts, ["price_area", "window_no"], "left")
        .select(
            "price_area",
            "window_no",
            iso_minutes("window_start").alias("window_start"),
            iso_minutes("window_end").alias("window_end"),
            F.zeroifnull("count").alias("n_stored"),
        )
    )


@job
def price_gap_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of hours without a valid price within each area's history."""
    return _find_price_gaps(read_table(spark, data_dir, "spot_prices"))


def _find_price_gaps(spot_prices: DataFrame) -> DataFrame:
    hours = hourly_prices(spot_prices).drop("price")
    return (
        with_adjacent_rows(hours, ["price_area"], "hour_start")
        .select(
            "price_area",
            shift("hour_start", HOUR).alias("gap_start"),
            F.col("next.hour_start").alias("gap_end"),
        )
        .withColumn("n_hours", elapsed("gap_start", "gap_end", HOUR))
        .where(F.col("n_hours") > 0)
    )


@job
def paged_window_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace the pagination of each fetch and report its stop offset and outcome.

    A fetch is ``complete`` once a page is below the page limit. If it stops at a ``failed`` or
    ``missing`` page, its window must be refetched. A retry supersedes the page's earlier response.
    """
    pages = read_table(spark, data_dir, "market_pages")
    pages = with_parsed_json(pages, body_if_ok(), "records ARRAY<VARIANT>")
    n_records = F.when(F.col("page_limit") > 0, F.array_size("document.records")).alias(
        "n_records"
    )
    pages = pages.select("fetch_id", "page_offset", "page_id", "page_limit", n_records)
    chains = materialize(
        _init_page_chains(last_per_key(pages, ["fetch_id", "page_offset"], "page_id"))
    )

    # Pointer jumping: each iteration doubles the chain length, so a million pages take 20 passes.
    is_first_page = F.col("page_offset") == 0
    while not chains.where(is_first_page & F.col("outcome").isNull()).isEmpty():
        chains = materialize(_extend_page_chains(chains))

    defaults = {"outcome": "missing", "stop_offset": 0, "n_pages": 0, "n_records": 0}
    return chains.groupBy("fetch_id").agg(
        *(
            F.coalesce(F.max(F.when(is_first_page, F.col(name))), F.lit(default)).alias(
                name
            )
            for name, default in defaults.items()
        )
    )


def _init_page_chains(pages: DataFrame) -> DataFrame:
    """Start a single-page chain at each offset. ``outcome`` is null if more pages are expected."""
    n_records = F.col("n_records")
    offset = F.col("page_offset").cast("long")
    is_full = n_records >= F.col("page_limit")
    return pages.select(
        "fetch_id",
        offset,
        F.when(n_records.isNull(), "failed")
        .when(~is_full, "complete")
        .alias("outcome"),
        F.when(is_full, offset + F.col("page_limit"))
        .otherwise(offset)
        .alias("stop_offset"),
        n_records.isNotNull().cast("long").alias("n_pages"),
        F.zeroifnull(n_records).cast("long").alias("n_records"),
    )


def _extend_page_chains(chains: DataFrame) -> DataFrame:
    """Extend each unfinished chain with the chain that starts at its ``stop_offset``."""
    is_same_fetch = F.col("walk.fetch_id") == F.col("rest.fetch_id")
    is_adjacent = F.col("walk.stop_offset") == F.col("rest.page_offset")
    is_unfinished = F.col("walk.outcome").isNull()
    missing_outcome = F.when(F.col("rest.page_offset").isNull(), "missing")
    return (
        chains.alias("walk")
        .join(chains.alias("rest"), is_same_fetch & is_adjacent & is_unfinished, "left")
        .select(
            "walk.fetch_id",
            "walk.page_offset",
            F.coalesce("walk.outcome", "rest.outcome", missing_outcome).alias(
                "outcome"
            ),
            F.coalesce("rest.stop_offset", "walk.stop_offset").alias("stop_offset"),
            *(
                (F.col(f"walk.{name}") + F.zeroifnull(f"rest.{name}")).alias(name)
                for name in ("n_pages", "n_records")
            ),
        )
    )


@job
def market_refetch_windows(
    spark: SparkSession, data_dir: str, options: JobOptions = DEFAULTS
) -> DataFrame:
    """List the request windows that cover failed fetches and price gaps in the main areas.

    A time range is refetched if the latest fetch covering it is incomplete. Adjacent intervals are
    merged, then split into weeks counting back from their end. Overwrites the ``requests`` table,
    which ``collect_market_pages`` takes as its ``windows``.
    """
    bounds = (F.col(f"window_{bound}").alias(bound) for bound in ("start", "end"))
    pages = read_table(spark, data_dir, "market_pages")
    windows = pages.select("fetch_id", "page_id", "dataset", *bounds)
    outcomes = paged_window_scan(spark, data_dir)
    fetches = first_per_key(windows, ["fetch_id"], "page_id").join(outcomes, "fetch_id")
    prices = read_table(spark, data_dir, "spot_prices").where(
        F.col("price_area").isin(*MAIN_AREAS)
    )
    gaps = _find_price_gaps(prices).select(F.lit(PRICES.name), "gap_start", "gap_end")
    to_refetch = merge_intervals(
        _find_incomplete_intervals(fetches).union(gaps), ["dataset"], {}, 4 * WINDOW
    )

    week_numbers = F.sequence(
        F.lit(0), elapsed(shift("start", MICROSECOND), "end", WINDOW)
    )
    end = shift("end", -WINDOW, F.col("week"))
    requests = to_refetch.withColumn("week", F.explode(week_numbers)).select(
        "dataset",
        F.greatest("start", shift(end, -WINDOW)).alias("window_start"),
        end.alias("window_end"),
    )
    workspace = Workspace(spark, "market_refetch_windows", options)
    return workspace.current_table("requests").replace(requests)


def _find_incomplete_intervals(fetches: DataFrame) -> DataFrame:
    """Return intervals between window bounds whose latest fetch is incomplete, binned by day."""
    day_key = ["dataset", "day"]
    latest_fetch = F.max("fetch").alias("fetch")
    days = F.sequence(
        period_number("start", DAY), period_number(shift("end", -MICROSECOND), DAY)
    )
    day_start = shift(F.timestamp_micros(F.lit(0)), DAY, F.col("day"))
    windows = materialize(
        fetches.where(F.col("start") < F.col("end"))
        .withColumns({"day": F.explode(days), "fetch": F.struct("fetch_id", "outcome")})
        .withColumns(
            {
                "low": F.greatest("start", day_start),
                "high": F.least("end", shift(day_start, DAY)),
            }
        )
        .groupBy(*day_key, "low", "high")
        .agg(latest_fetch)
    )
    is_incomplete = F.col("fetch.outcome") != "complete"
    intervals = (
        windows.join(windows.where(is_incomplete), day_key, "left_semi")
        .select(*day_key, F.explode(F.array("low", "high")).alias("start"))
        .distinct()
        .withColumn(
            "end", F.lead("start").over(Window.partitionBy(*day_key).orderBy("start"))
        )
    )
    return (
        intervals.join(windows, day_key)
        .where((F.col("low") <= F.col("start")) & (F.col("end") <= F.col("high")))
        .groupBy("dataset", "start", "end")
        .agg(latest_fetch)
        .where(is_incomplete)
        .drop("fetch")
    )
