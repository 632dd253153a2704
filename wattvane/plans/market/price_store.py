"""Read, update and publish the stored price history.

The store keeps hours as the provider's raw strings and does not deduplicate resent hours.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattvane.functions.evaluation import with_columns_no_pushdown
from wattvane.functions.numbers import is_finite
from wattvane.functions.text import record_key
from wattvane.functions.times import DAY, HOUR, floor_time, parse_iso_time
from wattvane.jobs import Workspace, job
from wattvane.operators.dedup import first_per_key, last_per_key
from wattvane.operators.ranking import with_row_index
from wattvane.options import DEFAULTS, JobOptions
from wattvane.plans.market.datasets import MAIN_AREAS, PRICE_AMOUNTS, PRICES
from wattvane.plans.market.records import ARRIVAL_ORDER, valid_records
from wattvane.plans.topics.formats import PRICE_RECORDS
from wattvane.session import run_concurrently
from wattvane.sources.tables import read_table


def hourly_prices(spot_prices: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the first finite euro ``price`` received for each area and UTC ``hour_start``.

    ``extra_aggs`` are additional aggregate expressions evaluated per area and hour.
    """
    finite_prices = spot_prices.where(is_finite("spot_price_eur"))
    return (
        with_columns_no_pushdown(
            finite_prices, {"time": parse_iso_time(F.col("hour_utc"))}
        )
        .withColumn("hour_start", floor_time("time", HOUR))
        .where(F.col("hour_start").isNotNull())
        .groupBy("price_area", "hour_start")
        .agg(F.min_by("spot_price_eur", "seq").alias("price"), *extra_aggs)
    )


@job
def area_time_filter(
    spark: SparkSession,
    data_dir: str,
    *,
    areas: Sequence[str] = MAIN_AREAS,
    start: datetime,
    end: datetime,
) -> DataFrame:
    """Read the stored rows for ``areas`` from ``start`` (inclusive) to ``end`` (exclusive)."""
    raw_hour = F.col("hour_utc")
    # Valid timestamps start with the UTC date, so a string range can be pushed down to Parquet.
    lower_bound, upper_bound = (
        f"{t.astimezone(UTC).date()}" for t in (start, end + DAY)
    )
    prefiltered = read_table(spark, data_dir, "spot_prices").where(
        F.col("price_area").isin(*areas) & raw_hour.between(lower_bound, upper_bound)
    )
    return (
        with_columns_no_pushdown(prefiltered, {"hour_start": parse_iso_time(raw_hour)})
        .where((F.col("hour_start") >= start) & (F.col("hour_start") < end))
        .select("seq", "hour_start", "hour_dk", "price_area", *PRICE_AMOUNTS)
    )


@job
def sorted_price_pages(
    spark: SparkSession, data_dir: str, *, page_size: int = 10_000
) -> DataFrame:
    """Sort the full history by hour descending and assign each row an index and page offset.

    Area and ``seq`` break ties to keep pagination stable. Unparseable hours sort last.
    """
    prices = read_table(spark, data_dir, "spot_prices").select(
        "seq",
        parse_iso_time(F.col("hour_utc")).alias("hour_start"),
        "price_area",
        "spot_price_eur",
    )
    sort_order = (F.desc_nulls_last("hour_start"), "price_area", "seq")
    page_offset = (F.col("row_pos") - F.col("row_pos") % page_size).alias("page_offset")
    indexed = with_row_index(prices, *sort_order, name="row_pos")
    return indexed.select("seq", "row_pos", page_offset, *prices.columns[1:])


@job
def price_table_append(
    spark: SparkSession, data_dir: str, options: JobOptions = DEFAULTS
) -> DataFrame:
    """Append the fetched prices whose hour and area are not yet in the price table.

    The ``prices`` table is seeded with a copy of the store. The ``origin`` column marks each row
    as ``stored`` or ``fetched``.
    """
    table = Workspace(spark, "price_table_append", options).table(
        "prices", PRICES.key, "hour_utc"
    )
    columns = (*PRICES.key, "hour_dk", *PRICE_AMOUNTS)
    if not table.batches():
        stored = read_table(spark, data_dir, "spot_prices")
        table.append(stored.select(*columns, F.lit("stored").alias("origin")))
    fetched = valid_records(read_table(spark, data_dir, "market_pages"), PRICES)
    deduplicated = first_per_key(fetched, PRICES.key, *ARRIVAL_ORDER)
    table.insert_new(deduplicated.select(*columns, F.lit("fetched").alias("origin")))
    return table.read()


@job
def price_revision_upsert(
    spark: SparkSession, data_dir: str, options: JobOptions = DEFAULTS
) -> DataFrame:
    """Upsert fetched prices into the price table, keeping the provider's latest revision.

    The ``prices`` table is seeded with the store's latest row per key. ``outcome`` marks each row
    as ``kept``, ``inserted`` or ``updated``, and ``previous_eur`` holds the price before an update.
    """
    table = Workspace(spark, "price_revision_upsert", options).upsert_table(
        "prices", PRICES.key
    )
    columns = (*PRICES.key, "hour_dk", *PRICE_AMOUNTS)
    if not table.batches():
        stored = last_per_key(
            read_table(spark, data_dir, "spot_prices"), PRICES.key, "seq"
        )
        audit_defaults = {
            "previous_eur": F.lit(None).cast("double"),
            "outcome": F.lit("kept"),
        }
        table.append(stored.select(*columns).withColumns(audit_defaults))

    fetched = valid_records(read_table(spark, data_dir, "market_pages"), PRICES)
    existing = table.read().select(*PRICES.key, F.struct(*PRICE_AMOUNTS).alias("held"))
    outcome = F.when(F.col("held").isNull(), "inserted").when(
        F.col("held") != F.struct(*PRICE_AMOUNTS), "updated"
    )
    table.append(
        last_per_key(fetched, PRICES.key, *ARRIVAL_ORDER)
        .join(existing, list(PRICES.key), "left")
        .withColumns({"previous_eur": F.col("held.spot_price_eur"), "outcome": outcome})
        .select(*columns, "previous_eur", "outcome")
        .where(F.col("outcome").isNotNull())
    )
    return table.read()


@job
def price_message_encode(
    spark: SparkSession, data_dir: str, options: JobOptions = DEFAULTS
) -> DataFrame:
    """Publish the stored prices as keyed, framed Avro messages and return them hex-encoded.

    Messages are staged in ``outbox`` and each published batch is logged in ``sent``, so a rerun
    publishes only new or unsent messages. Prices that are not finite as 32-bit floats are written
    to ``rejects``.
    """
    workspace = Workspace(spark, "price_message_encode", options)
    outbox = workspace.table("outbox", ["seq"])
    sent_log = workspace.table("sent")
    prices = read_table(spark, data_dir, "spot_prices")
    is_encodable = is_finite(*(F.col(name).cast("float") for name in PRICE_AMOUNTS))
    messages = prices.where(is_encodable).select(
        "seq",
        record_key(*PRICES.key).cast("binary").alias("key"),
        PRICE_RECORDS.as_registered(options)
        .encode(F.struct(*PRICES.columns))
        .alias("value"),
    )
    run_concurrently(
        spark,
        lambda: outbox.insert_new(messages),
        lambda: workspace.table("rejects", ["seq"]).insert_new(
            prices.where(~is_encodable)
        ),
    )
    for batch_id in sorted(set(outbox.batches()) - set(sent_log.batches())):
        workspace.topic(PRICE_RECORDS.topic).send(outbox.read_batch(batch_id), batch_id)
        sent_log.append(
            outbox.read_batch(batch_id).agg(F.count("*").alias("n_messages")), batch_id
        )
    return outbox.read().select(
        "seq",
        F.col("key").cast("string").alias("record_key"),
        F.hex("value").alias("value_hex"),
    )
