"""Data quality checks for the price store, and reconciliation with the price topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattvane.functions.evaluation import with_columns_no_pushdown
from wattvane.functions.numbers import is_finite
from wattvane.functions.times import parse_iso_time, wall_clock
from wattvane.jobs import job
from wattvane.operators.dedup import first_per_key
from wattvane.options import DEFAULTS, JobOptions
from wattvane.plans.market.datasets import MARKET_TIME_ZONE, PRICE_AMOUNTS, PRICES
from wattvane.plans.topics.formats import PRICE_RECORDS
from wattvane.sources.tables import read_table
from wattvane.sources.topics import read_messages


@job
def price_store_audit(
    spark: SparkSession, data_dir: str, *, time_zone: str = MARKET_TIME_ZONE
) -> DataFrame:
    """Count, per area, the stored rows that analyses exclude and the hours with inconsistent data.

    Rows may have an unparseable hour, a non-finite price, or a local hour that does not match the
    UTC hour. A revised hour has multiple distinct finite euro prices; analyses use the first.
    """
    parsed_times = {
        name: parse_iso_time(F.col(name)) for name in ("hour_utc", "hour_dk")
    }
    local_hour_matches = wall_clock("hour_dk").eqNullSafe(
        wall_clock("hour_utc", time_zone)
    )
    finite_price = F.when(is_finite("spot_price_eur"), F.col("spot_price_eur"))
    hourly_stats = (
        with_columns_no_pushdown(
            read_table(spark, data_dir, "spot_prices"), parsed_times
        )
        .groupBy("price_area", "hour_utc")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(~is_finite(*PRICE_AMOUNTS)).alias("n_not_finite"),
            F.count_if(~local_hour_matches).alias("n_wrong_local_hour"),
            (F.min(finite_price) < F.max(finite_price)).alias("revised"),
        )
    )
    has_valid_hour = F.col("hour_utc").isNotNull()
    return hourly_stats.groupBy("price_area").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum(F.when(has_valid_hour, 0).otherwise(F.col("n_rows"))).alias(
            "n_unreadable"
        ),
        F.sum("n_not_finite").alias("n_not_finite"),
        F.sum(F.col("n_wrong_local_hour") * has_valid_hour.cast("int")).alias(
            "n_wrong_local_hour"
        ),
        F.count_if(has_valid_hour).alias("n_hours"),
        F.count_if(has_valid_hour & F.col("revised")).alias("n_revised_hours"),
    )


@job
def price_topic_reconcile(
    spark: SparkSession, data_dir: str, options: JobOptions = DEFAULTS
) -> DataFrame:
    """Reconcile the price topic with the store and list the mismatches by hour and area.

    A key is ``unpublished``, ``unstored``, or ``different`` in its first euro price. Prices are
    compared as 32-bit floats to match the precision of the messages.
    """
    arrival_order = ("appended_at", "partition_no", "msg_offset")
    messages = (
        read_messages(spark, data_dir, options, PRICE_RECORDS.topic)
        .withColumn("record", PRICE_RECORDS.as_registered(options).decode("msg_value"))
        .where(F.col("record").isNotNull())
        .select(
            F.col("record.HourUTC").alias("hour_utc"),
            F.col("record.PriceArea").alias("price_area"),
            F.col("record.SpotPriceEUR").alias("published_eur"),
            *arrival_order,
        )
    )
    stored = read_table(spark, data_dir, "spot_prices").select(
        *PRICES.key, F.col("spot_price_eur").cast("float").alias("stored_eur"), "seq"
    )
    finding = (
        F.when(F.col("published_eur").isNull(), "unpublished")
        .when(F.col("stored_eur").isNull(), "unstored")
        .when(F.col("stored_eur") != F.col("published_eur"), "different")
    )
    return (
        first_per_key(stored, PRICES.key, "seq")
        .join(
            first_per_key(messages, PRICES.key, *arrival_order),
            list(PRICES.key),
            "full",
        )
        .select(*PRICES.key, finding.alias("finding"), "stored_eur", "published_eur")
        .where(F.col("finding").isNotNull())
    )
