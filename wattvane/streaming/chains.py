"""Multi-stage pipelines with one entry point, where each stage reads the previous stage's output.

Each stage processes all available data before the next one starts, so schedule these jobs instead
of setting ``every``. They are safe to interrupt at any point and rerun.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattvane.functions.numbers import finite_or_null
from wattvane.functions.text import record_key
from wattvane.functions.times import utc_date
from wattvane.jobs import Workspace, job
from wattvane.operators.dedup import first_per_key
from wattvane.options import DEFAULTS, JobOptions
from wattvane.plans.forecasts.catalogue import parse_listing_features
from wattvane.plans.forecasts.downloads import forecast_download_queue
from wattvane.plans.market.datasets import PRICE_AMOUNTS, PRICES
from wattvane.plans.market.records import (
    ARRIVAL_ORDER,
    invalid_records,
    matches_dataset_filter,
    is_valid,
    parse_page_records,
)
from wattvane.plans.models.linear import score, train_and_save
from wattvane.plans.models.observed import (
    PARAMETER_TO_FEATURE,
    store_training_rows,
    training_rows,
)
from wattvane.plans.observations.snapshots import zone_weather_at
from wattvane.plans.topics.formats import FORECAST_URLS, PRICE_RECORDS
from wattvane.session import cached, run_concurrently
from wattvane.sinks.tables import Table
from wattvane.sources.tables import read_table
from wattvane.sources.topics import stream_messages
from wattvane.streaming import records
from wattvane.streaming.forecasts import log_releases
from wattvane.streaming.history import History, append_polls
from wattvane.streaming.runner import run_in_order, run_stream


@job
def price_pages_to_store(
    spark: SparkSession, data_dir: str, options: JobOptions = DEFAULTS
) -> DataFrame:
    """Publish fetched prices to the price topic and consume them into a copy of the price store.

    Publishes the first valid record per hour and main area, skipping keys already in the store.
    The ``published``, ``failed_pages`` and ``rejects`` tables are written under ``publisher``. The
    copy is ``spot_prices.parquet``, so price analyses can use the output directory as ``data_dir``.
    """
    workspace = _create_workspace(spark, "price_pages_to_store", options)
    price_store = History(
        workspace, data_dir, "spot_prices", PRICES.key, prune_by="hour_utc"
    )
    publisher_workspace = workspace.subfolder("publisher")
    published_table = publisher_workspace.table(
        "published", PRICES.key, prune_by="hour_utc"
    )
    _publish_prices(publisher_workspace, data_dir, published_table, price_store.table)

    message_order = ("appended_at", "partition_no", "msg_offset")
    fields = [
        F.col("record")[field.source].alias(field.column) for field in PRICES.fields
    ]
    amount_cols = {name: F.col(name).cast("double") for name in PRICE_AMOUNTS}

    def consume_batch(prices: DataFrame, batch_id: int) -> None:
        with cached(prices):
            # Records carry no fetch time. Fall back to the broker timestamp for other producers.
            fetch_times = published_table.matching(prices, PRICES.key).select(
                *PRICES.key, "fetched_at"
            )
            timestamped_df = prices.join(
                fetch_times, list(PRICES.key), "left"
            ).withColumn("received_at", F.coalesce("fetched_at", "appended_at"))
            price_store.extend(
                timestamped_df.withColumns(amount_cols),
                message_order,
                "fetched",
                batch_id,
            )

    decoded_df = (
        stream_messages(
            spark, data_dir, publisher_workspace.as_consumer(), PRICE_RECORDS.topic
        )
        .withColumn("record", PRICE_RECORDS.as_registered(options).decode("msg_value"))
        .where(F.col("record").isNotNull())
    )
    run_stream(
        workspace.subfolder("consumer"),
        decoded_df.select(*message_order, *fields),
        consume_batch,
    )
    return price_store.table.read()


def _publish_prices(
    workspace: Workspace, data_dir: str, published_table: Table, price_store: Table
) -> None:
    topic = workspace.topic(PRICE_RECORDS.topic, PRICE_RECORDS.schema_id)
    amount_cols = {
        name: finite_or_null(F.col(name).cast("float")) for name in PRICE_AMOUNTS
    }

    def publish_batch(pages: DataFrame, batch_id: int) -> None:
        parsed_df = parse_page_records(pages, PRICES, "fetched_at").withColumns(
            amount_cols
        )
        valid_df = parsed_df.where(
            is_valid(PRICES) & matches_dataset_filter(PRICES)
        ).drop("fetch_id", "page_problem")
        failed_pages = parsed_df.select("page_id", "fetch_id", "page_problem").dropna()
        with cached(parsed_df):
            deduped_df = price_store.unseen(
                first_per_key(valid_df, PRICES.key, *ARRIVAL_ORDER)
            )
            new_prices = published_table.insert_new(
                deduped_df, batch_id, first_by="page_id"
            )
            run_concurrently(
                workspace.spark,
                lambda: topic.publish(
                    new_prices, record_key(*PRICES.key), records.spot_price(), batch_id
                ),
                lambda: workspace.table("rejects").append(
                    invalid_records(parsed_df, PRICES), batch_id
                ),
                lambda: workspace.table("failed_pages").append(failed_pages, batch_id),
            )

    run_in_order(workspace, data_dir, ["market_pages"], publish_batch)


@job
def forecast_catalog_to_queue(
    spark: SparkSession, data_dir: str, options: JobOptions = DEFAULTS
) -> DataFrame:
    """Publish released file URLs, then consume that topic into the queue of pending downloads.

    Each file name is published once, using its first feature that conforms to the topic schema.
    Invalid features of released listings go to ``rejects`` with the fields that failed validation.
    """
    workspace = _create_workspace(spark, "forecast_catalog_to_queue", options)
    url_table = workspace.table("addresses", ["file_name"], prune_by="file_name")
    topic = workspace.topic(FORECAST_URLS.topic, FORECAST_URLS.schema_id)
    is_valid_feature = F.col("missing_fields") == ""

    def publish_batch(listings: DataFrame, batch_id: int) -> None:
        with cached(
            parse_listing_features(
                log_releases(listings, workspace, batch_id), strict=True
            )
        ) as features:
            deduped_df = first_per_key(
                features.where(is_valid_feature),
                url_table.key,
                "listing_id",
                "feature_pos",
            )
            new_urls = url_table.insert_new(deduped_df, batch_id, first_by="listing_id")
            run_concurrently(
                spark,
                lambda: topic.publish(
                    new_urls, F.col("file_name"), records.forecast_address(), batch_id
                ),
                lambda: workspace.table("rejects").append(
                    features.where(~is_valid_feature), batch_id
                ),
            )

    run_in_order(workspace, data_dir, ["forecast_listings"], publish_batch)
    return forecast_download_queue(spark, data_dir, workspace.as_consumer())


@job
def polls_to_price_predictions(
    spark: SparkSession, data_dir: str, options: JobOptions = DEFAULTS
) -> DataFrame:
    """Append polls to the history, train the price model on it, and predict prices for each poll.

    Updates ``observations.parquet``, ``training_rows`` and ``predictions``, and saves a version of
    ``model`` that ``stream_price_prediction`` can also use. A zone's weather is the mean of its
    stations' latest published readings as of the poll time.
    """
    workspace = _create_workspace(spark, "polls_to_price_predictions", options)
    history = append_polls(workspace, data_dir)
    stations = read_table(spark, data_dir, "stations")
    training_df = training_rows(
        history, stations, read_table(spark, data_dir, "spot_prices")
    )
    model = (
        workspace.models().load()
        if train_and_save(store_training_rows(training_df, workspace), workspace)
        else None
    )

    polls = read_table(spark, data_dir, "observation_replies")
    weather = zone_weather_at(polls, history, stations, list(PARAMETER_TO_FEATURE))
    predictions = score(model, weather.withColumnsRenamed(PARAMETER_TO_FEATURE))
    return workspace.current_table("predictions", period=utc_date("polled_at")).replace(
        predictions
    )


def _create_workspace(
    spark: SparkSession, job_name: str, options: JobOptions
) -> Workspace:
    if options.every:
        raise ValueError(
            f"{job_name} runs its stages once each; schedule it instead of setting every"
        )
    return Workspace(spark, job_name, options)
