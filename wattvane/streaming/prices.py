"""Streaming jobs that publish the price feed, load its topic into a table, and predict prices."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattvane.functions.json_values import with_parsed_json
from wattvane.functions.numbers import decimal_comma
from wattvane.functions.text import record_key, try_decode_utf8
from wattvane.jobs import Workspace, job
from wattvane.operators.dedup import first_per_key
from wattvane.options import DEFAULTS, JobOptions
from wattvane.plans.market.datasets import PRICE_AMOUNTS, PRICES
from wattvane.plans.models.features import FEATURES, read_training
from wattvane.plans.models.linear import score, train_and_save
from wattvane.plans.topics.formats import PRICE_RECORDS
from wattvane.session import cached, run_concurrently
from wattvane.sinks.models import ModelStore
from wattvane.sources.topics import stream_messages
from wattvane.streaming.records import spot_price
from wattvane.streaming.runner import run_in_order, run_stream

WEATHER_TOPIC = "weather_features"

_MESSAGE_POSITION_COLUMNS = ["partition_no", "msg_offset"]


@job
def stream_price_dedup(
    spark: SparkSession, data_dir: str, options: JobOptions = DEFAULTS
) -> DataFrame:
    """Deduplicate the price feed by hour and area, publishing the first record for each key.

    Historical data arrives newest week first, so a watermark would drop it. Keys are tracked in the
    ``first_prices`` table instead, and each batch scans only its own range of hours.
    """
    workspace = Workspace(spark, "stream_price_dedup", options)
    dedup_table = workspace.table("first_prices", PRICES.key, prune_by="hour_utc")
    topic = workspace.topic(PRICE_RECORDS.topic, PRICE_RECORDS.schema_id)
    message_key = record_key(*PRICES.key).alias("record_key")

    def publish_batch(prices: DataFrame, batch_id: int) -> None:
        deduped_df = first_per_key(
            prices.select("seq", *PRICES.columns), PRICES.key, "seq"
        )
        new_prices = dedup_table.insert_new(deduped_df, batch_id, first_by="seq")
        topic.publish(new_prices, message_key, spot_price(), batch_id)

    run_in_order(workspace, data_dir, ["spot_prices"], publish_batch)
    return dedup_table.read().select(
        *PRICES.key, message_key, "seq", "hour_dk", *PRICE_AMOUNTS
    )


@job
def price_topic_to_table(
    spark: SparkSession, data_dir: str, options: JobOptions = DEFAULTS
) -> DataFrame:
    """Decode the price topic from the earliest offset into ``prices``, one row per message.

    Null values are skipped. Values that are not exactly one price record go to ``undecodable``.
    """
    workspace = Workspace(spark, "price_topic_to_table", options)
    price_table = workspace.table(
        "prices", _MESSAGE_POSITION_COLUMNS, prune_by="appended_at"
    )
    dead_letter_table = workspace.table(
        "undecodable", _MESSAGE_POSITION_COLUMNS, prune_by="appended_at"
    )
    record = F.col("record")
    fields = [record[field.source].alias(field.column) for field in PRICES.fields]

    def write_batch(messages: DataFrame, batch_id: int) -> None:
        valid_df = messages.where(record.isNotNull()).select(
            *_MESSAGE_POSITION_COLUMNS, "appended_at", *fields
        )
        invalid_df = messages.where(record.isNull()).drop("record")
        with cached(messages):
            run_concurrently(
                spark,
                lambda: price_table.insert_new(
                    valid_df.dropDuplicates(_MESSAGE_POSITION_COLUMNS), batch_id
                ),
                lambda: dead_letter_table.insert_new(
                    invalid_df.dropDuplicates(_MESSAGE_POSITION_COLUMNS), batch_id
                ),
            )

    decoded_df = (
        stream_messages(spark, data_dir, options, PRICE_RECORDS.topic)
        .where(F.col("msg_value").isNotNull())
        .withColumn("record", PRICE_RECORDS.as_registered(options).decode("msg_value"))
        .withColumn("msg_value", F.when(record.isNull(), F.col("msg_value")))
    )
    run_stream(
        workspace,
        decoded_df.select(
            *_MESSAGE_POSITION_COLUMNS, "appended_at", "record", "msg_value"
        ),
        write_batch,
    )
    return price_table.read().drop("appended_at")


@job
def stream_price_prediction(
    spark: SparkSession,
    data_dir: str,
    options: JobOptions = DEFAULTS,
    *,
    model_dir: str | None = None,
    sink: Literal["table", "topic", "console"] = "table",
) -> DataFrame:
    """Predict a price for every valid JSON message on the weather topic.

    Uses the latest model in ``model_dir``. If that is unset, the job trains a model on first start
    and reuses it across restarts. Predictions always go to the ``predictions`` table. Depending on
    ``sink``, they also go to the ``price_predictions`` topic or to the console as JSON lines.
    """
    if sink not in ("table", "topic", "console"):
        raise ValueError(f"unknown sink {sink!r}")
    workspace = Workspace(spark, "stream_price_prediction", options)
    if model_dir is None:
        training_workspace = workspace.subfolder("training")
        model_store = training_workspace.models()
        if not model_store.versions():
            train_and_save(read_training(spark, data_dir), training_workspace)
    else:
        model_store = ModelStore(spark, model_dir)
        if not model_store.versions():
            raise FileNotFoundError(f"no saved model in {model_dir}")
    model = model_store.load()
    prediction_table = workspace.table(
        "predictions", _MESSAGE_POSITION_COLUMNS, prune_by="appended_at"
    )

    def predict_batch(messages: DataFrame, batch_id: int) -> None:
        new_predictions = prediction_table.insert_new(
            score(model, messages.distinct()), batch_id
        )
        if sink == "topic":
            record = F.struct(*FEATURES, "prediction")
            workspace.topic("price_predictions").publish(
                new_predictions,
                record_key(*_MESSAGE_POSITION_COLUMNS),
                record,
                batch_id,
            )
        elif sink == "console":
            for (line,) in new_predictions.select(
                F.to_json(F.struct("*"))
            ).toLocalIterator():
                print(line)

    messages = stream_messages(spark, data_dir, options, WEATHER_TOPIC)
    run_stream(workspace, _parse_weather_features(messages), predict_batch)
    return prediction_table.read().drop("appended_at")


def _parse_weather_features(messages: DataFrame) -> DataFrame:
    """Parse each message's features from JSON strings or numbers; invalid values become null."""
    schema = ", ".join(f"{name.title()} STRING" for name in FEATURES)
    feature_cols = (
        decimal_comma(F.col("document")[name.title()]).alias(name) for name in FEATURES
    )
    parsed_df = with_parsed_json(messages, try_decode_utf8("msg_value"), schema)
    return parsed_df.select(*_MESSAGE_POSITION_COLUMNS, "appended_at", *feature_cols)
