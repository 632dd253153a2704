"""Streaming jobs that produce station records and zone means for each live weather poll.

A poll usually arrives in one micro-batch. Late responses are merged into that poll's stored state,
and the records they change are republished.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattvane.functions.text import record_key
from wattvane.functions.times import iso_seconds, format_utc_hour
from wattvane.functions.weather import MEASURES
from wattvane.jobs import Workspace, job
from wattvane.options import DEFAULTS, JobOptions
from wattvane.plans.observations.polls import (
    STATION_POLL_KEY,
    validate_poll_records,
    feature_states,
    fold_states,
    poll_values,
    filter_publishable,
    rejected,
)
from wattvane.plans.zones import with_zone, zone_means
from wattvane.session import cached, run_concurrently
from wattvane.sources.tables import read_table, stream_table
from wattvane.streaming import records
from wattvane.streaming.runner import run_stream


@job
def live_station_records(
    spark: SparkSession, data_dir: str, options: JobOptions = DEFAULTS
) -> DataFrame:
    """Publish one complete record per station and poll to the ``station_observations`` topic.

    Incomplete records and unknown stations are held in ``rejects`` until a late response
    completes them. A record is republished only if a late response changes it.
    """
    workspace = Workspace(spark, "live_station_records", options)
    state_table = workspace.upsert_table(
        "poll_states", STATION_POLL_KEY, prune_by="polled_at"
    )
    topic = workspace.topic("station_observations")
    rejects_table = workspace.current_table(
        "rejects", STATION_POLL_KEY, format_utc_hour("polled_at")
    )

    def validate(poll_states: DataFrame) -> DataFrame:
        return validate_poll_records(
            poll_states, read_table(spark, data_dir, "stations")
        )

    def publish_batch(features: DataFrame, batch_id: int) -> None:
        merged_states = state_table.merge(features, fold_states, batch_id)
        validated_df = validate(merged_states)
        record = records.station_observation()
        changed_df = filter_publishable(validated_df)
        if batch_id > 0:
            previous_states = state_table.matching(
                merged_states, STATION_POLL_KEY, among=F.col("batch") < batch_id
            )
            changed_df = changed_df.subtract(
                filter_publishable(validate(previous_states))
            )
        run_concurrently(
            spark,
            lambda: topic.publish(changed_df, F.col("record_key"), record, batch_id),
            lambda: rejects_table.upsert(rejected(validated_df), judged=merged_states),
        )

    responses = stream_table(spark, data_dir, "observation_replies", options)
    run_stream(workspace, feature_states(responses), publish_batch)
    return filter_publishable(validate(state_table.read()))


@job
def live_zone_averages(
    spark: SparkSession, data_dir: str, options: JobOptions = DEFAULTS
) -> DataFrame:
    """Maintain each zone's mean weather per poll in ``zone_means``, including incomplete stations.

    Rows where all five means are non-null are published to the ``zone_observations`` topic.
    """
    workspace = Workspace(spark, "live_zone_averages", options)
    state_table = workspace.upsert_table(
        "poll_states", STATION_POLL_KEY, prune_by="polled_at"
    )
    zone_table = workspace.current_table(
        "zone_means", ["polled_at", "energy_grid"], format_utc_hour("polled_at")
    )
    topic = workspace.topic("zone_observations")
    message_key = record_key("energy_grid", iso_seconds("polled_at")).alias(
        "record_key"
    )

    def publish_batch(features: DataFrame, batch_id: int) -> None:
        state_table.merge(features, fold_states, batch_id)
        polls = poll_values(state_table.groups_touched_by(batch_id, ["polled_at"]))
        polls_with_zone = with_zone(polls, read_table(spark, data_dir, "stations"))
        means = zone_means(polls_with_zone, ["polled_at"], MEASURES)
        with cached(
            means.select(*zone_table.key, message_key, "n_stations", *MEASURES)
        ) as updates:
            zone_table.upsert(updates)
            topic.publish(
                updates.dropna(),
                message_key,
                records.zone_weather("polled_at"),
                batch_id,
            )

    responses = stream_table(spark, data_dir, "observation_replies", options)
    run_stream(workspace, feature_states(responses), publish_batch)
    return zone_table.read()
