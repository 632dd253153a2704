"""Data quality checks for readings and sensors that would distort zone means."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattvane.functions.numbers import is_finite
from wattvane.functions.times import HOUR, SECOND, elapsed, to_micros, utc_date
from wattvane.jobs import job
from wattvane.operators.nearest import knn_self_join
from wattvane.operators.ranking import exact_median
from wattvane.operators.series import with_adjacent_rows
from wattvane.plans.observations.readings import READING_KEY, current_readings
from wattvane.plans.zones import with_zone
from wattvane.sources.tables import read_table
from wattvane.storage import materialize


@job
def observation_spike_flags(
    spark: SparkSession,
    data_dir: str,
    *,
    parameters: Sequence[str] = ("temp_dry", "wind_speed"),
    min_jump: float = 15.0,
    max_gap: timedelta = 2 * HOUR,
) -> DataFrame:
    """Find readings more than ``min_jump`` above both adjacent readings, or as far below both.

    A reading is only checked if the previous and next readings are both within ``max_gap``.
    """
    readings = current_readings(read_table(spark, data_dir, "observations"), parameters)
    with_adjacent = with_adjacent_rows(
        readings, ["station_id", "parameter_id"], "observed", "reading"
    )
    gaps = elapsed("previous.observed", "observed"), elapsed(
        "observed", "next.observed"
    )
    deltas = [
        F.col("reading") - F.col(f"{side}.reading") for side in ("previous", "next")
    ]
    return (
        with_adjacent.where(F.col("previous").isNotNull() & F.col("next").isNotNull())
        .where(F.greatest(*gaps) <= to_micros(max_gap))
        .where((F.least(*deltas) > min_jump) | (F.greatest(*deltas) < -min_jump))
        .select(
            *READING_KEY,
            "reading",
            F.col("previous.reading").alias("previous_reading"),
            F.col("next.reading").alias("next_reading"),
        )
    )


@job
def neighbour_temperature_check(
    spark: SparkSession, data_dir: str, *, neighbours: int = 3
) -> DataFrame:
    """Compare each station's daily median temperature with the mean of its neighbours' medians.

    A persistent difference indicates sensor drift. Neighbours are the nearest stations with any
    temperature readings, and they stay fixed even on days when they report no data.
    """
    stations = read_table(spark, data_dir, "stations").select(
        "station_id", "lat", "lon"
    )
    stations = stations.where(is_finite("lat", "lon"))
    readings = (
        current_readings(read_table(spark, data_dir, "observations"), ["temp_dry"])
        .join(stations, "station_id", "left_semi")
        .withColumn("obs_date", utc_date("observed"))
    )
    medians = materialize(
        exact_median(readings, ["station_id", "obs_date"], "reading", "observed")
    )
    reporting_stations = stations.join(medians, "station_id", "left_semi")
    neighbour_pairs = knn_self_join(reporting_stations, "station_id", neighbours)
    neighbour_medians = medians.withColumnsRenamed(
        {"station_id": "neighbour", "median": "their_median"}
    )
    return (
        medians.join(neighbour_pairs, "station_id", "left")
        .join(neighbour_medians, ["neighbour", "obs_date"], "left")
        .groupBy("station_id", "obs_date", F.col("median").alias("median_temp"))
        .agg(
            F.count("their_median").alias("n_neighbours"),
            F.avg("their_median").alias("neighbour_temp"),
        )
    )


@job
def approx_observation_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the latency from observation to first publication, in seconds.

    The quantiles per zone and parameter show how long a consumer has to wait for a nearly complete
    window. Their relative rank error is at most 1/10,000; the count and maximum are exact.
    """
    delays = (
        read_table(spark, data_dir, "observations")
        .groupBy(*READING_KEY)
        .agg(elapsed("observed", F.min("created"), SECOND).alias("delay"))
    )
    quantiles = F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy=10_000)
    return (
        with_zone(delays, read_table(spark, data_dir, "stations"))
        .groupBy("energy_grid", "parameter_id")
        .agg(
            F.count("*").alias("n_readings"),
            F.max("delay").alias("max_delay"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(("p50", "p90", "p99"))
            ),
        )
    )
