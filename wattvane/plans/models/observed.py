"""Join observed weather to spot prices by zone for model training and correlation analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattvane.functions.times import HOUR, shift, utc_date
from wattvane.jobs import Workspace, job
from wattvane.options import DEFAULTS, JobOptions
from wattvane.plans.market.price_store import hourly_prices
from wattvane.plans.models.features import FEATURES
from wattvane.plans.models.linear import train_and_describe
from wattvane.plans.observations.summaries import hourly_zone_means
from wattvane.sources.tables import read_table

# Maps observation parameters to the price model's feature names.
PARAMETER_TO_FEATURE = {
    "temp_dry": "temperature",
    "wind_speed": "wind",
    "sunshine": "sunshine",
    "rain": "rain",
}

_AREA_HOUR_KEY = ["price_area", "hour_start"]


def _area_weather(
    observations: DataFrame, stations: DataFrame, parameters: Sequence[str]
) -> DataFrame:
    hourly_means = hourly_zone_means(observations, stations, parameters)
    return hourly_means.select(
        F.col("energy_grid").alias("price_area"), "hour_start", *parameters
    )


def training_rows(
    observations: DataFrame, stations: DataFrame, spot_prices: DataFrame
) -> DataFrame:
    """Join hourly zone weather to prices and rename the parameters to their feature names."""
    weather = _area_weather(observations, stations, list(PARAMETER_TO_FEATURE))
    joined = weather.join(hourly_prices(spot_prices), _AREA_HOUR_KEY)
    return joined.withColumnsRenamed(PARAMETER_TO_FEATURE)


def store_training_rows(df: DataFrame, workspace: Workspace) -> DataFrame:
    """Refresh the ``training_rows`` table and return its contents."""
    return workspace.current_table(
        "training_rows", period=utc_date("hour_start")
    ).replace(df)


def _read_input_tables(
    spark: SparkSession, data_dir: str, *extra_tables: str
) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("observations", "stations", *extra_tables)
    ]


@job
def weather_price_features(
    spark: SparkSession, data_dir: str, options: JobOptions = DEFAULTS
) -> DataFrame:
    """Join hourly zone weather to prices, using the price model's column names.

    Refreshes the ``training_rows`` table, which ``train_price_model`` can read directly.
    """
    workspace = Workspace(spark, "weather_price_features", options)
    return store_training_rows(
        training_rows(*_read_input_tables(spark, data_dir, "spot_prices")), workspace
    )


@job
def observed_weather_price_model(
    spark: SparkSession, data_dir: str, options: JobOptions = DEFAULTS
) -> DataFrame:
    """Train and save the linear price model directly from station readings and stored prices.

    The saved model uses the standard feature names, so ``stream_price_prediction`` can score with
    it. The returned terms are named after their source observation parameters.
    """
    workspace = Workspace(spark, "observed_weather_price_model", options)
    terms = train_and_describe(
        training_rows(*_read_input_tables(spark, data_dir, "spot_prices")),
        workspace,
        FEATURES,
    )
    return terms.replace(
        list(PARAMETER_TO_FEATURE.values()), list(PARAMETER_TO_FEATURE), "term"
    )


@job
def weather_price_correlation(
    spark: SparkSession,
    data_dir: str,
    *,
    parameters: Sequence[str] = ("temp_dry", "wind_speed", "cloud_cover", "humidity"),
    max_lag_hours: int = 24,
) -> DataFrame:
    """Correlate each weather parameter with the zone's price 0 to ``max_lag_hours`` hours later.

    Lags with fewer than three pairs are dropped. Correlation is null if either series is constant.
    """
    pairs = (
        _area_weather(*_read_input_tables(spark, data_dir), parameters)
        .withColumn("lag_hours", F.explode(F.sequence(F.lit(0), F.lit(max_lag_hours))))
        .withColumn("hour_start", shift("hour_start", HOUR, F.col("lag_hours")))
        .join(hourly_prices(read_table(spark, data_dir, "spot_prices")), _AREA_HOUR_KEY)
        .unpivot(
            ["price_area", "lag_hours", "price"],
            list(parameters),
            "parameter_id",
            "value",
        )
        .where(F.col("value").isNotNull())
    )
    has_variance = (F.min("value") < F.max("value")) & (F.min("price") < F.max("price"))
    stddev_product = F.stddev_pop("value") * F.stddev_pop("price")
    pearson = F.try_divide(F.covar_pop("value", "price"), stddev_product)
    return (
        pairs.groupBy("price_area", "parameter_id", "lag_hours")
        .agg(
            F.count("*").alias("n_pairs"),
            F.when(has_variance, pearson).alias("correlation"),
        )
        .where(F.col("n_pairs") >= 3)
    )
