"""Test query plan optimizations for large tables: predicate pushdown, pruning and skew handling."""

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import TABLE_JOBS, append_rows
from tests.worked_example import OLD_RUN, make_download_row, write_tables
from wattvane.functions.times import HOUR
from wattvane.operators import joins
from wattvane.operators.series import with_adjacent_rows
from wattvane.plans.forecasts.grids import LAYERS
from wattvane.plans.forecasts.sampling import sample_grid_points, station_forecasts
from wattvane.sinks.tables import Table, UpsertTable
from wattvane.sources.tables import read_table


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_formatted_plan(df: DataFrame) -> str:
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


def get_shuffled_columns(plan: str) -> list[set[str]]:
    """Return the input column names of each shuffle in a formatted plan."""
    inputs = re.findall(r"\) Exchange\nInput .*", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


def largest_partition_fraction(df: DataFrame) -> float:
    sizes = (
        df.select(F.spark_partition_id().alias("task")).toPandas().task.value_counts()
    )
    return sizes.max() / sizes.sum()


@pytest.fixture
def as_if_large(spark):
    """Configure Spark to plan queries on small tables as it would on large ones."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    for conf_key, value in settings.items():
        spark.conf.set(conf_key, value)
    yield
    for conf_key in settings:
        spark.conf.unset(conf_key)


@pytest.fixture
def written(monkeypatch) -> dict[str, str]:
    """Capture the formatted plan of the latest append to each table, keyed by table name."""
    plans, original_append = {}, Table.append

    def spy_append(table: Table, df: DataFrame, batch: int | None = None) -> DataFrame:
        plans[Path(table.path).name] = get_formatted_plan(df)
        return original_append(table, df, batch)

    monkeypatch.setattr(Table, "append", spy_append)
    return plans


@pytest.mark.parametrize(
    ("name", "pushed", "unread"),
    [
        ("hourly_zone_weather", "In(parameter_id", "created"),
        ("area_time_filter", "GreaterThanOrEqual(hour_utc,2024-10-21)", "received_at"),
        ("production_forecast_error", "EqualTo(dataset,production)", "window_start"),
        ("forecast_run_spread", "EqualTo(http_status,200)", "file_name"),
        ("latest_model_run", "EqualTo(topic,forecast_urls)", "msg_offset"),
    ],
)
def test_predicate_pushdown_and_column_pruning(
    spark, as_if_large, sample_dir, name, pushed, unread
):
    plan = get_final_plan(TABLE_JOBS[name](spark, sample_dir))
    assert pushed in plan
    assert unread not in "".join(re.findall(r"ReadSchema: \S+", plan))
    assert "Python" not in plan


@pytest.mark.parametrize(
    "name", ["observation_flatten", "ingest_counts", "station_positions"]
)
def test_json_body_is_parsed_once(spark, sample_dir, name):
    assert get_final_plan(TABLE_JOBS[name](spark, sample_dir)).count("parseJson") == 1


def test_lookup_join_splits_skewed_key(spark, as_if_large):
    skewed_key = F.when(F.col("id") % 4 > 0, 0).otherwise(F.col("id") % 1000)
    df = spark.range(80_000, numPartitions=8).select(
        skewed_key.alias("key"), F.xxhash64("id").alias("x")
    )
    joined_df = joins.lookup_join(df, df.groupBy("key").count(), ["key"])
    assert (
        largest_partition_fraction(joined_df.where(F.col("x") != F.col("count"))) < 0.25
    )


def test_adjacent_rows_splits_skewed_series(spark, as_if_large):
    skewed_df = spark.range(200_000).select(
        F.lit("hot").alias("key"), F.timestamp_micros("id").alias("t")
    )
    assert (
        largest_partition_fraction(
            with_adjacent_rows(skewed_df, ["key"], "t").where("next IS NOT NULL")
        )
        < 0.25
    )


@pytest.mark.parametrize(
    ("limit", "strategy"), [(10, "BroadcastHashJoin"), (9, "SortMergeJoin")]
)
def test_broadcast_if_small_respects_row_limit(spark, monkeypatch, limit, strategy):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
    assert strategy in get_final_plan(
        spark.range(99).join(joins.broadcast_if_small(spark.range(10)), "id")
    )


def test_table_lookup_skips_batches_outside_key_range(spark, tmp_path):
    table = Table(spark, str(tmp_path), key=["id"], prune_by="id")
    for start in (0, 1000):
        table.append(spark.range(start, start + 1000, numPartitions=1))
    # Deliberately corrupt the first batch's data pages, leaving only its Parquet footer readable.
    (file,) = (tmp_path / "batch=0").glob("*.parquet")
    file.write_bytes(b"PAR1" + b"\xff" * 500 + file.read_bytes()[504:])
    (file.parent / f".{file.name}.crc").unlink()

    assert table.insert_new(spark.range(1990, 2010)).count() == 10
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        table.read().collect()


def test_upsert_table_scans_first_batch_in_disjoint_key_ranges(
    spark, as_if_large, tmp_path
):
    table = UpsertTable(spark, str(tmp_path), key=["id"], prune_by="id")
    table.append(spark.range(300).withColumn("v", F.lit(0)))
    table.append(spark.range(100, 200).withColumn("v", F.lit(1)))

    scans = re.findall(
        r"\(batch#\d+ = 0\)\], PushedFilters: \[(.*?)\]", get_final_plan(table.read())
    )

    assert len(scans) == 2
    assert any(
        "GreaterThanOrEqual(id,100), LessThanOrEqual(id,199)" in scan for scan in scans
    )
    assert any(
        re.search(r"LessThan\(id,100\).*GreaterThan\(id,199\)", scan) for scan in scans
    )


def test_history_merge_caches_parsed_lines_without_raw_text(
    spark, written, awkward_dir
):
    TABLE_JOBS["history_observation_merge"](spark, awkward_dir)

    for name in ("observations", "bad_lines", "bad_archives"):
        cached_columns = re.findall(
            r"InMemoryRelation\nArguments: \[(.*?)\]", written[name]
        )
        assert cached_columns and not any(
            "text#" in columns for columns in cached_columns
        )


def test_grid_sampling_does_not_shuffle_unsampled_values(spark, as_if_large, tmp_path):
    cells = [float(i) for i in range(50_000)]
    grid = {"lats": cells, "lons": cells, "layers": [(LAYERS["wind_speed"], cells)]}
    files = [{"download_id": i, "http_status": 200, **grid} for i in range(3)]
    append_rows(tmp_path, "forecast_files", files)
    append_rows(
        tmp_path,
        "stations",
        [{"grid_lat": coord, "grid_lon": coord} for coord in (7, 49_999)],
    )
    tables = (
        read_table(spark, str(tmp_path), name)
        for name in ("forecast_files", "stations")
    )

    samples_df = sample_grid_points(*tables, ["wind_speed"])

    assert (
        sorted(row.wind_speed for row in samples_df.collect()) == [7] * 3 + [49_999] * 3
    )
    assert not re.search("hashpartitioning|Generate", get_final_plan(samples_df))


def test_forecast_pipeline_prunes_raw_grid_arrays_and_shuffles_samples_once(
    spark, as_if_large, written, example_dir
):
    TABLE_JOBS["forecast_catalog_to_zones"](spark, example_dir)

    shuffles = get_shuffled_columns(written["station_forecasts"])

    assert not any(columns & {"layers", "lats", "lons"} for columns in shuffles)
    assert (
        sum("model_run" in columns and "grid" not in columns for columns in shuffles)
        == 1
    )


def test_released_listing_features_are_not_shuffled(spark, written, example_dir):
    TABLE_JOBS["forecast_catalog_to_zones"](spark, example_dir)

    shuffles = get_shuffled_columns(written["released_files"])

    assert shuffles and not any("file_name" in columns for columns in shuffles)


def test_grid_point_with_many_stations_is_split_across_partitions(
    spark, as_if_large, tmp_path
):
    runs = [
        make_download_row(n, "f", OLD_RUN + n * HOUR, wind_speed=[1, 2, 3])
        for n in range(80)
    ]
    stations = [(str(n), "North", "DK1", 56.0, 10.0, 56.0, 10.0) for n in range(50)]
    data_dir = write_tables(tmp_path, forecast_files=runs, stations=stations)
    tables = (
        read_table(spark, data_dir, name) for name in ("forecast_files", "stations")
    )

    assert (
        largest_partition_fraction(
            station_forecasts(*tables, ["wind_speed"], bulk=True)
        )
        < 0.4
    )
