"""Test helpers for writing small input tables and comparing results."""

import json
import math
from collections.abc import Callable, Iterable
from datetime import UTC, datetime
from functools import partial
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from wattvane.jobs import all_jobs
from wattvane.sources.tables import table_path, table_schema


def at(iso_timestamp: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


# Required job parameters, with values that suit both the sample and edge-case datasets.
PARAMETERS = {
    "area_time_filter": {"start": at("2024-10-21"), "end": at("2024-10-28")},
    "nonlinear_price_model": {"test_from": at("2024-07-01")},
    "pending_model_runs": {"now": at("2024-10-26T17:30")},
}

# Jobs that depend only on the input tables, with their required parameters bound.
TABLE_JOBS = {
    name: partial(job, **PARAMETERS.get(name, {}))
    for name, job in all_jobs().items()
    if not name.startswith("collect_") and name != "grib_folder_cells"
}


def parametrize_job(job_name: str):
    """Parametrize a test so that its ``run`` fixture executes the given job."""
    return pytest.mark.parametrize("job", [job_name])


def append_rows(
    data_dir: Path | str, table_name: str, rows: Iterable[dict] | pa.Table
) -> None:
    """Append rows to an input table as a new Parquet file. Omitted columns default to null."""
    table_dir = Path(table_path(str(data_dir), table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    if not isinstance(rows, pa.Table):
        rows = pa.Table.from_pylist(
            list(rows), to_arrow_schema(table_schema(table_name))
        )
    pq.write_table(
        rows, table_dir / f"part-{len(list(table_dir.iterdir())):04}.parquet"
    )


def read_input_table(data_dir: Path | str, table_name: str) -> pa.Table:
    """Read an input table with PyArrow, bypassing Spark."""
    return pq.read_table(table_path(str(data_dir), table_name))


def run_sql(data_dir: Path | str, sql: str) -> pa.Table:
    """Run a DuckDB query over the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "**" / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return pa.table(connection.sql(sql))


def published(
    spark: SparkSession,
    output_dir: Path | str,
    topic: str,
    deserializer: Callable = json.loads,
) -> list[tuple]:
    """Return the (key, deserialized value) pairs in a topic directory, ordered by batch and key."""
    messages = (
        spark.read.parquet(f"{output_dir}/topics/{topic}")
        .orderBy("batch", "msg_key")
        .collect()
    )
    return [
        (message.msg_key.decode(), deserializer(message.msg_value))
        for message in messages
    ]


def as_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Convert a DataFrame or Arrow table to a list of tuples, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two tables or lists of tuples match, ignoring row order and allowing a float tolerance."""
    actual, expected = (
        sorted(rows if isinstance(rows, list) else as_tuples(rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert len(actual_row) == len(expected_row)
            assert all(
                _values_match(a, b, tolerance) for a, b in zip(actual_row, expected_row)
            ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _sort_key(row: tuple) -> list[str]:
    non_float_values = [str(value) for value in row if not isinstance(value, float)]
    return [
        *non_float_values,
        *(f"{value + 0.0:.9e}" for value in row if isinstance(value, float)),
    ]


def _values_match(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, int | float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=2 * tolerance)
    return a == b
