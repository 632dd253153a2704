"""Shared fixtures for the Spark session, input tables and job runs."""

import os
import time
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from tests.awkward import write_edge_case_tables
from tests.support import TABLE_JOBS, append_rows
from tests.worked_example import TABLES, write_tables
from wattvane.jobs import takes_options
from wattvane.options import JobOptions
from wattvane.sources.tables import SCHEMAS


@pytest.fixture(scope="session")
def spark():
    # Collected timestamps use Python's local time zone, so pin it to UTC. The Spark session
    # deliberately uses a zone with a half-hour offset and DST, as results must not depend on it.
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of generated tables with common data quality issues."""
    root_dir = os.environ.get("TEST_DATA_DIR") or pytest.skip(
        "TEST_DATA_DIR is not set"
    )
    return str(Path(root_dir) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Directory of edge-case tables with ties, boundary values and malformed content."""
    input_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(input_dir)
    return str(input_dir)


@pytest.fixture(scope="session")
def example_dir(spark, tmp_path_factory) -> str:
    """Directory of tables small enough to compute expected results by hand."""
    return write_tables(tmp_path_factory.mktemp("example"), **TABLES)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Directory of empty tables."""
    input_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        append_rows(input_dir, name, [])
    return str(input_dir)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    """Input directory, parametrized over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)


class Run(NamedTuple):
    """A job's result, executed plan and output directory."""

    result: pa.Table
    plan: str
    output: Path


@pytest.fixture(scope="session")
def all_runs(spark, request, tmp_path_factory) -> dict[tuple[str, str], Future]:
    """Run the jobs for the selected tests concurrently, as a single job leaves most cores idle."""

    def run_job(name: str, input_dir: str, output_dir: Path) -> Run:
        options = (
            [JobOptions(output=str(output_dir))]
            if takes_options(TABLE_JOBS[name])
            else []
        )
        result = TABLE_JOBS[name](spark, input_dir, *options)
        return Run(
            result.toArrow(),
            result._jdf.queryExecution().executedPlan().toString(),
            output_dir,
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if "run" in item.fixturenames
    ]
    if not os.environ.get("TEST_DATA_DIR"):
        cases = [case for case in cases if case["data_dir"] != "sample_dir"]
    run_keys = {
        (case["job"], request.getfixturevalue(case["data_dir"])) for case in cases
    }
    with ThreadPoolExecutor(8) as pool:
        return {
            key: pool.submit(run_job, *key, tmp_path_factory.mktemp("run"))
            for key in run_keys
        }


@pytest.fixture
def run(all_runs, job: str, data_dir: str) -> Run:
    """Return the run for the test's ``job`` parameter, executed with default parameters."""
    return all_runs[job, data_dir].result()
