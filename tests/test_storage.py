"""Test the lifetime and cleanup of materialized intermediate tables."""

from pathlib import Path

import pytest

from wattvane.options import JobOptions
from wattvane.storage import materialize, temporary_tables
from wattvane.streaming.forecasts import (
    forecast_station_publish,
    latest_forecast_upsert,
)


@pytest.fixture
def scratch(tmp_path) -> Path:
    """Return the directory where ``session`` stores intermediate tables."""
    return tmp_path / "shared" / "wattvane"


@pytest.fixture
def session(spark, scratch):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(scratch.parent))
    return session


def test_temporary_tables_drops_only_tables_created_in_scope(session, scratch):
    before_df = materialize(session.range(1))
    with temporary_tables():
        outer_df = materialize(session.range(2))
        with temporary_tables():
            assert materialize(outer_df.union(before_df)).count() == 3
        assert outer_df.count() == len(list(scratch.iterdir())) == 2
    after_df = materialize(session.range(4))

    assert (before_df.count(), after_df.count(), len(list(scratch.iterdir()))) == (
        1,
        4,
        2,
    )


def test_temporary_table_is_cleaned_up_after_failed_write(session, scratch):
    with pytest.raises(Exception, match="made-up failure"), temporary_tables():
        materialize(
            session.range(1, numPartitions=1).where(
                "raise_error('made-up failure') = id"
            )
        )
    assert not list(scratch.iterdir())


@pytest.mark.parametrize("stream", [forecast_station_publish, latest_forecast_upsert])
def test_stream_cleans_up_temporary_tables_of_completed_batches(
    session, scratch, example_dir, tmp_path, stream
):
    result_df = stream(
        session, example_dir, JobOptions(output=str(tmp_path / "output"))
    )
    assert not list(scratch.iterdir())
    assert result_df.count() > 0
