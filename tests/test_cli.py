"""Tests for the command-line interface."""

import re
from pathlib import Path

import pytest

from wattvane import cli
from wattvane.jobs import all_jobs


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(all_jobs()) <= set(capsys.readouterr().out.split())


def test_all_jobs_are_documented():
    documented_jobs = re.findall(
        r"^- `(\w+)`", (Path(__file__).parents[1] / "JOBS.md").read_text(), re.M
    )
    assert sorted(documented_jobs) == list(all_jobs())


def test_cli_arguments_are_passed_to_job(spark, sample_dir, tmp_path):
    time_range_args = ["--start", "2024-10-22T00:00", "--end", "2024-10-22T04:00+02:00"]
    result_path = f"{tmp_path}/result"
    cli.main(
        [
            "area_time_filter",
            "--data",
            sample_dir,
            "--areas",
            "DK2",
            *time_range_args,
            "--result",
            result_path,
        ]
    )
    rows = spark.read.parquet(result_path).collect()
    assert {(row.price_area, row.hour_start.hour) for row in rows} == {
        ("DK2", 0),
        ("DK2", 1),
    }


def test_streaming_job_writes_to_output_dir(sample_dir, tmp_path, capsys):
    cli.main(["stream_price_dedup", "--data", sample_dir, "--output", str(tmp_path)])
    assert (tmp_path / "topics" / "price_records" / "batch=0").is_dir()
    assert "record_key" in capsys.readouterr().out
