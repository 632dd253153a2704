"""Tests for the ZIP archive jobs against a pure-Python reference implementation."""

import json
import re

import pytest
from pyspark.sql import functions as F

from tests.support import (
    as_tuples,
    assert_same_rows,
    at,
    read_input_table,
    parametrize_job,
)
from tests.wire import numbered_lines, extract_zip_members
from wattvane.sources.archives import archive_lines, unpack_archives
from wattvane.sources.tables import read_table


def expected_lines(data_dir: str) -> list[tuple]:
    return [
        (archive["archive_id"], member_name, line_number, archive["archive_name"], line)
        for archive in read_input_table(data_dir, "observation_archives").to_pylist()
        for member_name, content in dict(extract_zip_members(archive)).items()
        for line_number, line in numbered_lines(content)
    ]


def parse_line(line: str) -> tuple | None:
    """Parse a JSON observation into ``(key, (created, value))``, or return None if it is invalid."""
    try:
        fields = json.loads(line)["properties"]
        ids = fields["stationId"], fields["parameterId"]
        timestamps = fields["observed"], fields["created"]
        has_iso_timestamps = all(
            re.fullmatch(r"[\d-]{10}T\d\d:\d\d(:\d\d(\.\d+)?)?Z?", t)
            for t in timestamps
        )
        if (
            has_iso_timestamps
            and set(map(type, ids)) == {str}
            and type(fields["value"]) in (int, float)
        ):
            return (*ids, at(timestamps[0])), (
                at(timestamps[1]),
                float(fields["value"]),
            )
    except (ValueError, KeyError, TypeError):
        pass
    return None


@parametrize_job("history_archive_extract")
def test_extracts_each_line_exactly_once(run, data_dir):
    assert_same_rows(run.result, expected_lines(data_dir))


@parametrize_job("history_archive_extract")
@pytest.mark.parametrize("data_dir", ["awkward_dir"], indirect=True)
def test_missing_and_corrupt_archives_are_reported(spark, run):
    bad_archives_df = spark.read.parquet(f"{run.output}/bad_archives")
    assert dict(
        bad_archives_df.select(
            "archive_id", F.substring_index("problem", ":", 1)
        ).collect()
    ) == {
        **dict.fromkeys([3, 4, 6], "corrupt"),
        **dict.fromkeys([7, 8, 9], "missing"),
    }


def test_block_size_does_not_change_lines_or_line_numbers(spark, awkward_dir):
    blocks_df = unpack_archives(
        read_table(spark, awkward_dir, "observation_archives"), block_bytes=7
    )
    assert_same_rows(
        archive_lines(blocks_df.where("NOT superseded")), expected_lines(awkward_dir)
    )


@parametrize_job("history_observation_merge")
def test_merge_upserts_latest_version_of_each_observation(spark, run, data_dir):
    stored_rows = as_tuples(
        read_input_table(data_dir, "observations").sort_by("seq").drop("seq")
    )
    target = {
        tuple(key): (value, created, "kept") for *key, created, value in stored_rows
    }
    parsed_lines = [
        parse_line(line)
        for archive in read_input_table(data_dir, "observation_archives").to_pylist()
        for _, content in extract_zip_members(archive)
        for _, line in numbered_lines(content)
    ]
    for key, (created, value) in dict(sorted(filter(None, parsed_lines))).items():
        if key not in target or created > target[key][1]:
            target[key] = (value, created, "updated" if key in target else "inserted")

    assert {row[-1] for row in target.values()} == {"kept", "updated", "inserted"}
    assert_same_rows(run.result, [(*key, *row) for key, row in target.items()])
    assert spark.read.parquet(f"{run.output}/bad_lines").count() == parsed_lines.count(
        None
    )
