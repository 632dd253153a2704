"""Test that jobs match their reference SQL, where defined, and handle empty input tables."""

import pytest

from tests.support import TABLE_JOBS, assert_same_rows, run_sql
from wattvane.statements import has_statement, render_statement


@pytest.mark.parametrize(
    "data_dir", ["sample_dir", "awkward_dir", "empty_dir"], indirect=True
)
@pytest.mark.parametrize("job", [name for name in TABLE_JOBS if has_statement(name)])
def test_job_matches_reference_sql(job, run, data_dir, empty_dir):
    expected = run_sql(data_dir, render_statement(job))

    assert (len(expected) == 0) == (data_dir == empty_dir)
    assert run.result.schema.names == expected.schema.names
    assert run.result.schema.types == expected.schema.types
    assert_same_rows(run.result, expected)
    assert "CartesianProduct" not in run.plan and "NestedLoopJoin" not in run.plan


@pytest.mark.parametrize("data_dir", ["empty_dir"], indirect=True)
@pytest.mark.parametrize(
    "job", [name for name in TABLE_JOBS if not has_statement(name)]
)
def test_empty_input_returns_empty_result(run):
    assert len(run.result) == 0
