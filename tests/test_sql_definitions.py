"""Test that every job with a SQL definition matches the DuckDB result for that definition."""

import pytest

from claimloom.cli import find_jobs
from claimloom.sql_definitions import list_definition_names
from tests.support.compare import assert_same_rows
from tests.support.folders import sql

SQL_DEFINED_JOBS = [name for name in find_jobs() if name in list_definition_names()]


@pytest.mark.parametrize("folder", ["dirty_dir", "sample_dir", "empty_dir"])
@pytest.mark.parametrize("name", SQL_DEFINED_JOBS)
def test_job_matches_sql_definition(request, results, name, folder):
    expected = sql(request.getfixturevalue(folder), f"SELECT * FROM {name}")
    assert_same_rows(results(name, folder), expected)
    assert expected or folder == "empty_dir"
