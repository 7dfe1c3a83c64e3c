"""Test that each job with a reference SQL definition matches that query's result in DuckDB."""

import pytest

from stowbook.definitions import sql_definitions
from tests.helpers import assert_same_rows, run_duckdb

DEFINITIONS = sql_definitions()


@pytest.mark.job(*DEFINITIONS)
def test_job_matches_reference_sql(run):
    columns, expected = run_duckdb(run.source, DEFINITIONS[run.job])
    assert expected, "the data set does not exercise this job"
    assert run.columns == columns
    assert_same_rows(run.rows, expected)
