"""Check that every job with a reference SQL query returns the same rows as that query does in DuckDB."""

import pytest

from airloom.catalog import JOBS
from airloom.plans import (
    diagnostics_sql,
    dimensions_sql,
    exploration_sql,
    indicators_sql,
    panel_sql,
    preprocessing_sql,
    readings_sql,
    splits_sql,
    weather_sql,
)
from airloom.streaming import results_sql
from tests.support import assert_same_rows, query_duckdb

SQL_MODULES = (
    diagnostics_sql,
    dimensions_sql,
    exploration_sql,
    indicators_sql,
    panel_sql,
    preprocessing_sql,
    readings_sql,
    splits_sql,
    weather_sql,
    results_sql,
)
STATEMENTS = {
    name.lower(): sql
    for module in SQL_MODULES
    for name, sql in vars(module).items()
    if name.lower() in JOBS
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(spark, rough_dir, name):
    expected = query_duckdb(rough_dir, STATEMENTS[name])
    assert len(expected) > 0
    assert_same_rows(JOBS[name](spark, rough_dir), expected)
