"""Tests that every job with a reference SQL statement returns the same rows as that statement."""

from __future__ import annotations

import pytest

from pointsmith.jobs import JOBS
from pointsmith.statements import get_job_statement
from tests.comparison import assert_matches_sql

parametrize_sql_jobs = pytest.mark.parametrize(
    "job",
    [
        pytest.param(job, id=name)
        for name, job in JOBS.items()
        if get_job_statement(job)
    ],
)


@parametrize_sql_jobs
@pytest.mark.parametrize("size", ["tiny", "small", "odd"])
def test_matches_sql_on_realistic_tables(spark, request, size, job):
    tables = request.getfixturevalue(size)
    assert_matches_sql(job(spark, tables), tables, get_job_statement(job))


@parametrize_sql_jobs
def test_matches_sql_on_edge_cases_and_skewed_keys(spark, as_if_large, awkward, job):
    result_df = job(spark, awkward)
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, awkward, get_job_statement(job))


@parametrize_sql_jobs
def test_matches_sql_on_empty_tables(spark, empty, job):
    assert_matches_sql(job(spark, empty), empty, get_job_statement(job))
