"""Test that every job expressible in SQL matches its reference query, including on edge-case rows."""

import re
from importlib import import_module
from importlib.util import find_spec

import pytest

from moodline import cli
from tests.support import assert_same_rows, broadcast_limit, physical_plan, run_sql


def get_job_sql(job_name: str) -> str | None:
    """Return a job's reference SQL, if any: the constant with its uppercased name in the sibling ``*_sql`` module."""
    module_name = f"{cli.JOBS[job_name].__module__}_sql"
    return find_spec(module_name) and getattr(
        import_module(module_name), job_name.upper(), None
    )


JOBS = {
    name: (job, get_job_sql(name))
    for name, job in cli.JOBS.items()
    if get_job_sql(name)
}


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(spark, data_dir, name):
    job, sql = JOBS[name]
    expected = run_sql(data_dir, sql)
    assert len(expected) > 0
    result = job(spark, data_dir)
    assert_same_rows(result, expected)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", physical_plan(result)
    )


@pytest.mark.parametrize("name", ["vocabulary_coverage", "audit_saved_output"])
def test_job_matches_reference_sql_with_low_broadcast_limit(spark, data_dir, name):
    job, sql = JOBS[name]
    with broadcast_limit(spark, 2000):
        assert_same_rows(job(spark, data_dir), run_sql(data_dir, sql))
