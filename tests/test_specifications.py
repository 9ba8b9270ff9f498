"""Check each job that has a SQL spec against its reference query, on both sample and edge-case tables."""

from functools import partial

import pytest

from holdfast import specifications
from holdfast.cli import jobs
from tests.support import assert_same_rows, run_jobs_concurrently, run_reference_sql

JOBS = jobs()
JOBS_WITH_SQL_SPEC = sorted(JOBS.keys() & specifications.load_sql_statements().keys())


@pytest.fixture(scope="module", params=["tables", "odd_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def result(request, spark, data_dir):
    """Run only the jobs whose tests were selected and return a function that looks up results by job name."""
    selected_jobs = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    return run_jobs_concurrently(
        {name: partial(JOBS[name], spark, data_dir) for name in sorted(selected_jobs)}
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL_SPEC)
def test_job_matches_reference_sql(name, data_dir, result):
    expected = run_reference_sql(name, data_dir)
    assert sorted(result(name).columns) == sorted(expected.columns)
    assert_same_rows(result(name), expected)
