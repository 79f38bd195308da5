"""Tests that jobs with a SQL equivalent match DuckDB's output and that all jobs handle empty input."""

import pytest

from storepulse.jobs import JOBS, equivalent_sql
from tests.comparing import assert_same_table, run_sql
from tests.running import run_jobs

JOBS_WITH_SQL = [name for name, job in JOBS.items() if equivalent_sql(job)]
JOBS_WITHOUT_SQL = [name for name in JOBS if name not in JOBS_WITH_SQL]


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, folder):
    """Run only the jobs whose tests were selected and return their results."""
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_job_equals_its_sql"
    ]
    return run_jobs(spark, folder, {params["name"] for params in selected_params})


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_equals_its_sql(results, folder, name):
    assert_same_table(
        results[name].result(), run_sql(equivalent_sql(JOBS[name]), folder)
    )


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_empty_input_produces_empty_output(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).collect() == []
