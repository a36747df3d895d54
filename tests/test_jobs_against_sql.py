"""Tests that every job with a reference SQL query returns the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.support.compare import assert_same_rows, run_sql
from tillcast.catalog import get_all_jobs
from tillcast.streaming import results_sql

JOBS = get_all_jobs()


def get_reference_sql(job_name: str) -> str | None:
    module = JOBS[job_name].__module__
    sql_module = (
        results_sql if ".streaming." in module else import_module(f"{module}_sql")
    )
    return getattr(sql_module, job_name.upper(), None)


SQL_BY_JOB = {name: sql for name in JOBS if (sql := get_reference_sql(name))}


@pytest.fixture(scope="module")
def results(spark, request):
    """Run the selected tests' jobs concurrently, since each spends most of its time planning."""

    def run_job(name, data_dir):
        return JOBS[name](spark, data_dir).toArrow()

    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_items]
    data_dirs = {
        case["tables"]: request.getfixturevalue(case["tables"]) for case in cases
    }
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_job, case["name"], data_dirs[case["tables"]]
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_BY_JOB)
@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_job_matches_reference_sql(results, request, tables, name):
    expected = run_sql(SQL_BY_JOB[name], request.getfixturevalue(tables))
    assert len(expected) > 0
    assert_same_rows(results[name, tables].result(), expected)


@pytest.mark.parametrize("name", [name for name in JOBS if name != "model_store"])
@pytest.mark.parametrize("tables", ["empty_dir"])
def test_job_returns_no_rows_for_empty_input(results, tables, name):
    assert len(results[name, tables].result()) == 0
