"""Validate every job with an exact result against its reference SQL query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from feedpulse.catalog import JOBS
from tests.support import assert_same_rows, get_reference_sql, run_sql

EXACT_JOBS = [name for name in JOBS if get_reference_sql(name)]


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the selected jobs, run concurrently as one small job leaves cores idle."""

    def run_job(job: str, data_dir: str):
        return JOBS[job](spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (job, tables): pool.submit(run_job, job, request.getfixturevalue(tables))
        for job, tables in ((case["job"], case["tables"]) for case in cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", EXACT_JOBS)
@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_result_matches_reference_sql(request, results, job, tables):
    expected = run_sql(request.getfixturevalue(tables), get_reference_sql(job))
    actual = results[job, tables].result()
    assert expected.num_rows > 0
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("job", JOBS)
@pytest.mark.parametrize("tables", ["empty_dir"])
def test_empty_tables(empty_dir, results, job, tables):
    sql = get_reference_sql(job)
    assert_same_rows(
        results[job, tables].result(), run_sql(empty_dir, sql) if sql else []
    )
