"""Every job with a reference SQL statement returns the same rows as that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from jamhouse.catalog import get_jobs
from jamhouse.statements import has_statement, statement
from tests.support import assert_same_rows, run_sql

JOBS_WITH_SQL = {name: job for name, job in get_jobs().items() if has_statement(name)}


@pytest.fixture(
    scope="module",
    params=[("spark", "data_dir"), ("strained", "awkward_dir")],
    ids=["sample_town", "awkward_town_without_broadcasts"],
)
def runs(request):
    """Run the selected jobs and their reference SQL in a thread pool, since each spends most of its time waiting."""
    session, input_dir = map(request.getfixturevalue, request.param)
    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]

    def run_job_and_sql(name: str):
        return JOBS_WITH_SQL[name](session, input_dir).toArrow(), run_sql(
            input_dir, statement(name)
        )

    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_job_and_sql, name)
            for name in dict.fromkeys(selected_jobs)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(runs, name):
    actual, expected = runs.pop(name).result()
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)
