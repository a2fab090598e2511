"""Compare each job that has an equivalent SQL query with that query's result on DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cartlake.equivalent_sql import get_equivalent_sql
from cartlake.jobs import JOBS
from tests.support.compare import assert_matches_sql

JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_equivalent_sql(job)]


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently; running serially would leave most cores idle."""

    def compare(job_name, data_dir):
        assert_matches_sql(JOBS[job_name](spark, data_dir), JOBS[job_name], data_dir)

    items = request.session.items
    selected_cases = [
        item.callspec.params for item in items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            compare, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_equivalent_sql(comparisons, name, tables):
    comparisons[name, tables].result()
