"""Tests that every deterministic job matches its reference SQL, run independently in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.helpers import assert_matches_sql
from tests.sql_cases import SQL_BY_JOB

# Disable broadcasting for the edge-case dataset so every join uses the same strategy as on large tables.
BROADCAST_THRESHOLDS = {"small_shop": "10m", "odd_shop": "-1", "empty_shop": "10m"}


@pytest.fixture(scope="module", params=BROADCAST_THRESHOLDS)
def shop_name(request):
    return request.param


@pytest.fixture(scope="module")
def comparisons(request, spark, shop_name):
    """Run the selected jobs' SQL comparisons on one dataset concurrently, since a single job leaves most cores idle."""
    shop = request.getfixturevalue(shop_name)
    session = spark.newSession()
    session.conf.set(
        "spark.sql.autoBroadcastJoinThreshold", BROADCAST_THRESHOLDS[shop_name]
    )
    selected_jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    ]

    def compare_with_sql(job):
        return assert_matches_sql(job(session, shop), shop, SQL_BY_JOB[job])

    with ThreadPoolExecutor(4) as executor:
        yield {
            job: executor.submit(compare_with_sql, job)
            for job in SQL_BY_JOB
            if job in selected_jobs
        }
        executor.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(comparisons, shop_name, job):
    n_rows = comparisons[job].result()
    assert n_rows > 0 or shop_name == "empty_shop"
