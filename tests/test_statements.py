"""Tests that every job with a reference SQL query returns the same rows as that query.

Each job runs on the standard dataset, and on the edge-case dataset with groups of over 100 rows split as hot keys.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from hoopline.operators.skew import DEFAULT_MAX_GROUP_ROWS, MAX_GROUP_ROWS_SETTING
from tests.statements import SQL_BY_JOB
from tests.support import assert_same_rows, run_sql, session_settings

MAX_GROUP_ROWS = {"data_dir": DEFAULT_MAX_GROUP_ROWS, "awkward_dir": 100}


@pytest.fixture(scope="module", params=MAX_GROUP_ROWS)
def folder(request, spark):
    with session_settings(
        spark, {MAX_GROUP_ROWS_SETTING: MAX_GROUP_ROWS[request.param]}
    ):
        yield request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def runs(request, spark, folder):
    """Map each selected job to a future holding its result rows and executed plan.

    Four jobs run concurrently because a single small job leaves most cores idle.
    """

    def run_job(job):
        result_df = job(spark, folder)
        return (
            result_df.toArrow(),
            result_df._jdf.queryExecution().executedPlan().toString(),
        )

    selected_jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {job: pool.submit(run_job, job) for job in dict.fromkeys(selected_jobs)}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(runs, folder, job):
    rows, plan = runs[job].result()
    assert_same_rows(rows, run_sql(folder, SQL_BY_JOB[job]))
    assert not [
        operator
        for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        if operator in plan
    ]
