"""Compare each job that can be expressed in SQL with its reference SQL statement."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from lastro.jobs import JOBS
from lastro.session import settings
from lastro.statements import build_all_statements
from tests.odd_bank import make_edge_case_bank
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    assert_tables_equal,
    run_sql,
    write_tables,
)

STATEMENTS = build_all_statements()
# Matches cross joins, row-at-a-time Python UDFs and unpartitioned windows.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|BatchEvalPython|windowspecdefinition\([^,]* (ASC|DESC)"
)


def run_all_jobs(spark, data_dir):
    """Run each job and its reference SQL, returning a completed future of (result, expected) per job.

    Jobs run concurrently because query planning dominates the runtime on small inputs.
    """

    def run_job(name):
        df = JOBS[name](spark, data_dir)
        assert not UNSCALABLE_PLAN_PATTERN.search(
            df._jdf.queryExecution().executedPlan().toString()
        )
        return df.toArrow(), run_sql(data_dir, STATEMENTS[name])

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_job, name) for name in STATEMENTS}


@pytest.fixture(scope="module")
def on_sample_tables(spark, sample_dir):
    return run_all_jobs(spark, sample_dir)


@pytest.fixture(scope="module")
def on_odd_rows(spark, tmp_path_factory):
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        return run_all_jobs(
            spark, write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_bank())
        )


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_sql_on_sample_tables(on_sample_tables, name):
    result, expected = on_sample_tables[name].result()
    assert expected.num_rows > 0
    assert_tables_equal(result, expected)


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_sql_on_edge_cases_with_cluster_settings(on_odd_rows, name):
    result, expected = on_odd_rows[name].result()
    assert expected.num_rows > 0
    assert_tables_equal(result, expected)
