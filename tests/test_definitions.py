"""Tests that every job with a SQL definition returns exactly the same result as that definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lagledger.definitions import has_sql_definition
from lagledger.jobs import all_jobs
from tests.support import FORCE_SHUFFLE_CONF, assert_matches_sql_definition

JOBS_WITH_SQL_DEFINITION = [name for name in all_jobs() if has_sql_definition(name)]
MAX_CONCURRENT_CHECKS = 6


@pytest.fixture(scope="module")
def checks(request, spark, sample_logs, awkward_logs, empty_logs):
    """Run the selected checks concurrently, since a single job leaves most cores idle on data this small."""
    source_dirs = {
        "sample": sample_logs,
        "awkward_and_spread_out": awkward_logs,
        "empty": empty_logs,
    }

    def run_check(name: str, logs: str) -> None:
        session = spark.newSession()
        if logs == "awkward_and_spread_out":
            for key, value in FORCE_SHUFFLE_CONF.items():
                session.conf.set(key, value)
        assert_matches_sql_definition(
            all_jobs()[name](session, source_dirs[logs]), name, source_dirs[logs]
        )

    pool = ThreadPoolExecutor(MAX_CONCURRENT_CHECKS)
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    yield {
        (case["name"], case["logs"]): pool.submit(run_check, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL_DEFINITION)
@pytest.mark.parametrize("logs", ["sample", "awkward_and_spread_out", "empty"])
def test_job_matches_sql_definition(checks, name, logs):
    checks[name, logs].result()
