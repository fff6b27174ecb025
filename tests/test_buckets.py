"""Tests that a store bucketed by user joins logs to users without a shuffle when users is too large to broadcast."""

from datetime import date

import pytest

from lagledger.jobs import all_jobs
from lagledger.operators.lookups import with_caller_name, with_runner_name, with_title
from lagledger.plans.reports.steps import calls_with_users
from lagledger.plans.storage.loading import refresh_log_store, scan_log_table
from lagledger.sources import Logs
from lagledger.sources.schemas import API_CALLS, QUERY_AUDIT
from tests.support import (
    assert_matches_sql_definition,
    count_jobs,
    executed_plan,
    sorted_tuples,
)

pytestmark = pytest.mark.usefixtures("spread_out")


@pytest.fixture(scope="module")
def store(spark, awkward_logs, tmp_path_factory):
    output = tmp_path_factory.mktemp("bucketed")
    scan_log_table(spark, awkward_logs, buckets=4, output=output)
    return output / "tables"


@pytest.mark.parametrize(
    ("log", "with_name"),
    [(API_CALLS, with_caller_name), (QUERY_AUDIT, with_runner_name)],
)
@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("days", [(), (date(2024, 1, 15), date(2024, 1, 16))])
def test_bucketed_join_avoids_shuffle_sort_and_key_count_jobs(
    spark, awkward_logs, store, log, with_name, how, days
):
    logs = Logs(spark, store, *days)
    flat_logs = Logs(spark, awkward_logs, *days)
    n_buckets, skewed_user_ids = logs.user_buckets(log)
    assert 1 in skewed_user_ids and len(skewed_user_ids) < n_buckets
    assert count_jobs(spark, lambda: with_name(logs.read(log), logs, how)) == 0

    joined_df = with_name(logs.read(log), logs, how)
    plan = executed_plan(joined_df)
    assert (
        "Exchange hash" not in plan
        and "Sort" not in plan
        and plan.count("BroadcastExchange") == 1
    )
    assert (plan.count("Bucketed: true"), plan.count("Bucketed: false")) == (2, 2)
    assert sorted_tuples(joined_df) == sorted_tuples(
        with_name(flat_logs.read(log), flat_logs, how)
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_saved_query_join_salts_recorded_skewed_keys_without_key_count_jobs(
    spark, awkward_logs, store, how
):
    logs = Logs(spark, store)
    flat_logs = Logs(spark, awkward_logs)
    n_buckets, skewed_query_ids = logs.noted_skew(QUERY_AUDIT, "query_id")
    counts = dict(sorted_tuples(flat_logs.query_audit.groupBy("query_id").count()))
    skew_ratios = {
        key: n * n_buckets / sum(counts.values())
        for key, n in counts.items()
        if key is not None
    }
    assert skewed_query_ids and all(
        n > 1 if key in skewed_query_ids else n <= 2 for key, n in skew_ratios.items()
    )
    assert count_jobs(spark, lambda: with_title(logs.query_audit, logs, how)) == 0

    joined_df = with_title(logs.query_audit, logs, how)
    assert "_lane" in executed_plan(joined_df)
    assert sorted_tuples(joined_df) == sorted_tuples(
        with_title(flat_logs.query_audit, flat_logs, how)
    )


@pytest.mark.parametrize(
    "name",
    ["runs_with_users_and_titles", "enriched_api_calls", "daily_digest", "run_sql"],
)
def test_jobs_match_sql_definitions_on_bucketed_store(spark, awkward_logs, store, name):
    assert_matches_sql_definition(all_jobs()[name](spark, store), name, awkward_logs)


def test_refresh_preserves_bucketing_and_full_load_can_remove_it(
    spark, awkward_logs, example_logs, tmp_path
):
    scan_log_table(spark, example_logs, buckets=3, output=tmp_path)
    refresh_log_store(spark, awkward_logs, output=tmp_path)
    joined_df = calls_with_users(spark, tmp_path / "tables")
    assert "Exchange hash" not in executed_plan(joined_df)
    assert_matches_sql_definition(joined_df, "calls_with_users", awkward_logs)

    with pytest.raises(ValueError, match="all of it is written again"):
        scan_log_table(
            spark, example_logs, first_day=date(2024, 1, 16), buckets=0, output=tmp_path
        )
    scan_log_table(spark, example_logs, buckets=0, output=tmp_path)
    assert Logs(spark, tmp_path / "tables").user_buckets(API_CALLS) is None
