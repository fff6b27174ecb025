"""Test the physical plan properties that determine whether a job scales."""

import re
from datetime import date

import pytest

from lagledger.plans.api.timing import api_latency_anomalies
from lagledger.plans.reports.standard import (
    REPORTS,
    SLOWEST_API_CALLS,
    SLOWEST_SAVED_QUERIES,
)
from lagledger.plans.storage.loading import scan_log_table
from lagledger.plans.users.activity import daily_user_activity
from lagledger.sources import LOGS, Logs
from lagledger.sources.schemas import QUERY_AUDIT
from tests.support import executed_plan, sum_scan_metric

parametrize_reports = pytest.mark.parametrize(
    "report", REPORTS, ids=lambda report: report.name
)


@parametrize_reports
def test_daily_report_pushes_down_filters_and_avoids_global_sort(
    spark, small_logs, report
):
    plan = executed_plan(
        report.rank(Logs.of_day_before(spark, small_logs, date(2024, 1, 16)))
    )
    assert re.search(
        r"GreaterThanOrEqual\(\w+,2024-01-15T00:00\), LessThan\(\w+,2024-01-16T00:00\)",
        plan,
    )
    assert "TakeOrderedAndProject" in plan
    assert not re.search(
        "Python|rangepartitioning|Cartesian|NestedLoop|logged_at|rows_examined", plan
    )


@parametrize_reports
def test_history_applies_daily_top_k_before_shuffle(spark, small_logs, report):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        executed_plan(report.rank(Logs(spark, small_logs))),
    )


@pytest.mark.usefixtures("spread_out")
@pytest.mark.parametrize(
    ("report", "broadcast_keys"),
    [(SLOWEST_SAVED_QUERIES, {"_key"}), (SLOWEST_API_CALLS, {"_key", "report_date"})],
)
def test_lookup_tables_above_broadcast_threshold_use_salted_join(
    spark, small_logs, report, broadcast_keys
):
    plan = executed_plan(report.rank(Logs(spark, small_logs)))
    assert set(re.findall(r"BroadcastHashJoin \[(\w+)", plan)) == broadcast_keys
    assert re.search(r"SortMergeJoin \[\w+#\w+, _lane", plan)


def test_exact_percentile_branches_share_one_scan(spark, small_logs):
    assert (
        executed_plan(api_latency_anomalies(spark, small_logs)).count("FileScan") == 1
    )


def test_unused_text_columns_are_pruned(spark, small_logs):
    assert not re.search(
        "query_sql|url", executed_plan(daily_user_activity(spark, small_logs))
    )


def test_stored_log_scan_is_pruned_by_event_date_or_logged_date(
    spark, small_logs, tmp_path
):
    scan_log_table(spark, small_logs, output=tmp_path)
    for log in LOGS:
        df = Logs.of_day_before(spark, tmp_path / "tables", date(2024, 1, 16)).read(log)
        assert sum_scan_metric(df, "numOutputRows") == df.count() > 0
        assert sum_scan_metric(df.select("*"), "numFiles") == 1

    stored_logs = Logs(spark, tmp_path / "tables")
    batch_df = stored_logs.read_logged(
        QUERY_AUDIT, lambda day: day >= date(2024, 1, 30)
    )
    assert (
        0
        < batch_df.count()
        <= sum_scan_metric(batch_df, "numOutputRows")
        < stored_logs.query_audit.count() / 3
    )
