"""Definitions of the five standard reports: daily candidate rows, sort order and layout.

Single-day reports, full histories, digests and live rankings all derive from these definitions.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count

from lagledger.functions.numbers import ROWS_PER_RUN, runs_from_rows
from lagledger.functions.statements import FIRST_PAGE_CLAUSE
from lagledger.functions.text import decode_utf8
from lagledger.functions.times import (
    elapsed_seconds,
    micros_to_seconds,
    millis_to_seconds,
)
from lagledger.operators.filters import (
    filter_reportable_rows,
    with_report_date,
    drop_backup_statements,
)
from lagledger.operators.lookups import (
    fits_broadcast,
    select_user_names,
    with_caller_name,
    with_runner_name,
    with_title,
)
from lagledger.operators.namesakes import with_canonical_name
from lagledger.operators.ranking import desc_with_tiebreakers, top_k, top_k_per_group
from lagledger.sinks.scratch import materialize
from lagledger.sources import Logs
from lagledger.sources.schemas import USERS

PROBED_CALLS = 200


@dataclass(frozen=True)
class Report:
    """A daily top-k report.

    ``scan`` reads one log, and reports with the same ``scan`` can share its result. ``candidates`` transforms
    that result into the rows to rank, ordered by ``metric`` descending with ``ties`` as tiebreakers.
    ``shortlist`` is an optional prefilter that drops rows that cannot rank within a given limit.
    """

    name: str
    title: str
    file_name: str
    limit: int
    scan: Callable[[Logs], DataFrame]
    candidates: Callable[[DataFrame, Logs], DataFrame]
    metric: str
    ties: tuple[str, ...]
    columns: tuple[str, ...]
    hidden: tuple[str, ...] = ()
    shortlist: Callable[[DataFrame, Logs, int], DataFrame] | None = None

    @property
    def order(self) -> list[Column]:
        return desc_with_tiebreakers(self.metric, *self.ties)

    def rank(
        self, logs: Logs, limit: int | None = None, scanned_df: DataFrame | None = None
    ) -> DataFrame:
        """Return the top rows for each day in ``logs``, with ``report_date``, ``rank`` and the report's columns."""
        limit = self.limit if limit is None else limit
        df = self.scan(logs) if scanned_df is None else scanned_df
        df = self.candidates(
            self.shortlist(df, logs, limit) if self.shortlist else df, logs
        )
        if logs.days.first and logs.days.first == logs.days.last:
            df = top_k(df, self.order, limit)
        ranked_df = top_k_per_group(df, ["report_date"], self.order, limit)
        return ranked_df.select("report_date", "rank", *self.columns)


def audit_totals(logs: Logs, paging_clause: str = FIRST_PAGE_CLAUSE) -> DataFrame:
    """Pre-aggregate reportable audit rows by day, saved query and account to avoid joining raw log rows."""
    audit_df = with_report_date(
        filter_reportable_rows(logs.query_audit, paging_clause), "time_of_exec"
    )
    return audit_df.groupBy("report_date", "query_id", "run_by").agg(
        count("*").alias("log_rows"), F.max("time_to_finish").alias("longest_ms")
    )


def with_group_name(
    totals: DataFrame, logs: Logs, fold_names: bool = False
) -> DataFrame:
    """Add the ``run_by`` user's ``name`` as a grouping key, using its canonical spelling if ``fold_names`` is set."""
    return with_runner_name(
        totals,
        logs.with_rows(USERS, with_canonical_name(logs.users)) if fold_names else logs,
    )


def query_and_name_groups(
    totals: DataFrame,
    logs: Logs,
    rows_per_run: int = ROWS_PER_RUN,
    fold_names: bool = False,
) -> DataFrame:
    """Aggregate audit totals by day, saved query and user name. Same-name users are merged, as are unnamed users."""
    aggregated_df = (
        with_group_name(totals, logs, fold_names)
        .groupBy("report_date", "query_id", "name")
        .agg(
            count("*").alias("accounts"),
            F.sum("log_rows").alias("log_rows"),
            runs_from_rows(F.sum("log_rows"), rows_per_run).alias("count"),
            millis_to_seconds(F.max("longest_ms")).alias("time_taken"),
        )
    )
    return with_title(aggregated_df, logs)


def account_groups(totals: DataFrame, logs: Logs) -> DataFrame:
    """Count audit rows by day and account, including deleted saved queries. Same-name users are not merged."""
    counts = totals.groupBy("report_date", "run_by").agg(
        F.sum("log_rows").alias("count")
    )
    return counts.join(select_user_names(logs.users, "run_by"), "run_by")


def dated_calls(logs: Logs) -> DataFrame:
    """Return API calls with their report date and duration in whole seconds."""
    seconds = elapsed_seconds(col("call_start_time"), col("call_end_time"))
    return with_report_date(logs.api_calls, "call_start_time").withColumn(
        "time_taken", seconds
    )


def calls_in_contention(calls: DataFrame, logs: Logs, limit: int) -> DataFrame:
    """Drop calls that cannot rank in the daily top ``limit`` when the users table is too large to broadcast.

    Each day's slowest calls are joined to users first. If at least ``limit`` match, the duration at that rank
    is a lower bound for every reported call. Days without such a threshold keep all their calls.
    """
    if fits_broadcast(logs.users):
        return calls
    date_key = ["report_date"]
    order = desc_with_tiebreakers("time_taken")
    slowest_calls = top_k_per_group(
        calls.select(*date_key, "user_id", "time_taken"), date_key, order, PROBED_CALLS
    )
    # Both broadcasts are bounded by the number of days: PROBED_CALLS rows per day and one row per day, respectively.
    matched_calls = top_k_per_group(
        logs.users.join(broadcast(slowest_calls), "user_id"), date_key, order, limit
    )
    thresholds = materialize(
        matched_calls.filter(col("rank") == limit).select(
            *date_key, col("time_taken").alias("bar")
        )
    )
    meets_threshold = col("bar").isNull() | (col("time_taken") >= col("bar"))
    return (
        calls.join(broadcast(thresholds), date_key, "left")
        .filter(meets_threshold)
        .drop("bar")
    )


def dated_statements(logs: Logs) -> DataFrame:
    """Return decoded slow statements with their report date, excluding backups."""
    return with_report_date(drop_backup_statements(logs.slow_log), "start_time").select(
        "report_date",
        "start_time",
        decode_utf8(col("sql_text")).alias("query"),
        "query_time",
        micros_to_seconds(col("query_time")).alias("time_taken"),
        col("db").alias("database"),
    )


# Report definitions. Digest consumers depend on these section titles, file names and row limits.
SLOWEST_SAVED_QUERIES = Report(
    name="slowest_saved_queries",
    title="Top 5 slowest running queries.",
    file_name="slowest_running_queries.html",
    limit=5,
    scan=audit_totals,
    candidates=query_and_name_groups,
    metric="time_taken",
    ties=("query_id", "name"),
    columns=("query_id", "title", "name", "time_taken"),
    hidden=("query_id",),
)

MOST_RUN_SAVED_QUERIES = Report(
    name="most_run_saved_queries",
    title="Top 5 most run saved queries.",
    file_name="most_run_saved_queries.html",
    limit=5,
    scan=audit_totals,
    candidates=query_and_name_groups,
    metric="count",
    ties=("query_id", "name"),
    columns=("query_id", "title", "name", "count"),
    hidden=("query_id",),
)

MOST_ACTIVE_USERS = Report(
    name="most_active_users",
    title="Top 10 users running most queries.",
    file_name="users_running_most_queries.html",
    limit=10,
    scan=audit_totals,
    candidates=account_groups,
    metric="count",
    ties=("run_by",),
    columns=("name", "count"),
)

SLOWEST_API_CALLS = Report(
    name="slowest_api_calls",
    title="Top 5 Slow API Calls.",
    file_name="slow_api_calls.html",
    limit=5,
    scan=dated_calls,
    shortlist=calls_in_contention,
    candidates=with_caller_name,
    metric="time_taken",
    ties=("call_start_time", "name", "method", "url", "call_end_time"),
    columns=("name", "method", "call_start_time", "call_end_time", "url", "time_taken"),
)

SLOWEST_STATEMENTS = Report(
    name="slowest_statements",
    title="Top 5 Slow Queries from slow query log.",
    file_name="slow_logs.html",
    limit=5,
    scan=dated_statements,
    candidates=lambda statements, logs: statements,
    metric="query_time",
    ties=("start_time", "query", "database"),
    columns=("start_time", "query", "time_taken", "database"),
)

# Listed in digest section order.
REPORTS = (
    SLOWEST_SAVED_QUERIES,
    MOST_RUN_SAVED_QUERIES,
    MOST_ACTIVE_USERS,
    SLOWEST_API_CALLS,
    SLOWEST_STATEMENTS,
)


def standard_reports(
    paging_clause: str = FIRST_PAGE_CLAUSE,
    rows_per_run: int = ROWS_PER_RUN,
    fold_names: bool = False,
) -> list[Report]:
    """Return the standard reports configured with an application's paging clause and audit rows per run.

    With ``fold_names``, the two reports that group by name also merge names differing only in case, accents or spacing.
    """
    scans = {audit_totals: partial(audit_totals, paging_clause=paging_clause)}
    aggregators = {
        query_and_name_groups: partial(
            query_and_name_groups, rows_per_run=rows_per_run, fold_names=fold_names
        )
    }
    return [
        replace(
            report,
            scan=scans.get(report.scan, report.scan),
            candidates=aggregators.get(report.candidates, report.candidates),
        )
        for report in REPORTS
    ]


def get_report_by_name(
    name: str,
    paging_clause: str = FIRST_PAGE_CLAUSE,
    rows_per_run: int = ROWS_PER_RUN,
    fold_names: bool = False,
) -> Report:
    """Return the standard report with the given name."""
    reports = {
        report.name: report
        for report in standard_reports(paging_clause, rows_per_run, fold_names)
    }
    if name not in reports:
        raise ValueError(
            f"there is no report {name!r}; choose from {', '.join(reports)}"
        )
    return reports[name]
