"""Individual report transformations, each applied in isolation to a full table.

Use these to debug an unexpected report value by inspecting the output of each filter, join, conversion and
ranking. As in the reports, log rows are not deduplicated.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add

from lagledger.defaults import AS_OF, LINK_BASE
from lagledger.functions.numbers import ROWS_PER_RUN, runs_from_rows
from lagledger.functions.statements import FIRST_PAGE_CLAUSE
from lagledger.functions.text import decode_utf8
from lagledger.functions.times import (
    elapsed_seconds,
    micros_to_seconds,
    millis_to_seconds,
    report_bounds,
)
from lagledger.functions.urls import saved_query_url
from lagledger.operators.filters import (
    filter_reportable_rows,
    filter_saved_queries,
    drop_backup_statements,
    drop_first_page_fetches,
)
from lagledger.operators.lookups import (
    select_user_names,
    with_caller_name,
    with_runner_name,
    with_title,
)
from lagledger.operators.presentation import (
    format_times,
    hide_columns,
    format_for_display,
    relabel_headers,
)
from lagledger.operators.ranking import desc_with_tiebreakers, top_k
from lagledger.plans.reports.standard import (
    audit_totals,
    query_and_name_groups,
    with_group_name,
)
from lagledger.sources import Logs, Source


def yesterdays_audit_rows(
    spark: SparkSession, source: Source, *, as_of: date = AS_OF
) -> DataFrame:
    """Return the audit rows in yesterday's reporting period."""
    audit_df = Logs.of_day_before(spark, source, as_of).query_audit
    return audit_df.filter(col("time_of_exec").between(*report_bounds(as_of)))


def reporting_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Return the report run date and inclusive period bounds for each day in the audit log."""
    as_of = date_add(col("time_of_exec").cast("date"), 1).alias("as_of")
    run_dates = Logs(spark, source).query_audit.select(as_of).dropna().distinct()
    first_time, last_time = report_bounds(col("as_of"))
    return run_dates.withColumns({"first_time": first_time, "last_time": last_time})


def saved_query_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return the audit rows for saved queries."""
    return filter_saved_queries(Logs(spark, source).query_audit)


def unpaged_audit_rows(
    spark: SparkSession, source: Source, *, clause: str = FIRST_PAGE_CLAUSE
) -> DataFrame:
    """Return the audit rows that have SQL text, excluding first-page fetches."""
    return drop_first_page_fetches(Logs(spark, source).query_audit, clause)


def non_backup_statements(spark: SparkSession, source: Source) -> DataFrame:
    """Return the metrics for slow statements that have SQL text, excluding backups."""
    return drop_backup_statements(Logs(spark, source).slow_log).drop("sql_text")


def user_full_names(spark: SparkSession, source: Source) -> DataFrame:
    """Return each user's display name as it appears in the reports."""
    return select_user_names(Logs(spark, source).users)


def saved_query_links(
    spark: SparkSession, source: Source, *, link_base: str = LINK_BASE
) -> DataFrame:
    """Return each saved query with its page URL."""
    url = saved_query_url(col("query_id"), link_base)
    return Logs(spark, source).saved_queries.withColumn("query_url", url)


def calls_with_users(spark: SparkSession, source: Source) -> DataFrame:
    """Return API calls by known users, with the caller's name."""
    logs = Logs(spark, source)
    return with_caller_name(logs.api_calls, logs).select("call_id", "user_id", "name")


def runs_with_users_and_titles(spark: SparkSession, source: Source) -> DataFrame:
    """Inner join audit rows to users and saved queries to add the user name and query title."""
    logs = Logs(spark, source)
    enriched_df = with_title(with_runner_name(logs.query_audit, logs), logs)
    return enriched_df.select("audit_id", "query_id", "title", "run_by", "name")


def run_seconds(spark: SparkSession, source: Source) -> DataFrame:
    """Return each audit row's duration in milliseconds and in rounded seconds for display."""
    seconds = millis_to_seconds(col("time_to_finish")).alias("time_taken")
    return Logs(spark, source).query_audit.select("audit_id", "time_to_finish", seconds)


def call_seconds(spark: SparkSession, source: Source) -> DataFrame:
    """Return each API call's start time, end time and duration in whole seconds."""
    start = col("call_start_time")
    end = col("call_end_time")
    seconds = elapsed_seconds(start, end).alias("time_taken")
    return Logs(spark, source).api_calls.select("call_id", start, end, seconds)


def statement_seconds(spark: SparkSession, source: Source) -> DataFrame:
    """Return each slow statement's duration in microseconds and in whole seconds for display."""
    seconds = micros_to_seconds(col("query_time")).alias("time_taken")
    return Logs(spark, source).slow_log.select(
        "start_time", "db", "query_time", seconds
    )


def statement_texts(spark: SparkSession, source: Source) -> DataFrame:
    """Decode each slow statement's SQL as UTF-8, including backups."""
    return Logs(spark, source).slow_log.select(
        "start_time", "db", decode_utf8(col("sql_text")).alias("query")
    )


def longest_run_by_query_and_name(
    spark: SparkSession, source: Source, *, fold_names: bool = False
) -> DataFrame:
    """Return the longest reportable run per saved query and user name over the full history."""
    return _aggregate_all_time(Logs(spark, source), fold_names).drop("log_rows")


def rows_by_query_and_name(
    spark: SparkSession, source: Source, *, fold_names: bool = False
) -> DataFrame:
    """Count reportable audit rows per saved query and user name over the full history."""
    return _aggregate_all_time(Logs(spark, source), fold_names).drop("longest_ms")


def query_use_by_folded_name(spark: SparkSession, source: Source) -> DataFrame:
    """Return the reportable row count and longest run per saved query and canonical user name."""
    return _aggregate_all_time(Logs(spark, source), fold_names=True)


def runs_by_query(
    spark: SparkSession, source: Source, *, rows_per_run: int = ROWS_PER_RUN
) -> DataFrame:
    """Return the reportable audit row count and estimated run count per saved query."""
    by_query = filter_reportable_rows(Logs(spark, source).query_audit).groupBy(
        "query_id"
    )
    return by_query.agg(
        count("*").alias("log_rows"),
        runs_from_rows(count("*"), rows_per_run).alias("runs"),
    )


def rows_by_user(spark: SparkSession, source: Source) -> DataFrame:
    """Count reportable audit rows per known user over the full history."""
    logs = Logs(spark, source)
    counts = (
        filter_reportable_rows(logs.query_audit)
        .groupBy(col("run_by").alias("user_id"))
        .count()
    )
    return counts.join(select_user_names(logs.users), "user_id").select(
        "user_id", "name", "count"
    )


def all_time_busiest_users(
    spark: SparkSession, source: Source, *, limit: int = 10
) -> DataFrame:
    """Return the top users by reportable audit row count over the full history."""
    return top_k(
        rows_by_user(spark, source), desc_with_tiebreakers("count", "user_id"), limit
    )


def all_time_longest_calls(
    spark: SparkSession, source: Source, *, limit: int = 5
) -> DataFrame:
    """Return the slowest API calls over the full history, ranked by duration in whole seconds."""
    return top_k(
        call_seconds(spark, source),
        desc_with_tiebreakers("time_taken", "call_id"),
        limit,
    )


def all_time_longest_statements(
    spark: SparkSession, source: Source, *, limit: int = 5
) -> DataFrame:
    """Return the all-time slowest statements, including backups, ranked by exact duration but shown in seconds."""
    order = desc_with_tiebreakers("query_time", "start_time", "db")
    return top_k(statement_seconds(spark, source), order, limit).drop("query_time")


def statements_under_display_names(spark: SparkSession, source: Source) -> DataFrame:
    """Select the slow log's report columns, aliased to their display names."""
    return Logs(spark, source).slow_log.select(
        col("start_time").alias("Start Time"),
        decode_utf8(col("sql_text")).alias("Query"),
        micros_to_seconds(col("query_time")).alias("Time Taken"),
        col("db").alias("Database"),
    )


def audit_rows_without_text(spark: SparkSession, source: Source) -> DataFrame:
    """Return the audit log without SQL text, for readers who are not authorized to see the values it contains."""
    return hide_columns(Logs(spark, source).query_audit, "query_sql")


def calls_under_headers(spark: SparkSession, source: Source) -> DataFrame:
    """Return each API call's timestamps and duration, with columns renamed to the report headers."""
    return relabel_headers(call_seconds(spark, source))


def calls_with_printed_times(spark: SparkSession, source: Source) -> DataFrame:
    """Return each API call's formatted timestamps and duration, with columns renamed to the report headers."""
    return format_times(calls_under_headers(spark, source))


def presented_query_groups(
    spark: SparkSession, source: Source, *, link_base: str = LINK_BASE
) -> DataFrame:
    """Return all daily aggregates by saved query and user name, with report links, headers and formatting."""
    logs = Logs(spark, source)
    aggregated_df = query_and_name_groups(audit_totals(logs), logs).withColumnRenamed(
        "report_date", "date"
    )
    report_df = aggregated_df.select(
        "date", "query_id", "title", "name", col("count").alias("cnt"), "time_taken"
    )
    return format_for_display(report_df, link_base, hidden="query_id")


def _aggregate_all_time(logs: Logs, fold_names: bool) -> DataFrame:
    by_account = filter_reportable_rows(logs.query_audit).groupBy("query_id", "run_by")
    totals = by_account.agg(
        count("*").alias("log_rows"), F.max("time_to_finish").alias("longest_ms")
    )
    by_name = with_group_name(totals, logs, fold_names).groupBy("query_id", "name")
    aggregated_df = by_name.agg(
        F.sum("log_rows").alias("log_rows"), F.max("longest_ms").alias("longest_ms")
    )
    return with_title(aggregated_df, logs).select(
        "query_id", "title", "name", "log_rows", "longest_ms"
    )
