"""Filters that select which log rows are included in reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from lagledger.functions.statements import FIRST_PAGE_CLAUSE, is_backup, is_paged
from lagledger.functions.times import elapsed_millis, is_before_cutoff


def with_report_date(rows: DataFrame, time_column: str) -> DataFrame:
    """Add ``report_date``, dropping rows whose timestamp is null or after the daily cutoff of exactly 23:59:59."""
    timestamp = col(time_column)
    return rows.filter(is_before_cutoff(timestamp)).withColumn(
        "report_date", timestamp.cast("date")
    )


def filter_saved_queries(audit: DataFrame) -> DataFrame:
    """Keep audit rows for saved queries, dropping ad hoc queries."""
    return audit.filter(col("query_id").isNotNull())


def drop_first_page_fetches(
    audit: DataFrame, paging_clause: str = FIRST_PAGE_CLAUSE
) -> DataFrame:
    """Drop first-page fetches and audit rows with null SQL text."""
    return audit.filter(~is_paged(col("query_sql"), paging_clause))


def filter_reportable_rows(
    audit: DataFrame, paging_clause: str = FIRST_PAGE_CLAUSE
) -> DataFrame:
    """Keep the audit rows included in reports: saved queries, excluding first-page fetches."""
    return drop_first_page_fetches(filter_saved_queries(audit), paging_clause)


def filter_timed_rows(audit: DataFrame) -> DataFrame:
    """Keep reportable audit rows with a non-negative duration."""
    return filter_reportable_rows(audit.filter(col("time_to_finish") >= 0))


def drop_backup_statements(slow_log: DataFrame) -> DataFrame:
    """Drop backup statements and slow-log rows with null SQL text."""
    return slow_log.filter(~is_backup(col("sql_text")))


def call_duration_millis() -> Column:
    """Return an API call's duration in whole milliseconds, or null if its timestamps are missing or out of order."""
    start = col("call_start_time")
    end = col("call_end_time")
    return when(end >= start, elapsed_millis(start, end))


def filter_timed_calls(api_calls: DataFrame) -> DataFrame:
    """Keep API calls whose timestamps are non-null and in order, and add their duration as ``call_ms``."""
    has_valid_times = col("call_end_time") >= col("call_start_time")
    return api_calls.filter(has_valid_times).withColumn(
        "call_ms", call_duration_millis()
    )
