"""Drill-down views of the rows and aggregates underlying the reports, for analysis beyond the top five.

Log rows with the same ID are exact duplicates, so ``distinct`` leaves one row per ID. Rows are deduplicated
before the shuffle and before any join.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from lagledger.defaults import LINK_BASE
from lagledger.functions.text import decode_utf8, is_utf8
from lagledger.functions.times import (
    display_time,
    elapsed_seconds,
    micros_to_seconds,
    millis_to_seconds,
)
from lagledger.functions.urls import saved_query_url
from lagledger.operators import presentation
from lagledger.operators.filters import filter_reportable_rows, drop_backup_statements
from lagledger.operators.lookups import with_caller_name, with_runner_name, with_title
from lagledger.plans.reports.standard import audit_totals, query_and_name_groups
from lagledger.sinks.scratch import Output, output_folder
from lagledger.sinks.tables import overwrite_table
from lagledger.sources import Logs, Source


def enriched_query_runs(
    spark: SparkSession,
    source: Source,
    *,
    link_base: str = LINK_BASE,
    output: Output = None
) -> DataFrame:
    """Write and return a table of reportable audit rows enriched with user name, title, duration in seconds and URL."""
    logs = Logs(spark, source)
    seconds = millis_to_seconds(col("time_to_finish")).alias("time_taken")
    runs = filter_reportable_rows(logs.query_audit).select(
        "audit_id", "time_of_exec", "query_id", "run_by", seconds
    )
    enriched_df = with_title(with_runner_name(runs.distinct(), logs), logs).select(
        "audit_id",
        "time_of_exec",
        "query_id",
        "title",
        "run_by",
        "name",
        "time_taken",
        saved_query_url(col("query_id"), link_base).alias("query_url"),
    )
    return overwrite_table(enriched_df, output_folder(spark, output) / "query_runs")


def enriched_api_calls(spark: SparkSession, source: Source) -> DataFrame:
    """Return all API calls by known users, formatted as in the report."""
    logs = Logs(spark, source)
    start = col("call_start_time")
    end = col("call_end_time")
    return with_caller_name(logs.api_calls.drop("logged_at").distinct(), logs).select(
        "call_id",
        "name",
        "method",
        "url",
        display_time(start).alias("started"),
        display_time(end).alias("ended"),
        elapsed_seconds(start, end).alias("time_taken"),
    )


def decoded_slow_statements(spark: SparkSession, source: Source) -> DataFrame:
    """Return the full slow log with SQL decoded to searchable text, excluding backup statements."""
    return drop_backup_statements(Logs(spark, source).slow_log).select(
        "start_time",
        decode_utf8(col("sql_text")).alias("query"),
        is_utf8(col("sql_text")).alias("valid_utf8"),
        micros_to_seconds(col("query_time")).alias("time_taken"),
        col("db").alias("database"),
    )


def daily_query_user_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return the daily aggregates for both saved-query reports. ``accounts`` counts the users merged under a name."""
    logs = Logs(spark, source)
    summary = query_and_name_groups(audit_totals(logs), logs).withColumnRenamed(
        "count", "runs"
    )
    return summary.select(
        "report_date",
        "query_id",
        "name",
        "title",
        "accounts",
        "log_rows",
        "runs",
        "time_taken",
    )


def link_titles(
    spark: SparkSession, source: Source, *, link_base: str = LINK_BASE
) -> DataFrame:
    """Build an HTML label for each audit row: a linked title for saved queries, or plain SQL text for ad hoc ones."""
    logs = Logs(spark, source)
    ad_hoc_sql = when(col("query_id").isNull(), col("query_sql")).alias("own_text")
    audit_df = with_title(
        logs.query_audit.select("audit_id", "query_id", ad_hoc_sql).distinct(),
        logs,
        "left",
    )
    labeled_df = audit_df.select(
        "audit_id", "query_id", coalesce("title", "own_text").alias("title")
    )
    return presentation.link_titles(labeled_df, link_base)


def add_link_column(
    spark: SparkSession, source: Source, *, link_base: str = LINK_BASE
) -> DataFrame:
    """Add a link to the saved query's page for each audit row, even if the query no longer exists."""
    audit_df = Logs(spark, source).query_audit.select("audit_id", "query_id").distinct()
    return presentation.add_link_column(audit_df, link_base)
