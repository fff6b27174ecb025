"""Jobs that run the standard reports, either for yesterday with HTML output or for all days in a single pass."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lagledger.defaults import AS_OF, LINK_BASE
from lagledger.functions.numbers import ROWS_PER_RUN
from lagledger.functions.statements import FIRST_PAGE_CLAUSE
from lagledger.operators.presentation import render_grouped_tables, format_for_display
from lagledger.operators.ranking import top_k_per_group
from lagledger.plans.reports.standard import (
    SLOWEST_API_CALLS,
    SLOWEST_STATEMENTS,
    Report,
    dated_statements,
    get_report_by_name,
)
from lagledger.sinks.html import write_html_table
from lagledger.sinks.scratch import Output, checkpoint, output_folder
from lagledger.sources import Logs, Source

# Statement columns shown to database owners.
DATABASE_COLUMNS = ("start_time", "query", "time_taken")


def slowest_saved_queries(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = AS_OF,
    limit: int | None = None,
    paging_clause: str = FIRST_PAGE_CLAUSE,
    fold_names: bool = False,
    link_base: str = LINK_BASE,
    output: Output = None,
) -> DataFrame:
    """Publish yesterday's top five (saved query, user) pairs by longest single run, in rounded seconds."""
    report = get_report_by_name(
        "slowest_saved_queries", paging_clause, fold_names=fold_names
    )
    return _publish_report(
        report, Logs.of_day_before(spark, source, as_of), limit, link_base, output
    )


def most_run_saved_queries(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = AS_OF,
    limit: int | None = None,
    paging_clause: str = FIRST_PAGE_CLAUSE,
    rows_per_run: int = ROWS_PER_RUN,
    fold_names: bool = False,
    link_base: str = LINK_BASE,
    output: Output = None,
) -> DataFrame:
    """Publish yesterday's top five (saved query, user) pairs by run count, assuming two log rows per run by default."""
    report = get_report_by_name(
        "most_run_saved_queries", paging_clause, rows_per_run, fold_names
    )
    return _publish_report(
        report, Logs.of_day_before(spark, source, as_of), limit, link_base, output
    )


def most_active_users(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = AS_OF,
    limit: int | None = None,
    paging_clause: str = FIRST_PAGE_CLAUSE,
    output: Output = None,
) -> DataFrame:
    """Publish yesterday's top ten users by saved-query log row count."""
    report = get_report_by_name("most_active_users", paging_clause)
    return _publish_report(
        report, Logs.of_day_before(spark, source, as_of), limit, LINK_BASE, output
    )


def slowest_api_calls(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = AS_OF,
    limit: int | None = None,
    output: Output = None,
) -> DataFrame:
    """Publish the five slowest API calls started yesterday by known users."""
    return _publish_report(
        SLOWEST_API_CALLS,
        Logs.of_day_before(spark, source, as_of),
        limit,
        LINK_BASE,
        output,
    )


def slowest_statements(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = AS_OF,
    limit: int | None = None,
    output: Output = None,
) -> DataFrame:
    """Publish yesterday's five slowest statements from the slow log across all databases, excluding backups."""
    return _publish_report(
        SLOWEST_STATEMENTS,
        Logs.of_day_before(spark, source, as_of),
        limit,
        LINK_BASE,
        output,
    )


def daily_slowest_saved_queries(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
    limit: int | None = None,
    paging_clause: str = FIRST_PAGE_CLAUSE,
    fold_names: bool = False,
) -> DataFrame:
    """Rank the slowest saved queries for each day in the full history or a date range."""
    report = get_report_by_name(
        "slowest_saved_queries", paging_clause, fold_names=fold_names
    )
    return report.rank(Logs.for_reports(spark, source, first_day, last_day), limit)


def daily_most_run_saved_queries(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
    limit: int | None = None,
    paging_clause: str = FIRST_PAGE_CLAUSE,
    rows_per_run: int = ROWS_PER_RUN,
    fold_names: bool = False,
) -> DataFrame:
    """Rank the most frequently run saved queries for each day in the full history or a date range."""
    report = get_report_by_name(
        "most_run_saved_queries", paging_clause, rows_per_run, fold_names
    )
    return report.rank(Logs.for_reports(spark, source, first_day, last_day), limit)


def daily_most_active_users(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
    limit: int | None = None,
    paging_clause: str = FIRST_PAGE_CLAUSE,
) -> DataFrame:
    """Rank the most active users for each day in the full history or a date range."""
    report = get_report_by_name("most_active_users", paging_clause)
    return report.rank(Logs.for_reports(spark, source, first_day, last_day), limit)


def daily_slowest_api_calls(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Rank the slowest API calls for each day in the full history or a date range."""
    return SLOWEST_API_CALLS.rank(
        Logs.for_reports(spark, source, first_day, last_day), limit
    )


def daily_slowest_statements(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Rank the slowest statements for each day in the full history or a date range."""
    return SLOWEST_STATEMENTS.rank(
        Logs.for_reports(spark, source, first_day, last_day), limit
    )


def render_html_tables(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
    limit: int = 5,
) -> DataFrame:
    """Render an HTML table of the slowest statements per day and database, for that database's owner.

    Use ``publish_database_tables`` to write the tables to files.
    """
    statements = dated_statements(Logs.for_reports(spark, source, first_day, last_day))
    ranked_df = top_k_per_group(
        statements, ["report_date", "database"], SLOWEST_STATEMENTS.order, limit
    )
    group_cols = ["report_date", "db"]
    report_df = ranked_df.withColumnRenamed("database", "db").select(
        *group_cols, "rank", *DATABASE_COLUMNS
    )
    return render_grouped_tables(
        format_for_display(report_df, LINK_BASE, keep=[*group_cols, "rank"]), group_cols
    )


def _publish_report(
    report: Report, logs: Logs, limit: int | None, link_base: str, output: Output
) -> DataFrame:
    """Compute one day's top ``limit`` rows, overwrite the report's HTML file and return the rows."""
    ranked_df = checkpoint(report.rank(logs, limit).drop("report_date").orderBy("rank"))
    display_df = format_for_display(ranked_df.drop("rank"), link_base, report.hidden)
    write_html_table(display_df, output_folder(logs.spark, output) / report.file_name)
    return ranked_df
