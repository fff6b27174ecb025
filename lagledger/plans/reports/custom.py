"""Custom reports defined by an administrator in SQL."""

import re
from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from lagledger.defaults import AS_OF, LINK_BASE
from lagledger.operators.presentation import format_for_display
from lagledger.sinks.html import write_html_table
from lagledger.sinks.scratch import Output, checkpoint, output_folder
from lagledger.sources import TABLES, Logs, Source
from lagledger.sources.pruning import days_needed, stand_in

# Yesterday's ad hoc queries per user. The standard reports exclude these.
AD_HOC_QUERIES_BY_USER = """
SELECT user_id, concat(first_name, ' ', last_name) AS name, cnt, time_taken
FROM (
    SELECT run_by AS user_id, count(*) AS cnt, round(max(time_to_finish), -3) DIV 1000 AS time_taken
    FROM query_audit
    WHERE query_id IS NULL
      AND time_of_exec >= CAST(:as_of AS TIMESTAMP_NTZ) - INTERVAL 1 DAY
      AND time_of_exec <= CAST(:as_of AS TIMESTAMP_NTZ) - INTERVAL 1 SECOND
    GROUP BY run_by
)
JOIN users USING (user_id)
"""

# Tokenizes SQL so trailing comments, semicolons and whitespace can be stripped without affecting quoted text.
_SQL_TOKEN_PATTERN = re.compile(
    r"""[rR]'[^']*'|[rR]"[^"]*"|'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`|"""
    r"(?P<filler>--[^\n]*|/\*.*?\*/|[;\s])|\w+|.",
    re.DOTALL,
)
_CURRENT_TIME_PATTERN = re.compile(
    "current|curdate|now|localtime|unix_timestamp|today|yesterday|tomorrow",
    re.IGNORECASE,
)


def run_sql(
    spark: SparkSession,
    source: Source,
    *,
    sql: str | None = None,
    name: str = "ad_hoc_queries",
    hidden: Sequence[str] = (),
    as_of: date = AS_OF,
    first_day: date | None = None,
    last_day: date | None = None,
    link_base: str = LINK_BASE,
    output: Output = None,
) -> DataFrame:
    """Run a Spark SQL query as a custom report, overwrite ``<name>.html`` and return the result.

    The query can reference the source tables and the ``:as_of`` date parameter. Each log is pruned to the dates allowed
    by the query's predicates on its start time. Setting ``first_day`` or ``last_day`` restricts the logs to that range
    instead. The file uses the standard links, headers and time formats, and omits the ``hidden`` columns. If ``sql``
    is not given, the report defaults to yesterday's ad hoc queries per user.
    """
    logs = Logs.for_reports(spark, source, first_day, last_day)
    result_df = checkpoint(plan_query(sql or AD_HOC_QUERIES_BY_USER, logs, as_of))
    write_html_table(
        format_for_display(result_df, link_base, hidden),
        output_folder(spark, output) / f"{name}.html",
    )
    return result_df


def plan_query(sql: str, logs: Logs, as_of: date) -> DataFrame:
    """Build a query over the referenced tables, inferring the dates to read unless ``logs`` has a date filter."""
    spark = logs.spark
    referenced = [
        table for table in TABLES if re.search(rf"\b{table.name}\b", sql, re.IGNORECASE)
    ]
    if not logs.days.is_all:
        return _query_with_ctes(
            spark, sql, {table.name: logs.read(table) for table in referenced}, as_of
        )

    empty_logs = logs.on_days(())
    placeholders = {
        table.name: stand_in(spark, table, empty_logs.read(table).schema)
        for table in referenced
    }
    required_days = days_needed(_query_with_ctes(spark, sql, placeholders, as_of))
    while True:
        tables = {
            table.name: logs.on_days(required_days.get(table.name, logs.days)).read(
                table
            )
            for table in referenced
        }
        query_df = _query_with_ctes(spark, sql, tables, as_of)
        if not _CURRENT_TIME_PATTERN.search(sql):
            return query_df
        # The optimizer resolves the current time to a literal. If midnight has passed, the required dates may differ.
        query_df._jdf.queryExecution().optimizedPlan()
        if required_days == (
            required_days := days_needed(
                _query_with_ctes(spark, sql, placeholders, as_of)
            )
        ):
            return query_df


def _query_with_ctes(
    spark: SparkSession, sql: str, tables: Mapping[str, DataFrame], as_of: date
) -> DataFrame:
    """Build a query with the tables bound as CTEs to avoid overwriting the session's existing views."""
    with ExitStack() as stack:
        ctes = []
        for name, df in tables.items():
            view_name = f"{name}_{uuid4().hex}"
            df.createTempView(view_name)
            stack.callback(spark.catalog.dropTempView, view_name)
            ctes.append(f"{name} AS (TABLE {view_name})")
        query = sql[
            : max(
                (
                    token.end()
                    for token in _SQL_TOKEN_PATTERN.finditer(sql)
                    if not token["filler"]
                ),
                default=0,
            )
        ]
        statement = f"WITH {', '.join(ctes)} ({query}\n)" if ctes else query
        return spark.sql(statement, args={"as_of": as_of})
