"""Identify the most expensive saved queries and those that are unused."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from lagledger.defaults import DAY_AFTER_HISTORY, LINK_BASE
from lagledger.functions.times import day_start
from lagledger.functions.urls import saved_query_url
from lagledger.operators.filters import filter_reportable_rows
from lagledger.operators.lookups import lookup, select_user_names, with_title
from lagledger.operators.ordered import OrderedRows, running_sum
from lagledger.operators.ranking import desc_with_tiebreakers, top_k_per_group
from lagledger.sinks.scratch import materialize
from lagledger.sources import Logs, Source


def saved_query_time_share(spark: SparkSession, source: Source) -> DataFrame:
    """Rank saved queries by total database time, with each query's share and the cumulative share."""
    logs = Logs(spark, source)
    totals = (
        _aggregate_query_time(logs, "query_id")
        .drop("log_rows")
        .join(logs.saved_queries, "query_id")
    )
    ordered = OrderedRows.of(totals, [], desc_with_tiebreakers("total_ms", "query_id"))
    grand_total_ms = ordered.rows.agg(F.sum("total_ms")).scalar()
    return ordered.before(
        ahead=running_sum(lit(1)), ms_ahead=running_sum("total_ms")
    ).rows.select(
        "query_id",
        "title",
        "total_ms",
        (col("ahead") + 1).alias("rank"),
        (col("total_ms") / grand_total_ms).alias("share"),
        ((col("ms_ahead") + col("total_ms")) / grand_total_ms).alias(
            "cumulative_share"
        ),
    )


def costliest_queries_per_user(
    spark: SparkSession, source: Source, *, limit: int = 3
) -> DataFrame:
    """Return each user's top ``limit`` saved queries by total run time, with their share of that user's total."""
    logs = Logs(spark, source)
    saved_query_ids = logs.saved_queries.select("query_id")
    totals = lookup(
        _aggregate_query_time(logs, "run_by", "query_id"),
        saved_query_ids,
        ["query_id"],
        origin=logs.query_audit,
    )
    totals = materialize(totals.withColumnRenamed("run_by", "user_id"))
    user_totals = (
        totals.groupBy("user_id")
        .agg(F.sum("total_ms").alias("user_ms"))
        .join(select_user_names(logs.users), "user_id")
    )
    top_queries = top_k_per_group(
        totals, ["user_id"], desc_with_tiebreakers("total_ms", "query_id"), limit
    )
    share = (col("total_ms") / col("user_ms")).alias("share")
    return with_title(top_queries.join(user_totals, "user_id"), logs).select(
        "user_id", "rank", "name", "query_id", "title", "log_rows", "total_ms", share
    )


def unused_saved_queries(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DAY_AFTER_HISTORY,
    idle_days: int = 14,
    link_base: str = LINK_BASE,
) -> DataFrame:
    """Return saved queries with no runs in the ``idle_days`` days before ``as_of``, with URLs for cleanup."""
    logs = Logs(spark, source, last_day=as_of - timedelta(days=1))
    last_runs = logs.query_audit.groupBy("query_id").agg(
        F.max("time_of_exec").alias("last_run")
    )
    is_idle = col("last_run").isNull() | (
        col("last_run") < day_start(as_of - timedelta(days=idle_days))
    )
    unused = logs.saved_queries.join(last_runs, "query_id", "left").filter(is_idle)
    return unused.withColumn("query_url", saved_query_url(col("query_id"), link_base))


def _aggregate_query_time(logs: Logs, *keys: str) -> DataFrame:
    rows = filter_reportable_rows(logs.query_audit.filter(col("time_to_finish") > 0))
    return rows.groupBy(*keys).agg(
        count("*").alias("log_rows"), F.sum("time_to_finish").alias("total_ms")
    )
