"""User activity metrics and sessionization from the audit and API logs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    lead,
    least,
    lit,
    row_number,
    sequence,
)

from lagledger.defaults import HISTORY_FIRST_DAY, HISTORY_LAST_DAY
from lagledger.functions.numbers import clamp_non_negative
from lagledger.functions.times import MINUTE, from_micros, to_micros
from lagledger.operators.grids import build_date_spine
from lagledger.operators.lookups import select_user_names
from lagledger.operators.spans import merge_spans
from lagledger.sources import Logs, Source


def daily_user_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate each known user's daily load across the audit and API logs."""
    logs = Logs(spark, source)
    is_call = col("is_call")
    daily_totals = (
        user_events(logs)
        .groupBy(col("time").cast("date").alias("log_date"), "user_id")
        .agg(
            count("query_id").alias("saved_rows"),
            count_if(~is_call & col("query_id").isNull()).alias("ad_hoc_rows"),
            F.sum(clamp_non_negative(col("time_to_finish"))).alias("query_ms"),
            count_if(is_call).alias("calls"),
            count_if(is_call & col("call_end_time").isNull()).alias("unfinished_calls"),
        )
    )
    return daily_totals.join(select_user_names(logs.users), "user_id").select(
        "log_date", "user_id", "name", *daily_totals.columns[2:]
    )


def user_sessions(
    spark: SparkSession, source: Source, *, gap_minutes: int = 30
) -> DataFrame:
    """Sessionize each user's API calls and queries, splitting on inactivity gaps longer than ``gap_minutes``."""
    event_time_us = to_micros(col("time"))
    is_call = col("is_call")
    events = (
        user_events(Logs(spark, source))
        .select("is_call", "row_id", "user_id", "time")
        .distinct()
    )
    spans = events.withColumns(
        {
            "start": event_time_us,
            "end": event_time_us,
            "calls": is_call.cast("int"),
            "audit_rows": (~is_call).cast("int"),
        }
    )
    return merge_spans(
        spans, ["user_id"], gap_minutes * MINUTE, ["calls", "audit_rows"]
    ).select(
        "user_id",
        from_micros(col("start")).alias("session_start"),
        from_micros(col("end")).alias("session_end"),
        "calls",
        "audit_rows",
    )


def rolling_active_users(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date = HISTORY_FIRST_DAY,
    last_day: date = HISTORY_LAST_DAY
) -> DataFrame:
    """Return exact counts of daily, trailing 7-day and first-time active users for each day in a date range."""
    logs = Logs(spark, source, last_day=last_day)
    user_days = (
        user_events(logs)
        .select("user_id", col("time").cast("date").alias("active_on"))
        .distinct()
        .join(logs.users, "user_id", "left_semi")
    )
    # Each active day contributes to the weekly count for seven days, or until the user's next active day if that
    # is sooner. This avoids double-counting users without needing a distinct count.
    user_window = Window.partitionBy("user_id").orderBy("active_on")
    days_covered = least(
        datediff(lead("active_on").over(user_window), "active_on"), lit(7)
    )
    days_later = col("days_later")
    exploded_user_days = (
        user_days.withColumns(
            {"reach": days_covered, "first": row_number().over(user_window) == 1}
        )
        .withColumn("days_later", explode(sequence(lit(0), col("reach") - 1)))
        .select(
            date_add("active_on", days_later).alias("log_date"), days_later, "first"
        )
        .filter(col("log_date").between(first_day, last_day))
    )
    return (
        exploded_user_days.unionByName(
            build_date_spine(spark, first_day, last_day, "log_date"),
            allowMissingColumns=True,
        )
        .groupBy("log_date")
        .agg(
            count_if(days_later == 0).alias("day_users"),
            count(days_later).alias("week_users"),
            count_if((days_later == 0) & col("first")).alias("new_users"),
        )
    )


def user_events(logs: Logs) -> DataFrame:
    """Union the audit rows and API calls with a non-null ``user_id`` and start ``time``; ``is_call`` flags API calls."""
    queries = logs.query_audit.withColumnsRenamed(
        {"audit_id": "row_id", "run_by": "user_id", "time_of_exec": "time"}
    )
    calls = logs.api_calls.withColumnsRenamed(
        {"call_id": "row_id", "call_start_time": "time"}
    )
    events = queries.withColumn("is_call", lit(False)).unionByName(
        calls.withColumn("is_call", lit(True)), allowMissingColumns=True
    )
    return events.dropna(subset=["user_id", "time"])
