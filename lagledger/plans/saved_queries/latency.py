"""Latency profiles and trends for saved queries."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    dense_rank,
    lag,
    struct,
    weekday,
)

from lagledger.operators.filters import filter_timed_rows
from lagledger.operators.percentiles import exact_median, exact_percentiles
from lagledger.plans.reports.standard import SLOWEST_SAVED_QUERIES
from lagledger.sinks.scratch import materialize
from lagledger.sources import Logs, Source


def saved_query_latency_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean, maximum and exact percentile latencies of each saved query."""
    logs = Logs(spark, source)
    # Materialize so that the statement texts, which make up most of the log, are scanned only once.
    counts = materialize(
        filter_timed_rows(logs.query_audit)
        .groupBy("query_id", "run_by", "time_to_finish")
        .count()
    )
    user_counts = counts.groupBy("query_id").agg(
        count_distinct("run_by").alias("user_count")
    )
    histogram = counts.groupBy("query_id", "time_to_finish").agg(
        F.sum("count").alias("count")
    )
    latency = exact_percentiles(histogram, ["query_id"], "time_to_finish", [50, 95, 99])
    return (
        latency.join(user_counts, "query_id")
        .join(logs.saved_queries, "query_id")
        .select(
            "query_id",
            "title",
            col("count").alias("log_rows"),
            "user_count",
            *(
                col(name).alias(f"{name}_ms")
                for name in ("mean", "p50", "p95", "p99", "max")
            ),
        )
    )


def saved_query_regressions(
    spark: SparkSession, source: Source, *, factor: float = 2.0, min_rows: int = 5
) -> DataFrame:
    """Find saved queries whose median latency is at least ``factor`` times that of the previous calendar week.

    Weeks start on Monday, and both weeks must have at least ``min_rows`` timed rows.
    """
    logs = Logs(spark, source)
    day = col("time_of_exec").cast("date")
    runs = filter_timed_rows(logs.query_audit).filter(day.isNotNull())
    runs = runs.withColumn("week_start", date_sub(day, weekday(day)))
    weekly_medians = exact_median(
        runs, ["query_id", "week_start"], "time_to_finish"
    ).filter(col("count") >= min_rows)

    lagged_week = lag(struct("week_start", "count", "median"))
    previous = col("previous")
    is_regression = (
        (date_add(previous["week_start"], 7) == col("week_start"))
        & (previous["median"] > 0)
        & (col("median") >= previous["median"] * factor)
    )
    return (
        weekly_medians.withColumn(
            "previous",
            lagged_week.over(Window.partitionBy("query_id").orderBy("week_start")),
        )
        .filter(is_regression)
        .join(logs.saved_queries, "query_id")
        .select(
            "query_id",
            "week_start",
            "title",
            col("count").alias("log_rows"),
            col("median").alias("median_ms"),
            previous["count"].alias("previous_rows"),
            previous["median"].alias("previous_median_ms"),
        )
    )


def slowest_query_streaks(spark: SparkSession, source: Source) -> DataFrame:
    """Find streaks of consecutive days on which a saved query ranked among the five slowest."""
    ranked = (
        SLOWEST_SAVED_QUERIES.rank(Logs(spark, source))
        .withColumn(
            "day_no",
            dense_rank().over(Window.partitionBy("query_id").orderBy("report_date")),
        )
        .withColumn("stretch", date_sub("report_date", "day_no"))
    )
    streaks = ranked.groupBy("query_id", "title", "stretch").agg(
        F.min("report_date").alias("first_day"),
        F.max("report_date").alias("last_day"),
        F.min("rank").alias("best_rank"),
        F.max("time_taken").alias("worst_time_taken"),
    )
    days = (datediff("last_day", "first_day") + 1).cast("long").alias("days")
    return streaks.select(
        "query_id",
        "first_day",
        "last_day",
        days,
        "title",
        "best_rank",
        "worst_time_taken",
    )
