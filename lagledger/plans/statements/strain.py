"""Analyze database load and lock contention."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, grouping, hour, lit, when

from lagledger.functions.times import from_micros, to_micros
from lagledger.operators.covering import join_latest_covering_span
from lagledger.operators.filters import drop_backup_statements
from lagledger.operators.graphs import find_chain_roots
from lagledger.operators.spans import merge_spans
from lagledger.sinks.scratch import materialize
from lagledger.sources import Logs, Source


def slow_time_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up slow statement load by database, day and hour, with subtotals and a grand total. Excludes backups.

    ``level`` distinguishes the nulls in subtotal rows from a null database name.
    """
    start = col("start_time")
    statements = drop_backup_statements(
        Logs(spark, source).slow_log.filter(start.isNotNull())
    )
    hourly = statements.groupBy(
        "db", start.cast("date").alias("log_date"), hour(start).alias("log_hour")
    ).agg(
        count("*").alias("statements"),
        F.sum("query_time").alias("total_us"),
        F.sum("lock_time").alias("lock_us"),
        F.max("query_time").alias("longest_us"),
    )
    level = (
        when(grouping("db") == 1, "all")
        .when(grouping("log_date") == 1, "db")
        .when(grouping("log_hour") == 1, "day")
        .otherwise("hour")
    )
    keys = ["db", "log_date", "log_hour"]
    sum_columns = ["statements", "total_us", "lock_us"]
    # Add a zero-count row so that the rollup emits a grand total even for an empty log.
    placeholder_row = spark.range(0, 1, numPartitions=1).toDF("statements")
    return (
        hourly.unionByName(placeholder_row, allowMissingColumns=True)
        .rollup(*keys)
        .agg(
            level.alias("level"),
            *(F.sum(name).alias(name) for name in sum_columns),
            F.max("longest_us").alias("longest_us"),
        )
        .filter((col("statements") > 0) | (col("level") == "all"))
        .select("level", *keys, *sum_columns, "longest_us")
    )


def database_busy_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Return the contiguous periods in which each database was running slow statements, including backups."""
    start = to_micros(col("start_time"))
    statements = Logs(spark, source).slow_log.filter(
        col("start_time").isNotNull() & (col("query_time") > 0)
    )
    spans = statements.select(
        "db",
        start.alias("start"),
        (start + col("query_time")).alias("end"),
        lit(1).alias("statements"),
        col("query_time").alias("total_us"),
    )
    return merge_spans(spans, ["db"], 0, ["statements", "total_us"]).select(
        "db",
        from_micros(col("start")).alias("period_start"),
        from_micros(col("end")).alias("period_end"),
        "statements",
        "total_us",
    )


def lock_wait_chains(
    spark: SparkSession, source: Source, *, min_lock_us: int = 100_000
) -> DataFrame:
    """Trace each lock wait through its likely blocking chain to the root blocker.

    The log doesn't record lock holders, so the blocker is assumed to be the most recently started statement
    in the same database that was already running when the waiting statement began. The root is the first statement
    in the chain that has no blocker. Rows with the same database and start time are treated as one statement.
    """
    statements = materialize(
        Logs(spark, source)
        .slow_log.dropna(subset=["db", "start_time", "query_time"])
        .groupBy("db", to_micros(col("start_time")).alias("node"))
        .agg(
            F.max("query_time").alias("query_time"),
            F.max("lock_time").alias("lock_time"),
        )
    )
    node = col("node")
    waiting = statements.filter(col("lock_time") >= min_lock_us).select("db", "node")
    # A statement can only block others strictly between its start and end.
    running = statements.filter(col("query_time") > 1).select(
        "db",
        node.alias("span_id"),
        (node + 1).alias("start"),
        (node + col("query_time") - 1).alias("end"),
    )
    blocked = join_latest_covering_span(
        waiting.select("db", node.alias("point_id"), node.alias("at")), running, ["db"]
    )
    edges = materialize(
        blocked.select("db", col("at").alias("node"), col("span_id").alias("parent"))
    )
    chains = waiting.join(edges, ["db", "node"], "left").join(
        find_chain_roots(edges, ["db"]), ["db", "node"], "left"
    )
    return chains.select(
        "db",
        from_micros(node).alias("start_time"),
        from_micros(col("parent")).alias("blocker_start"),
        from_micros(coalesce("root", "node")).alias("root_start"),
        coalesce("depth", lit(0)).alias("depth"),
    )
