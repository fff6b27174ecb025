"""API latency analysis: anomaly detection, backup impact and query time attribution."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    size,
    sort_array,
    when,
)

from lagledger.functions.numbers import (
    floor_to_multiple,
    clamp_non_negative,
    divide_truncated,
)
from lagledger.functions.statements import is_backup
from lagledger.functions.times import HOUR, MILLISECOND, WEEK, from_micros, to_micros
from lagledger.operators.covering import join_latest_covering_span
from lagledger.operators.filters import filter_timed_calls
from lagledger.operators.ordered import OrderedRows, running_max
from lagledger.operators.percentiles import exact_median, exact_percentiles
from lagledger.sinks.scratch import materialize
from lagledger.sources import Logs, Source


def api_latency_anomalies(
    spark: SparkSession,
    source: Source,
    *,
    factor: float = 3.0,
    min_baseline_hours: int = 24
) -> DataFrame:
    """Compute hourly median API latency and flag hours that exceed ``factor`` times the baseline.

    The baseline is the median of the previous 168 hours' medians, and requires at least ``min_baseline_hours`` of them.
    """
    hour = col("hour")
    calls = filter_timed_calls(Logs(spark, source).api_calls)
    calls = calls.withColumn(
        "hour", floor_to_multiple(to_micros(col("call_start_time")), HOUR)
    )
    hourly_medians = exact_median(calls, ["hour"], "call_ms")

    # Replicate each hour into the following week so that the lookback window stays within one partition.
    week_start = floor_to_multiple(hour, WEEK)
    lookback_window = Window.partitionBy("week").orderBy("hour").rangeBetween(-WEEK, -1)
    hourly_medians = (
        hourly_medians.withColumn("week", explode(array(week_start, week_start + WEEK)))
        .withColumn("earlier", sort_array(collect_list("median").over(lookback_window)))
        .filter(col("week") == week_start)
    )
    num_hours = size("earlier")
    baseline = when(
        num_hours >= min_baseline_hours,
        get("earlier", divide_truncated(num_hours - 1, 2).cast("int")),
    )
    return hourly_medians.select(
        from_micros(hour).alias("hour_start"),
        col("count").alias("calls"),
        col("median").alias("median_ms"),
        baseline.alias("baseline_ms"),
        coalesce(col("median") > baseline * factor, lit(False)).alias("anomalous"),
    )


def backup_impact_on_api(spark: SparkSession, source: Source) -> DataFrame:
    """Compare daily API latency with and without a backup statement running."""
    logs = Logs(spark, source)
    start = to_micros(col("start_time"))
    backups = (
        logs.slow_log.dropna(subset=["start_time", "query_time"])
        .filter(is_backup(col("sql_text")))
        .groupBy(start.alias("at"))
        .agg(F.max(start + col("query_time")).alias("backup_end"))
    )
    calls = (
        filter_timed_calls(logs.api_calls)
        .groupBy(to_micros(col("call_start_time")).alias("at"), "call_ms")
        .count()
    )
    # Backups have a null call_ms, so they sort before calls with the same start time.
    timeline = OrderedRows.of(
        backups.unionByName(calls, allowMissingColumns=True), [], ["at", "call_ms"]
    )
    event_time = col("at")
    histogram = materialize(
        timeline.before(covered_until=running_max("backup_end"))
        .rows.dropna(subset="call_ms")
        .groupBy(
            from_micros(event_time).cast("date").alias("log_date"),
            coalesce(col("covered_until") > event_time, lit(False)).alias(
                "during_backup"
            ),
            "call_ms",
        )
        .agg(F.sum("count").alias("count"))
    )
    latency = exact_percentiles(
        histogram, ["log_date", "during_backup"], "call_ms", [50]
    ).drop("max")
    return latency.withColumnsRenamed(
        {"count": "calls", "mean": "mean_ms", "p50": "median_ms"}
    )


def api_call_query_time(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the time each API call spent in audited queries.

    Each audit row is attributed to the same user's call that was in flight when the query started. If several
    match, the latest start wins, then the smallest id. Calls without audit rows are excluded.
    """
    logs = Logs(spark, source)
    start = col("call_start_time")
    end = col("call_end_time")
    calls = logs.api_calls.filter(col("user_id").isNotNull() & (end >= start)).select(
        "user_id",
        col("call_id").alias("span_id"),
        to_micros(start).alias("start"),
        to_micros(end).alias("end"),
    )
    queries = logs.query_audit.dropna(subset=["run_by", "time_of_exec"]).select(
        col("run_by").alias("user_id"),
        col("audit_id").alias("point_id"),
        to_micros(col("time_of_exec")).alias("at"),
        clamp_non_negative(col("time_to_finish")).alias("query_ms"),
    )
    call_ms = divide_truncated(col("end") - col("start"), MILLISECOND)
    return (
        join_latest_covering_span(queries.distinct(), calls.distinct(), ["user_id"])
        .groupBy(col("span_id").alias("call_id"), "user_id", call_ms.alias("call_ms"))
        .agg(count("*").alias("audit_rows"), F.sum("query_ms").alias("query_ms"))
    )
