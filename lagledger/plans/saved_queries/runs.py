"""Reconstruct and analyze query runs from audit log timing."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    inline,
    lag,
    last,
    least,
    lit,
    struct,
    when,
)

from lagledger.functions.numbers import clamp_non_negative, runs_from_rows
from lagledger.functions.statements import is_paged
from lagledger.functions.text import fingerprint
from lagledger.functions.times import MILLISECOND, SECOND, from_micros, to_micros
from lagledger.operators.ordered import (
    OrderedRows,
    running_max,
    running_min,
    running_sum,
)
from lagledger.operators.spans import flag_span_starts, merge_spans
from lagledger.sinks.scratch import materialize
from lagledger.sources import Logs, Source

# Exceeds the gap between any two log timestamps, so capping corrupt durations avoids overflow without changing results.
_MAX_DURATION_MS = 10**15
_STATEMENT_KEYS = ("text", "run_by")


def overlapping_reruns(spark: SparkSession, source: Source) -> DataFrame:
    """Find statements that a user resubmitted while their earlier execution of the same text was still running.

    Uses a sweep line instead of a self-join. In reverse time order, a counter is incremented at each statement's end
    and decremented at its start. At a rerun's start, the counter is the number of executions still running, and the
    minimum start among those added so far is that of the oldest one.
    """
    audit = Logs(spark, source).query_audit.dropna(
        subset=["run_by", "time_of_exec", "query_sql"]
    )
    text_hash = fingerprint(col("query_sql")).alias("text")
    statements = audit.select(
        "audit_id", "run_by", "query_id", text_hash, *span_columns()
    ).distinct()
    start = col("start")
    previous = col("previous")

    def make_event(event_time: Column, delta: int) -> Column:
        return struct(event_time.alias("at"), lit(delta).alias("step"))

    event_array = when(
        previous.end > previous.start,
        array(
            make_event(start, 0),
            make_event(previous.end, 1),
            make_event(previous.start, -1),
        ),
    ).otherwise(array(make_event(start, 0)))
    events = _find_overlapping_statements(statements).select("*", inline(event_array))
    # On ties, decrement first and increment last: a statement is not running at its exact start or end.
    events_desc = OrderedRows.of(
        events, _STATEMENT_KEYS, [desc("at"), "step", "audit_id"]
    )
    concurrency = events_desc.before(
        still_running=running_sum("step"),
        oldest=running_min(when(col("step") == 1, previous.start)),
    )
    return concurrency.rows.filter(
        (col("step") == 0) & (col("still_running") > 0)
    ).select(
        "audit_id",
        "run_by",
        "query_id",
        from_micros(start).alias("time_of_exec"),
        "still_running",
        from_micros(col("oldest")).alias("oldest_start"),
    )


def check_halved_run_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the report's estimated run count for each saved query with the count reconstructed from row timing.

    A user's rows belong to the same run as long as each starts within one second of the end of an earlier one.
    """
    audit = Logs(spark, source).query_audit.dropna(
        subset=["query_id", "run_by", "time_of_exec"]
    )
    unpaged_flag = when(~is_paged(col("query_sql")), 1).otherwise(0)
    spans = audit.select(
        "query_id",
        "run_by",
        *span_columns(),
        lit(1).alias("rows"),
        unpaged_flag.alias("counted"),
    )
    return (
        flag_span_starts(spans, ["query_id", "run_by"], SECOND, ["rows", "counted"])
        .groupBy("query_id")
        .agg(
            F.sum("rows").alias("log_rows"),
            runs_from_rows(F.sum("counted")).alias("halved_runs"),
            count_if("opens").alias("timed_runs"),
        )
    )


def timer_driven_runs(
    spark: SparkSession,
    source: Source,
    *,
    min_runs: int = 6,
    tolerance_seconds: float = 2.0
) -> DataFrame:
    """Detect series of saved query runs at regular intervals, such as those from an auto-refreshing dashboard.

    Within a series, consecutive gaps between a user's runs differ by at most ``tolerance_seconds``. A run at which
    the interval changes belongs to both series. Periodic runs inflate the most-run and active-users reports.
    """
    keys = ["run_by", "query_id"]
    sum_columns = ["log_rows", "total_ms"]
    audit = Logs(spark, source).query_audit.dropna(subset=[*keys, "time_of_exec"])
    spans = audit.select(
        *keys, *span_columns(), lit(1), clamp_non_negative(col("time_to_finish"))
    )
    runs = merge_spans(
        spans.toDF(*keys, "start", "end", *sum_columns), keys, SECOND, sum_columns
    )

    # Runs are over a second apart, so window partition size is bounded by the time range, regardless of log volume.
    window = Window.partitionBy(keys).orderBy("start")
    gap = col("start") - col("previous.start")
    is_periodic = F.abs(gap - lag(gap).over(window)) <= round(
        tolerance_seconds * SECOND
    )
    return (
        runs.withColumn("previous", lag(struct("start", *sum_columns)).over(window))
        .filter(col("previous").isNotNull())
        .withColumn("opening", when(~is_periodic.eqNullSafe(True), col("previous")))
        .withColumn("first", last("opening", ignorenulls=True).over(window))
        .groupBy(*keys, "first")
        .agg(
            F.max("start").alias("last"),
            count("*").alias("gaps"),
            *(F.sum(name).alias(name) for name in sum_columns),
        )
        .select(
            *keys,
            from_micros(col("first.start")).alias("first_run"),
            from_micros(col("last")).alias("last_run"),
            (col("gaps") + 1).alias("runs"),
            ((col("last") - col("first.start")) / col("gaps") / SECOND).alias(
                "period_seconds"
            ),
            *((col(name) + col("first")[name]).alias(name) for name in sum_columns),
        )
        .filter(col("runs") >= min_runs)
    )


def _find_overlapping_statements(statements: DataFrame) -> DataFrame:
    """Return statements that start before an earlier one ends, with their immediate predecessor as ``previous``.

    The result is usually small but covers every overlap: a statement that overlaps any later one also overlaps its
    immediate successor.
    """
    ordered = OrderedRows.of(statements, _STATEMENT_KEYS, ["start", "audit_id"])
    with_prior = ordered.before(
        reach=running_max("end"),
        previous=running_max(struct("start", "audit_id", "end")),
    )
    overlapping = with_prior.rows.filter(col("reach") > col("start"))
    return materialize(
        overlapping.select(
            *_STATEMENT_KEYS, "audit_id", "query_id", "start", "previous"
        )
    )


def span_columns() -> tuple[Column, Column]:
    """Return an audit row's ``start`` and ``end`` in microseconds, treating null or negative durations as zero."""
    start = to_micros(col("time_of_exec"))
    duration_ms = least(
        clamp_non_negative(col("time_to_finish")), lit(_MAX_DURATION_MS)
    )
    return start.alias("start"), (start + duration_ms * MILLISECOND).alias("end")
