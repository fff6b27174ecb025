"""Detect slow hours and identify the top contributors to their excess time."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    exp,
    explode,
    expm1,
    floor,
    greatest,
    hour,
    least,
    lit,
    log1p,
    median,
    sequence,
    stack,
    when,
)

from lagledger.functions.numbers import floor_to_multiple, divide_truncated
from lagledger.functions.statements import is_backup, statement_shape
from lagledger.functions.times import (
    HOUR,
    MILLISECOND,
    from_micros,
    hour_start,
    to_micros,
)
from lagledger.functions.urls import api_route
from lagledger.operators.filters import call_duration_millis
from lagledger.operators.lookups import lookup, select_user_names
from lagledger.operators.ranking import desc_with_tiebreakers, top_k_per_group
from lagledger.sinks.scratch import materialize
from lagledger.sources import Logs, Source

# Prior weight, in rows, that shrinks each workload's baseline toward the mean for its kind, so that a workload
# with a single slow run does not become its own baseline.
PRIOR_ROWS = 1
# Prior weight, in rows, that shrinks each hour's slowdown toward 1, so that a few rows can't flag the hour as slow.
BASELINE_PRIOR_ROWS = 5
# A backup issues one statement per table. They are all grouped under this label.
BACKUP_LABEL = "backup (SQL_NO_CACHE)"


def explain_slowdowns(
    spark: SparkSession, source: Source, *, min_slowdown: float = 1.5, limit: int = 3
) -> DataFrame:
    """Return the users, saved queries, endpoints and statements with the most excess time in each slow hour.

    Every saved query, endpoint and statement shape has a baseline duration: its geometric mean. An hour's
    ``slowdown`` is the geometric mean of the actual-to-baseline ratio, taken from the log where it is highest.
    Higher volume or a heavier workload mix alone therefore does not make an hour slow. ``recurring`` distinguishes
    a time of day that is slow on most days, such as during a nightly job, from a one-off incident.

    For each slow hour, log and ``dimension``, the result ranks up to ``limit`` contributors by ``extra_ms``, their
    time above baseline. ``share`` is their fraction of the total over all contributors with positive excess time.

    A consistently long workload, such as a backup, has no excess time of its own but still slows others down. The
    ``alongside`` dimension therefore lists the statements that ran longer in that hour than in the average hour.
    """
    logs = Logs(spark, source)
    hourly_workload = _with_baseline_comparison(
        materialize(_aggregate_hourly_workload(logs))
    )
    slowdowns = materialize(_hourly_slowdowns(hourly_workload, min_slowdown))
    slow_hours = slowdowns.filter(col("slowdown") >= min_slowdown)

    group_keys = [*slow_hours.columns, "table_name", "dimension"]
    unpivoted_dims = stack(
        lit(2), "kind", "work", lit("user"), col("user_id").cast("string")
    )
    # Both broadcasts are bounded by the time range: one row per hour for slow_hours, and six for totals.
    contributors = materialize(
        hourly_workload.select(
            "hour_start",
            "table_name",
            unpivoted_dims.alias("dimension", "culprit"),
            "rows",
            "extra_ms",
        )
        .unionByName(_hourly_excess_statement_time(logs, slowdowns))
        .join(broadcast(slow_hours), "hour_start")
        .dropna(subset="culprit")
        .groupBy(*group_keys, "culprit")
        .agg(F.sum("rows").alias("log_rows"), F.sum("extra_ms").alias("extra_ms"))
        .filter(col("extra_ms") > 0)
    )
    totals = contributors.groupBy(group_keys).agg(
        F.sum("extra_ms").alias("all_extra_ms")
    )
    return (
        top_k_per_group(
            contributors,
            group_keys,
            desc_with_tiebreakers("extra_ms", "culprit"),
            limit,
        )
        .join(broadcast(totals), group_keys)
        .join(_dimension_labels(logs), ["dimension", "culprit"], "left")
        .select(
            *group_keys,
            "rank",
            "culprit",
            coalesce("label", "culprit").alias("label"),
            "log_rows",
            "extra_ms",
            (col("extra_ms") / col("all_extra_ms")).alias("share"),
        )
    )


def _aggregate_hourly_workload(logs: Logs) -> DataFrame:
    """Aggregate the timed rows of all logs by hour, user and ``work`` (saved query, endpoint or statement shape)."""
    queries = logs.query_audit.select(
        lit("query_audit").alias("table_name"),
        lit("saved_query").alias("kind"),
        coalesce(col("query_id").cast("string"), lit("ad hoc")).alias("work"),
        col("run_by").alias("user_id"),
        col("time_of_exec").alias("start"),
        col("time_to_finish").alias("ms"),
    )
    endpoint = concat_ws(" ", "method", api_route(col("url")))
    calls = logs.api_calls.select(
        lit("api_calls"),
        lit("endpoint"),
        endpoint,
        "user_id",
        "call_start_time",
        call_duration_millis(),
    )
    statement_ms = divide_truncated(col("query_time"), MILLISECOND)
    statements = logs.slow_log.select(
        lit("slow_log"),
        lit("statement"),
        _statement_name(),
        lit(None),
        "start_time",
        statement_ms,
    )
    return (
        queries.union(calls)
        .union(statements)
        .filter(col("start").isNotNull() & (col("ms") >= 0))
        .groupBy(
            "table_name",
            "kind",
            "work",
            "user_id",
            hour_start(col("start")).alias("hour_start"),
        )
        .agg(
            count("*").alias("rows"),
            F.sum("ms").alias("ms"),
            F.sum(log1p("ms")).alias("log_ms"),
        )
    )


def _statement_name() -> Column:
    sql = col("sql_text")
    return (
        when(sql.isNull(), "no text")
        .when(is_backup(sql), BACKUP_LABEL)
        .otherwise(statement_shape(sql))
    )


def _hourly_excess_statement_time(logs: Logs, slowdowns: DataFrame) -> DataFrame:
    """Compute each statement shape's runtime per hour in excess of its hourly average over the logs' time range."""
    first_hour_us, last_hour_us = (
        micros or 0
        for micros in slowdowns.agg(
            *(to_micros(agg_fn("hour_start")) for agg_fn in (F.min, F.max))
        ).first()
    )
    start_us = to_micros(col("start_time"))
    hour_us = col("hour")
    end_us = start_us + least("query_time", last_hour_us + HOUR - start_us)
    hourly_runtime = materialize(
        logs.slow_log.filter(col("start_time").isNotNull() & (col("query_time") > 0))
        .withColumn("culprit", _statement_name())
        .withColumn(
            "hour",
            explode(sequence(floor_to_multiple(start_us, HOUR), end_us - 1, lit(HOUR))),
        )
        .groupBy("culprit", hour_us)
        .agg(
            count("*").alias("rows"),
            F.sum(least(end_us, hour_us + HOUR) - greatest(start_us, hour_us)).alias(
                "micros"
            ),
        )
    )
    averages = hourly_runtime.groupBy("culprit").agg(
        (F.sum("micros") / ((last_hour_us - first_hour_us) // HOUR + 1)).alias(
            "average"
        )
    )
    return hourly_runtime.join(averages, "culprit").select(
        from_micros(hour_us).alias("hour_start"),
        lit("slow_log").alias("table_name"),
        lit("alongside").alias("dimension"),
        "culprit",
        "rows",
        floor((col("micros") - col("average")) / MILLISECOND).alias("extra_ms"),
    )


def _with_baseline_comparison(hourly_workload: DataFrame) -> DataFrame:
    """Add ``log_ratio`` (the summed log ratio of actual to baseline duration) and ``extra_ms`` (time above baseline)."""
    priors_by_kind = hourly_workload.groupBy("kind").agg(
        (F.sum("log_ms") / F.sum("rows")).alias("prior")
    )
    log_baseline = (F.sum("log_ms") + F.max("prior") * PRIOR_ROWS) / (
        F.sum("rows") + PRIOR_ROWS
    )
    baselines = (
        hourly_workload.join(broadcast(priors_by_kind), "kind")
        .groupBy("kind", "work")
        .agg(log_baseline.alias("usual"))
    )
    return lookup(
        hourly_workload, materialize(baselines), ["kind", "work"]
    ).withColumns(
        {
            "log_ratio": col("log_ms") - col("rows") * col("usual"),
            "extra_ms": col("ms") - F.round(col("rows") * expm1("usual")).cast("long"),
        }
    )


def _hourly_slowdowns(hourly_workload: DataFrame, min_slowdown: float) -> DataFrame:
    slowdown = exp(F.sum("log_ratio") / (F.sum("rows") + BASELINE_PRIOR_ROWS))
    hour_of_day_window = Window.partitionBy(hour("hour_start"))
    return (
        hourly_workload.groupBy("hour_start", "table_name")
        .agg(slowdown.alias("slowdown"))
        .groupBy("hour_start")
        .agg(F.round(F.max("slowdown"), 3).alias("slowdown"))
        .withColumn(
            "recurring", median("slowdown").over(hour_of_day_window) >= min_slowdown
        )
    )


def _dimension_labels(logs: Logs) -> DataFrame:
    user_names = select_user_names(logs.users).select(
        lit("user"), col("user_id").cast("string"), "name"
    )
    query_titles = logs.saved_queries.select(
        lit("saved_query"), col("query_id").cast("string"), "title"
    )
    return user_names.union(query_titles).toDF("dimension", "culprit", "label")
