"""Report coverage checks: excluded rows, late-arriving data and logging gaps."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    lag,
    lit,
    make_dt_interval,
    sequence,
    stack,
    when,
)

from lagledger.functions.numbers import (
    floor_to_multiple,
    clamp_non_negative,
    divide_truncated,
)
from lagledger.functions.statements import is_paged
from lagledger.functions.times import (
    HOUR,
    MINUTE,
    day_start,
    from_micros,
    is_before_cutoff,
    micros_between,
    micros_to_seconds,
    to_micros,
)
from lagledger.operators.filters import filter_reportable_rows, with_report_date
from lagledger.operators.lookups import with_known_flag
from lagledger.operators.ranking import desc_with_tiebreakers, top_k_per_group
from lagledger.sinks.scratch import materialize
from lagledger.sources import LOGS, Logs, Source, Table
from lagledger.sources.schemas import API_CALLS, QUERY_AUDIT


def report_exclusion_reasons(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize the daily query workload excluded from the saved-query reports, by first matching reason."""
    logs = Logs(spark, source)
    audit = logs.query_audit
    exec_time = col("time_of_exec")
    row_reason = (
        when(exec_time.isNull(), "no_time")
        .when(~is_before_cutoff(exec_time), "last_second")
        .when(col("query_id").isNull(), "ad_hoc")
        .when(col("query_sql").isNull(), "no_sql")
        .when(is_paged(col("query_sql")), "paged")
    )
    totals = audit.groupBy(
        exec_time.cast("date").alias("log_date"),
        row_reason.alias("reason"),
        "run_by",
        "query_id",
    ).agg(
        count("*").alias("log_rows"),
        F.sum(clamp_non_negative(col("time_to_finish"))).alias("total_ms"),
        F.max("time_to_finish").alias("longest_ms"),
    )
    totals = with_known_flag(
        totals, "run_by", logs.users.select("user_id"), "known_user", audit
    )
    totals = with_known_flag(
        totals, "query_id", logs.saved_queries.select("query_id"), "known_query", audit
    )
    lookup_reason = (
        when(~col("known_user"), "unknown_user")
        .when(~col("known_query"), "unknown_query")
        .otherwise("reported")
    )
    return totals.groupBy(
        "log_date", coalesce("reason", lookup_reason).alias("reason")
    ).agg(
        F.sum("log_rows").alias("log_rows"),
        F.sum("total_ms").alias("total_ms"),
        F.max("longest_ms").alias("longest_ms"),
    )


def late_row_corrections(
    spark: SparkSession, source: Source, *, run_hour: int = 1, limit: int = 10
) -> DataFrame:
    """Find active-users report entries changed by rows that arrived after the run, at ``run_hour`` the next day.

    Returns each user in the sent or final top ``limit`` whose count or rank differs between the two versions.
    """
    logs = Logs(spark, source)
    run_time = day_start(col("report_date")) + make_dt_interval(lit(1), lit(run_hour))
    is_on_time = col("logged_at").isNull() | (col("logged_at") < run_time)
    counts = (
        with_report_date(filter_reportable_rows(logs.query_audit), "time_of_exec")
        .groupBy("report_date", col("run_by").alias("user_id"))
        .agg(count_if(is_on_time).alias("sent_count"), count("*").alias("final_count"))
        .join(logs.users, "user_id", "left_semi")
    )
    versions = stack(lit(2), lit("sent"), "sent_count", lit("final"), "final_count")
    unpivoted = counts.select("*", versions.alias("edition", "count")).filter(
        col("count") > 0
    )
    ranked = top_k_per_group(
        unpivoted,
        ["report_date", "edition"],
        desc_with_tiebreakers("count", "user_id"),
        limit,
    )

    sent_rank, final_rank = (
        F.max(when(col("edition") == version, col("rank"))).alias(f"{version}_rank")
        for version in ("sent", "final")
    )
    comparison = ranked.groupBy(
        "report_date", "user_id", "sent_count", "final_count"
    ).agg(sent_rank, final_rank)
    is_unchanged = col("sent_rank").eqNullSafe(col("final_rank")) & (
        col("sent_count") == col("final_count")
    )
    return comparison.filter(~is_unchanged).select(
        "report_date", "user_id", "sent_rank", "final_rank", "sent_count", "final_count"
    )


def logging_gaps(
    spark: SparkSession, source: Source, *, silent_minutes: int = 60
) -> DataFrame:
    """Find gaps longer than ``silent_minutes`` in each log, so an empty report isn't mistaken for a healthy day."""
    logs = Logs(spark, source)
    gap_threshold = silent_minutes * MINUTE
    event_times = (
        logs.read(table).select(
            lit(table.name).alias("table_name"),
            to_micros(col(table.time_column)).alias("at"),
        )
        for table in LOGS
    )
    # A gap above the threshold can't fit in one bin, so only each bin's first and last timestamps need sorting.
    binned = (
        reduce(DataFrame.unionByName, event_times)
        .groupBy("table_name", floor_to_multiple(col("at"), gap_threshold))
        .agg(F.min("at").alias("first"), F.max("at").alias("last"))
    )
    previous_time = lag("last").over(Window.partitionBy("table_name").orderBy("first"))
    gap_micros = col("first") - col("previous")
    return (
        binned.withColumn("previous", previous_time)
        .filter(gap_micros > gap_threshold)
        .select(
            "table_name",
            from_micros(col("previous")).alias("gap_start"),
            from_micros(col("first")).alias("gap_end"),
            micros_to_seconds(gap_micros).alias("gap_seconds"),
        )
    )


def log_completeness_by_hour(spark: SparkSession, source: Source) -> DataFrame:
    """Compute cumulative completeness of the audit and API logs by hour after day end, to help schedule reports.

    ``hours_after_day`` is 0 for rows that arrived on their event date, and every hour up to the latest arrival
    has a row. Rows with a null event time or arrival time are excluded.
    """
    logs = Logs(spark, source)

    def get_arrival_delays(table: Table) -> DataFrame:
        day_end = day_start(date_add(col(table.time_column).cast("date"), 1))
        delay_micros = micros_between(day_end, col("logged_at"))
        delay_hours = when(delay_micros < 0, 0).otherwise(
            divide_truncated(delay_micros, HOUR) + 1
        )
        return logs.read(table).select(
            lit(table.name).alias("table_name"), delay_hours.alias("hours_after_day")
        )

    table_window = Window.partitionBy("table_name")
    cumulative_rows = F.sum("log_rows").over(table_window.orderBy("hours_after_day"))
    keys = ["table_name", "hours_after_day"]
    counts = materialize(
        get_arrival_delays(QUERY_AUDIT)
        .unionByName(get_arrival_delays(API_CALLS))
        .dropna()
        .groupBy(keys)
        .count()
    )
    max_delays = counts.groupBy("table_name").agg(
        F.max("hours_after_day").alias("latest")
    )
    return (
        counts.union(
            max_delays.select("table_name", explode(sequence(lit(0), "latest")), lit(0))
        )
        .groupBy(keys)
        .agg(F.sum("count").alias("log_rows"))
        .withColumn(
            "complete_share", cumulative_rows / F.sum("log_rows").over(table_window)
        )
    )
