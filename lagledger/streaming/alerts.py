"""Alerts on very slow saved-query runs."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from lagledger.functions.times import HOUR, from_micros, to_micros
from lagledger.operators.filters import filter_reportable_rows
from lagledger.operators.lookups import lookup
from lagledger.operators.throttle import throttle
from lagledger.sinks.scratch import Output, materialize, output_folder
from lagledger.sinks.tables import AppendTable, ChangelogTable, collect_distinct_days
from lagledger.sources import Logs
from lagledger.sources.folder import StreamingSource, Folder
from lagledger.sources.schemas import QUERY_AUDIT
from lagledger.streaming.runner import run_stream

SLOW_RUN_MS = 60_000
QUIET_PERIOD = HOUR

_RUN_SCHEMA = "audit_id bigint, query_id bigint, time_of_exec timestamp_ntz, time_to_finish bigint, log_date date"
_ALERT_SCHEMA = (
    "audit_id bigint, query_id bigint, title string, time_of_exec timestamp_ntz, time_to_finish bigint, "
    "suppressed bigint, log_date date"
)


def stream_slow_run_alerts(
    spark: SparkSession,
    source: Folder,
    *,
    output: Output = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Alert on saved-query runs of a minute or more, throttled to one alert per query per hour.

    ``suppressed`` counts the query's slow runs until its next alert. A late-arriving run can replace an alert
    and shift all later ones, so slow runs are persisted in ``slow_runs``, and each batch recomputes a query's
    alerts starting from the last alert before its earliest new run. Only changed alerts are written to
    ``changes``.
    """
    stream_source = StreamingSource(spark, source, files_per_batch)
    output_dir = output_folder(spark, output) / "live_slow_run_alerts"
    slow_runs_table = AppendTable(output_dir / "slow_runs", _RUN_SCHEMA, "log_date")
    alerts_table = ChangelogTable(output_dir / "changes", _ALERT_SCHEMA, "log_date")
    exec_time = col("time_of_exec")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = materialize(batch_df.distinct())
        batch_days = collect_distinct_days(new_df, "log_date")
        if not batch_days:
            return
        slow_runs_table.append(batch_id, new_df)
        # Look back one day: an alert raised late on the previous day can still suppress runs.
        days = {
            day
            for day in slow_runs_table.days()
            if day >= min(batch_days) - timedelta(days=1)
        }
        prior_df = slow_runs_table.read_before(batch_id, days)
        _update_alerts(
            alerts_table, batch_id, days, new_df, prior_df, Logs(spark, source)
        )

    audit_df = stream_source.read(QUERY_AUDIT)
    slow_df = filter_reportable_rows(
        audit_df.filter(exec_time.isNotNull() & (col("time_to_finish") >= SLOW_RUN_MS))
    )
    runs_df = slow_df.select(
        "audit_id",
        "query_id",
        exec_time,
        "time_to_finish",
        exec_time.cast("date").alias("log_date"),
    )
    run_stream(stream_source, runs_df, output_dir, process_batch, every)
    return alerts_table.read().drop("log_date")


def _update_alerts(
    alerts_table: ChangelogTable,
    batch_id: int,
    days: set[date],
    new_df: DataFrame,
    prior_df: DataFrame,
    logs: Logs,
) -> None:
    """Recompute the alerts for ``days`` from the new runs in ``new_df`` and those days' stored runs in ``prior_df``."""
    exec_time = col("time_of_exec")
    queries_df = materialize(
        new_df.groupBy("query_id").agg(F.min(exec_time).alias("earliest"))
    )
    existing_df = materialize(
        alerts_table.read_before(
            batch_id, days, lambda df: df.join(queries_df, "query_id", "left_semi")
        )
    )
    replay_start = coalesce(
        F.max(when(exec_time < col("earliest"), exec_time)), F.min("earliest")
    )
    replay_starts_df = materialize(
        queries_df.join(existing_df, "query_id", "left")
        .groupBy("query_id")
        .agg(replay_start.alias("restart"))
    )
    needs_replay = exec_time >= col("restart")
    runs_df = new_df.unionByName(prior_df)
    events_df = (
        lookup(runs_df, replay_starts_df, ["query_id"]).filter(needs_replay).distinct()
    )
    events_df = events_df.withColumns(
        {"at": to_micros(exec_time), "event": struct("audit_id", "time_to_finish")}
    )
    recomputed_df = (
        throttle(events_df, "query_id", QUIET_PERIOD)
        .join(logs.saved_queries, "query_id")
        .select(
            "event.*",
            "query_id",
            "title",
            from_micros(col("at")).alias("time_of_exec"),
            "suppressed",
        )
        .withColumn("log_date", exec_time.cast("date"))
    )
    alerts_table.revise(
        batch_id,
        existing_df.join(replay_starts_df, "query_id").filter(needs_replay),
        recomputed_df,
    )
