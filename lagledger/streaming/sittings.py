"""Streaming sessionization of user query activity."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from lagledger.functions.numbers import clamp_non_negative
from lagledger.functions.times import MINUTE, from_micros, to_micros
from lagledger.operators.lookups import lookup
from lagledger.operators.spans import merge_spans
from lagledger.sinks.scratch import Output, materialize, output_folder
from lagledger.sinks.tables import ChangelogTable
from lagledger.sources.folder import StreamingSource, Folder
from lagledger.sources.schemas import QUERY_AUDIT
from lagledger.streaming.runner import run_stream

SESSION_GAP = 10 * MINUTE

_SCHEMA = (
    "run_by bigint, first_time timestamp_ntz, last_time timestamp_ntz, log_rows bigint, total_ms bigint, "
    "last_date date"
)


def stream_query_sittings(
    spark: SparkSession,
    source: Folder,
    *,
    output: Output = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update each user's query sessions. An inactivity gap of more than ten minutes ends a session.

    A late-arriving row can extend a session or merge two. Sessions are partitioned by end date, so a batch only
    needs the partitions from its earliest row onward, regardless of when a session started. Only changed
    sessions are written to ``changes``.
    """
    stream_source = StreamingSource(spark, source, files_per_batch)
    output_dir = output_folder(spark, output) / "live_query_sittings"
    sessions_table = ChangelogTable(output_dir / "changes", _SCHEMA, "last_date")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _merge_sessions(sessions_table, batch_id, materialize(batch_df))

    audit_df = stream_source.read(QUERY_AUDIT).dropna(subset=["run_by", "time_of_exec"])
    run_stream(
        stream_source,
        audit_df.select("run_by", "time_of_exec", "time_to_finish"),
        output_dir,
        process_batch,
        every,
    )
    return sessions_table.read().drop("last_date")


def _merge_sessions(
    sessions_table: ChangelogTable, batch_id: int, batch_df: DataFrame
) -> None:
    """Merge new rows with the stored sessions within ``SESSION_GAP`` of each user's time range in the batch."""
    (min_event_time,) = batch_df.agg(F.min("time_of_exec")).first()
    if min_event_time is None:
        return
    days = {
        day
        for day in sessions_table.days()
        if day >= (min_event_time - timedelta(microseconds=SESSION_GAP)).date()
    }
    event_time = to_micros(col("time_of_exec"))
    user_ranges_df = materialize(
        batch_df.groupBy("run_by").agg(
            F.min(event_time).alias("from"), F.max(event_time).alias("until")
        )
    )

    def filter_candidate_sessions(sessions_df: DataFrame) -> DataFrame:
        gaps = to_micros(col("first_time")) - col("until"), col("from") - to_micros(
            col("last_time")
        )
        return lookup(sessions_df, user_ranges_df, ["run_by"]).filter(
            greatest(*gaps) <= SESSION_GAP
        )

    candidates_df = materialize(
        sessions_table.read_before(batch_id, days, filter_candidate_sessions)
    )
    new_spans_df = batch_df.select(
        "run_by",
        event_time,
        event_time,
        lit(1),
        clamp_non_negative(col("time_to_finish")),
    )
    existing_spans_df = candidates_df.select(
        "run_by",
        to_micros(col("first_time")).alias("start"),
        to_micros(col("last_time")).alias("end"),
        "log_rows",
        "total_ms",
    )
    merged_df = merge_spans(
        existing_spans_df.union(new_spans_df),
        ["run_by"],
        SESSION_GAP,
        ["log_rows", "total_ms"],
    )
    first_time = from_micros(col("start"))
    last_time = from_micros(col("end"))
    time_columns = {
        "first_time": first_time,
        "last_time": last_time,
        "last_date": last_time.cast("date"),
    }
    sessions_table.revise(batch_id, candidates_df, merged_df.withColumns(time_columns))
