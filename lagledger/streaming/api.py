"""Streaming jobs for the API log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    make_dt_interval,
    sequence,
)

from lagledger.functions.times import elapsed_seconds, hour_start
from lagledger.sinks.scratch import Output, output_folder
from lagledger.sinks.tables import AppendTable, MergedTable
from lagledger.sources.folder import StreamingSource, Folder
from lagledger.sources.schemas import API_CALLS
from lagledger.streaming.runner import run_stream

SLOW_CALL_SECONDS = 10

_CALL_SCHEMA = (
    "user_id bigint, method string, url string, call_start_time timestamp_ntz, call_end_time timestamp_ntz, "
    "logged_at timestamp_ntz"
)


def stream_ingest_api_calls(
    spark: SparkSession,
    source: Folder,
    *,
    output: Output = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest each API call exactly once into a table partitioned by start date.

    Duplicates share a start time however late they arrive, so each batch is deduplicated only against stored
    calls in its own date partitions and ID range. Rows with a null start time go to ``quarantine`` unchanged.
    """
    stream_source = StreamingSource(spark, source, files_per_batch)
    output_dir = output_folder(spark, output) / "ingested_api_calls"
    calls_table = AppendTable(
        output_dir / "table",
        f"call_id bigint, log_date date, {_CALL_SCHEMA}",
        "log_date",
    )
    start_time = col("call_start_time")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        calls_df = batch_df.withColumn("log_date", start_time.cast("date"))
        agg_exprs = (
            collect_set("log_date"),
            F.min("call_id"),
            F.max("call_id"),
            count_if(start_time.isNull()),
        )
        days, min_id, max_id, n_null_starts = calls_df.agg(*agg_exprs).first()
        if n_null_starts:
            batch_df.filter(start_time.isNull()).write.mode("overwrite").parquet(
                str(output_dir / f"quarantine/batch={batch_id}")
            )
        valid_df = calls_df.filter(start_time.isNotNull())
        existing_df = calls_table.read_before(batch_id, days).filter(
            col("call_id").between(min_id, max_id)
        )
        calls_table.append(
            batch_id,
            valid_df.dropDuplicates(["call_id"]).join(
                existing_df, "call_id", "left_anti"
            ),
        )

    run_stream(
        stream_source, stream_source.read(API_CALLS), output_dir, process_batch, every
    )
    return calls_table.read().drop("logged_at", "batch")


def stream_api_last_24_hours(
    spark: SparkSession,
    source: Folder,
    *,
    output: Output = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain API load and slow-call metrics per method over 24-hour sliding windows that start on every hour.

    Calls are pre-aggregated by hour, so only the hourly totals are exploded into their 24 windows.
    """
    stream_source = StreamingSource(spark, source, files_per_batch)
    output_dir = output_folder(spark, output) / "live_api_last_24_hours"
    schema = (
        "window_start timestamp_ntz, window_end timestamp_ntz, method string, calls bigint, slow_calls bigint, "
        "longest_seconds bigint, start_date date"
    )
    windows_table = MergedTable(output_dir, schema, "start_date")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        windows_table.merge(
            batch_id, _expand_hourly_totals_to_windows(batch_df), _aggregate_windows
        )

    calls_df = stream_source.read(API_CALLS).dropna(subset="call_start_time")
    run_stream(
        stream_source,
        calls_df.select("method", "call_start_time", "call_end_time"),
        output_dir,
        process_batch,
        every,
    )
    return windows_table.read().drop("start_date")


def _expand_hourly_totals_to_windows(calls_df: DataFrame) -> DataFrame:
    start_time = col("call_start_time")
    duration_seconds = elapsed_seconds(start_time, col("call_end_time"))
    window_start = col("hour") - make_dt_interval(hours=col("hours_back"))
    return (
        calls_df.groupBy(hour_start(start_time).alias("hour"), "method")
        .agg(
            count("*").alias("calls"),
            count_if(duration_seconds >= SLOW_CALL_SECONDS).alias("slow_calls"),
            F.max(duration_seconds).alias("longest_seconds"),
        )
        .withColumn("hours_back", explode(sequence(lit(0), lit(23))))
        .withColumns(
            {
                "window_start": window_start,
                "window_end": window_start + make_dt_interval(days=lit(1)),
                "start_date": window_start.cast("date"),
            }
        )
        .drop("hour", "hours_back")
    )


def _aggregate_windows(figures: DataFrame) -> DataFrame:
    return figures.groupBy("start_date", "window_start", "window_end", "method").agg(
        F.sum("calls").alias("calls"),
        F.sum("slow_calls").alias("slow_calls"),
        F.max("longest_seconds").alias("longest_seconds"),
    )
