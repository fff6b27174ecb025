"""Streaming versions of the daily reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagledger.operators.ranking import top_k_per_group
from lagledger.plans.reports.standard import (
    SLOWEST_SAVED_QUERIES,
    SLOWEST_STATEMENTS,
    account_groups,
    audit_totals,
    dated_statements,
)
from lagledger.sinks.scratch import Output, output_folder
from lagledger.sinks.tables import MergedTable
from lagledger.sources import Logs
from lagledger.sources.folder import StreamingSource, Folder
from lagledger.sources.schemas import QUERY_AUDIT, SLOW_LOG
from lagledger.streaming.runner import run_stream


def stream_slowest_saved_queries(
    spark: SparkSession,
    source: Folder,
    *,
    output: Output = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update the daily report of the slowest saved queries.

    Only the top-ranked rows are stored. A group's maximum duration never decreases, so an evicted group can
    re-enter the ranking only through a new run, and that run alone determines its new maximum.
    """
    report = SLOWEST_SAVED_QUERIES
    stream_source = StreamingSource(spark, source, files_per_batch)
    output_dir = output_folder(spark, output) / "live_slowest_saved_queries"
    schema = "report_date date, rank int, query_id bigint, title string, name string, time_taken bigint"
    ranking_table = MergedTable(output_dir, schema, "report_date")

    def rerank(candidates_df: DataFrame) -> DataFrame:
        grouped_df = candidates_df.groupBy("report_date", "query_id", "name").agg(
            F.max("title").alias("title"), F.max("time_taken").alias("time_taken")
        )
        return top_k_per_group(grouped_df, ["report_date"], report.order, report.limit)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        ranking_table.merge(
            batch_id,
            report.rank(Logs(spark, source).with_rows(QUERY_AUDIT, batch_df)),
            rerank,
        )

    run_stream(
        stream_source, stream_source.read(QUERY_AUDIT), output_dir, process_batch, every
    )
    return ranking_table.read()


def stream_user_query_counts(
    spark: SparkSession,
    source: Folder,
    *,
    output: Output = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update each user's daily count of saved-query rows, the metric behind the active-users report."""
    stream_source = StreamingSource(spark, source, files_per_batch)
    output_dir = output_folder(spark, output) / "live_user_query_counts"
    counts_table = MergedTable(
        output_dir,
        "report_date date, user_id bigint, name string, count bigint",
        "report_date",
    )

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy("report_date", "user_id").agg(
            F.max("name").alias("name"), F.sum("count").alias("count")
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        logs = Logs(spark, source).with_rows(QUERY_AUDIT, batch_df)
        counts_table.merge(
            batch_id,
            account_groups(audit_totals(logs), logs).withColumnRenamed(
                "run_by", "user_id"
            ),
            sum_counts,
        )

    run_stream(
        stream_source, stream_source.read(QUERY_AUDIT), output_dir, process_batch, every
    )
    return counts_table.read()


def stream_slowest_statements(
    spark: SparkSession,
    source: Folder,
    *,
    output: Output = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update the five slowest statements per database and day, excluding backups."""
    report = SLOWEST_STATEMENTS
    stream_source = StreamingSource(spark, source, files_per_batch)
    output_dir = output_folder(spark, output) / "live_slowest_statements"
    schema = (
        "report_date date, database string, rank int, start_time timestamp_ntz, query string, "
        "time_taken bigint, query_time bigint"
    )
    ranking_table = MergedTable(output_dir, schema, "report_date")

    def rank_statements(statements_df: DataFrame) -> DataFrame:
        return top_k_per_group(
            statements_df, ["report_date", "database"], report.order, report.limit
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        ranking_table.merge(
            batch_id,
            rank_statements(
                dated_statements(Logs(spark, source).with_rows(SLOW_LOG, batch_df))
            ),
            rank_statements,
        )

    run_stream(
        stream_source, stream_source.read(SLOW_LOG), output_dir, process_batch, every
    )
    return ranking_table.read().drop("query_time")
