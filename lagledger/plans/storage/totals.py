"""Daily totals per saved query, updated incrementally from audit log batches (deliveries)."""

from collections.abc import Sequence
from datetime import date
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lagledger.defaults import DELIVERY_CUTOFFS
from lagledger.files import SharedPath
from lagledger.functions.numbers import clamp_non_negative
from lagledger.operators.filters import filter_reportable_rows
from lagledger.sinks.scratch import Output, output_folder
from lagledger.sinks.tables import MergedTable
from lagledger.sources import Logs, Source
from lagledger.sources.schemas import QUERY_AUDIT

TOTALS_SCHEMA = "log_date date, query_id bigint, log_rows bigint, total_ms bigint, longest_ms bigint, last_delivery int"


def upsert_daily_query_totals(
    spark: SparkSession,
    source: Source,
    *,
    cutoffs: Sequence[date] = DELIVERY_CUTOFFS,
    offered: Sequence[int] = (1, 2, 2, 3),
    output: Output = None,
) -> DataFrame:
    """Upsert audit log deliveries into the stored daily totals per saved query, and return the totals.

    ``cutoffs`` splits the log by ``logged_at`` into deliveries numbered from 1; the last holds all remaining rows,
    including nulls. The deliveries in ``offered`` are merged in order. Late-arriving rows update the day they started
    on. Merges are idempotent: replaying a delivery, in this run or a later one, is a no-op. While the log is still
    growing, therefore, add cutoffs and pass only the deliveries that they close. For a log stored by
    ``scan_log_table``, each delivery skips the files of the others; any other folder requires a full scan.
    """
    logs = Logs(spark, source)
    date_ranges = dict(enumerate(pairwise([None, *sorted(cutoffs), None]), start=1))
    if unknown_ids := set(offered) - set(date_ranges):
        raise ValueError(
            f"the cutoffs give deliveries 1 to {len(date_ranges)}, not {sorted(unknown_ids)}"
        )
    totals = query_totals_table(output_folder(spark, output))
    for delivery_id in offered:
        merge_delivery(
            totals,
            delivery_id,
            logs.read_logged(
                QUERY_AUDIT, partial(_is_in_date_range, *date_ranges[delivery_id])
            ),
        )
    return totals.read()


def query_totals_table(folder: SharedPath) -> MergedTable:
    """Return the daily query totals table in an output folder."""
    return MergedTable(folder / "daily_query_totals", TOTALS_SCHEMA, "log_date")


def merge_delivery(totals: MergedTable, delivery_id: int, audit_df: DataFrame) -> None:
    """Merge one delivery into the totals, reading only the affected daily partitions."""
    updates = filter_reportable_rows(
        audit_df.filter(col("time_of_exec").isNotNull())
    ).select(
        col("time_of_exec").cast("date").alias("log_date"),
        "query_id",
        lit(1).alias("log_rows"),
        clamp_non_negative(col("time_to_finish")).alias("total_ms"),
        col("time_to_finish").alias("longest_ms"),
        lit(delivery_id).alias("last_delivery"),
    )
    totals.merge(delivery_id, _merge_totals(updates), _merge_totals)


def _merge_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("log_date", "query_id").agg(
        F.sum("log_rows").alias("log_rows"),
        F.sum("total_ms").alias("total_ms"),
        F.max("longest_ms").alias("longest_ms"),
        F.max("last_delivery").alias("last_delivery"),
    )


def _is_in_date_range(
    first_day: date | None, day_after: date | None, day: Column
) -> Column:
    meets_lower_bound = lit(True) if first_day is None else day >= first_day
    return (
        meets_lower_bound | day.isNull()
        if day_after is None
        else meets_lower_bound & (day < day_after)
    )
