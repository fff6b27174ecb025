"""Approximate API metrics from fixed-size sketches, for logs too large to shuffle."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    when,
    xxhash64,
)

from lagledger.operators.filters import filter_timed_calls
from lagledger.sinks.scratch import Output, output_folder
from lagledger.sinks.tables import DatePartitionedTable
from lagledger.sources import Logs, Source

# 2^14 HyperLogLog registers: 16 KB per sketch and a standard error of 0.8%.
SKETCH_PRECISION = 14


def approx_distinct_callers(
    spark: SparkSession,
    source: Source,
    *,
    since: date | None = None,
    output: Output = None,
) -> DataFrame:
    """Estimate the distinct callers and URLs for each day and its trailing 7-day window.

    All metrics are derived from one small row of sketches per day, stored in ``<output>/daily_sketches``. With
    ``since``, the run is incremental: earlier days keep their stored sketches, and their calls are not rescanned.
    """
    calls = Logs(spark, source, first_day=since).api_calls.filter(
        col("call_start_time").isNotNull()
    )
    # Hash the URL because the sketch would otherwise skip empty strings.
    url_hash = when(col("url").isNotNull(), xxhash64("url"))
    sketches = calls.groupBy(col("call_start_time").cast("date").alias("log_date")).agg(
        count("*").alias("calls"),
        hll_sketch_agg("user_id", SKETCH_PRECISION).alias("users"),
        hll_sketch_agg(url_hash, SKETCH_PRECISION).alias("urls"),
    )
    sketch_table = DatePartitionedTable(
        output_folder(spark, output) / "daily_sketches", sketches.schema, "log_date"
    )
    sketch_table.replace_days(sketches)
    return estimates_from_sketches(sketch_table.read())


def estimates_from_sketches(sketches: DataFrame) -> DataFrame:
    """Compute daily and trailing 7-day estimates using only the stored daily sketches."""

    def current_day_value(col_name: str) -> Column:
        return when(col("days_later") == 0, col(col_name))

    def estimate_distinct(sketch: Column | str) -> Column:
        return hll_sketch_estimate(hll_union_agg(sketch, True))

    return (
        sketches.withColumn("days_later", explode(sequence(lit(0), lit(6))))
        .groupBy(date_add("log_date", "days_later").alias("log_date"))
        .agg(
            F.max(current_day_value("calls")).alias("calls"),
            F.max(hll_sketch_estimate(current_day_value("users"))).alias("day_users"),
            F.max(hll_sketch_estimate(current_day_value("urls"))).alias("day_urls"),
            estimate_distinct("users").alias("week_users"),
            estimate_distinct("urls").alias("week_urls"),
        )
        .dropna(subset="calls")
    )


def approx_api_percentiles(
    spark: SparkSession, source: Source, *, accuracy: int = 5_000
) -> DataFrame:
    """Estimate daily API latency percentiles per method. The relative rank error is at most ``1 / accuracy``."""
    percentiles = percentile_approx("call_ms", [0.5, 0.95, 0.99], accuracy)
    return (
        filter_timed_calls(Logs(spark, source).api_calls)
        .groupBy(col("call_start_time").cast("date").alias("log_date"), "method")
        .agg(
            count("*").alias("calls"),
            percentiles[0].alias("p50_ms"),
            percentiles[1].alias("p95_ms"),
            percentiles[2].alias("p99_ms"),
            F.max("call_ms").alias("max_ms"),
        )
    )
