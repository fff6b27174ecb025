"""Forecast hourly API load."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    least,
    lit,
    median,
    try_divide,
    when,
)

from lagledger.defaults import FIRST_PREDICTED_DAY
from lagledger.functions.numbers import divide_truncated
from lagledger.functions.times import (
    HOUR,
    day_start,
    from_micros,
    micros_between,
    to_micros,
)
from lagledger.sources import Logs, Source

HOURS_PER_WEEK = 7 * 24
# The call count, over all training weeks, at which an hour's own mean and the pooled estimate get equal weight.
SHRINKAGE_PRIOR_CALLS = 400


def forecast_hourly_api_load(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date = FIRST_PREDICTED_DAY,
    training_weeks: int = 4
) -> DataFrame:
    """Return forecast and actual API calls for the 168 hours from ``first_day``, training on the preceding weeks.

    A high-traffic hour is forecast by its own mean, with outliers capped at about twice its median. A low-traffic
    hour's mean is noisy, so it is shrunk toward a pooled estimate: that day of the week's volume, distributed by
    the hourly profile of all working days or all weekend days.
    """
    training_start = first_day - timedelta(weeks=training_weeks)
    counts = _count_calls_per_hour(
        Logs(spark, source, training_start, first_day + timedelta(days=6))
    )

    hour, calls = col("hour"), col("calls")
    is_training = hour < training_weeks * HOURS_PER_WEEK
    slots = (
        counts.withColumn(
            "hour_start",
            from_micros(to_micros(day_start(first_day)) + hour % HOURS_PER_WEEK * HOUR),
        )
        .withColumn(
            "ceiling",
            2 * median(when(is_training, calls)).over(Window.partitionBy("hour_start"))
            + 10,
        )
        .groupBy("hour_start")
        .agg(
            F.max(when(~is_training, calls)).alias("actual_calls"),
            avg(when(is_training, least(calls, "ceiling"))).alias("own"),
        )
    )

    weekday = F.weekday(col("hour_start").cast("date"))

    def sum_calls_by_day_type(*partition_cols: Column) -> Column:
        return F.sum("own").over(Window.partitionBy(weekday >= 5, *partition_cols))

    hour_share = try_divide(
        sum_calls_by_day_type(F.hour("hour_start")), sum_calls_by_day_type()
    )
    slots = slots.withColumn(
        "pooled", coalesce(sum_calls_by_day_type(weekday) * hour_share, lit(0.0))
    )
    expected_calls = col("pooled") * training_weeks
    weight = expected_calls / (expected_calls + SHRINKAGE_PRIOR_CALLS)
    forecast = weight * col("own") + (1 - weight) * col("pooled")
    return slots.select("hour_start", "actual_calls", forecast.alias("forecast_calls"))


def _count_calls_per_hour(logs: Logs) -> DataFrame:
    """Count ``calls`` for every ``hour`` in the logs' date range, with hours indexed from 0."""
    num_hours = 24 * ((logs.days.last - logs.days.first).days + 1)
    hour_spine = (
        logs.spark.range(0, num_hours, numPartitions=1)
        .toDF("hour")
        .withColumn("calls", lit(0))
    )
    hour = divide_truncated(
        micros_between(day_start(logs.days.first), col("call_start_time")), HOUR
    )
    calls = logs.api_calls.select(hour.alias("hour"), lit(1).alias("calls"))
    return (
        calls.unionByName(hour_spine).groupBy("hour").agg(F.sum("calls").alias("calls"))
    )
