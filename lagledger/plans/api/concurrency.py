"""API call concurrency metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, lit, sequence, stack, struct

from lagledger.functions.numbers import floor_to_multiple
from lagledger.functions.times import HOUR, from_micros, to_micros
from lagledger.operators.ordered import OrderedRows, running_max, running_sum
from lagledger.sources import Logs, Source


def peak_api_concurrency(spark: SparkSession, source: Source) -> DataFrame:
    """Return the peak number of concurrent API calls in each active hour, and when it was first reached.

    Call end times are exclusive, and duplicate rows count once.
    """
    start = col("call_start_time")
    end = col("call_end_time")
    calls = (
        Logs(spark, source)
        .api_calls.filter(end > start)
        .select("call_id", start, end)
        .distinct()
    )
    deltas = calls.select(
        stack(lit(2), to_micros(start), lit(1), to_micros(end), lit(-1)).alias(
            "at", "step"
        )
    )
    net_deltas = deltas.groupBy("at").agg(F.sum("step").alias("step"))

    # Each delta ends an interval of constant concurrency that began at the previous delta.
    intervals = (
        OrderedRows.of(net_deltas, [], ["at"])
        .before(calls=running_sum("step"), since=running_max("at"))
        .rows
    )
    hours = sequence(
        floor_to_multiple(col("since"), HOUR),
        floor_to_multiple(col("at") - 1, HOUR),
        lit(HOUR),
    )
    peak = F.max(struct("calls", (-greatest("since", "hour")).alias("earliness")))
    return (
        intervals.filter(col("calls") > 0)
        .withColumn("hour", explode(hours))
        .groupBy("hour")
        .agg(peak.alias("peak"))
        .select(
            from_micros(col("hour")).alias("hour_start"),
            col("peak.calls").alias("peak_calls"),
            from_micros(-col("peak.earliness")).alias("peak_at"),
        )
    )
