"""Exact percentiles of integer values, for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exists,
    lit,
    shiftright,
    struct,
    when,
)

from lagledger.functions.numbers import divide_truncated

BIN_BITS = 12


def exact_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_column: str,
    percentiles: Sequence[int],
) -> DataFrame:
    """Compute exact percentiles and summary statistics for each group of a histogram.

    ``histogram`` has the form of ``rows.groupBy(*keys, value_column).count()``, without null values.
    Returns the keys with ``count``, ``mean``, ``max`` and one column per percentile, such as ``p95``. Percentile p
    of n values is the ceil(p * n / 100)-th smallest (nearest-rank method). A null key forms its own group.

    Spark's ``percentile`` holds all distinct values of a group in one task's memory. Here values are first
    counted in bins of width 4096 to find the bin containing each percentile. Only those bins are sorted,
    so a task sees either a group's bin totals or the values of one bin.
    """
    count = col("count")
    # With non-nullable join keys, both sides of the join below keep the same plan and share one scan.
    values_df = histogram.select(
        struct(*keys).alias("group"),
        coalesce(shiftright(value_column, BIN_BITS), lit(0)).alias("band"),
        col(value_column).alias("value"),
        count,
    )

    def compute_rank(percentile: int) -> Column:
        return divide_truncated(col("size") * percentile + 99, 100)

    running_window = Window.partitionBy("group").orderBy("band")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bins_df = values_df.groupBy("group", "band").agg(
        F.sum(count).alias("band_size"),
        F.sum(col("value").cast("double") * count).alias("sum"),
        F.max("value").alias("max"),
    )
    bins_df = bins_df.withColumns(
        {
            "below": F.sum("band_size").over(running_window) - col("band_size"),
            "size": F.sum("band_size").over(group_window),
            "sum": F.sum("sum").over(group_window),
            "max": F.max("max").over(group_window),
        }
    )
    offsets = array(
        *(compute_rank(percentile) - col("below") for percentile in percentiles)
    )
    target_bins_df = bins_df.filter(
        exists(offsets, lambda offset: offset.between(1, col("band_size")))
    )

    cumulative_count = col("below") + F.sum(count).over(
        Window.partitionBy("group", "band").orderBy("value")
    )
    ranked_df = values_df.join(target_bins_df, ["group", "band"]).withColumn(
        "reached", cumulative_count
    )
    stats_df = ranked_df.groupBy("group").agg(
        F.max("size").alias("count"),
        F.max(col("sum") / col("size")).alias("mean"),
        F.max("max").alias("max"),
        *(
            F.min(when(col("reached") >= compute_rank(p), col("value"))).alias(f"p{p}")
            for p in percentiles
        ),
    )
    return stats_df.select("group.*", *stats_df.columns[1:])


def exact_median(rows: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Compute each group's ``count``, ``mean``, ``max`` and ``median``, using the lower median for even counts."""
    histogram_df = rows.groupBy(*keys, value_column).count()
    return exact_percentiles(histogram_df, keys, value_column, [50]).withColumnRenamed(
        "p50", "median"
    )
