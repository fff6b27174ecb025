"""Merge overlapping or nearby time spans (gaps and islands) into sessions, runs and busy periods.

A span has ``start`` and ``end`` columns in microseconds. An event is a zero-length span.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from lagledger.functions.numbers import floor_to_multiple
from lagledger.functions.times import MINUTE
from lagledger.operators.ordered import OrderedRows, running_max


def merge_spans(
    spans: DataFrame, keys: Sequence[str], gap: int, sum_cols: Sequence[str]
) -> DataFrame:
    """Merge each key's spans that overlap or are at most ``gap`` microseconds apart.

    Returns the keys, ``start``, ``end`` and the totals of ``sum_cols``. Merging can be incremental: merging the
    result with more spans is equivalent to merging everything at once.
    """
    binned = _merge_within_bins(spans, keys, gap, sum_cols)
    new_span_start = when(_starts_new_span(gap), col("start"))
    if gap >= MINUTE:
        # Binning leaves at most 1440 rows per key per day, few enough for a single task.
        key_window = Window.partitionBy(*keys).orderBy("start")
        preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
        binned = binned.withColumn("reach", F.max("end").over(preceding_window))
        binned = binned.withColumn(
            "opened", F.max(new_span_start).over(preceding_window)
        )
    else:
        ordered = OrderedRows.of(binned, keys, ["start"])
        binned = (
            ordered.before(reach=running_max("end"))
            .before(opened=running_max(new_span_start))
            .rows
        )
    return binned.groupBy(*keys, coalesce(new_span_start, "opened").alias("start")).agg(
        F.max("end").alias("end"), *(F.sum(name).alias(name) for name in sum_cols)
    )


def flag_span_starts(
    spans: DataFrame, keys: Sequence[str], gap: int, sum_cols: Sequence[str]
) -> DataFrame:
    """Partially merge spans and set ``opens`` on one row per merged span. Cheaper than a full merge for counting."""
    ordered = OrderedRows.of(
        _merge_within_bins(spans, keys, gap, sum_cols), keys, ["start"]
    )
    return ordered.before(reach=running_max("end")).rows.select(
        *keys, *sum_cols, _starts_new_span(gap).alias("opens")
    )


def _merge_within_bins(
    spans: DataFrame, keys: Sequence[str], gap: int, sum_cols: Sequence[str]
) -> DataFrame:
    """Pre-aggregate spans that start in the same ``gap``-wide bin. They always merge, so can be combined map-side."""
    merged = spans.groupBy(
        *keys, floor_to_multiple(col("start"), max(gap, 1)).alias("slot")
    ).agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    return merged.drop("slot")


def _starts_new_span(gap: int) -> Column:
    return col("reach").isNull() | (col("start") - col("reach") > gap)
