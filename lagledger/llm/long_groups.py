"""Row numbering within groups for skewed data, where a few groups are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import count, isnull, lit, row_number, spark_partition_id

from lagledger.operators.lookups import lookup
from lagledger.operators.ordered import OrderedRows, running_sum
from lagledger.sinks.scratch import materialize_with_total


def split_by_group_size(
    df: DataFrame, key: str, order_by: Sequence[Column | str], skew_threshold: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into the rows of small groups and those of groups with at least ``skew_threshold`` rows.

    Rows of large groups get ``place``, their zero-based position in the group, computed across multiple tasks.
    The second result is ``None`` if there are no large groups.
    """
    large_keys = (
        df.groupBy(key)
        .agg((count("*") >= skew_threshold).alias("_is_long"))
        .filter("_is_long")
    )
    large_keys, n_large = materialize_with_total(large_keys, count("*"))
    if not n_large:
        return df, None
    flagged_df = lookup(df, large_keys, [key], "left")
    # Duplicate rows are interchangeable, so an arbitrary tiebreaker is enough.
    large_df = flagged_df.filter("_is_long").withColumn("_copy", spark_partition_id())
    indexed_df = (
        OrderedRows.of(large_df, [key], [*order_by, "_copy"])
        .before(place=running_sum(lit(1)))
        .rows
    )
    return flagged_df.filter(isnull("_is_long")).select(df.columns), indexed_df.select(
        *df.columns, "place"
    )


def with_group_positions(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    skew_threshold: int = 10_000,
) -> DataFrame:
    """Add ``place``, each row's zero-based position within its group."""
    small_df, large_df = split_by_group_size(df, key, order_by, skew_threshold)
    indexed_df = small_df.withColumn(
        "place",
        row_number().over(Window.partitionBy(key).orderBy(*order_by)).cast("long") - 1,
    )
    return indexed_df if large_df is None else indexed_df.union(large_df)
