"""Skew-resistant running aggregates over ordered rows.

A window partitioned by key processes all of a key's rows in a single task. Here the rows are instead
range-partitioned by key and sort order into slices of roughly equal size, so a hot key, or a burst within one,
spreads over as many slices as it needs. Each slice is windowed independently, then combined with the aggregate
of the preceding slices for the same key.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
)

from lagledger.sinks.scratch import materialize

SLICE = "_slice"


class RunningAggregate(NamedTuple):
    """An aggregate that supports partial aggregation, with a function to combine two partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> RunningAggregate:
    """Define a running sum, which is 0 before the first value."""
    return RunningAggregate(
        value,
        F.sum,
        lambda left, right: coalesce(left, lit(0)) + coalesce(right, lit(0)),
    )


def running_max(value: Column | str) -> RunningAggregate:
    """Define a running maximum, which is null before the first value."""
    return RunningAggregate(value, F.max, greatest)


def running_min(value: Column | str) -> RunningAggregate:
    """Define a running minimum, which is null before the first value."""
    return RunningAggregate(value, F.min, least)


@dataclass(frozen=True)
class OrderedRows:
    """Range-partitioned rows whose ``SLICE`` id is non-decreasing in key and sort order. Null is a valid key.

    ``stored`` is the materialized table backing the rows, with one sorted file per slice.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[Column | str]
    stored: DataFrame
    partitioned: bool = False

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ) -> "OrderedRows":
        """Range-partition rows into slices. Ties on key and order share a slice, so ``order`` should leave few ties."""
        sorted_df = rows.repartitionByRange(*keys, *order).sortWithinPartitions(
            *keys, *order
        )
        # Range boundaries are sampled, so materialize the slices to give every reader the same ones.
        sliced_df = materialize(sorted_df.withColumn(SLICE, spark_partition_id()))
        return cls(sliced_df, keys, order, stored=sliced_df)

    def one_task_per_slice(self, rows: DataFrame) -> DataFrame:
        """Repartition directly by slice id. Hash partitioning would assign several slices to some tasks."""
        return rows.repartitionById(max(len(self.stored.inputFiles()), 1), SLICE)

    def before(self, **aggregates: RunningAggregate) -> "OrderedRows":
        """Add a column per aggregate, computed over the preceding rows with the same key, excluding the current row."""
        window = Window.partitionBy(SLICE, *self.keys).orderBy(*self.order)
        window = window.rowsBetween(Window.unboundedPreceding, -1)
        local_aggs = {
            name: agg.aggregate(agg.value).over(window)
            for name, agg in aggregates.items()
        }
        combined_aggs = {
            name: agg.combine(col("_carry")[name], col(name))
            for name, agg in aggregates.items()
        }
        df = self.rows if self.partitioned else self.one_task_per_slice(self.rows)
        df = (
            df.withColumns({**local_aggs, "_part": struct(SLICE, *self.keys)})
            .join(broadcast(self._carry(aggregates)), "_part", "left")
            .withColumns(combined_aggs)
        )
        return replace(self, rows=df.drop("_part", "_carry"), partitioned=True)

    def _carry(self, aggregates: dict[str, RunningAggregate]) -> DataFrame:
        """Compute the aggregates carried into each slice from the preceding slices.

        Only a slice's first key can appear in an earlier slice, so there is at most one row per slice.
        """
        df = self.rows
        if self.keys:
            # Aggregate only the keys that start a slice. The broadcast holds the first row of each file.
            key = struct(*self.keys).alias("_key")
            first_keys_df = self.stored.filter(col("_metadata.row_index") == 0).select(
                key
            )
            df = df.select("*", key).join(broadcast(first_keys_df), "_key", "left_semi")
        partials_df = df.groupBy(SLICE, *self.keys).agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
        # This window sends each key to one task, but with only one row per slice. Without keys, partition by
        # an always-true expression to avoid Spark's warning about moving all data to a single partition.
        partition_columns = self.keys or [col(SLICE) >= 0]
        window = (
            Window.partitionBy(*partition_columns)
            .orderBy(SLICE)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry = struct(
            *(
                agg.aggregate(name).over(window).alias(name)
                for name, agg in aggregates.items()
            )
        )
        carry_df = partials_df.select(
            struct(SLICE, *self.keys).alias("_part"),
            carry.alias("_carry"),
            count("*").over(window).alias("earlier_slices"),
        )
        return carry_df.filter(col("earlier_slices") > 0).drop("earlier_slices")
