"""As-of join that matches timestamps to the nearest event with the same key, within a tolerance."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    last,
    least,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from lagledger.functions.numbers import floor_to_multiple

TOLERANCES_PER_BIN = 10


def nearest_event(
    points: DataFrame,
    events: DataFrame,
    key: str,
    tolerance: int,
    event_columns: Sequence[str],
) -> DataFrame:
    """Find the nearest event within ``tolerance`` for each distinct key and ``at`` in ``points``.

    ``events`` has the key, ``at`` and the ``event_columns`` to return. The first of those is the event id, and
    ties are broken by smallest id. Unmatched points are dropped. Times are in microseconds.

    To avoid a range join, both sides are reduced to distinct timestamps and sorted together in short time bins,
    and each point is compared with the previous and next event. Events near a bin boundary are replicated to
    the adjacent bin. The bin width bounds the rows per bin, even for hot keys.
    """
    at = col("at")
    event_id = col(event_columns[0])
    width = TOLERANCES_PER_BIN * max(tolerance, 1)
    bins = sequence(
        floor_to_multiple(at - tolerance, width),
        floor_to_multiple(at + tolerance, width),
        lit(width),
    )
    binned_events_df = events.select(
        key, at, explode(bins).alias("cell"), *event_columns
    )
    binned_points_df = points.select(
        key, at, floor_to_multiple(at, width).alias("cell"), lit(True).alias("asked")
    )
    timeline_df = (
        binned_events_df.unionByName(binned_points_df, allowMissingColumns=True)
        .groupBy("cell", key, "at")
        .agg(
            F.max("asked").alias("asked"),
            *(min_by(name, event_id).alias(name) for name in event_columns),
        )
        .withColumn("event", when(event_id.isNotNull(), struct(at, *event_columns)))
    )

    def match_within_tolerance(event: Column) -> Column:
        distance = F.abs(event["at"] - at)
        fields = (event[name].alias(name) for name in event_columns)
        return when(distance <= tolerance, struct(distance.alias("distance"), *fields))

    bin_window = Window.partitionBy("cell", key).orderBy(at)
    neighbours = {
        "before": last("event", ignorenulls=True).over(bin_window),
        "after": expr("lead(event) IGNORE NULLS").over(bin_window),
    }
    return (
        timeline_df.withColumns(neighbours)
        .withColumn(
            "nearest",
            least(
                *(match_within_tolerance(col(direction)) for direction in neighbours)
            ),
        )
        .filter(col("asked") & col("nearest").isNotNull())
        .select(key, at, *(f"nearest.{name}" for name in event_columns))
    )
