"""Batch rate limiting: emit the first event, suppress the rest for a cooldown period, and repeat."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, stack, struct, when

from lagledger.operators.graphs import find_chain_roots
from lagledger.operators.ordered import OrderedRows, running_max


def throttle(events: DataFrame, key: str, cooldown: int) -> DataFrame:
    """Return the emitted events, each with the number of events ``suppressed`` before its key's next emission.

    ``events`` has a non-null key, ``at`` in microseconds, and an orderable ``event`` that breaks ties.
    An event is emitted if it occurs at least ``cooldown`` microseconds after the last emitted one.

    To avoid a sequential scan of each key's events, each timestamp is linked to the latest timestamp at least
    one cooldown earlier. Its depth in that chain equals the number of earlier throttle windows, so events of
    equal depth share a window, and the earliest of them is emitted.
    """
    if cooldown <= 0:
        raise ValueError("the quiet period must be positive")
    event_time = col("at")
    timestamps = events.groupBy(key, event_time).agg(
        F.min("event").alias("event"), count("*").alias("events")
    )
    markers = stack(
        lit(2), lit(False), event_time, lit(True), event_time - cooldown
    ).alias("looks_back", "position")
    ordered = OrderedRows.of(
        timestamps.select("*", markers), [key], ["position", "looks_back"]
    )

    with_parents = ordered.before(
        parent=running_max(when(~col("looks_back"), event_time))
    ).rows
    edges = with_parents.filter(col("looks_back") & col("parent").isNotNull())
    depths = find_chain_roots(
        edges.withColumnRenamed("at", "node"), [key]
    ).withColumnRenamed("node", "at")

    emitted = (
        ordered.rows.filter(~col("looks_back"))
        .join(depths, [key, "at"], "left")
        .groupBy(key, "depth")
        .agg(
            F.min(struct(event_time, "event")).alias("first"),
            (F.sum("events") - 1).alias("suppressed"),
        )
    )
    return emitted.select(key, "first.*", "suppressed")
