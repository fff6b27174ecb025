"""Point-in-interval join that matches each point to the most recently started span covering it.

A range join would pair every point with every active span. Instead, span starts, points and span ends are
range-partitioned by time into evenly sized slices. A span is assigned only to the slices where it starts and ends.
Of the spans that cover an entire slice, only the latest can match there, so it is replicated to that slice too.

Running maxima resolve a point if the most recently started span is still active, or if no span is. Only points
that follow the end of a nested span need a sweep-line pass over the enclosing spans.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    desc,
    explode,
    last,
    lit,
    row_number,
    sequence,
    stack,
    struct,
    when,
)

from lagledger.operators.ordered import SLICE, OrderedRows
from lagledger.sinks.scratch import materialize

# Sort order for events with the same timestamp. Spans are inclusive at both ends.
_START, _POINT, _END = range(3)


def join_latest_covering_span(
    points: DataFrame, spans: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each point to the most recently started covering span with the same key, breaking ties by smallest id.

    ``points`` has the keys, ``point_id``, ``at`` and any other columns. ``spans`` has the keys, ``span_id``,
    ``start`` and ``end``, with ``start <= end``. Ids and times are non-null integers, and ids are unique
    within a key. Returns the covered points with their ``span_id``, ``start`` and ``end``.
    """
    endpoints = stack(lit(2), lit(_START), col("start"), lit(_END), col("end")).alias(
        "kind", "at"
    )
    events_df = spans.select("*", endpoints).unionByName(
        points.withColumn("kind", lit(_POINT)), allowMissingColumns=True
    )
    ordered = OrderedRows.of(events_df, keys, ["at", "kind", "span_id", "point_id"])

    candidates_df = _assign_spans_to_slices(
        ordered.rows.filter(col("kind") != _POINT), keys
    )
    candidates_df = candidates_df.withColumns({"kind": lit(_START), "at": col("start")})
    timeline_df = ordered.rows.filter(col("kind") == _POINT).unionByName(
        candidates_df, allowMissingColumns=True
    )

    order = [col("at"), col("kind"), desc("span_id")]
    at = col("at")
    is_point = col("kind") == _POINT
    slice_window = Window.partitionBy(SLICE, *keys)
    asc_window = slice_window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    desc_window = slice_window.orderBy(desc("at"), desc("kind")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    latest_span = last(
        when(~is_point, struct("span_id", "start", "end")), ignorenulls=True
    ).over(asc_window)
    flagged_df = materialize(
        ordered.one_task_per_slice(timeline_df)
        .withColumns({"latest": latest_span, "reach": F.max("end").over(asc_window)})
        .filter(col("reach") >= at)
        .withColumn("settled", is_point & (col("latest.end") >= at))
        .withColumn(
            "next_unsettled",
            F.min(when(is_point & ~col("settled"), at)).over(desc_window),
        )
        .filter(is_point | (col("next_unsettled") <= col("end")))
    )
    nested_df = ordered.one_task_per_slice(
        flagged_df.filter(~col("settled")).select(timeline_df.columns)
    )
    nested_df = nested_df.withColumn(
        "first", row_number().over(asc_window) == 1
    ).sortWithinPartitions(SLICE, *keys, *order)
    return (
        flagged_df.filter("settled")
        .select(*points.columns, "latest.*")
        .unionByName(_sweep_timeline(nested_df, points.columns))
    )


def _assign_spans_to_slices(endpoints: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return, for each slice, the spans that start or end in it and the latest span that covers it entirely."""
    slice_ranges_df = endpoints.groupBy(*keys, "span_id", "start", "end").agg(
        F.min(SLICE).alias("first_slice"), F.max(SLICE).alias("last_slice")
    )
    first_slice = col("first_slice")
    last_slice = col("last_slice")
    boundary_df = slice_ranges_df.withColumn(
        SLICE, explode(array_distinct(array(first_slice, last_slice)))
    )

    sort_key = struct((-col("start")).alias("age"), "span_id", "start", "end")
    covering_df = (
        slice_ranges_df.filter(last_slice - first_slice > 1)
        .groupBy(*keys, first_slice, last_slice)
        .agg(F.min(sort_key).alias("span"))
        .withColumn(SLICE, explode(sequence(first_slice + 1, last_slice - 1)))
        .groupBy(*keys, SLICE)
        .agg(F.min("span").alias("span"))
    )
    columns = [*keys, SLICE, "span_id", "start", "end"]
    return boundary_df.select(columns).unionByName(
        covering_df.select(*keys, SLICE, "span.*").select(columns)
    )


def _sweep_timeline(timeline: DataFrame, point_columns: list[str]) -> DataFrame:
    """Match points by sweeping sorted events with a stack of active spans, which no window function can express."""
    span_columns = ["span_id", "start", "end"]
    event_columns = ["first", "kind", "at", *span_columns]

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Monotonic stack of candidate (span_id, start, end). Spans nearer the top start later and end sooner.
        active_spans: list[tuple[int, int, int]] = []
        for batch in batches:
            columns = (
                batch[name].cast(pa.int64()).fill_null(0).to_numpy().tolist()
                for name in event_columns
            )
            matched_indices, matched_spans = [], []
            for row_idx, (is_first, kind, at, span_id, start, end) in enumerate(
                zip(*columns)
            ):
                if is_first:
                    active_spans.clear()
                min_end = at if kind == _POINT else end + 1
                while active_spans and active_spans[-1][-1] < min_end:
                    active_spans.pop()
                if kind != _POINT:
                    active_spans.append((span_id, start, end))
                elif active_spans:
                    matched_indices.append(row_idx)
                    matched_spans.append(active_spans[-1])
            if matched_indices:
                span_arrays = [
                    pa.array(values, pa.int64()) for values in zip(*matched_spans)
                ]
                matched_points = batch.select(point_columns).take(matched_indices)
                yield pa.record_batch(
                    [*matched_points.columns, *span_arrays],
                    names=[*point_columns, *span_columns],
                )

    return timeline.mapInArrow(
        sweep, timeline.select(*point_columns, *span_columns).schema
    )
