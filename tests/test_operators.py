"""Test distributed operators against brute-force results, with rows spread across many partitions and batches."""

import math
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, nullif, spark_partition_id, when

from lagledger.functions.times import MINUTE
from lagledger.operators import copies, tiles
from lagledger.operators.covering import join_latest_covering_span
from lagledger.operators.graphs import (
    find_chain_roots,
    connected_components,
    mark_paths,
)
from lagledger.operators.lookups import lookup
from lagledger.operators.nearest import nearest_event
from lagledger.operators.ordered import SLICE, OrderedRows, running_max, running_sum
from lagledger.operators.percentiles import exact_percentiles
from lagledger.operators.ranking import desc_with_tiebreakers, rank_all, top_k_per_group
from lagledger.operators.sieve import Sieve
from lagledger.operators.spans import merge_spans
from lagledger.operators.throttle import throttle
from tests.support import executed_plan, session_settings, sorted_tuples

pytestmark = pytest.mark.usefixtures("spread_out")

SKEWED_KEYS = ["busy"] * 6 + ["quiet", "rare"]


@pytest.fixture
def frame(spark):
    def create_df(columns: str, rows: list[tuple]) -> DataFrame:
        return spark.createDataFrame(
            pa.table(list(map(list, zip(*rows))), names=columns.split())
        )

    return create_df


@pytest.fixture
def chance() -> random.Random:
    return random.Random(1)


def test_running_aggregates_carry_across_partitions(frame, chance):
    rows = [
        (chance.choice([*SKEWED_KEYS, None]), n, chance.choice([None, *range(-5, n)]))
        for n in range(300)
    ]
    ordered = OrderedRows.of(frame("key n value", rows), ["key"], [desc("n")])
    actual_df = ordered.before(
        total=running_sum("value"), peak=running_max("value")
    ).rows

    expected = []
    for key, n, _ in rows:
        preceding = [
            value
            for row_key, m, value in rows
            if row_key == key and m > n and value is not None
        ]
        expected.append((n, sum(preceding), max(preceding, default=None)))
    assert sorted_tuples(actual_df.select("n", "total", "peak")) == expected
    slice_sizes = Counter(
        (partition_id, slice_id)
        for partition_id, slice_id, _ in sorted_tuples(
            actual_df.select(spark_partition_id(), SLICE, "total")
        )
    )
    assert max(slice_sizes.values()) < len(rows) / 5
    assert len({partition_id for partition_id, _ in slice_sizes}) == len(slice_sizes)


def test_every_row_is_ranked(frame, chance):
    rows = [(n, chance.randrange(20)) for n in range(100)]
    ranked_df = rank_all(
        frame("n score", rows), desc_with_tiebreakers("score", "n")
    ).select("rank", "n")
    assert sorted_tuples(ranked_df) == list(
        enumerate((n for n, _ in sorted(rows, key=lambda row: -row[1])), start=1)
    )


def test_top_k_is_unchanged_above_window_group_limit_threshold(spark, frame, chance):
    df = frame("key n", [(chance.choice([*SKEWED_KEYS, None]), n) for n in range(200)])
    expected = sorted_tuples(
        top_k_per_group(df, ["key"], desc_with_tiebreakers("n"), 4)
    )
    with session_settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "3"}
    ):
        actual_df = top_k_per_group(df, ["key"], desc_with_tiebreakers("n"), 4)
        assert sorted_tuples(actual_df) == expected
        assert "4, Partial" in executed_plan(actual_df)
    assert len(expected) == 16


def test_percentiles_are_exact_across_buckets(frame, chance):
    rows = [
        (chance.choice([*SKEWED_KEYS, None]), int(chance.lognormvariate(7, 3)) - 50)
        for _ in range(700)
    ]
    rows += [("single", 4096), ("pair", 4095), ("pair", 4096)]
    histogram_df = frame("key value", rows).groupBy("key", "value").count()
    stats_df = exact_percentiles(histogram_df, ["key"], "value", [1, 50, 99])

    assert len(sorted_tuples(stats_df)) == 6
    for key, count, mean, max_value, *percentiles in sorted_tuples(stats_df):
        values = sorted(value for row_key, value in rows if row_key == key)
        assert (count, mean, max_value) == (
            len(values),
            pytest.approx(sum(values) / len(values)),
            values[-1],
        )
        assert percentiles == [
            values[math.ceil(p * len(values) / 100) - 1] for p in (1, 50, 99)
        ]


@pytest.mark.parametrize(("unit", "gap"), [(1, 0), (1, 3), (MINUTE, 2 * MINUTE)])
def test_merge_spans_matches_sequential_merge(frame, chance, unit, gap):
    starts = [chance.randrange(-200, 900) * unit for _ in range(300)]
    spans = [
        (
            chance.choice([*SKEWED_KEYS, None]),
            start,
            start + chance.randrange(4) * unit,
            1,
        )
        for start in starts
    ]
    spans.append(("busy", 100 * unit, 600 * unit, 1))

    merged = defaultdict(list)
    for key, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if merged[key] and start - merged[key][-1][1] <= gap:
            prev_start, prev_end, count = merged[key].pop()
            merged[key].append((prev_start, max(prev_end, end), count + 1))
        else:
            merged[key].append((start, end, 1))
    actual_df = merge_spans(
        frame("key start end spans", spans), ["key"], gap, ["spans"]
    )
    assert Counter(sorted_tuples(actual_df)) == Counter(
        (key, *span) for key, group in merged.items() for span in group
    )


def test_range_join_selects_latest_covering_span(frame, chance):
    starts = [chance.randrange(400) for _ in range(120)]
    spans = [
        (chance.choice(SKEWED_KEYS), n, start, start + chance.choice([0, 1, 5, 9]))
        for n, start in enumerate(starts)
    ]
    nested = [("busy", 2**60 + n, 50 + 10 * (n // 2), 350 - 10 * n) for n in range(12)]
    points = [
        (chance.choice(SKEWED_KEYS), n, chance.randrange(400)) for n in range(400)
    ]

    expected = []
    for key, point_id, ts in points:
        covering = [
            span[1:]
            for span in spans + nested
            if span[0] == key and span[2] <= ts <= span[3]
        ]
        if covering:
            expected.append(
                (
                    key,
                    point_id,
                    ts,
                    *min(covering, key=lambda span: (-span[1], span[0])),
                )
            )
    actual_df = join_latest_covering_span(
        frame("key point_id at", points),
        frame("key span_id start end", spans + nested),
        ["key"],
    )
    assert sorted_tuples(actual_df) == sorted(expected)


def test_range_join_handles_deeply_nested_spans(frame):
    spans_df = frame(
        "key span_id start end", [("busy", n, n, 1000 - n) for n in range(500)]
    )
    actual_df = join_latest_covering_span(
        frame("key point_id at", [("busy", n, n) for n in range(1010)]),
        spans_df,
        ["key"],
    )
    assert sorted_tuples(actual_df.select("at", "span_id")) == [
        (n, min(n, 1000 - n, 499)) for n in range(1001)
    ]


def test_nearest_event_is_found_across_time_buckets(frame, chance):
    events = [
        (chance.choice(SKEWED_KEYS), chance.randrange(-100, 300), n) for n in range(120)
    ]
    points = [
        (chance.choice(SKEWED_KEYS), chance.randrange(-100, 300)) for _ in range(400)
    ]

    expected = []
    for key, ts in sorted(set(points)):
        candidates = [
            (abs(event_ts - ts), n)
            for event_key, event_ts, n in events
            if event_key == key and abs(event_ts - ts) <= 3
        ]
        if candidates:
            expected.append((key, ts, min(candidates)[1]))
    actual_df = nearest_event(
        frame("key at", points), frame("key at event", events), "key", 3, ["event"]
    )
    assert sorted_tuples(actual_df) == expected


def test_find_chain_roots_handles_deep_and_branching_trees(frame, chance):
    parents = {("line", n): n - 1 for n in range(1, 60)}
    parents |= {("bush", n): chance.randrange(n) for n in range(5, 80)}

    def find_root(key: str, node: int, depth: int = 0) -> tuple[int, int]:
        return (
            find_root(key, parents[key, node], depth + 1)
            if (key, node) in parents
            else (node, depth)
        )

    edges_df = frame(
        "key node parent", [(*node, parent) for node, parent in parents.items()]
    )
    assert sorted_tuples(find_chain_roots(edges_df, ["key"])) == sorted(
        (*node, *find_root(*node)) for node in parents
    )


def test_connected_components_match_label_propagation(spark, frame, chance):
    path = chance.sample(range(100, 140), 40)
    edges = [
        *zip(path, path[1:]),
        *(tuple(chance.sample(range(70), 2)) for _ in range(45)),
    ]
    chance.shuffle(edges)

    labels = {node: node for edge in edges for node in edge}
    for _ in labels:
        for src, dst in edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        assert sorted_tuples(connected_components(frame("one other", edges))) == sorted(
            labels.items()
        )


def test_throttle_matches_sequential_scan(frame, chance):
    events = [
        (chance.choice(SKEWED_KEYS), chance.randrange(200), n) for n in range(200)
    ]

    emitted = []
    for key, ts, event in sorted(events):
        if emitted and emitted[-1][0] == key and ts - emitted[-1][1] < 15:
            emitted[-1][3] += 1
        else:
            emitted.append([key, ts, event, 0])
    assert sorted_tuples(throttle(frame("key at event", events), "key", 15)) == list(
        map(tuple, emitted)
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_matches_join_and_distributes_duplicate_rows(spark, how):
    id_col = col("id")
    join_key = when(id_col % 2 == 0, 7).when(id_col % 3 > 0, id_col)
    df = spark.range(0, 6000, numPartitions=40).select(join_key.alias("key"))
    lookup_df = spark.range(3000).select(
        id_col.alias("key"), (id_col * 2).alias("double")
    )

    actual_df = lookup(df, lookup_df, ["key"], how)
    assert sorted_tuples(actual_df) == sorted_tuples(df.join(lookup_df, "key", how))
    partition_sizes = Counter(
        partition_id
        for partition_id, *_ in sorted_tuples(
            actual_df.select(spark_partition_id(), "*")
        )
    )
    assert max(partition_sizes.values()) < partition_sizes.total() / 3


def test_expand_copies_replicates_rows_in_batches(frame, monkeypatch):
    monkeypatch.setattr(copies, "COPIES_PER_BUNDLE", 10)
    counts = {"one": 1, "full bundle": 10, "just over": 11, "many": 95, None: 20}
    expanded_df = copies.expand_copies(frame("name copies", list(counts.items())))
    assert Counter(name for (name,) in sorted_tuples(expanded_df)) == counts


def test_mark_paths_traverses_multiple_blocks(frame, chance):
    parents = {
        (key, n): n + chance.randint(1, 9)
        for key, size in (("busy", 400), ("rare", 5))
        for n in range(size)
    }
    expected = []
    for node in [("busy", 2), ("rare", 0)]:
        while node in parents:
            expected.append(node)
            node = node[0], parents[node]
    rows = [
        (key, n, parent if (key, parent) in parents else None)
        for (key, n), parent in parents.items()
    ]
    nodes_df = frame("key node parent", rows)
    assert (
        sorted_tuples(
            mark_paths(
                nodes_df, frame("key node", [("busy", 2), ("rare", 0)]), ["key"]
            ).drop("parent")
        )
        == expected
    )


def test_tiled_join_matches_join_and_distributes_skewed_key(frame, chance, monkeypatch):
    monkeypatch.setattr(tiles, "TILE_ROWS", 10)
    left_df = frame(
        "key a",
        [(chance.choice([*SKEWED_KEYS, "left", "left", None]), n) for n in range(120)],
    )
    right_df = frame(
        "key b", [(chance.choice([*SKEWED_KEYS, None]), n) for n in range(100)]
    )
    joined = sorted_tuples(
        tiles.tiled_join(left_df, right_df, ["key"]).withColumn(
            "task", spark_partition_id()
        )
    )
    assert [row[:3] for row in joined] == sorted_tuples(left_df.join(right_df, "key"))
    assert max(Counter(row[3] for row in joined).values()) < len(joined) / 3


def test_membership_filter_splits_rows_without_false_negatives(spark):
    df = spark.range(5000).select(nullif("id", lit(0)).alias("id"))
    key_filter = Sieve(df.filter("id IS NULL OR id < 100"), "id")
    accepted = sorted_tuples(key_filter.passing(df, "id"))
    rejected = sorted_tuples(key_filter.stopped(df, "id"))
    assert {(None,), *((n,) for n in range(1, 100))} <= set(accepted) and len(
        accepted
    ) < 110
    assert Counter(accepted + rejected) == Counter(sorted_tuples(df))
