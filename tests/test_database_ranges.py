"""Tests for JDBC reads partitioned into equi-depth ranges. Derby is embedded in the test JVM and needs no server."""

from bisect import bisect_right
from collections import Counter
from datetime import date
from itertools import groupby
from uuid import uuid4

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, spark_partition_id

from lagledger.sources import Database, Logs
from lagledger.sources.histograms import HistogramBin, equi_depth_boundaries
from lagledger.sources.schemas import API_CALLS, SLOW_LOG, USERS
from tests.support import sorted_tuples

N_ROWS, CONNECTIONS = 2000, 8
VALUES = st.integers(-(2**63), 2**63 - 1) | st.integers(0, 40)
START = "TIMESTAMP_NTZ '2024-01-15 02:00:00'"
SKEWED_TIMESTAMP_SQL = (
    f"{START} + make_dt_interval(0, 0, 0, IF(id < 1800, id / 1e6, id * 100))"
)


@settings(max_examples=300, deadline=None)
@given(st.lists(VALUES, min_size=1), st.integers(2, 9), st.integers(0, 9))
def test_range_size_exceeds_mean_by_at_most_half_or_largest_value_count(
    values, n_ranges, n_nulls
):
    def build_histogram(bins, edges):
        in_range = sorted(
            value
            for value in values
            if any(low <= value <= high for low, high, _ in bins)
        )
        groups = (
            list(group)
            for _, group in groupby(in_range, lambda value: bisect_right(edges, value))
        )
        return [HistogramBin(group[0], group[-1], len(group)) for group in groups]

    bounds = equi_depth_boundaries(
        HistogramBin(min(values), max(values), len(values)),
        build_histogram,
        n_ranges,
        n_nulls,
    )
    sizes = Counter(bisect_right(bounds, value) for value in values) + Counter(
        {0: n_nulls}
    )
    mean = sizes.total() / n_ranges
    assert bounds == sorted(set(bounds)) and len(bounds) < n_ranges
    assert max(sizes.values()) <= mean + max(
        mean / 2, n_nulls, *Counter(values).values()
    )


@pytest.mark.parametrize(
    ("table", "values", "day"),
    [
        (
            USERS,
            {
                "user_id": f"CASE id WHEN 0 THEN {2**63 - 1} WHEN 1 THEN {1 - 2**63} ELSE id END"
            },
            None,
        ),
        (USERS, {"user_id": "CAST(pow(1.02, id) AS BIGINT) + id"}, None),
        (
            SLOW_LOG,
            {"start_time": f"IF(id % 50 = 0, NULL, {SKEWED_TIMESTAMP_SQL})"},
            None,
        ),
        (SLOW_LOG, {"start_time": SKEWED_TIMESTAMP_SQL}, date(2024, 1, 15)),
        (
            API_CALLS,
            {"call_id": "id", "call_start_time": SKEWED_TIMESTAMP_SQL},
            date(2024, 1, 17),
        ),
    ],
    ids=[
        "outlying ids",
        "ever wider gaps",
        "a burst and nulls",
        "a burst in one day",
        "one day of many ids",
    ],
)
def test_jdbc_partitions_are_balanced_across_connections(spark, table, values, day):
    url = f"jdbc:derby:memory:{uuid4().hex}"
    columns = (
        expr(values.get(col.name, "NULL")).cast(col.dataType).alias(col.name.upper())
        for col in table.schema
    )
    source_df = spark.range(N_ROWS, numPartitions=1).select(*columns)
    source_df.write.jdbc(f"{url};create=true", table.name)

    jdbc_df = Logs(spark, Database(url, connections=CONNECTIONS), day, day).read(table)
    sizes = [
        size for _, size in jdbc_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(sizes) == CONNECTIONS and max(sizes) <= 1.5 * sum(sizes) / CONNECTIONS
    assert sorted_tuples(jdbc_df) == sorted_tuples(
        Logs(spark, {table.name: source_df}, day, day).read(table)
    )
