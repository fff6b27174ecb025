"""Tests that sketch-based estimates stay within their error bounds of the exact values."""

import math
from bisect import bisect_left, bisect_right
from datetime import date

import pytest

from lagledger.definitions import load_sql_definition
from lagledger.plans.api.estimates import (
    approx_api_percentiles,
    approx_distinct_callers,
    estimates_from_sketches,
)
from lagledger.plans.saved_queries.frequent import approx_frequent_sql
from tests.support import at, query_source, records, sorted_tuples, write_source

EXACT_DISTINCT_CALLERS = """
SELECT day, count(*) FILTER (called_on = day),
    count(DISTINCT user_id) FILTER (called_on = day), count(DISTINCT url) FILTER (called_on = day),
    count(DISTINCT user_id), count(DISTINCT url)
FROM (SELECT DISTINCT call_start_time::DATE AS day FROM api_calls)
JOIN (SELECT *, call_start_time::DATE AS called_on FROM api_calls) ON called_on BETWEEN day - 6 AND day
GROUP BY day
"""


@pytest.fixture(params=["large", "awkward"])
def logs(request, data_dir, awkward_logs):
    return data_dir / "sf0.1" if request.param == "large" else awkward_logs


def test_distinct_counts_are_within_five_percent(spark, logs, tmp_path):
    estimates = sorted_tuples(approx_distinct_callers(spark, logs, output=tmp_path))
    for estimate, exact in zip(
        estimates,
        sorted_tuples(query_source(logs, EXACT_DISTINCT_CALLERS)),
        strict=True,
    ):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)

    sketches_df = spark.read.parquet(str(tmp_path / "daily_sketches"))
    assert sorted_tuples(estimates_from_sketches(sketches_df)) == estimates
    assert all(len(row.urls) < 20_000 for row in sketches_df.collect())


def test_incremental_run_merges_stored_sketches_for_days_no_longer_in_source(
    spark, tmp_path
):
    for day in (1, 2):
        calls = records(
            "call_id call_start_time user_id",
            (1, at(f"0{day} 10:00"), day),
            (2, at("01 10:00"), 9),
        )
        source = write_source(tmp_path / f"source{day}", api_calls=calls)
        estimates_df = approx_distinct_callers(
            spark, source, since=date(2024, 1, day), output=tmp_path
        )
    assert sorted_tuples(
        estimates_df.select("log_date", "day_users", "week_users")
    ) == [
        (date(2024, 1, 1), 2, 2),
        (date(2024, 1, 2), 1, 3),
    ]


def test_distinct_counts_exclude_nulls_but_include_empty_urls(spark, tmp_path):
    calls = records(
        "call_id call_start_time url",
        (1, at("01 10:00"), None),
        (2, at("02 10:00"), ""),
    )
    estimates_df = approx_distinct_callers(
        spark, write_source(tmp_path, api_calls=calls)
    )
    assert sorted_tuples(estimates_df.drop("log_date")) == [
        (1, 0, 0, 0, 0),
        (1, 0, 1, 0, 1),
    ]


def test_percentiles_are_within_rank_error_bound(spark, logs):
    timed_sql = load_sql_definition("timed_api_calls")
    exact = query_source(
        logs,
        f"SELECT call_start_time::DATE, method, list(call_ms) FROM ({timed_sql}) GROUP BY ALL",
    )
    for estimate, (*group, values) in zip(
        sorted_tuples(approx_api_percentiles(spark, logs)),
        sorted_tuples(exact),
        strict=True,
    ):
        day, method, n_calls, *percentiles, max_ms = estimate
        values.sort()
        assert ([day, method], n_calls, max_ms) == (group, len(values), values[-1])
        assert percentiles == sorted(percentiles) and set(percentiles) <= set(values)
        for quantile, value in zip((0.5, 0.95, 0.99), percentiles):
            tolerance = 0.002 * n_calls + 1
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            assert (
                min_rank - tolerance
                <= math.ceil(quantile * n_calls)
                <= max_rank + tolerance
            )


def test_frequent_sql_matches_exact_result(spark, logs):
    exact_sql = """
        SELECT query_sql, count(*) AS sent, (sum(count(*)) OVER ())::BIGINT AS total
        FROM query_audit WHERE query_sql <> '' GROUP BY query_sql QUALIFY sent > 0.002 * total
    """
    actual = sorted_tuples(approx_frequent_sql(spark, logs))
    assert actual and actual == sorted_tuples(query_source(logs, exact_sql))
