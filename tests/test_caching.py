"""Tests that result cache savings match a log replay and that only a few statements need the path search."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from unittest.mock import patch

import pytest

from lagledger.plans.saved_queries import caching
from tests.support import at, records, sorted_tuples, write_source

COLUMNS = "time_of_exec audit_id query_id time_to_finish query_sql"


def second(offset: float):
    return at("15 23:50") + timedelta(seconds=offset)


def simulate_cache(rows: list[tuple], ttl: int) -> set[tuple]:
    """Replay deduplicated rows through a cache and return per-query metrics. Nulls sort first when breaking ties."""
    valid_rows = {
        row for row in rows if row[0] and row[3] is not None and row[3] >= 0 and row[4]
    }
    expiries, metrics = {}, defaultdict(Counter)
    for start, _, query_id, millis, sql in sorted(
        valid_rows, key=lambda row: [(x is not None, x) for x in row]
    ):
        is_hit = start < expiries.get(sql, start)
        if not is_hit:
            expiries[sql] = start + timedelta(seconds=ttl, milliseconds=millis)
        metrics[query_id].update(
            statements=1, hits=int(is_hit), total_ms=millis, saved_ms=millis * is_hit
        )
    return {(ttl, query_id, *totals.values()) for query_id, totals in metrics.items()}


@pytest.mark.usefixtures("spread_out")
def test_savings_match_replay_with_skew_ties_nulls_and_duplicate_ids(spark, tmp_path):
    rng, ttls = random.Random(5), [600, 1, 20, 20, 90]
    rows = [
        (
            second(rng.randrange(300) * 5) if i % 50 else None,
            rng.randrange(40),
            rng.choice([1, 2, 3, None]),
            rng.choice([None, -1, 0, 0, 1, 4000, 5000, 70_000]),
            rng.choice(
                ["busy"] * 6 + ["quiet", f"rare {i % 9}", f"lone {i}", "", None]
            ),
        )
        for i in range(700)
    ]
    rows += rows[:40] + [
        (start, audit_id, None, 2, sql) for start, audit_id, _, _, sql in rows[20:120]
    ]
    source = write_source(tmp_path, query_audit=records(COLUMNS, *rows))
    expected = [row for ttl in set(ttls) for row in simulate_cache(rows, ttl)]
    assert Counter(
        sorted_tuples(caching.result_cache_savings(spark, source, lifetimes=ttls))
    ) == Counter(expected)


def test_path_search_only_covers_starts_that_depend_on_a_chain_of_misses(
    spark, tmp_path
):
    # With a 60-second TTL, 0 and 1000 have no predecessor in range and must miss, so 40 and 1010 must hit.
    rows = [
        (second(start), start, 1, 0, "select 1")
        for start in (0, 40, 80, 120, 160, 1000, 1010)
    ]
    source = write_source(tmp_path, query_audit=records(COLUMNS, *rows))
    with patch.object(
        caching, "mark_paths", wraps=caching.mark_paths
    ) as mark_paths_spy:
        savings_df = caching.result_cache_savings(spark, source, lifetimes=[60, 600])
    assert sorted_tuples(savings_df) == [(60, 1, 7, 3, 0, 0), (600, 1, 7, 5, 0, 0)]
    assert (
        sorted_tuples(mark_paths_spy.call_args.args[0].select("lifetime_seconds"))
        == [(60,)] * 3
    )
