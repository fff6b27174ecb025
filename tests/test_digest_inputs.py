"""Tests for checksums of the users and saved queries referenced by each day's logs."""

from datetime import date
from unittest.mock import patch

import pytest

from lagledger.plans.reports import inputs
from lagledger.sources import Logs
from lagledger.sources.store import hash_sum
from tests.support import (
    FORCE_SHUFFLE_CONF,
    at,
    executed_plan,
    records,
    session_settings,
    write_source,
)


@pytest.mark.parametrize(
    "settings", [{}, FORCE_SHUFFLE_CONF], ids=["broadcast", "shuffled"]
)
def test_hashes_referenced_rows_once_per_day_and_scans_each_table_once(
    spark, tmp_path, settings
):
    def hash_rows(df, condition: str) -> str | None:
        return df.filter(condition).agg(hash_sum(df.columns)).first()[0]

    runs = [
        (1, at("14 09:00"), 1, 2),
        (2, at("15 09:00"), None, 1),
        (3, at("16 09:00"), 9, None),
        (4, None, 2, 2),
    ]
    source = write_source(
        tmp_path,
        users=records(
            "user_id first_name", (1, "Ann"), (2, None), (3, "Cy"), (None, "Di")
        ),
        saved_queries=records("query_id title", (1, "Stock"), (2, None), (2, None)),
        query_audit=records("audit_id time_of_exec run_by query_id", *runs, *runs),
        api_calls=records(
            "call_start_time user_id",
            (at("14 10:00"), 1),
            (at("14 11:00"), 3),
            (at("16 10:00"), None),
        ),
    )
    logs = Logs(spark, source)
    days = [date(2024, 1, day) for day in (14, 15, 16, 17)]
    expected = [
        [
            hash_rows(logs.users, "user_id IN (1, 3)"),
            hash_rows(logs.saved_queries, "query_id = 2"),
        ],
        [None, hash_rows(logs.saved_queries, "query_id = 1")],
        [None, None],
        [None, None],
    ]
    df_class = type(logs.users)
    with session_settings(spark, settings):
        with patch.object(
            df_class, "collect", autospec=True, side_effect=df_class.collect
        ) as collect_spy:
            inputs_by_day = inputs.compute_current_inputs(logs, days, "settings", {})
        assert [inputs_by_day[day].named for day in days] == list(
            map(inputs._checksum, expected)
        )
        plan = executed_plan(collect_spy.call_args.args[0])
    assert [
        plan.count(f"{name}.parquet")
        for name in ("query_audit", "api_calls", "users", "saved_queries")
    ] == [1] * 4
