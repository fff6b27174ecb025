"""Tests that streaming jobs match their SQL definitions despite out-of-order data and crashes."""

from concurrent.futures import ThreadPoolExecutor, wait
from datetime import timedelta
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from lagledger.jobs import all_jobs
from lagledger.operators.sieve import Sieve
from lagledger.operators.tiles import tiled_join
from lagledger.sinks.tables import DatePartitionedTable
from lagledger.sources.folder import StreamingSource
from lagledger.streaming.alerts import stream_slow_run_alerts
from lagledger.streaming.api import stream_ingest_api_calls
from lagledger.streaming.matches import stream_statement_matches
from lagledger.streaming.sittings import stream_query_sittings
from tests.awkward import generate_edge_case_tables
from tests.support import (
    add_rows,
    assert_matches_sql_definition,
    at,
    list_file_mtimes,
    records,
    sorted_tuples,
    write_source,
)

STREAMING_JOBS = [name for name in all_jobs() if name.startswith("stream_")]
AUDIT_COLUMNS = "audit_id query_id run_by time_of_exec time_to_finish query_sql"


def slow_runs(*times: str) -> list[dict]:
    return records(
        AUDIT_COLUMNS,
        *(
            (int(at(time).timestamp()), 1, 1, at(time), 60_000, "select 1")
            for time in times
        ),
    )


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_handles_out_of_order_batches_and_mid_batch_crash(
    spark, tmp_path, monkeypatch, name
):
    tables = generate_edge_case_tables(seed=3)
    source = tmp_path / "source"
    for table, rows in tables.items():
        add_rows(
            source, table, rows if table in ("users", "saved_queries") else rows[::3]
        )
    job = all_jobs()[name]
    assert_matches_sql_definition(job(spark, source, output=tmp_path), name, source)

    for log in ("query_audit", "api_calls", "slow_log"):
        add_rows(source, log, tables[log][1::3])
        add_rows(source, log, tables[log][2::3])
    original_write = DatePartitionedTable._write

    def write_partial_batch_and_fail(table: DatePartitionedTable, df, *args) -> None:
        original_write(table, df.limit(7), *args)
        raise OSError("power cut")

    with (
        monkeypatch.context() as crash_patch,
        pytest.raises(StreamingQueryException, match="power cut"),
    ):
        crash_patch.setattr(
            DatePartitionedTable, "_write", write_partial_batch_and_fail
        )
        job(spark, source, output=tmp_path, files_per_batch=1)
    assert_matches_sql_definition(
        job(spark, source, output=tmp_path, files_per_batch=1), name, source
    )


def test_late_row_merges_multi_day_session_with_next_session(spark, tmp_path):
    long_session_times = [
        at("12 23:55:00") + timedelta(minutes=10 * step) for step in range(2 * 144 + 1)
    ]
    source = write_source(
        tmp_path / "source",
        query_audit=slow_runs(
            *(f"{time:%d %H:%M:%S}" for time in long_session_times), "15 00:15:00"
        ),
    )
    assert stream_query_sittings(spark, source, output=tmp_path).count() == 2
    add_rows(source, "query_audit", slow_runs("15 00:05:00"))
    assert sorted_tuples(stream_query_sittings(spark, source, output=tmp_path)) == [
        (1, at("12 23:55:00"), at("15 00:15:00"), 291, 291 * 60_000)
    ]


def test_late_run_shifts_subsequent_alerts_and_leaves_earlier_days_unchanged(
    spark, tmp_path
):
    def ingest_and_get_alerts(*times: str) -> list[tuple]:
        add_rows(source, "query_audit", slow_runs(*times))
        alerts_df = stream_slow_run_alerts(spark, source, output=tmp_path).select(
            "time_of_exec", "suppressed"
        )
        return [
            (f"{time:%d %H:%M}", suppressed)
            for time, suppressed in sorted_tuples(alerts_df)
        ]

    source = write_source(
        tmp_path / "source", saved_queries=records("query_id title", (1, "Stock"))
    )
    initial_alerts = ingest_and_get_alerts(
        "12 23:50", "13 00:10", "14 23:30", "15 00:10", "15 00:30", "15 01:10"
    )
    assert initial_alerts == [("12 23:50", 1), ("14 23:30", 1), ("15 00:30", 1)]
    assert ingest_and_get_alerts("14 23:00") == [
        ("12 23:50", 1),
        ("14 23:00", 1),
        ("15 00:10", 1),
        ("15 01:10", 0),
    ]
    assert ingest_and_get_alerts("13 00:20")[0] == ("12 23:50", 2)


@pytest.mark.parametrize("job", [stream_query_sittings, stream_slow_run_alerts])
def test_late_row_appends_one_changelog_update_without_modifying_existing_files(
    spark, tmp_path, job
):
    history = slow_runs(
        *(f"{day} {hour}:00" for day in range(10, 16) for hour in (10, 15))
    )
    source = write_source(
        tmp_path / "source",
        query_audit=history,
        saved_queries=records("query_id", (1,)),
    )
    job(spark, source, output=tmp_path)
    (changelog_path,) = tmp_path.glob("live_*/changes")
    mtimes_before = list_file_mtimes(changelog_path)

    add_rows(source, "query_audit", slow_runs("10 10:05"))
    assert job(spark, source, output=tmp_path).count() == len(history)
    assert mtimes_before.items() <= list_file_mtimes(changelog_path).items()
    assert sorted_tuples(
        spark.read.parquet(str(changelog_path)).filter("batch = 1").select("change")
    ) == [(-1,), (1,)]


def test_statements_match_across_midnight_regardless_of_arrival_order(spark, tmp_path):
    def make_slow_log_rows(time: str) -> list[dict]:
        return records("start_time sql_text", (at(time), b"select 1"))

    source = write_source(
        tmp_path / "source",
        query_audit=slow_runs("14 23:59:59"),
        slow_log=make_slow_log_rows("20 23:59:59"),
    )
    assert stream_statement_matches(spark, source, output=tmp_path).isEmpty()
    add_rows(source, "slow_log", make_slow_log_rows("15 00:00:01"))
    add_rows(source, "query_audit", slow_runs("21 00:00:01", "21 00:00:01.000001"))
    matches_df = stream_statement_matches(spark, source, output=tmp_path)
    assert sorted_tuples(matches_df.select("start_time")) == [
        (at("15 00:00:01"),),
        (at("20 23:59:59"),),
    ]


def test_batch_is_joined_to_stored_statements_only_if_any_are_in_join_window(
    spark, tmp_path
):
    def run_and_count_prefilters_and_joins() -> tuple[int, int]:
        with (
            patch("lagledger.streaming.matches.Sieve", wraps=Sieve) as prefilter_spy,
            patch(
                "lagledger.streaming.matches.tiled_join", wraps=tiled_join
            ) as join_spy,
        ):
            matches_df = stream_statement_matches(spark, source, output=tmp_path)
        assert_matches_sql_definition(matches_df, "stream_statement_matches", source)
        return prefilter_spy.call_count, join_spy.call_count

    noon = at("15 12:00")
    sql_texts = ["select 1", "select 1", "", None]
    runs = records(
        "audit_id time_of_exec query_sql",
        *((1, noon, text) for text in sql_texts),
        (2, None, "select 1"),
    )
    statements = records(
        "start_time sql_text", *((noon, text) for text in sql_texts), (None, "select 1")
    )
    source = write_source(tmp_path / "source", query_audit=runs, slow_log=statements)
    assert run_and_count_prefilters_and_joins() == (0, 1)
    add_rows(source, "query_audit", runs[2:])
    assert run_and_count_prefilters_and_joins() == (1, 1)
    add_rows(source, "query_audit", slow_runs("15 13:00"))
    assert run_and_count_prefilters_and_joins() == (1, 1)
    add_rows(source, "query_audit", runs)
    assert run_and_count_prefilters_and_joins() == (1, 2)


def test_crash_between_batch_and_match_writes_does_not_lose_or_duplicate_matches(
    spark, tmp_path
):
    statements = records("start_time sql_text", (at("15 12:00:01"), b"select 1"))
    source = write_source(tmp_path / "source")
    for expected_match_count in (1, 4):
        add_rows(source, "slow_log", statements)
        add_rows(source, "query_audit", slow_runs("15 12:00"))
        crash_patch = patch(
            "lagledger.streaming.matches.expand_copies",
            side_effect=OSError("power cut"),
        )
        with crash_patch, pytest.raises(StreamingQueryException, match="power cut"):
            stream_statement_matches(spark, source, output=tmp_path)
        assert (
            stream_statement_matches(spark, source, output=tmp_path).count()
            == expected_match_count
        )


def test_running_stream_picks_up_new_files(spark, tmp_path):
    first_call, second_call = records(
        "call_id call_start_time", (1, at("15 12:00")), (2, at("14 12:00"))
    )
    source = write_source(tmp_path / "source", api_calls=[first_call])
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_ingest_api_calls,
            spark,
            source,
            output=tmp_path,
            every="100 milliseconds",
        )
        while not spark.streams.active and not future.done():
            wait([future], timeout=0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            add_rows(source, "api_calls", [first_call, second_call])
            # Wait twice: the first wait can return after a file listing that started before the new file was added.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
    assert sorted_tuples(future.result().select("call_id")) == [(1,), (2,)]


def test_backlog_processing_does_not_list_source_for_each_batch(spark, tmp_path):
    for call_id in range(4):
        add_rows(
            tmp_path / "source",
            "api_calls",
            records("call_id call_start_time", (call_id, at("15 12:00"))),
        )
    with patch.object(
        StreamingSource,
        "check_new_files",
        autospec=True,
        side_effect=StreamingSource.check_new_files,
    ) as check_files_spy:
        assert (
            stream_ingest_api_calls(
                spark, tmp_path / "source", output=tmp_path, files_per_batch=1
            ).count()
            == 4
        )
    assert check_files_spy.call_count == 2


def test_calls_with_null_start_time_are_quarantined(spark, tmp_path):
    calls = records("call_id call_start_time", (1, at("15 12:00:00")), (2, None))
    stored_df = stream_ingest_api_calls(
        spark, write_source(tmp_path / "source", api_calls=calls), output=tmp_path
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "ingested_api_calls/quarantine"))
    assert (
        sorted_tuples(stored_df.select("call_id")),
        sorted_tuples(quarantine_df.select("call_id")),
    ) == ([(1,)], [(2,)])
    assert (tmp_path / "ingested_api_calls/table/log_date=2024-01-15").is_dir()
