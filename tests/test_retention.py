"""Tests for log retention, which replaces expired partitions of a log store with daily aggregates."""

import shutil
from datetime import date
from pathlib import Path

import pytest

from lagledger.plans.reports.digest import daily_digest
from lagledger.plans.storage.loading import refresh_log_store, scan_log_table
from lagledger.plans.storage.retention import expire_old_logs
from lagledger.sources import Logs, SourceError
from tests.support import (
    SimulatedCrash,
    add_rows,
    at,
    list_file_mtimes,
    records,
    stopping_at,
    sorted_tuples,
    write_source,
)

AS_OF = date(2024, 1, 29)
OLD = date(2024, 1, 14)
KEPT = date(2024, 1, 15)
HISTORY = [
    ("api_calls", OLD, 1, None, True, 2, 0, -1_000_000),
    ("query_audit", OLD, 1, None, True, 3, 10_000, 5_000),
    ("query_audit", OLD, None, None, True, 1, 0, None),
    ("query_audit", KEPT, 1, None, False, 1, 7_000, 7_000),
    ("query_audit", None, 1, None, False, 1, 9_000, 9_000),
    ("slow_log", OLD, None, "LAB", True, 1, 4, 4),
    ("slow_log", OLD, None, "lab", True, 1, 3, 3),
]


@pytest.fixture
def store(spark, tmp_path) -> Path:
    before_midnight = at("14 23:59:59.5")
    midnight = at("15 00:00")
    audit_rows = [
        *[(1, 1, before_midnight, 5)] * 2,
        (2, 1, before_midnight, -8),
        (3, None, before_midnight, None),
        (4, 1, midnight, 7),
        (5, 1, None, 9),
    ]
    call_rows = [
        (1, 1, before_midnight, at("14 23:59:58.5")),
        (2, 1, before_midnight, None),
    ]
    source = write_source(
        tmp_path / "source",
        query_audit=records("audit_id run_by time_of_exec time_to_finish", *audit_rows),
        api_calls=records("call_id user_id call_start_time call_end_time", *call_rows),
        slow_log=records(
            "start_time db query_time",
            (before_midnight, "lab", 3),
            (before_midnight, "LAB", 4),
        ),
    )
    scan_log_table(spark, source, output=tmp_path)
    return tmp_path / "tables"


def copy_store_without_removable_folders(store: Path, output: Path) -> Path:
    """Copy a store without the folders listed as removable, simulating cleanup by its owner."""

    def ignore_removable(folder: str, names: list[str]) -> list[str]:
        return [name for name in names if f"file:{folder}/{name}" in removable_uris]

    removable_uris = (store / "expired/removable.txt").read_text().splitlines()
    return shutil.copytree(store, output / "tables", ignore=ignore_removable)


def test_expiry_preserves_totals_and_files_and_listed_folders_are_safe_to_delete(
    spark, store, tmp_path
):
    store_mtimes = list_file_mtimes(store)
    assert sorted_tuples(expire_old_logs(spark, store, as_of=AS_OF)) == HISTORY
    totals_mtimes = list_file_mtimes(store / "expired/query_audit")
    removable_uris = (store / "expired/removable.txt").read_text().splitlines()
    expired_folders = [
        *store.glob(f"query_audit/*/log_date={OLD}"),
        *store.glob("api_calls/w*"),
        *store.glob("slow_log/w*"),
    ]
    assert removable_uris == [f"file:{folder}" for folder in expired_folders]
    assert sorted_tuples(Logs(spark, store).query_audit.select("audit_id")) == [
        (4,),
        (5,),
    ]

    cleaned_store = copy_store_without_removable_folders(store, tmp_path / "shrunk")
    assert not list(cleaned_store.glob(f"*/write=*/log_date={OLD}"))
    assert sorted_tuples(expire_old_logs(spark, cleaned_store, as_of=AS_OF)) == HISTORY

    shorter_retention_df = expire_old_logs(spark, store, as_of=AS_OF, keep_days=13)
    assert sorted_tuples(shorter_retention_df) == [
        (*row[:4], row[1] is not None, *row[5:]) for row in HISTORY
    ]
    assert (store_mtimes | totals_mtimes).items() <= list_file_mtimes(store).items()


@pytest.mark.parametrize("step", [3, 6, 8])
def test_interrupted_expiry_completes_on_rerun(spark, store, step):
    with pytest.raises(SimulatedCrash), stopping_at(step):
        expire_old_logs(spark, store, as_of=AS_OF)
    assert not (store / "expired/removable.txt").exists()
    assert sorted_tuples(expire_old_logs(spark, store, as_of=AS_OF)) == HISTORY


def test_late_rows_for_expired_partition_are_counted_once_before_and_after_cleanup(
    spark, store, tmp_path
):
    def refresh(source: Path) -> list[tuple]:
        return sorted_tuples(
            refresh_log_store(spark, source, last_day=OLD, output=store.parent).filter(
                "replaced"
            )
        )

    expire_old_logs(spark, store, as_of=AS_OF)
    store = copy_store_without_removable_folders(store, tmp_path / "first")
    assert refresh(tmp_path / "source") == []

    late_rows = records(
        "audit_id run_by time_of_exec time_to_finish", (6, 1, at("14 08:00"), 20)
    )
    add_rows(tmp_path / "source", "query_audit", late_rows)
    assert refresh(tmp_path / "source") == [("query_audit", OLD, 5, True)]
    expected_history = [
        HISTORY[0],
        ("query_audit", OLD, 1, None, True, 4, 30_000, 20_000),
        *HISTORY[2:],
    ]
    before_expiry_df = expire_old_logs(spark, store, as_of=OLD).drop("expired")
    assert sorted_tuples(before_expiry_df) == [
        (*row[:4], *row[5:]) for row in expected_history
    ]
    assert sorted_tuples(expire_old_logs(spark, store, as_of=AS_OF)) == expected_history

    store = copy_store_without_removable_folders(store, tmp_path / "second")
    assert (
        refresh(tmp_path / "source")
        == refresh(write_source(tmp_path / "purged", query_audit=late_rows))
        == []
    )
    assert sorted_tuples(expire_old_logs(spark, store, as_of=AS_OF)) == expected_history


def test_late_rows_are_counted_once_after_source_purges_their_day(spark, tmp_path):
    def write_audit_source(name: str, *days_logged: int) -> Path:
        rows = (
            (day, 1, at("14 08:00"), day, at(f"{day} 09:00")) for day in days_logged
        )
        columns = "audit_id run_by time_of_exec time_to_finish logged_at"
        return write_source(tmp_path / name, query_audit=records(columns, *rows))

    def refresh_and_expire(name: str, *days_logged: int) -> tuple:
        refresh_log_store(
            spark, write_audit_source(name, *days_logged), output=tmp_path
        )
        ((*_, is_expired, row_count, total_duration, max_duration),) = sorted_tuples(
            expire_old_logs(spark, tmp_path / "tables", as_of=AS_OF)
        )
        assert is_expired
        return row_count, total_duration // 1000, max_duration // 1000

    assert refresh_and_expire("first", 14, 15) == (2, 29, 15)
    with pytest.raises(SimulatedCrash), stopping_at(1):
        refresh_log_store(spark, write_audit_source("stopped", 15, 16), output=tmp_path)
    assert refresh_and_expire("as many rows as were counted", 15, 16) == (3, 45, 16)
    assert refresh_and_expire("the same again", 15, 16) == (3, 45, 16)
    assert refresh_and_expire("more rows than were counted", 17, 17, 18, 19) == (
        7,
        116,
        19,
    )
    assert refresh_and_expire("restored", 14, 15, 16, 17, 17, 18, 19, 20) == (
        8,
        136,
        20,
    )


def test_purged_slow_log_day_keeps_totals_and_logs_warning(
    spark, store, tmp_path, caplog
):
    expire_old_logs(spark, store, as_of=AS_OF)
    purged_source = write_source(
        tmp_path / "purged",
        slow_log=records("start_time query_time", (at("14 01:00"), 9)),
    )
    refresh_log_store(spark, purged_source, last_day=OLD, output=tmp_path)
    assert f"only some rows of slow_log on {OLD}" in caplog.text
    assert sorted_tuples(expire_old_logs(spark, store, as_of=AS_OF)) == HISTORY


def test_report_on_expired_partition_raises_instead_of_returning_empty(spark, store):
    expire_old_logs(spark, store, as_of=AS_OF)
    with pytest.raises(SourceError, match=f"only totals for {OLD}"):
        daily_digest(spark, store, as_of=KEPT)


def test_expiry_rejects_logs_not_partitioned_by_date(spark, empty_logs):
    with pytest.raises(SourceError, match="not divided by day"):
        expire_old_logs(spark, empty_logs)
    assert not (empty_logs / "expired").exists()
