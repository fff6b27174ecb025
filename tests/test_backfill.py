"""Test that digest backfills rebuild exactly the days whose inputs have changed."""

from datetime import date
from itertools import count

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from lagledger.files import SharedPath
from lagledger.plans.reports import backfill
from lagledger.plans.reports.backfill import (
    digest_backfill,
    rebuild_stale_digests,
    load_digest_snapshot,
)
from lagledger.plans.storage.loading import refresh_log_store
from lagledger.plans.storage.retention import expire_old_logs
from lagledger.sources import SourceError
from tests.examples import EXAMPLE_TABLES
from tests.support import (
    SimulatedCrash,
    at,
    count_jobs,
    list_file_mtimes,
    stopping_at,
    sorted_tuples,
    write_source,
)

DATE_RANGE = {"first_day": date(2024, 1, 13), "last_day": date(2024, 1, 16)}
LATE_STATEMENT = {
    "start_time": at("14 08:00"),
    "query_time": 1,
    "sql_text": b"select 8",
}
TABLES_WITH_LATE_ROW = {
    **EXAMPLE_TABLES,
    "slow_log": [*EXAMPLE_TABLES["slow_log"], LATE_STATEMENT],
}


@pytest.fixture
def produced(monkeypatch) -> list[list[int]]:
    """Record the days of January for which each pass over the logs builds digests."""

    def digest_sections_spy(logs, *args):
        days_by_pass.append(sorted(day.day for day in logs.days.only))
        return digest_sections(logs, *args)

    days_by_pass = []
    digest_sections = backfill.digest_sections
    monkeypatch.setattr(backfill, "digest_sections", digest_sections_spy)
    return days_by_pass


def stored(spark, output) -> list[tuple]:
    return sorted_tuples(load_digest_snapshot(SharedPath(spark, output)).read())


def test_backfill_resumes_from_incomplete_days(spark, example_logs, tmp_path, produced):
    with pytest.raises(SimulatedCrash), stopping_at(3):
        digest_backfill(
            spark, example_logs, days_per_pass=2, output=tmp_path, **DATE_RANGE
        )
    (
        next(tmp_path.glob("digests/*/report_date=2024-01-15")) / "half-written.parquet"
    ).write_bytes(b"PAR1")

    resumed = sorted_tuples(
        digest_backfill(spark, example_logs, output=tmp_path, **DATE_RANGE)
    )
    assert (
        sorted_tuples(
            digest_backfill(spark, example_logs, output=tmp_path, **DATE_RANGE)
        )
        == resumed
    )
    assert produced == [[13, 14], [15, 16], [15, 16]]
    assert [
        (day.day, row_count, html.count("<h3>")) for day, row_count, html in resumed
    ] == [
        (13, 0, 5),
        (14, 4, 5),
        (15, 22, 5),
        (16, 4, 5),
    ]


def test_backfill_rebuilds_completed_days_on_late_data_or_config_change(
    spark, example_logs, tmp_path, produced
):
    updated_source = write_source(tmp_path / "later", **TABLES_WITH_LATE_ROW)
    digest_backfill(spark, example_logs, output=tmp_path, **DATE_RANGE)
    assert (
        "select 8"
        in sorted_tuples(
            digest_backfill(spark, updated_source, output=tmp_path, **DATE_RANGE)
        )[1][2]
    )
    digest_backfill(
        spark,
        updated_source,
        link_base="https://new.example",
        output=tmp_path,
        **DATE_RANGE
    )
    assert produced == [[13, 14, 15, 16], [14], [13, 14, 15, 16]]


def test_rebuilds_only_days_affected_by_source_changes(spark, tmp_path):
    def rebuild(**changes: list[dict]) -> dict[int, int | None]:
        tables.update(changes)
        source = write_source(tmp_path / str(next(run_ids)), **tables)
        digests = rebuild_stale_digests(
            spark, source, output=tmp_path, **DATE_RANGE
        ).collect()
        return {
            row.report_date.day: row.changed_sections for row in digests if row.rebuilt
        }

    tables, run_ids = dict(EXAMPLE_TABLES), count()
    users = tables["users"]
    queries = tables["saved_queries"]
    audit = tables["query_audit"]
    assert rebuild() == dict.fromkeys([13, 14, 15, 16])
    original_mtimes = list_file_mtimes(tmp_path / "digests")

    assert (
        rebuild(
            query_audit=audit[::-1],
            users=[*users, {"user_id": 77, "first_name": "Idle"}],
        )
        == {}
    )
    assert rebuild(
        slow_log=TABLES_WITH_LATE_ROW["slow_log"], query_audit=[*audit, audit[14]]
    ) == {14: 1, 16: 1}
    assert rebuild(users=[users[0] | {"last_name": "Li"}, *users[1:]]) == {14: 1, 15: 4}
    assert rebuild(saved_queries=queries[:2]) == {15: 2}
    assert rebuild(query_audit=[*audit, audit[14] | {"logged_at": at("20 00:00")}]) == {
        16: 0
    }

    assert original_mtimes.items() <= list_file_mtimes(tmp_path / "digests").items()
    assert stored(spark, tmp_path) == sorted_tuples(
        digest_backfill(spark, write_source(tmp_path / "last", **tables), **DATE_RANGE)
    )
    assert (
        count_jobs(
            spark,
            lambda: digest_backfill(
                spark, tmp_path / "tables", output=tmp_path, **DATE_RANGE
            ),
        )
        == 0
    )


def test_digest_rebuild_is_atomic_and_recovers_after_crash(
    spark, example_logs, tmp_path
):
    updated_source = write_source(tmp_path / "later", **TABLES_WITH_LATE_ROW)
    rebuild_stale_digests(spark, example_logs, output=tmp_path, **DATE_RANGE)
    original_digests = stored(spark, tmp_path)
    # The third run completes the log store refresh, so the fourth crashes between the digest write and its commit.
    for step in (0, 1, 2, 1):
        with pytest.raises(SimulatedCrash), stopping_at(step):
            rebuild_stale_digests(spark, updated_source, output=tmp_path, **DATE_RANGE)
        assert stored(spark, tmp_path) == original_digests
    assert (
        refresh_log_store(spark, updated_source, output=tmp_path, **DATE_RANGE)
        .filter("replaced")
        .isEmpty()
    )
    rebuilt = (
        rebuild_stale_digests(spark, updated_source, output=tmp_path, **DATE_RANGE)
        .filter("rebuilt")
        .collect()
    )
    assert [(row.report_date.day, "select 8" in row.html) for row in rebuilt] == [
        (14, True)
    ]


def test_report_failure_aborts_run_without_committing_digest(
    spark, example_logs, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "lagledger.plans.reports.standard.decode_utf8",
        lambda text: raise_error("disk on fire"),
    )
    with pytest.raises(PySparkException, match="disk on fire"):
        rebuild_stale_digests(spark, example_logs, output=tmp_path, **DATE_RANGE)
    assert not load_digest_snapshot(SharedPath(spark, tmp_path)).version


def test_expired_day_keeps_existing_digest_and_is_not_rebuilt_as_empty(
    spark, example_logs, tmp_path
):
    rebuild_stale_digests(spark, example_logs, output=tmp_path, **DATE_RANGE)
    original_digests = stored(spark, tmp_path)
    expire_old_logs(spark, tmp_path / "tables", as_of=date(2024, 1, 16), keep_days=0)
    assert (
        rebuild_stale_digests(spark, example_logs, output=tmp_path, **DATE_RANGE)
        .filter("rebuilt")
        .isEmpty()
    )
    assert stored(spark, tmp_path) == original_digests
    with pytest.raises(SourceError, match="past retention"):
        digest_backfill(spark, tmp_path / "tables", **DATE_RANGE)
