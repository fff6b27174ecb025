"""Tests for versioned tables: commits are atomic regardless of where a run fails."""

from datetime import date
from itertools import count

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from lagledger.files import SharedPath
from lagledger.plans.reports.history import read_report, store_report, write_report
from lagledger.plans.reports.standard import MOST_ACTIVE_USERS
from lagledger.sinks.snapshots import BucketSpec, ConflictError, Snapshot
from lagledger.sources import Logs
from tests.support import SimulatedCrash, list_file_mtimes, stopping_at, sorted_tuples

MONDAY = date(2024, 1, 15)
TUESDAY = date(2024, 1, 16)


@pytest.fixture
def path(spark, tmp_path) -> SharedPath:
    return SharedPath(spark, tmp_path / "a [table], 100% {odd}")


def rows(path: SharedPath, *values: tuple):
    return path.spark.createDataFrame(list(values), "day date, n bigint")


def test_staged_changes_are_visible_only_after_commit_and_old_versions_stay_readable(
    path,
):
    first_snapshot = (
        Snapshot.latest(path, "day")
        .with_rows(rows(path, (MONDAY, 1), (TUESDAY, 2), (None, 3)))
        .commit()
    )
    pre_commit_df = first_snapshot.read()
    staged_snapshot = first_snapshot.without([None]).with_rows(rows(path, (MONDAY, 4)))
    assert sorted_tuples(staged_snapshot.read()) == [(MONDAY, 4), (TUESDAY, 2)]
    assert sorted_tuples(Snapshot.latest(path).read()) == [
        (MONDAY, 1),
        (TUESDAY, 2),
        (None, 3),
    ]

    staged_snapshot.commit()
    assert sorted_tuples(Snapshot.latest(path).read()) == sorted_tuples(
        staged_snapshot.read()
    )
    assert sorted_tuples(Snapshot.latest(path).read([TUESDAY, None])) == [(TUESDAY, 2)]
    assert (
        sorted_tuples(pre_commit_df)
        == sorted_tuples(Snapshot.at(path, 1).read())
        == [(MONDAY, 1), (TUESDAY, 2), (None, 3)]
    )


def test_second_commit_from_same_base_version_raises_conflict(path):
    first_write, second_write = (
        Snapshot.latest(path).with_rows(rows(path, (MONDAY, n))) for n in (1, 2)
    )
    first_write.commit()
    with pytest.raises(ConflictError):
        second_write.commit()
    assert sorted_tuples(Snapshot.latest(path).read()) == [(MONDAY, 1)]


def test_unused_folders_include_replaced_partitions_and_abandoned_but_not_in_progress_writes(
    path,
):
    first_snapshot = (
        Snapshot.latest(path, "day")
        .with_rows(rows(path, (MONDAY, 1), (TUESDAY, 2)))
        .commit()
    )
    abandoned_snapshot = first_snapshot.with_rows(rows(path, (MONDAY, 3)))
    assert first_snapshot.unused_folders() == []
    second_snapshot = first_snapshot.with_rows(rows(path, (MONDAY, 4))).commit()
    expected = [
        str(first_snapshot.folder(MONDAY)),
        str(abandoned_snapshot.folder(MONDAY)).rpartition("/")[0],
    ]
    assert list(map(str, second_snapshot.unused_folders())) == expected


def test_partition_metadata_survives_row_deletion_but_not_overwrite(path):
    table = Snapshot.latest(path, "day").with_rows(
        rows(path, (MONDAY, 1), (TUESDAY, 2))
    )
    table.with_notes({MONDAY: {"by": "me"}, TUESDAY: {"by": "me"}}).without_rows(
        [MONDAY]
    ).commit()
    table = Snapshot.latest(path).with_rows(rows(path, (TUESDAY, 3)))
    assert (table.days, table.parts[MONDAY].notes, table.parts[TUESDAY].notes) == (
        {TUESDAY},
        {"by": "me"},
        {},
    )


def test_bucketing_leaves_no_catalog_tables_and_spec_change_requires_full_rewrite(
    spark, path
):
    table = Snapshot.latest(path, "day").with_buckets(BucketSpec("n", 3))
    table.with_rows(rows(path, (MONDAY, 1), (TUESDAY, 2), (None, None))).commit()
    assert sorted_tuples(Snapshot.latest(path).read_bucketed([MONDAY, None])) == [
        (1,),
        (None,),
    ]
    assert not spark.catalog.listTables()
    with pytest.raises(ValueError, match="buckets"):
        Snapshot.latest(path).with_buckets(None)


def test_report_overwrite_is_atomic_at_every_crash_point(spark, example_logs, tmp_path):
    old_rows = sorted_tuples(write_report(spark, example_logs, output=tmp_path))
    mtimes_before = list_file_mtimes(tmp_path)
    logs = Logs(spark, example_logs, date(2024, 1, 15))
    for step in count():
        try:
            with stopping_at(step):
                new_rows = sorted_tuples(
                    store_report(
                        MOST_ACTIVE_USERS, logs, SharedPath(spark, tmp_path), limit=1
                    )
                )
            break
        except SimulatedCrash:
            assert (
                sorted_tuples(read_report(spark, tmp_path, "most_active_users"))
                == old_rows
            )
    assert step >= 2 and new_rows == [row for row in old_rows if row[1] == 1]
    assert sorted_tuples(read_report(spark, tmp_path, "most_active_users")) == new_rows
    assert (
        sorted_tuples(read_report(spark, tmp_path, "most_active_users", version=2))
        == old_rows
    )
    assert mtimes_before.items() <= list_file_mtimes(tmp_path).items()


def test_partial_write_failure_leaves_table_unchanged(path):
    table = Snapshot.latest(path, "day").with_rows(rows(path, (MONDAY, 1))).commit()
    failing_expr = (
        when(col("day") == MONDAY, 2)
        .otherwise(raise_error("disk on fire"))
        .cast("long")
    )
    with pytest.raises(PySparkException, match="disk on fire"):
        table.with_rows(
            rows(path, (MONDAY, 0), (TUESDAY, 0)).withColumn("n", failing_expr)
        ).commit()
    assert sorted_tuples(Snapshot.latest(path).read()) == [(MONDAY, 1)]


def test_failed_overwrite_preserves_file_content(spark, tmp_path):
    file = SharedPath(spark, tmp_path / "report.html")
    file.write_text("old")
    paths_before = set(tmp_path.iterdir())
    with pytest.raises(Exception, match="absent"):
        file.write_joined([b"new", SharedPath(spark, tmp_path / "absent")])
    assert (file.read_text(), set(tmp_path.iterdir())) == ("old", paths_before)
