"""Tests for table storage: loading, validation, batch upserts and scratch space."""

from collections import Counter
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from lagledger.files import SharedPath
from lagledger.plans.quality.validation import validate_logs
from lagledger.plans.reports.custom import run_sql
from lagledger.plans.reports.rankings import daily_most_active_users, most_active_users
from lagledger.plans.storage.loading import (
    refresh_log_store,
    refresh_lookup_tables,
    scan_log_table,
)
from lagledger.plans.storage.totals import upsert_daily_query_totals
from lagledger.sinks import tables
from lagledger.sinks.scratch import materialize, shared_folder, short_lived_tables
from lagledger.sinks.tables import (
    AppendTable,
    DatePartitionedTable,
    MergedTable,
    ChangelogTable,
)
from lagledger.sources import LOGS, TABLES, Logs, SourceError
from lagledger.sources.schemas import NON_REPORT_COLUMNS
from lagledger.streaming.api import stream_ingest_api_calls
from tests.examples import EXAMPLE_TABLES
from tests.support import (
    SimulatedCrash,
    assert_matches_sql_definition,
    at,
    list_file_mtimes,
    records,
    stopping_at,
    sorted_tuples,
    write_source,
)

NEW_USER = {"user_id": 6, "first_name": "Di", "last_name": "New"}
NEW_USER_AUDIT_ROW = {
    "audit_id": 99,
    "query_id": 10,
    "run_by": 6,
    "time_of_exec": at("15 09:00"),
    "query_sql": "select 1",
}
TABLES_WITH_NEW_ROWS = {
    **EXAMPLE_TABLES,
    "users": [*EXAMPLE_TABLES["users"], NEW_USER],
    "query_audit": EXAMPLE_TABLES["query_audit"] + [NEW_USER_AUDIT_ROW] * 9,
}


def get_day_partition_path(output: Path, log_name: str, day: int) -> Path:
    """Return the most recently written partition path for a day in January 2024."""
    return max(output.glob(f"tables/{log_name}/*/log_date=2024-01-{day}"))


def test_load_is_idempotent_and_daily_jobs_prune_partitions(
    spark, awkward_logs, tmp_path
):
    scan_log_table(spark, awkward_logs, output=tmp_path)
    scan_log_table(spark, awkward_logs, output=tmp_path)
    for table in TABLES:
        assert sorted_tuples(
            Logs(spark, tmp_path / "tables").read(table)
        ) == sorted_tuples(Logs(spark, awkward_logs).read(table))

    # Add a corrupt file to another day's partition so the read fails unless that partition is pruned.
    (get_day_partition_path(tmp_path, "api_calls", 29) / "zz.parquet").write_bytes(
        b"corrupt"
    )
    stored_df, source_df = (
        Logs.of_day_before(spark, source, date(2024, 1, 16)).api_calls
        for source in (tmp_path / "tables", awkward_logs)
    )
    assert sorted_tuples(stored_df) == sorted_tuples(source_df)
    assert {Path(file).parent.name for file in stored_df.inputFiles()} == {
        "log_date=2024-01-15"
    }
    (get_day_partition_path(tmp_path, "query_audit", 29) / "zz.parquet").write_bytes(
        b"corrupt"
    )
    assert_matches_sql_definition(
        run_sql(spark, tmp_path / "tables"), "run_sql", awkward_logs
    )


def test_date_range_load_overwrites_only_partitions_in_range(
    spark, example_logs, empty_logs, tmp_path
):
    scan_log_table(spark, example_logs, output=tmp_path)
    scan_log_table(
        spark,
        empty_logs,
        first_day=date(2024, 1, 15),
        last_day=date(2024, 1, 15),
        output=tmp_path,
    )
    assert sorted_tuples(
        Logs(spark, tmp_path / "tables").slow_log.select("start_time")
    ) == [(at("16 00:00"),), (None,)]


def test_refresh_rewrites_only_changed_partitions(spark, tmp_path):
    def refresh(name: str, rows: list[tuple], **date_range: date) -> list[int | None]:
        timestamped_rows = (
            (day and at(f"{day} 12:00"), *values) for day, *values in rows
        )
        source = write_source(
            tmp_path / name,
            slow_log=records("start_time query_time lock_time", *timestamped_rows),
        )
        replaced_df = refresh_log_store(
            spark, source, output=tmp_path, **date_range
        ).filter("replaced")
        if not date_range:
            assert sorted_tuples(
                Logs(spark, tmp_path / "tables").slow_log
            ) == sorted_tuples(Logs(spark, source).slow_log)
        return [
            log_date and log_date.day
            for (log_date,) in sorted_tuples(replaced_df.select("log_date"))
        ]

    initial_rows = [
        (10, 1, 1),
        (11, 5, None),
        (12, 1, 1),
        (12, 1, 1),
        (12, 2, 2),
        (13, 1, 1),
        (None, 1, 1),
    ]
    assert refresh("first", initial_rows) == [10, 11, 12, 13, None]
    mtimes_before = list_file_mtimes(get_day_partition_path(tmp_path, "slow_log", 10))
    updated_rows = [
        (10, 1, 1),
        (11, None, 5),
        (12, 1, 1),
        (12, 2, 2),
        (12, 2, 2),
        (14, 1, 1),
    ]
    assert refresh(
        "one day", updated_rows, first_day=date(2024, 1, 12), last_day=date(2024, 1, 12)
    ) == [12]
    assert refresh("all days", updated_rows) == [11, 14]
    assert refresh("again", updated_rows[::-1]) == []
    assert (
        list_file_mtimes(get_day_partition_path(tmp_path, "slow_log", 10))
        == mtimes_before
    )

    next(get_day_partition_path(tmp_path, "slow_log", 12).glob("*.parquet")).unlink()
    assert refresh("after a stop", updated_rows) == [12]


def test_source_checksums_are_computed_only_when_stored_partition_exists(
    spark, awkward_logs, tmp_path
):
    def refresh_and_get_checksummed_logs(day: date | None, output: Path) -> set[str]:
        with patch.object(
            Logs, "checksums", autospec=True, side_effect=Logs.checksums
        ) as checksums_spy:
            refresh_log_store(spark, source, first_day=day, last_day=day, output=output)
        return {call.args[1].name for call in checksums_spy.call_args_list}

    source = {log.name: Logs(spark, awkward_logs).read(log) for log in LOGS}
    assert refresh_and_get_checksummed_logs(None, tmp_path / "whole") == set()
    for log in LOGS:
        assert Logs(spark, tmp_path / "whole/tables").checksums(log) == Logs(
            spark, source
        ).checksums(log)

    assert (
        refresh_and_get_checksummed_logs(date(2024, 1, 15), tmp_path)
        == refresh_and_get_checksummed_logs(date(2024, 1, 29), tmp_path)
        == set()
    )
    mtimes_before = list_file_mtimes(tmp_path)
    assert refresh_and_get_checksummed_logs(date(2024, 1, 15), tmp_path) == set(source)
    refresh_log_store(
        spark,
        source,
        first_day=date(1990, 1, 1),
        last_day=date(1990, 1, 1),
        output=tmp_path,
    )
    assert list_file_mtimes(tmp_path) == mtimes_before


def test_refresh_from_column_subset_keeps_schema_consistent_and_reports_new_user(
    spark, example_logs, tmp_path
):
    store = tmp_path / "tables"
    updated_source = write_source(tmp_path / "grown", **TABLES_WITH_NEW_ROWS)
    projected_source = {
        table.name: Logs(spark, updated_source).read(table).drop(*NON_REPORT_COLUMNS)
        for table in TABLES
    }
    scan_log_table(spark, example_logs, output=tmp_path)

    expected_replaced = [("query_audit", date(2024, 1, 15), 25, True)]
    assert (
        sorted_tuples(
            refresh_log_store(spark, projected_source, output=tmp_path).filter(
                "replaced"
            )
        )
        == expected_replaced
    )
    assert sorted_tuples(most_active_users(spark, store))[0] == (1, "Di New", 9)
    assert_matches_sql_definition(
        daily_most_active_users(spark, store), "daily_most_active_users", updated_source
    )
    with pytest.raises(SourceError, match="query_audit has no column audit_id"):
        Logs(spark, store).check_all_tables()

    assert (
        sorted_tuples(
            refresh_log_store(spark, updated_source, output=tmp_path).filter("replaced")
        )
        == expected_replaced
    )
    assert sorted_tuples(Logs(spark, store).query_audit) == sorted_tuples(
        Logs(spark, updated_source).query_audit
    )


def test_lookup_refresh_matches_source_and_leaves_logs_unchanged(
    spark, example_logs, tmp_path
):
    users = records(
        "user_id first_name last_name",
        (1, "Ann", "Lee"),
        (2, "ann", "Lee"),
        (3, "Bob", None),
    )
    queries = records("query_id title", (20, "A<B & C"), (30, ""), (40, None))
    source = write_source(tmp_path / "source", users=users, saved_queries=queries)
    scan_log_table(spark, example_logs, output=tmp_path)
    log_mtimes = [list_file_mtimes(tmp_path / "tables" / log.name) for log in LOGS]

    assert sorted_tuples(refresh_lookup_tables(spark, source, output=tmp_path)) == [
        ("saved_queries", 10, "removed", "Stock", None),
        ("saved_queries", 20, "same", "A<B & C", "A<B & C"),
        ("saved_queries", 30, "changed", None, ""),
        ("saved_queries", 40, "added", None, None),
        ("users", 1, "same", "Ann Lee", "Ann Lee"),
        ("users", 2, "changed", "Ann Lee", "ann Lee"),
        ("users", 3, "changed", None, None),
        ("users", 4, "removed", "Cy Diaz", None),
        ("users", 5, "removed", None, None),
    ]
    assert sorted_tuples(most_active_users(spark, tmp_path / "tables")) == [
        (1, "Ann Lee", 3),
        (2, "ann Lee", 2),
        (3, None, 1),
    ]
    assert [
        list_file_mtimes(tmp_path / "tables" / log.name) for log in LOGS
    ] == log_mtimes

    mtimes_before = list_file_mtimes(tmp_path)
    assert {
        row.change
        for row in refresh_lookup_tables(spark, source, output=tmp_path).collect()
    } == {"same"}
    assert list_file_mtimes(tmp_path) == mtimes_before


def test_lookups_are_unchanged_after_read_failure_or_crash(
    spark, example_logs, tmp_path
):
    refresh_lookup_tables(spark, example_logs, output=tmp_path)
    mtimes_before = list_file_mtimes(tmp_path)
    source_logs = Logs(spark, example_logs)
    partial_source = {"users": source_logs.users.limit(1)}
    unreadable_df = source_logs.saved_queries.withColumn(
        "title", raise_error("disk on fire").cast("string")
    )
    with pytest.raises(SourceError, match="saved_queries"):
        refresh_lookup_tables(spark, partial_source, output=tmp_path)
    with pytest.raises(PySparkException, match="disk on fire"):
        refresh_lookup_tables(
            spark, {**partial_source, "saved_queries": unreadable_df}, output=tmp_path
        )
    assert list_file_mtimes(tmp_path) == mtimes_before
    with pytest.raises(SimulatedCrash), stopping_at(1):
        refresh_lookup_tables(
            spark,
            {**partial_source, "saved_queries": source_logs.saved_queries},
            output=tmp_path,
        )
    assert sorted_tuples(Logs(spark, tmp_path / "tables").users) == sorted_tuples(
        source_logs.users
    )


def test_stream_rejects_log_store_as_source(spark, empty_logs, tmp_path):
    refresh_log_store(spark, empty_logs, output=tmp_path)
    with pytest.raises(SourceError, match="is a log store"):
        stream_ingest_api_calls(spark, tmp_path / "tables")


def test_full_load_drops_partitions_missing_from_source(
    spark, awkward_logs, example_logs, tmp_path
):
    scan_log_table(spark, awkward_logs, output=tmp_path)
    assert_matches_sql_definition(
        scan_log_table(spark, example_logs, output=tmp_path),
        "scan_log_table",
        example_logs,
    )


def test_load_refuses_to_overwrite_source(spark, example_logs, tmp_path):
    scan_log_table(spark, example_logs, output=tmp_path)
    with pytest.raises(ValueError, match="overwrite the source"):
        scan_log_table(spark, f"file://{tmp_path}/tables/", output=tmp_path)


def test_clean_and_quarantined_rows_reconcile_with_input(spark, awkward_logs, tmp_path):
    validate_logs(spark, awkward_logs, output=tmp_path)
    for log in LOGS:
        clean_counts, quarantined_counts, input_counts = (
            Counter(sorted_tuples(Logs(spark, folder).read(log)))
            for folder in (tmp_path / "clean", tmp_path / "quarantine", awkward_logs)
        )
        assert clean_counts + quarantined_counts == input_counts
        assert set(clean_counts.values()) == {1}
    assert sorted_tuples(
        validate_logs(spark, tmp_path / "clean").select("failing_rows").distinct()
    ) == [(0,)]
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine/slow_log.parquet"))
    assert all(
        ("no_time" in row.broken_rules) == (row.start_time is None)
        for row in quarantine_df.collect()
    )


def test_totals_upsert_resumes_from_first_unapplied_batch(
    spark, awkward_logs, empty_logs, tmp_path
):
    initial_totals = sorted_tuples(
        upsert_daily_query_totals(spark, awkward_logs, offered=[1], output=tmp_path)
    )
    assert (
        sorted_tuples(
            upsert_daily_query_totals(spark, empty_logs, offered=[1], output=tmp_path)
        )
        == initial_totals
    )
    totals_df = upsert_daily_query_totals(
        spark, awkward_logs, offered=[1, 3, 2], output=tmp_path
    )
    assert_matches_sql_definition(totals_df, "upsert_daily_query_totals", awkward_logs)


@pytest.mark.parametrize(
    "stop_before", ["staged/_days", "staged/_delivery_2", "applied/2"]
)
def test_batch_is_merged_exactly_once_after_crash(
    spark, tmp_path, monkeypatch, stop_before
):
    table = MergedTable(SharedPath(spark, tmp_path), "day date, total bigint", "day")
    original_write_text = SharedPath.write_text

    def merge_batch(batch_id: int, amount: int) -> None:
        batch_df = spark.sql(
            "SELECT DATE '2024-01-15' AS day, :amount AS total", args={"amount": amount}
        )
        table.merge(
            batch_id,
            batch_df,
            lambda combined_df: combined_df.groupBy("day")
            .sum("total")
            .toDF("day", "total"),
        )

    def write_text_or_interrupt(path: SharedPath, text: str = "") -> None:
        if str(path).endswith(stop_before):
            raise KeyboardInterrupt
        original_write_text(path, text)

    merge_batch(1, 1)
    with monkeypatch.context() as crash_patch, pytest.raises(KeyboardInterrupt):
        crash_patch.setattr(SharedPath, "write_text", write_text_or_interrupt)
        merge_batch(2, 10)
    merge_batch(3, 100)
    merge_batch(2, 10)
    assert sorted_tuples(table.read()) == [(date(2024, 1, 15), 111)]


def test_changelog_is_compacted_and_batch_replay_is_idempotent(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "BATCHES_PER_EDITION", 2)
    table = ChangelogTable(SharedPath(spark, tmp_path), "day date, n bigint", "day")
    day = date(2024, 1, 15)
    for batch_id in (0, 1, 2, 2, 3):
        previous_df = table.read_before(batch_id, [day], lambda df: df.filter("n > 0"))
        table.revise(
            batch_id,
            previous_df,
            spark.sql("SELECT :day AS day, :n AS n", args={"day": day, "n": batch_id}),
        )
    assert sorted_tuples(table.read()) == [(day, 0), (day, 3)]
    assert {Path(file).parents[1].name for file in table.read().inputFiles()} == {
        "edition=2"
    }


def test_small_batches_are_compacted_and_counted_once_after_crash(
    spark, tmp_path, monkeypatch
):
    def append_batch(batch_id: int) -> None:
        table.append(
            batch_id,
            spark.sql("SELECT :day AS day, :n AS n", args={"day": day, "n": batch_id}),
        )

    monkeypatch.setattr(tables, "PIECES_PER_BUNDLE", 2)
    table = AppendTable(SharedPath(spark, tmp_path), "day date, n bigint", "day")
    day = date(2024, 1, 15)
    table.append(
        0,
        spark.sql(
            "SELECT explode(array(:day, :day - 1)) AS day, 0L AS n", args={"day": day}
        ),
    )
    append_batch(1)
    with patch.object(
        SharedPath, "write_text", side_effect=SimulatedCrash
    ), pytest.raises(SimulatedCrash):
        append_batch(2)
    assert sorted_tuples(table.read_before(2, [day])) == [(day, 0), (day, 1)]
    for batch_id in (2, 3, 4, 4):
        append_batch(batch_id)

    expected_rows = [
        (date(2024, 1, 14), 0, 0),
        *((day, batch_id, batch_id) for batch_id in range(5)),
    ]
    assert sorted_tuples(table.read()) == expected_rows
    assert (
        sorted_tuples(
            spark.read.schema(table.schema).parquet(str(tmp_path)).to(table.schema)
        )
        == expected_rows
    )
    assert sorted_tuples(table.read_before(3, [day])) == [(day, 0), (day, 1), (day, 2)]
    assert len(table.read([day]).inputFiles()) == 2

    monkeypatch.setattr(tables, "BUNDLE_BYTES", 1)
    append_batch(5)
    append_batch(6)
    assert (len(table.read([day]).inputFiles()), table.read([day]).count()) == (4, 7)


def test_unwritten_table_reads_as_empty(spark, tmp_path):
    df = DatePartitionedTable(
        SharedPath(spark, tmp_path / "absent"), "day date, total bigint", "day"
    ).read()
    assert (df.dtypes, df.count()) == ([("day", "date"), ("total", "bigint")], 0)


def test_scratch_tables_use_shared_folder_and_temporary_tables_are_cleaned_up(spark):
    def get_first_input_file(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path)

    with short_lived_tables(spark):
        temporary_file = get_first_input_file(materialize(spark.range(1)))
    retained_file = get_first_input_file(materialize(spark.range(1)))
    assert retained_file.is_relative_to(urlparse(shared_folder(spark).qualified()).path)
    assert retained_file.exists() and not temporary_file.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
