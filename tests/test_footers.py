"""Tests for Parquet footer validation and file pruning in flat directories, including on Hadoop-only file systems."""

from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lagledger.files import SharedPath, to_arrow_uri
from lagledger.plans.reports.digest import daily_digest
from lagledger.plans.storage.loading import scan_log_table
from lagledger.sources import InZone, Logs, SourceError, footers
from lagledger.sources.schemas import SLOW_LOG
from tests.examples import EXAMPLE_TABLES
from tests.support import (
    ARROW_SCHEMAS,
    add_rows,
    assert_matches_sql_definition,
    at,
    count_jobs,
    mount_viewfs,
    sum_scan_metric,
    sorted_tuples,
    write_source,
)

DAY = date(2024, 1, 15)


@pytest.fixture(params=["file", "view", "hadoop_only"])
def address(request, spark, tmp_path, monkeypatch) -> str:
    """Return tmp_path as a local path, a ViewFS URI, or a ViewFS URI simulating a file system unsupported by Arrow."""
    if request.param == "hadoop_only":
        monkeypatch.setattr(SharedPath, "for_arrow", SharedPath.uri)
    return str(tmp_path) if request.param == "file" else mount_viewfs(spark, tmp_path)


def statements(*start_times: datetime | None) -> pa.Table:
    return pa.Table.from_pylist(
        [{"start_time": time} for time in start_times], ARROW_SCHEMAS["slow_log"]
    )


def add_days(folder: Path, n_days: int) -> None:
    for day in range(n_days):
        add_rows(
            folder,
            "slow_log",
            [
                {"start_time": at("01 00:00") + timedelta(day, hours=hour)}
                for hour in (0, 23)
            ],
        )


def test_spark_job_count_is_independent_of_file_count(spark, tmp_path, address):
    def count_jobs_to_open(n_files: int) -> int:
        add_days(tmp_path / str(n_files), n_files)
        return count_jobs(spark, lambda: Logs(spark, f"{address}/{n_files}").slow_log)

    assert count_jobs_to_open(3) == count_jobs_to_open(90) <= 3


def test_viewfs_footers_are_read_on_executors(spark, tmp_path, monkeypatch):
    def assert_no_hadoop_reads(session, files, table):
        assert not files
        return []

    monkeypatch.setattr(footers, "_read_with_hadoop", assert_no_hadoop_reads)
    add_days(tmp_path / "año 100%", 20)
    pq.write_table(
        statements(at("15 02:00")),
        tmp_path / "año 100%/slow_log.parquet/[más] 50%.parquet",
    )
    df = Logs(spark, f"{mount_viewfs(spark, tmp_path)}/año 100%", DAY, DAY).slow_log
    assert (sum_scan_metric(df, "numFiles"), df.count()) == (2, 3)


def test_s3a_uri_maps_to_s3_unless_bucket_has_custom_endpoint(spark):
    # The buckets and endpoint are fake and are never contacted.
    spark._jsc.hadoopConfiguration().set(
        "fs.s3a.bucket.on-site.endpoint", "https://objects.example"
    )
    assert to_arrow_uri(spark, "s3a://logs/s3a%20copy") == "s3://logs/s3a%20copy"
    for uri in ("s3a://on-site/logs", "hdfs://names/logs", "file:/logs"):
        assert to_arrow_uri(spark, uri) == uri


def test_footer_is_cached_until_file_changes(spark, tmp_path, address, monkeypatch):
    def record_footer_reads(session, files, table):
        files_read.append(sorted(Path(file).stem for file in files))
        return original_read_footers(session, files, table)

    files_read = []
    original_read_footers = footers.read_footers
    monkeypatch.setattr(footers, "read_footers", record_footer_reads)
    add_days(tmp_path, 2)
    assert (
        Logs(spark, address, DAY, DAY).slow_log.isEmpty()
        and Logs(spark.newSession(), address).slow_log.count() == 4
    )
    add_rows(tmp_path, "slow_log", [{"start_time": at("15 01:00")}])
    pq.write_table(
        statements(at("15 02:00")), tmp_path / "slow_log.parquet/part-000.parquet"
    )
    assert Logs(spark, address, DAY, DAY).slow_log.count() == 2
    assert files_read == [["part-000", "part-001"], ["part-000", "part-002"]]


@pytest.mark.parametrize(
    ("drifted", "message"),
    [
        (
            statements(at("15 01:00")).drop_columns("db"),
            "no column db in .*/drifted.parquet",
        ),
        (
            statements(at("15 01:00")).drop_columns("start_time"),
            "no column start_time in .*/drifted.parquet",
        ),
        (
            statements(at("15 01:00")).set_column(3, "db", [[1]]),
            "db is bigint, not string in .*/drifted.parquet",
        ),
    ],
)
def test_detects_schema_drift_in_file_added_after_validation(
    spark, tmp_path, address, drifted, message
):
    add_days(tmp_path, 20)
    Logs(spark, address).check_all_tables([SLOW_LOG])
    pq.write_table(drifted, tmp_path / "slow_log.parquet/drifted.parquet")
    for date_range in ((), (DAY, DAY)):
        with pytest.raises(SourceError, match=message):
            Logs(spark, address, *date_range).read(SLOW_LOG)


def test_corrupt_file_error_includes_path(spark, tmp_path, address):
    add_days(tmp_path, 2)
    # The file content is deliberately invalid.
    (tmp_path / "slow_log.parquet/corrupt.parquet").write_bytes(b"not a Parquet file")
    with pytest.raises(SourceError, match="cannot be read from .*/corrupt.parquet"):
        Logs(spark, address).read(SLOW_LOG)


def test_date_filter_prunes_files_by_footer_statistics(spark, tmp_path, address):
    add_days(tmp_path, 30)
    assert sum_scan_metric(Logs(spark, address, DAY, DAY).slow_log, "numFiles") == 1

    table_dir = tmp_path / "slow_log.parquet"
    millis_options = {"coerce_timestamps": "ms"}
    pq.write_table(
        statements(at("14 23:59:59.999999"), None), table_dir / "just before.parquet"
    )
    pq.write_table(
        statements(at("16 00:00")), table_dir / "just after.parquet", **millis_options
    )
    pq.write_table(
        statements(at("15 23:59:59.999")),
        table_dir / "[last] {100%}.parquet",
        **millis_options,
    )
    unsorted = statements(at("02 00:00"), at("15 01:00"), at("03 00:00"))
    pq.write_table(unsorted, table_dir / "late.parquet", row_group_size=1)
    pq.write_table(
        statements(at("15 02:00")),
        table_dir / "no statistics.parquet",
        write_statistics=False,
    )
    df = Logs(spark, address, DAY, DAY).slow_log
    assert (sum_scan_metric(df, "numFiles"), df.count()) == (4, 5)
    assert sorted_tuples(df) == sorted_tuples(
        Logs(spark, address).slow_log.filter(f"date(start_time) = '{DAY}'")
    )
    assert (
        sum_scan_metric(
            Logs(spark, address)
            .on_days([date(2024, 1, 20), date(2024, 1, 29)])
            .slow_log,
            "numFiles",
        )
        == 3
    )


def test_file_pruning_accounts_for_time_zone_offset(spark, tmp_path, address):
    (tmp_path / "slow_log.parquet").mkdir()
    for day in range(10, 20):
        utc_table = statements(None).set_column(
            0, "start_time", [[datetime(2024, 1, day, 23, tzinfo=timezone.utc)]]
        )
        pq.write_table(utc_table, tmp_path / f"slow_log.parquet/{day}.parquet")
    df = Logs(spark, InZone(address, "Asia/Tokyo"), DAY, DAY).slow_log
    assert (
        sum_scan_metric(df, "numFiles"),
        sorted_tuples(df.select("start_time")),
    ) == (3, [(at("15 08:00"),)])


def test_jobs_read_and_write_on_each_file_system(
    spark, example_logs, tmp_path, address
):
    write_source(tmp_path)
    for name, rows in EXAMPLE_TABLES.items():
        for row in rows:
            add_rows(tmp_path, name, [row])
    assert_matches_sql_definition(
        scan_log_table(spark, address, output=address), "scan_log_table", example_logs
    )
    for source in (address, f"{address}/tables"):
        assert_matches_sql_definition(
            daily_digest(spark, source, output=address), "daily_digest", example_logs
        )
