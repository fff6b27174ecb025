"""Tests for reading file and JDBC sources with the declared schemas."""

from datetime import date
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from lagledger.plans.reports.digest import daily_digest
from lagledger.plans.storage.loading import refresh_log_store, scan_log_table
from lagledger.sources import TABLES, Database, InZone, Logs, SourceError
from lagledger.sources.schemas import NON_REPORT_COLUMNS, SLOW_LOG, USERS
from lagledger.streaming.sittings import stream_query_sittings
from tests.examples import EXAMPLE_TABLES
from tests.support import assert_matches_sql_definition, at, sorted_tuples, write_source


@pytest.fixture(scope="module")
def database(spark, example_logs) -> Database:
    """Load the example logs into embedded Derby, which ships with Spark and runs in the test JVM without a server."""
    url = f"jdbc:derby:memory:{uuid4().hex}"
    for table in TABLES:
        df = Logs(spark, example_logs).read(table)
        df = df.toDF(*map(str.upper, df.columns)).withColumnRenamed(
            "LAST_NAME", "SURNAME"
        )
        df.write.jdbc(
            f"{url};create=true", "accounts" if table is USERS else table.name
        )
    users_subquery = (
        "(SELECT user_id, first_name, surname AS last_name FROM accounts) renamed"
    )
    return Database(url, relations={"users": users_subquery}, connections=3)


def test_missing_table_raises(spark, tmp_path):
    with pytest.raises(SourceError, match="users was not found"):
        Logs(spark, tmp_path).read(USERS)


def test_table_left_empty_by_failed_load_raises(spark, empty_logs, tmp_path):
    (tmp_path / "slow_log.parquet/_temporary").mkdir(parents=True)
    with pytest.raises(SourceError, match="slow_log has no files"):
        Logs(spark, tmp_path).read(SLOW_LOG)
    scan_log_table(spark, empty_logs, output=tmp_path)
    assert Logs(spark, tmp_path / "tables").slow_log.isEmpty()


@pytest.mark.parametrize(
    ("columns", "message"),
    [
        ({"user_id": [1], "first_name": ["Ann"]}, "users has no column last_name"),
        (
            {"user_id": ["1"], "first_name": ["Ann"], "last_name": ["Lee"]},
            "users.user_id is string, not bigint",
        ),
    ],
)
def test_missing_column_or_type_mismatch_raises(spark, tmp_path, columns, message):
    pq.write_table(pa.table(columns), tmp_path / "users.parquet")
    with pytest.raises(SourceError, match=message):
        Logs(spark, tmp_path).read(USERS)


@pytest.mark.parametrize("job", [scan_log_table, daily_digest, stream_query_sittings])
def test_job_fails_before_writing_if_any_file_is_missing_a_column(spark, tmp_path, job):
    source = write_source(tmp_path / "a source", **EXAMPLE_TABLES)
    arrow_table = pq.read_table(source / "query_audit.parquet")
    for name, part in {
        "a": arrow_table,
        "m": arrow_table.drop_columns("query_sql"),
        "z": arrow_table,
    }.items():
        pq.write_table(part, source / f"query_audit.parquet/{name}.parquet")
    with pytest.raises(
        SourceError, match="query_audit has no column query_sql in .*/m.parquet"
    ):
        job(spark, source, output=tmp_path / "output")
    assert not (tmp_path / "output").exists()


def test_reports_and_log_store_require_only_report_columns(
    spark, example_logs, tmp_path
):
    for table in TABLES:
        arrow_table = pq.read_table(example_logs / f"{table.name}.parquet")
        report_columns = [
            name for name in arrow_table.column_names if name not in NON_REPORT_COLUMNS
        ]
        pq.write_table(
            arrow_table.select(report_columns), tmp_path / f"{table.name}.parquet"
        )
    assert_matches_sql_definition(
        daily_digest(spark, tmp_path), "daily_digest", example_logs
    )
    refresh_log_store(spark, tmp_path, output=tmp_path)
    assert Logs.for_reports(spark, tmp_path / "tables").slow_log.count() == len(
        EXAMPLE_TABLES["slow_log"]
    )
    with pytest.raises(SourceError, match="slow_log has no column lock_time"):
        Logs(spark, tmp_path / "tables").read(SLOW_LOG)


def test_timezone_aware_timestamps_and_intervals_are_converted(spark, tmp_path):
    columns = "TIMESTAMP '2024-01-15 23:30:00Z' start_time, INTERVAL '25' HOUR query_time, X'00' sql_text, 'app' db"
    spark.sql(f"SELECT {columns}").write.parquet(str(tmp_path / "slow_log.parquet"))
    converted_df = Logs.for_reports(
        spark, InZone(tmp_path, "Europe/Paris"), date(2024, 1, 16)
    ).slow_log
    assert sorted_tuples(converted_df) == [
        (at("16 00:30"), 90_000_000_000, b"\0", "app")
    ]
    with pytest.raises(SourceError, match="start_time has a time zone"):
        Logs.for_reports(spark, tmp_path).read(SLOW_LOG)


def test_accepts_extra_columns_case_differences_and_narrower_integer_types(
    spark, tmp_path
):
    columns = {
        "team": [3],
        "LAST_NAME": ["Lee"],
        "first_name": ["Ann"],
        "user_id": pa.array([1], pa.int32()),
    }
    pq.write_table(pa.table(columns), tmp_path / "users.parquet")
    assert sorted_tuples(Logs(spark, tmp_path).users) == [(1, "Ann", "Lee")]


@pytest.mark.parametrize("table", TABLES, ids=lambda table: table.name)
def test_partitioned_jdbc_read_returns_all_rows(spark, database, example_logs, table):
    df = Logs(spark, database).read(table)
    assert df.rdd.getNumPartitions() == 3
    assert df.dtypes == Logs(spark, example_logs).read(table).dtypes
    assert sorted_tuples(df) == sorted_tuples(Logs(spark, example_logs).read(table))


def test_jdbc_read_of_day_without_rows_is_empty(spark, database):
    assert Logs.of_day_before(spark, database, date(2024, 3, 1)).slow_log.isEmpty()


def test_jobs_run_on_jdbc_source(spark, database, example_logs):
    assert_matches_sql_definition(
        daily_digest(spark, database), "daily_digest", example_logs
    )
    assert_matches_sql_definition(
        scan_log_table(spark, database), "scan_log_table", example_logs
    )


def test_unreachable_database_fails_before_any_write(spark, tmp_path):
    with pytest.raises((Py4JJavaError, PySparkException), match="not found"):
        scan_log_table(spark, Database("jdbc:derby:memory:absent"), output=tmp_path)
    assert not list(tmp_path.iterdir())


def test_mysql_defaults_to_system_slow_log_and_repr_hides_password():
    # The URL and password are dummy values.
    mysql_source = Database(
        "jdbc:mysql://db.example/lab", {"user": "reader", "password": "made-up"}
    )
    assert "mysql.slow_log" in mysql_source.relation(SLOW_LOG)
    assert mysql_source.relation(USERS) == "users"
    assert "made-up" not in repr(mysql_source)
