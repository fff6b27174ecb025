"""Test helpers for building small source datasets and comparing results with their SQL definitions."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from lagledger.definitions import load_sql_definition
from lagledger.sinks.snapshots import Snapshot
from lagledger.sources import TABLES

ARROW_SCHEMAS = {table.name: to_arrow_schema(table.schema) for table in TABLES}

FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


class SimulatedCrash(Exception):
    """Raised to simulate a crash partway through a run."""


@contextmanager
def stopping_at(step: int) -> Iterator[None]:
    """Allow ``step`` snapshot operations (writes or commits), then raise ``SimulatedCrash`` before the next one."""
    call_counter = count()

    def inject_crash(method: Callable) -> Callable:
        def wrapper(*args):
            if next(call_counter) >= step:
                raise SimulatedCrash
            return method(*args)

        return wrapper

    with patch.multiple(
        Snapshot,
        with_rows=inject_crash(Snapshot.with_rows),
        commit=inject_crash(Snapshot.commit),
    ):
        yield


def count_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of Spark jobs it triggers."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def at(day_and_time: str) -> datetime:
    """A time in January 2024, from its day and clock reading: ``at("15 23:59:59.5")``."""
    return datetime.fromisoformat(f"2024-01-{day_and_time}")


def records(columns: str, *rows: tuple) -> list[dict]:
    """Build source table rows from space-separated column names and tuples of values."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("\n+- == Initial Plan ==")[0]
    )


def sum_scan_metric(df: DataFrame, metric: str) -> int:
    """Execute a shuffle-free DataFrame and sum a metric across its scans, such as ``numFiles`` or ``numOutputRows``."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(index).metrics().apply(metric).value()
        for index in range(scans.size())
    )


def list_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of every file under a directory, recursively."""
    return {
        file: file.stat().st_mtime_ns for file in directory.rglob("*") if file.is_file()
    }


def mount_viewfs(spark: SparkSession, directory: Path) -> str:
    """Mount a directory in Hadoop ViewFS, which needs no server, and return a URI that Arrow cannot open directly."""
    mount_table = f"view{uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./mount", directory.as_uri()
    )
    return f"viewfs://{mount_table}/mount"


def add_rows(source_dir: Path, table_name: str, rows: Iterable[dict]) -> None:
    """Append rows to a source table as a new Parquet file. Missing columns are filled with nulls."""
    table_dir = source_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_file = table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet"
    pq.write_table(
        pa.Table.from_pylist(list(rows), ARROW_SCHEMAS[table_name]),
        table_dir / ".unfinished",
    )
    (table_dir / ".unfinished").rename(part_file)


def write_source(source_dir: Path, **tables: Iterable[dict]) -> Path:
    """Write the given tables to a source directory. Unspecified tables are created empty."""
    for table_name in ARROW_SCHEMAS:
        add_rows(source_dir, table_name, tables.get(table_name, []))
    return source_dir


def query_source(source_dir: Path, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in a source directory."""
    with duckdb.connect() as connection:
        for table_name in ARROW_SCHEMAS:
            path = source_dir / f"{table_name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
        return connection.sql(sql).to_arrow_table()


def sorted_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples in ascending order, nulls last."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order. Doubles are compared with a tolerance."""
    table = actual.toArrow()
    assert [(field.name, field.type) for field in table.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    mismatches = [
        pair
        for pair in zip(sorted_tuples(table), sorted_tuples(expected))
        if not all(map(_values_match, *pair))
    ]
    assert not mismatches, mismatches[:2]
    assert table.num_rows == expected.num_rows


def assert_matches_sql_definition(
    actual: DataFrame, query_name: str, source_dir: Path
) -> None:
    assert_same_table(actual, query_source(source_dir, load_sql_definition(query_name)))


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
