"""The log store: a folder with one versioned table per source table, with logs partitioned by ``log_date``.

Each snapshot records per-day checksums in its metadata, so comparing the store with its source, or a digest with the
store, scans no stored rows. The snapshot also records the schema, so no Parquet footers are read either.
"""

from collections import Counter, defaultdict
from collections.abc import Collection
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, isnull, lit, map_from_arrays, xxhash64
from pyspark.sql.types import DateType, StructField

from lagledger.files import SharedPath
from lagledger.sinks.snapshots import Day, Snapshot
from lagledger.sources.schemas import NON_REPORT_COLUMNS, SAVED_QUERIES, Table

LOG_DATE = "log_date"
# The date of ``logged_at``, added to stored logs because Spark can skip row groups by DATE but not by TIMESTAMP_NTZ.
LOGGED_DATE = StructField("logged_date", DateType())


class Checksum(NamedTuple):
    """An order-independent checksum: the row count, and hash sums over all columns and over the report columns."""

    n_rows: int
    whole: str
    reported: str


class Bucketing(NamedTuple):
    """A log's bucket count and a column's hot keys: the few keys with too many rows for one bucket."""

    n_buckets: int
    busy_keys: list[int]


def load_table_snapshot(store_path: SharedPath, table: Table) -> Snapshot:
    """Load the latest snapshot of a table in a store, or version 0 if the table does not exist."""
    return Snapshot.latest(
        store_path / table.name, LOG_DATE if table.time_column else None
    )


def with_source_rows(snapshot: Snapshot, table: Table, df: DataFrame) -> Snapshot:
    """Stage a snapshot that overwrites the date partitions in ``df``, computing their metadata from the new files."""
    columns = df.columns
    if "logged_at" in columns:
        df = df.withColumn(LOGGED_DATE.name, col("logged_at").cast("date"))
    staged = snapshot.with_rows(
        df.withColumn(LOG_DATE, start_day(table)) if table.time_column else df
    )
    written_days = [
        day
        for day, partition in staged.parts.items()
        if partition is not snapshot.parts.get(day)
    ]
    written_df = staged.read(written_days).select(columns)
    checksums = compute_daily_checksums(written_df, table)
    metadata = {
        day: {"checksum": checksum, "busy_keys": {}}
        for day, checksum in checksums.items()
    }
    if staged.buckets and table.time_column:
        for column in {table.user_column, SAVED_QUERIES.id_column}.intersection(
            columns
        ):
            for day, hot_keys in _hot_keys_by_day(
                written_df, table, column, checksums, staged.buckets.count
            ).items():
                metadata[day]["busy_keys"][column] = hot_keys
    return staged.with_notes(metadata)


def start_day(table: Table) -> Column:
    """Return the start date of a log row, or null for a lookup table."""
    return (col(table.time_column) if table.time_column else lit(None)).cast("date")


def hash_sum(columns: Collection[str]) -> Column:
    """Sum row hashes into a checksum that is sensitive to values and duplicate counts, but not to row order."""
    # xxhash64 skips nulls, so also hash each column's null flag.
    return F.sum(xxhash64(*columns, *map(isnull, columns)).cast("decimal(28, 0)")).cast(
        "string"
    )


def compute_daily_checksums(df: DataFrame, table: Table) -> dict[Day, Checksum]:
    """Compute the checksum of each non-empty day. Only one row per day is collected to the driver."""
    report_columns = [name for name in df.columns if name not in NON_REPORT_COLUMNS]
    checksums_df = df.groupBy(start_day(table)).agg(
        F.count("*"), hash_sum(df.columns), hash_sum(report_columns)
    )
    return {day: Checksum(*values) for day, *values in checksums_df.collect()}


def get_stored_checksums(snapshot: Snapshot) -> dict[Day, Checksum]:
    """Return the recorded checksum of each day that has rows, or had rows before it expired."""
    return {
        day: Checksum(*partition.notes["checksum"])
        for day, partition in snapshot.parts.items()
        if partition.notes
    }


def expired_days(snapshot: Snapshot) -> set[date]:
    """Return the days whose raw rows have been replaced by aggregates."""
    return snapshot.parts.keys() - snapshot.days


def busy_keys(snapshot: Snapshot, column: str, days: Collection[Day]) -> list[int]:
    """Return a log's hot user or saved-query keys: those whose rows across ``days`` exceed the mean bucket size.

    There are fewer hot keys than buckets. Any other key has at most twice as many rows as the mean bucket.
    """
    n_rows = sum(
        checksum.n_rows
        for day, checksum in get_stored_checksums(snapshot).items()
        if day in days
    )
    counts = Counter()
    for day in days:
        counts.update(dict(snapshot.parts[day].notes["busy_keys"].get(column, [])))
    return sorted(
        key for key, count in counts.items() if count * snapshot.buckets.count > n_rows
    )


def _hot_keys_by_day(
    df: DataFrame,
    log: Table,
    column: str,
    checksums: dict[Day, Checksum],
    n_buckets: int,
) -> dict[Day, list]:
    """Return each day's ``[key, row count]`` pairs for the keys that exceed that day's mean bucket size."""
    days = lit([str(day or "") for day in checksums]).cast("array<string>")
    rows_by_day = map_from_arrays(
        days,
        lit([checksum.n_rows for checksum in checksums.values()]).cast("array<long>"),
    )
    counts_df = (
        df.dropna(subset=column).groupBy(start_day(log).alias(LOG_DATE), column).count()
    )
    hot_keys = defaultdict(list)
    for day, *entry in counts_df.filter(
        col("count") * n_buckets > rows_by_day[concat_ws("", LOG_DATE)]
    ).collect():
        hot_keys[day].append(entry)
    return hot_keys
