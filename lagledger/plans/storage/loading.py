"""Full loads and incremental refreshes of the log store."""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from lagledger.files import SharedPath
from lagledger.functions.text import full_name
from lagledger.plans.storage.retention import count_late_rows
from lagledger.session import run_concurrently
from lagledger.sinks.scratch import Output, output_folder
from lagledger.sinks.snapshots import BucketSpec, Day, Snapshot
from lagledger.sinks.tables import is_in_days, no_rows
from lagledger.sources import LOGS, LOOKUPS, TABLES, Logs, Source, Table
from lagledger.sources.schemas import USERS
from lagledger.sources.store import (
    LOG_DATE,
    expired_days,
    get_stored_checksums,
    start_day,
    load_table_snapshot,
    with_source_rows,
)

STORE_FOLDER = "tables"


def scan_log_table(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
    buckets: int | None = None,
    output: Output = None,
) -> DataFrame:
    """Load all five tables into the store at ``<output>/tables``, partitioning logs by day, and return a manifest.

    Rows are copied unchanged. A reload overwrites the whole copy, or only the log partitions in range if ``first_day``
    or ``last_day`` is set. All tables are validated before any is written, and each is committed atomically once all
    are written. Any non-streaming job can use the store as its source, and daily jobs then read only their own
    partition. The manifest is computed from the stored rows. Unlike a refresh, this also reloads expired days.

    If the users table is too large to broadcast, set ``buckets`` to bucket it and the two logs that reference it by
    user, which avoids a shuffle when joining them. Later loads and refreshes preserve the bucketing; 0 disables it.
    """
    if buckets is not None and buckets < 0:
        raise ValueError("buckets must not be negative")
    logs = Logs(spark, source, first_day, last_day)
    logs.check_all_tables()
    store_path = _resolve_store_path(output, logs)

    def stage_table(table: Table) -> Snapshot:
        snapshot = load_table_snapshot(store_path, table)
        staged = snapshot.without(_stored_days_in_range(snapshot, logs))
        if buckets is not None and table.user_column:
            staged = staged.with_buckets(
                BucketSpec(table.user_column, buckets) if buckets else None
            )
        return with_source_rows(staged, table, logs.read(table))

    committed = [
        staged.commit() for staged in run_concurrently(spark, stage_table, TABLES)
    ]
    manifests = (
        _build_manifest(snapshot.read(_stored_days_in_range(snapshot, logs)), table)
        for snapshot, table in zip(committed, TABLES)
    )
    return reduce(DataFrame.unionByName, manifests)


def refresh_log_store(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
    output: Output = None,
) -> DataFrame:
    """Incrementally refresh the store at ``<output>/tables``, writing only new or changed daily partitions.

    Partitions are compared by row count and an order-independent checksum of all values. Without a date range, all
    partitions are compared, including one for rows with no start time. Each log is committed atomically, so a partially
    written day never counts as loaded. Users and saved queries are also refreshed if the source has them.

    The source only needs the columns that the reports use. In that case, partitions are compared on those columns, and
    a column missing from any stored partition is omitted when reading the whole log. An expired day is reloaded only if
    the source has new or changed rows for it, so that the next retention run can reaggregate it. If the source has
    purged some of its rows, the existing totals are kept and late-arriving rows are added to them.

    Returns the compared days that now have rows, with their stored ``row_count`` and whether they were ``replaced``.
    """
    logs = Logs.for_reports(spark, source, first_day, last_day)
    lookups = list(filter(logs.has, LOOKUPS))
    logs.check_all_tables([*LOGS, *lookups])
    store_path = _resolve_store_path(output, logs)

    def refresh_log(table: Table) -> DataFrame:
        snapshot = load_table_snapshot(store_path, table)
        if _is_initial_load(snapshot, logs, table):
            snapshot = with_source_rows(snapshot, table, logs.read(table)).commit()
            changed_days = _stored_days_in_range(snapshot, logs)
        else:
            changed_days = _changed_days(snapshot, logs, table)
            changed_days -= count_late_rows(
                store_path, logs, table, changed_days & expired_days(snapshot)
            )
            if changed_days:
                snapshot = with_source_rows(
                    snapshot.without(changed_days & snapshot.days),
                    table,
                    logs.on_days(changed_days).read(table),
                )
                snapshot = snapshot.commit()
        by_day = snapshot.read(_stored_days_in_range(snapshot, logs)).groupBy(
            lit(table.name).alias("table_name"), LOG_DATE
        )
        return by_day.agg(count("*").alias("row_count")).withColumn(
            "replaced", is_in_days(col(LOG_DATE), changed_days)
        )

    manifests = run_concurrently(spark, refresh_log, LOGS)
    # Refresh the lookups after the logs so that they include every user and saved query a stored row can reference.
    _refresh_lookups(logs, store_path, lookups)
    return reduce(DataFrame.unionByName, manifests)


def refresh_lookup_tables(
    spark: SparkSession, source: Source, *, output: Output = None
) -> DataFrame:
    """Sync the users and saved queries in the store at ``<output>/tables`` with the source, and return a diff.

    Both tables are read in full before either is written, and unchanged tables are skipped. Each table is committed
    atomically. The stored logs are not modified.

    Returns every ``id`` in the old or new snapshot, with its ``change``: added, removed, changed or same. ``old_label``
    and ``new_label`` hold its title or full name in each snapshot.
    """
    logs = Logs(spark, source)
    logs.check_all_tables(LOOKUPS)
    snapshot_pairs = _refresh_lookups(
        logs, _resolve_store_path(output, logs), list(LOOKUPS)
    )
    return reduce(
        DataFrame.unionByName,
        (
            _diff_lookup_snapshots(table, *pair)
            for table, pair in zip(LOOKUPS, snapshot_pairs)
        ),
    )


def _resolve_store_path(output: Output, logs: Logs) -> SharedPath:
    store_path = output_folder(logs.spark, output) / STORE_FOLDER
    logs.check_apart_from(store_path)
    return store_path


def _stored_days_in_range(snapshot: Snapshot, logs: Logs) -> set[Day]:
    return {day for day in snapshot.days if day in logs.days or not snapshot.day_column}


def _is_initial_load(snapshot: Snapshot, logs: Logs, table: Table) -> bool:
    """Return whether a log needs writing and has no stored partition in range, so source checksums can be skipped."""
    if any(day in logs.days for day in snapshot.parts):
        return False
    return not snapshot.version or not logs.read(table).isEmpty()


def _changed_days(snapshot: Snapshot, logs: Logs, table: Table) -> set[Day]:
    source_checksums = logs.checksums(table)
    stored_checksums = get_stored_checksums(snapshot)
    expired = expired_days(snapshot)
    missing_columns = set(table.schema.names) - set(logs.read(table).columns)

    def has_changed(day: Day) -> bool:
        new = source_checksums.get(day)
        old = stored_checksums.get(day)
        if day in expired:
            return bool(new) and new.reported != old.reported
        if not (new and old and snapshot.is_intact(day)):
            return True
        return (
            new.reported != old.reported
            if missing_columns.intersection(snapshot.parts[day].columns)
            else new != old
        )

    return {
        day
        for day in source_checksums.keys() | stored_checksums.keys()
        if day in logs.days and has_changed(day)
    }


def _refresh_lookups(
    logs: Logs, store_path: SharedPath, tables: list[Table]
) -> list[tuple[Snapshot, Snapshot]]:
    """Refresh the lookup tables and return a (before, after) snapshot pair for each."""
    source_checksums = dict(
        zip(tables, run_concurrently(logs.spark, logs.checksums, tables))
    )

    def refresh_table(table: Table) -> tuple[Snapshot, Snapshot]:
        snapshot = load_table_snapshot(store_path, table)
        if (
            snapshot.version
            and get_stored_checksums(snapshot) == source_checksums[table]
            and snapshot.is_intact(None)
        ):
            return snapshot, snapshot
        return snapshot, with_source_rows(snapshot, table, logs.read(table)).commit()

    return run_concurrently(logs.spark, refresh_table, tables)


def _diff_lookup_snapshots(
    table: Table, before: Snapshot, after: Snapshot
) -> DataFrame:
    def read_keyed_rows(snapshot: Snapshot, alias: str) -> DataFrame:
        rows = (
            snapshot.read()
            if snapshot.version
            else no_rows(snapshot.path.spark, table.schema)
        )
        return rows.select(col(table.id_column).alias("id"), struct("*").alias(alias))

    def get_label(row: Column) -> Column:
        return (
            full_name(row["first_name"], row["last_name"])
            if table is USERS
            else row["title"]
        )

    old, new = col("old"), col("new")
    change = (
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(old == new, "same")
        .otherwise("changed")
    )
    joined = read_keyed_rows(before, "old").join(
        read_keyed_rows(after, "new"), "id", "full"
    )
    changes = joined.select(
        lit(table.name), "id", change, get_label(old), get_label(new)
    )
    return changes.toDF("table_name", "id", "change", "old_label", "new_label")


def _build_manifest(stored_rows: DataFrame, table: Table) -> DataFrame:
    timestamp = (
        col(table.time_column) if table.time_column else lit(None).cast("timestamp_ntz")
    )
    return stored_rows.groupBy(
        lit(table.name).alias("table_name"), start_day(table).alias(LOG_DATE)
    ).agg(
        count("*").alias("row_count"),
        F.min(timestamp).alias("first_time"),
        F.max(timestamp).alias("last_time"),
    )
