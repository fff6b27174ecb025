"""Log retention: roll up old daily partitions into totals per user and database."""

import logging
from collections.abc import Collection
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, coalesce, col, lit, when

from lagledger.defaults import DAY_AFTER_HISTORY
from lagledger.files import SharedPath
from lagledger.functions.numbers import clamp_non_negative
from lagledger.functions.times import micros_between
from lagledger.session import run_concurrently
from lagledger.sinks.scratch import materialize
from lagledger.sinks.snapshots import Snapshot
from lagledger.sinks.tables import is_in_days
from lagledger.sources import Logs
from lagledger.sources.folder import Folder
from lagledger.sources.schemas import (
    API_CALLS,
    LOGS,
    QUERY_AUDIT,
    TABLES,
    SourceError,
    Table,
)
from lagledger.sources.store import (
    LOG_DATE,
    expired_days,
    start_day,
    load_table_snapshot,
)

logger = logging.getLogger(__name__)

REMOVABLE_FILE = "expired/removable.txt"

_GROUP_KEYS = (LOG_DATE, "user_id", "db")


def expire_old_logs(
    spark: SparkSession,
    source: Folder,
    *,
    as_of: date = DAY_AFTER_HISTORY,
    keep_days: int = 14,
) -> DataFrame:
    """Replace the rows of a log store's days that are past retention by totals per user and database.

    ``source`` is a store that ``scan_log_table`` or ``refresh_log_store`` has filled. A day more than ``keep_days``
    before ``as_of`` expires; rows without a start never do. Its totals are stored first, and count only from the step
    that takes its rows out of the log. So every row counts once, wherever a run stops. If late rows make a refresh load
    the day again, its rows count in place of its totals until it expires anew. If the source has purged the day by
    then, the refresh adds the late rows to its totals; see :func:`count_late_rows`.

    No job reads an expired day's files any more, but none deletes them either. ``expired/removable.txt`` lists all
    folders that the store no longer uses, and it shrinks when its owner removes them.

    Returns the whole history by log, day, user and database, from the totals of ``expired`` days and the rows of all
    others. ``total_us`` adds up the positive durations, and ``longest_us`` is the largest of any sign.
    """
    if keep_days < 0:
        raise ValueError("keep_days must not be negative")
    store = SharedPath(spark, source)
    retention_cutoff = as_of - timedelta(days=keep_days)
    if missing_logs := [
        log.name for log in LOGS if not load_table_snapshot(store, log).version
    ]:
        raise SourceError(
            f"{missing_logs[0]} is not divided by day in {store}; load it with scan_log_table first"
        )

    def expire_log(log: Table) -> DataFrame:
        log_snapshot, totals_snapshot = load_table_snapshot(
            store, log
        ), _load_totals_snapshot(store, log)
        if days_to_expire := {
            day for day in log_snapshot.days if day and day < retention_cutoff
        }:
            if corrupt_days := [
                day for day in days_to_expire if not log_snapshot.is_intact(day)
            ]:
                raise SourceError(
                    f"{log.name} has lost files of {min(corrupt_days)}; refresh the store first"
                )
            totals_snapshot = totals_snapshot.with_rows(
                _aggregate_log_rows(log_snapshot.read(days_to_expire), log)
            ).commit()
            log_snapshot = log_snapshot.without_rows(days_to_expire).commit()
        return _build_history(log_snapshot, totals_snapshot, log)

    histories = run_concurrently(spark, expire_log, LOGS)
    snapshots = [
        *(load_table_snapshot(store, table) for table in TABLES),
        *(_load_totals_snapshot(store, log) for log in LOGS),
    ]
    unused_folders = (
        folder for snapshot in snapshots for folder in snapshot.unused_folders()
    )
    (store / REMOVABLE_FILE).write_text(
        "".join(f"{folder.qualified()}\n" for folder in unused_folders)
    )
    return reduce(DataFrame.unionByName, histories)


def count_late_rows(
    store: SharedPath, logs: Logs, log: Table, days: Collection[date]
) -> set[date]:
    """Return the expired ``days`` that the source has fully or partly purged, and merge their late rows into the totals.

    The totals record a row count and a high-water mark, the latest ``logged_at``. A day is purged if the source now has
    fewer rows up to that mark, so reloading it would lose data. Rows logged after the mark are new. They are merged in
    the same commit that advances the mark, so they are counted exactly once. Rows without ``logged_at``, including all
    slow log rows, cannot be distinguished from those already counted, and are skipped on purged days with a warning.
    """
    if not days:
        return set()
    totals_snapshot = _load_totals_snapshot(store, log)
    source_df = logs.on_days(days).read(log).withColumn(LOG_DATE, start_day(log))
    row_count = col("log_rows")
    is_late = col("is_late")
    coverage_aggs = F.sum(row_count).alias("counted"), F.max("last_logged").alias(
        "until"
    )
    # Both this broadcast and the collect below are bounded at one row per day.
    source_df = source_df.join(
        broadcast(totals_snapshot.read(days).groupBy(LOG_DATE).agg(*coverage_aggs)),
        LOG_DATE,
    )
    source_df = source_df.withColumn(
        "is_late", coalesce(_logged_at(source_df) > col("until"), lit(False))
    )
    source_totals = materialize(
        _aggregate_log_rows(source_df, log, "is_late", "counted")
    )

    missing_count = F.max("counted") - F.sum(when(is_late, 0).otherwise(row_count))
    daily_stats = source_totals.groupBy(LOG_DATE).agg(
        bool_or(is_late), missing_count.alias("lost")
    )
    purged_days = dict(daily_stats.filter(col("lost") > 0).drop("lost").collect())
    for day in sorted(purged_days):
        logger.warning(
            "the source has only some rows of %s on %s; only those logged since can count",
            log.name,
            day,
        )
    if days_to_update := [
        day for day, has_late_rows in purged_days.items() if has_late_rows
    ]:
        late_totals = source_totals.filter(
            is_late & col(LOG_DATE).isin(days_to_update)
        ).drop("is_late", "counted")
        totals_snapshot.with_rows(
            _merge_totals(totals_snapshot.read(days_to_update).unionByName(late_totals))
        ).commit()
    return set(purged_days)


def _load_totals_snapshot(store: SharedPath, log: Table) -> Snapshot:
    return Snapshot.latest(store / f"expired/{log.name}", LOG_DATE)


def _build_history(
    log_snapshot: Snapshot, totals_snapshot: Snapshot, log: Table
) -> DataFrame:
    days = expired_days(log_snapshot)
    history = _aggregate_log_rows(log_snapshot.read(), log)
    if days:
        history = history.unionByName(totals_snapshot.read(days))
    is_expired = is_in_days(col(LOG_DATE), days).alias("expired")
    return history.select(
        lit(log.name).alias("table_name"),
        *_GROUP_KEYS,
        is_expired,
        "log_rows",
        "total_us",
        "longest_us",
    )


def _aggregate_log_rows(df: DataFrame, log: Table, *extra_keys: str) -> DataFrame:
    user_id, db, duration_us = _user_db_and_duration(log)
    columns = {
        "user_id": user_id.cast("long"),
        "db": db.cast("string"),
        "log_rows": lit(1),
        "total_us": clamp_non_negative(duration_us),
        "longest_us": duration_us,
        "last_logged": _logged_at(df),
    }
    return _merge_totals(df.withColumns(columns), *extra_keys)


def _merge_totals(totals: DataFrame, *extra_keys: str) -> DataFrame:
    sum_aggs = (F.sum(name).alias(name) for name in ("log_rows", "total_us"))
    max_aggs = (F.max(name).alias(name) for name in ("longest_us", "last_logged"))
    return totals.groupBy(*_GROUP_KEYS, *extra_keys).agg(*sum_aggs, *max_aggs)


def _logged_at(df: DataFrame) -> Column:
    return (
        col("logged_at")
        if "logged_at" in df.columns
        else lit(None).cast("timestamp_ntz")
    )


def _user_db_and_duration(log: Table) -> tuple[Column, Column, Column]:
    if log is QUERY_AUDIT:
        return col("run_by"), lit(None), col("time_to_finish") * 1000
    if log is API_CALLS:
        return (
            col("user_id"),
            lit(None),
            micros_between(col("call_start_time"), col("call_end_time")),
        )
    return lit(None), col("db"), col("query_time")
