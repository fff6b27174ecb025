"""Incremental backfill of the digest history table. A day is rebuilt if and only if its inputs have changed."""

import logging
from collections.abc import Collection
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, split, zip_with

from lagledger.defaults import DAY_AFTER_HISTORY, HISTORY_FIRST_DAY, LINK_BASE
from lagledger.files import SharedPath
from lagledger.functions.markup import concat_in_order
from lagledger.functions.numbers import ROWS_PER_RUN
from lagledger.functions.statements import FIRST_PAGE_CLAUSE
from lagledger.operators.grids import days_between
from lagledger.plans.reports.digest import digest_sections
from lagledger.plans.reports.inputs import DayInputs, compute_current_inputs
from lagledger.plans.reports.standard import standard_reports
from lagledger.plans.storage.loading import STORE_FOLDER, refresh_log_store
from lagledger.sinks.scratch import Output, output_folder, short_lived_tables
from lagledger.sinks.snapshots import Snapshot
from lagledger.sinks.tables import is_in_days
from lagledger.sources import LOGS, LOOKUPS, Logs, Source, SourceError

logger = logging.getLogger(__name__)

DIGESTS_FOLDER = "digests"


class _DigestSettings(NamedTuple):
    link_base: str
    paging_clause: str
    rows_per_run: int
    fold_names: bool


def digest_backfill(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date = HISTORY_FIRST_DAY,
    last_day: date = DAY_AFTER_HISTORY,
    link_base: str = LINK_BASE,
    paging_clause: str = FIRST_PAGE_CLAUSE,
    rows_per_run: int = ROWS_PER_RUN,
    fold_names: bool = False,
    days_per_pass: int = 92,
    output: Output = None,
) -> DataFrame:
    """Backfill the daily digests for a date range and return the stored rows.

    Each digest is stored with checksums of its inputs: the day's log rows, the users and saved queries they reference,
    and the settings. A rerun with the same output builds only the days that are missing or whose inputs changed. Each
    log scan covers a batch of up to ``days_per_pass`` days, which is committed atomically. Days whose logs are past
    retention keep their existing digest. For HTML files instead of a table, see ``publish_report_archive``.
    """
    snapshot = load_digest_snapshot(output_folder(spark, output))
    settings = _DigestSettings(link_base, paging_clause, rows_per_run, fold_names)
    days = days_between(first_day, last_day)
    return _refresh_digests(
        snapshot, Logs.for_reports(spark, source), days, settings, days_per_pass
    ).read(days)


def rebuild_stale_digests(
    spark: SparkSession,
    source: Source,
    *,
    store: Output = None,
    first_day: date = HISTORY_FIRST_DAY,
    last_day: date = DAY_AFTER_HISTORY,
    link_base: str = LINK_BASE,
    paging_clause: str = FIRST_PAGE_CLAUSE,
    rows_per_run: int = ROWS_PER_RUN,
    fold_names: bool = False,
    days_per_pass: int = 92,
    output: Output = None,
) -> DataFrame:
    """Refresh the stored logs and lookups for a date range, and rebuild only the affected digests.

    ``store`` is the output folder of the jobs that load the log store, and defaults to this job's output. Staleness
    is checked against the store itself, so changes loaded by an earlier or interrupted run are also picked up. Late
    rows invalidate their own day. A new, renamed or deleted user or saved query invalidates the days that reference it.

    Returns the stored digests for the range, with a ``rebuilt`` flag for those written by this run and, for digests
    that already existed, the number of ``changed_sections``.
    """
    folder = output_folder(spark, output)
    days = days_between(first_day, last_day)
    store = folder if store is None else SharedPath(spark, store)
    Logs(spark, source).check_all_tables(LOOKUPS)
    refresh_log_store(
        spark, source, first_day=first_day, last_day=last_day, output=str(store)
    )

    before = load_digest_snapshot(folder)
    logs = Logs.for_reports(spark, str(store / STORE_FOLDER))
    settings = _DigestSettings(link_base, paging_clause, rows_per_run, fold_names)
    after = _refresh_digests(before, logs, days, settings, days_per_pass)
    rebuilt = {
        day
        for day in after.days
        if day not in before.days or before.parts[day].write != after.parts[day].write
    }
    old_digests = before.read(days) if before.version else after.read(())
    old_digests = old_digests.select("report_date", col("html").alias("old"))
    return (
        after.read(days)
        .join(old_digests, "report_date", "left")
        .select(
            *after.schema.names,
            is_in_days(col("report_date"), rebuilt).alias("rebuilt"),
            changed_sections(col("old"), col("html")).alias("changed_sections"),
        )
    )


def load_digest_snapshot(output: SharedPath) -> Snapshot:
    """Load the latest digest snapshot (``report_date``, ``report_rows``, ``html``) from an output folder."""
    return Snapshot.latest(output / DIGESTS_FOLDER, "report_date")


def changed_sections(old_html: Column, new_html: Column) -> Column:
    """Count the sections that differ between two digests. Values are escaped, so splitting on ``<h3>`` is safe."""
    change_flags = zip_with(
        split(old_html, "<h3>"), split(new_html, "<h3>"), lambda old, new: old != new
    )
    return array_size(F.filter(change_flags, lambda is_changed: is_changed))


def _refresh_digests(
    snapshot: Snapshot,
    logs: Logs,
    days: Collection[date],
    settings: _DigestSettings,
    days_per_pass: int,
) -> Snapshot:
    if days_per_pass < 1:
        raise ValueError("days_per_pass must be positive")
    expired = set().union(*map(logs.expired_days, LOGS)).intersection(days)
    if unrecoverable := expired - snapshot.days:
        raise SourceError(
            f"{max(unrecoverable)} has no digest, and its logs are past retention; start the range after it"
        )

    stored = {
        day: DayInputs(**partition.notes) for day, partition in snapshot.parts.items()
    }
    current = compute_current_inputs(logs, set(days) - expired, settings, stored)
    stale = sorted(
        day
        for day, inputs in current.items()
        if not inputs.give_same_digest(stored.get(day))
    )
    logger.info("%d of %d digests are missing or stale", len(stale), len(days))
    for offset in range(0, len(stale), days_per_pass):
        batch_days = stale[offset : offset + days_per_pass]
        with short_lived_tables(logs.spark):
            snapshot = snapshot.with_rows(
                _build_digests(logs.on_days(batch_days), settings)
            )
        snapshot = snapshot.with_notes(
            {day: current[day]._asdict() for day in batch_days}
        ).commit()

    # Update the checksums of days unaffected by a lookup change, so the next run doesn't have to recheck them.
    metadata_updates = {
        day: current[day]._asdict()
        for day in current.keys() - stale
        if current[day] != stored[day]
    }
    return (
        snapshot.with_notes(metadata_updates).commit() if metadata_updates else snapshot
    )


def _build_digests(logs: Logs, settings: _DigestSettings) -> DataFrame:
    reports = standard_reports(
        settings.paging_clause, settings.rows_per_run, settings.fold_names
    )
    return (
        digest_sections(logs, settings.link_base, reports)
        .groupBy("report_date")
        .agg(
            F.sum("report_rows").alias("report_rows"),
            concat_in_order(col("section_no"), col("html")).alias("html"),
        )
    )
