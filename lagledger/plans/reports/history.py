"""Report history stored as a versioned table, with a new snapshot committed on each run."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lagledger.defaults import AS_OF
from lagledger.files import SharedPath
from lagledger.plans.reports.standard import (
    MOST_ACTIVE_USERS,
    Report,
    get_report_by_name,
)
from lagledger.sinks.scratch import Output, output_folder
from lagledger.sinks.snapshots import Snapshot
from lagledger.sources import LOGS, Logs, Source
from lagledger.sources.folder import Folder


def store_report(
    report: Report, logs: Logs, output_dir: SharedPath, limit: int | None = None
) -> DataFrame:
    """Write a report for the days in ``logs`` and return the full stored history.

    The matching date partitions are overwritten atomically, and cleared if they have no new rows. Other partitions
    are unchanged, as are those whose logs are past retention.
    """
    snapshot = Snapshot.latest(output_dir / report.name, "report_date")
    expired_days = set().union(*map(logs.expired_days, LOGS))
    days_to_overwrite = {
        day for day in snapshot.days - expired_days if day in logs.days
    }
    return (
        snapshot.without(days_to_overwrite)
        .with_rows(report.rank(logs, limit))
        .commit()
        .read()
    )


def read_report(
    spark: SparkSession, output: Folder, report_name: str, version: int | None = None
) -> DataFrame:
    """Read the latest snapshot of a report's history, or a given ``version``. Reads are isolated from later runs."""
    path = SharedPath(spark, output) / report_name
    snapshot = Snapshot.at(path, version) if version else Snapshot.latest(path)
    if not snapshot.version:
        raise FileNotFoundError(f"no report is stored at {path}")
    return snapshot.read()


def write_report(
    spark: SparkSession,
    source: Source,
    *,
    report: str = MOST_ACTIVE_USERS.name,
    as_of: date = AS_OF,
    rerun_limit: int = 3,
    output: Output = None,
) -> DataFrame:
    """Maintain a report's history as a date-partitioned table and recompute yesterday using ``rerun_limit``.

    The first run on an output backfills every day in the logs. A rerun overwrites only its own partition. Each write
    is atomic, so after an interrupted run ``read_report`` returns the table from either before or after that write.
    """
    report_spec = get_report_by_name(report)
    output_dir = output_folder(spark, output)
    if not Snapshot.latest(output_dir / report_spec.name).version:
        store_report(report_spec, Logs.for_reports(spark, source), output_dir)
    return store_report(
        report_spec, Logs.of_day_before(spark, source, as_of), output_dir, rerun_limit
    )
