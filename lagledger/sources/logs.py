"""A common interface to the five source tables, independent of the storage backend."""

from collections.abc import Callable, Collection, Iterable, Mapping
from copy import copy
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DayTimeIntervalType, StructField, StructType

from lagledger.files import SharedPath
from lagledger.functions.times import interval_micros, to_local_time
from lagledger.session import run_concurrently
from lagledger.sinks.snapshots import Day, Snapshot
from lagledger.sources import store
from lagledger.sources.database import Database
from lagledger.sources.days import Days
from lagledger.sources.folder import Folder, read_parquet, table_path
from lagledger.sources.schemas import (
    API_CALLS,
    QUERY_AUDIT,
    SAVED_QUERIES,
    SLOW_LOG,
    TABLES,
    USERS,
    SourceError,
    Table,
)


@dataclass(frozen=True)
class InZone:
    """A source whose zoned times are read as the clocks of ``zone`` showed them, for example ``Europe/Paris``."""

    source: Folder | Database | Mapping[str, DataFrame]
    zone: str


Source = Folder | Database | Mapping[str, DataFrame] | InZone


class Logs:
    """The tables of a source, each loaded lazily and validated against its declared schema.

    The source is a folder of Parquet tables, a log store, a :class:`Database`, or a mapping of table names to
    DataFrames. ``first_day`` and ``last_day`` filter the logs by start date, both inclusive. The filter is pushed down
    to a database or store; for other folders, files that cannot match are skipped. Each table in a store is pinned to
    its latest snapshot on first access.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        first_day: date | None = None,
        last_day: date | None = None,
    ):
        self.spark = spark
        self.source, self._zone = (
            (source.source, source.zone)
            if isinstance(source, InZone)
            else (source, None)
        )
        self.days = Days(first_day, last_day)
        self._for_reports = False
        self._opened: dict[str, DataFrame] = {}
        self._snapshots: dict[str, Snapshot] = {}

    @classmethod
    def for_reports(
        cls,
        spark: SparkSession,
        source: Source,
        first_day: date | None = None,
        last_day: date | None = None,
    ) -> "Logs":
        """Create logs that require only the columns used by the five reports."""
        logs = cls(spark, source, first_day, last_day)
        logs._for_reports = True
        return logs

    @classmethod
    def of_day_before(cls, spark: SparkSession, source: Source, as_of: date) -> "Logs":
        """Create report logs for the day before ``as_of``."""
        previous_day = as_of - timedelta(days=1)
        return cls.for_reports(spark, source, previous_day, previous_day)

    @property
    def query_audit(self) -> DataFrame:
        return self.read(QUERY_AUDIT)

    @property
    def api_calls(self) -> DataFrame:
        return self.read(API_CALLS)

    @property
    def slow_log(self) -> DataFrame:
        return self.read(SLOW_LOG)

    @property
    def users(self) -> DataFrame:
        return self.read(USERS)

    @property
    def saved_queries(self) -> DataFrame:
        return self.read(SAVED_QUERIES)

    def read(self, table: Table) -> DataFrame:
        """Read a table, keeping only its declared columns."""
        if table.name not in self._opened:
            self._opened[table.name] = self._as_declared(self._open(table), table)
        return self._opened[table.name]

    def read_logged(
        self, table: Table, date_predicate: Callable[[Column], Column]
    ) -> DataFrame:
        """Read the log rows whose ``logged_at`` date matches a predicate, which is pushed down for stored logs."""
        df = self._open(table)
        is_stored = store.LOGGED_DATE in df.schema
        logged_date = (
            col(store.LOGGED_DATE.name) if is_stored else col("logged_at").cast("date")
        )
        return self._as_declared(df, table, date_predicate(logged_date))

    def with_rows(self, table: Table, df: DataFrame) -> "Logs":
        """Return a copy with one table replaced by ``df``, such as a stream's latest micro-batch."""
        logs = copy(self)
        logs._opened = {**self._opened, table.name: df}
        return logs

    def on_days(self, days: Days | Collection[Day]) -> "Logs":
        """Return a copy that reads different days from the same source and snapshots."""
        logs = copy(self)
        logs.days, logs._opened = (
            days if isinstance(days, Days) else Days.among(days)
        ), {}
        return logs

    def has(self, table: Table) -> bool:
        """Return whether a table exists in the source. A database is assumed to have every table."""
        if isinstance(self.source, Folder):
            return (
                bool(self._stored(table))
                or table_path(SharedPath(self.spark, self.source), table).exists()
            )
        return isinstance(self.source, Database) or table.name in self.source

    def checksums(self, table: Table) -> dict[Day, store.Checksum]:
        """Return the checksum of each non-empty day, from metadata for a store or by scanning any other source."""
        if snapshot := self._stored(table):
            stored_checksums = store.get_stored_checksums(snapshot)
            return {
                day: stored_checksums[day]
                for day in self._stored_days(table)
                if day in stored_checksums
            }
        return store.compute_daily_checksums(self.read(table), table)

    def expired_days(self, log: Table) -> set[date]:
        """Return the days past retention, for which a store keeps only aggregates."""
        return (
            store.expired_days(snapshot) if (snapshot := self._stored(log)) else set()
        )

    def user_buckets(self, log: Table) -> store.Bucketing | None:
        """Return the bucketing of a log and the users table, or None unless both are bucketed in a store."""
        users_snapshot = self._stored(USERS)
        return (
            self.noted_skew(log, log.user_column)
            if users_snapshot and users_snapshot.buckets
            else None
        )

    def noted_skew(self, log: Table, column: str) -> store.Bucketing | None:
        """Return a log's bucket count and hot user or saved-query keys, as a bucketed store recorded them on write."""
        if not ((snapshot := self._stored(log)) and snapshot.buckets):
            return None
        return store.Bucketing(
            snapshot.buckets.count,
            store.busy_keys(snapshot, column, self._stored_days(log)),
        )

    def check_all_tables(self, tables: Iterable[Table] = TABLES) -> None:
        """Fail fast if any table is missing or malformed, rather than partway through a job's writes."""
        run_concurrently(self.spark, self.read, tables)

    def check_apart_from(self, *output_dirs: SharedPath) -> None:
        """Raise if the source is one of the output directories that a job is about to overwrite."""
        if isinstance(self.source, Folder):
            source_path = SharedPath(self.spark, self.source).qualified()
            if any(output_dir.qualified() == source_path for output_dir in output_dirs):
                raise ValueError(
                    f"the output would overwrite the source, {self.source}"
                )

    def _open(self, table: Table) -> DataFrame:
        days = self.days if table.time_column else Days()
        if isinstance(self.source, Database):
            return self.source.read(self.spark, table, days, self._for_reports)
        if isinstance(self.source, Mapping):
            if table.name not in self.source:
                raise SourceError(f"{table.name} is not among the given tables")
            return self.source[table.name]
        if snapshot := self._stored(table):
            if days.first and (
                expired := [day for day in self.expired_days(table) if day in days]
            ):
                raise SourceError(
                    f"{table.name} has only totals for {max(expired)}, which is past retention"
                )
            return snapshot.read_bucketed(self._stored_days(table))
        return read_parquet(
            SharedPath(self.spark, self.source),
            table,
            days,
            self._for_reports,
            bool(self._zone),
        )

    def _stored(self, table: Table) -> Snapshot | None:
        if not isinstance(self.source, Folder):
            return None
        if table.name not in self._snapshots:
            self._snapshots.setdefault(
                table.name,
                store.load_table_snapshot(SharedPath(self.spark, self.source), table),
            )
        return (
            self._snapshots[table.name] if self._snapshots[table.name].version else None
        )

    def _stored_days(self, table: Table) -> set[Day]:
        return {
            day
            for day in self._stored(table).days
            if day in self.days or not table.time_column
        }

    def _as_declared(
        self, df: DataFrame, table: Table, condition: Column | None = None
    ) -> DataFrame:
        schema = table.check(df.schema, self._for_reports)
        if conversions := {
            field.name: self._converted(field, table)
            for field in schema
            if field not in table.schema
        }:
            df = df.withColumns(conversions)
        df = df if condition is None else df.filter(condition)
        df = df.to(StructType([table.schema[name] for name in schema.names]))
        return self.days.rows_of(df, table.time_column) if table.time_column else df

    def _converted(self, field: StructField, table: Table) -> Column:
        if isinstance(field.dataType, DayTimeIntervalType):
            return interval_micros(col(field.name))
        if not self._zone:
            raise SourceError(
                f"{table.name}.{field.name} has a time zone; name the zone to report in"
            )
        return to_local_time(col(field.name), self._zone)
