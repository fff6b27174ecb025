"""Versioned tables with atomic commits and snapshot isolation for readers.

Each write goes to a new ``write=<version>-<random>`` directory, partitioned by day. The data becomes visible when the
commit file ``_commits/<version>.json`` is created, which maps each partition to a write. A run that fails before
committing leaves the table unchanged. Files are never modified or deleted, so in-flight reads can finish, and earlier
versions stay readable until the table's owner removes their directories.
"""

import json
import re
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import date
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StringType, StructField, StructType

from lagledger.files import SharedPath
from lagledger.sinks.tables import NULL_PARTITION, no_rows

# ``None`` is the partition key for rows with a null date, and for all rows of an unpartitioned table.
Day = date | None

_WRITE_ID_FIELD = StructField("write", StringType())


class ConflictError(Exception):
    """Raised when a concurrent run has committed to a table since this run read it."""


class BucketSpec(NamedTuple):
    """Hash bucketing on ``column`` into ``count`` buckets. Identically bucketed tables join without a shuffle."""

    column: str
    count: int


class PartitionEntry(NamedTuple):
    """Metadata for a date partition: its ``write`` ID, if it has rows, and its size, columns and custom ``notes``."""

    write: str | None
    n_bytes: int
    columns: list[str]
    notes: Mapping[str, Any]


@dataclass(frozen=True)
class Snapshot:
    """The state of a table at a given ``version``, which is 0 before the first commit.

    The ``with*`` methods return an uncommitted snapshot of the next version. It can be read immediately, but is not
    visible to other readers until :meth:`commit`.
    """

    path: SharedPath
    day_column: str | None = None
    version: int = 0
    all_columns: StructType = field(default_factory=StructType)
    buckets: BucketSpec | None = None
    parts: Mapping[Day, PartitionEntry] = field(default_factory=dict)

    @classmethod
    def latest(cls, path: SharedPath, day_column: str | None = None) -> "Snapshot":
        """Load the latest snapshot, or return an empty one partitioned by ``day_column`` if there are no commits."""
        matches = (
            re.fullmatch(r"([0-9]+)\.json", name)
            for name in (path / "_commits").list_names()
        )
        version = max((int(match[1]) for match in matches if match), default=0)
        return cls.at(path, version) if version else cls(path, day_column)

    @classmethod
    def at(cls, path: SharedPath, version: int) -> "Snapshot":
        """Load the snapshot at ``version``. Versions start at 1."""
        metadata = json.loads(_commit_path(path, version).read_text())
        partitions = {
            date.fromisoformat(day) if day else None: PartitionEntry(**entry)
            for day, entry in metadata["parts"].items()
        }
        buckets = metadata["buckets"] and BucketSpec(*metadata["buckets"])
        return cls(
            path,
            metadata["day_column"],
            version,
            StructType.fromJson(metadata["schema"]),
            buckets,
            partitions,
        )

    @property
    def days(self) -> set[Day]:
        """The dates of the non-empty partitions."""
        return {day for day, entry in self.parts.items() if entry.write}

    @property
    def schema(self) -> StructType:
        """The columns common to all partitions, so the table has one schema even if some have extra columns."""
        column_sets = {frozenset(self.parts[day].columns) for day in self.days}
        return StructType(
            [
                column
                for column in self.all_columns
                if all(column.name in names for names in column_sets)
            ]
        )

    def folder(self, day: Day) -> SharedPath:
        """Return the partition directory for ``day``."""
        return self.path / self._folder_name(self.parts[day].write, day)

    def is_intact(self, day: Day) -> bool:
        """Return whether a partition's files still add up to its recorded size."""
        return self.folder(day).total_bytes() == self.parts[day].n_bytes

    def read(self, days: Collection[Day] | None = None) -> DataFrame:
        """Read the table. If ``days`` is given, only those partitions are listed and scanned."""
        spark, schema = self.path.spark, self.schema
        if not (selected_days := self._chosen(days)):
            return no_rows(spark, schema)
        reader = spark.read.schema(StructType([*schema, _WRITE_ID_FIELD])).option(
            "basePath", str(self.path)
        )
        return reader.parquet(
            *(self.folder(day).as_pattern() for day in selected_days)
        ).select(schema.names)

    def read_bucketed(self, days: Collection[Day] | None = None) -> DataFrame:
        """Like :meth:`read`, but expose any bucketing to the planner. The partition column may be dropped."""
        if not (self.buckets and (selected_days := self._chosen(days))):
            return self.read(days)
        if missing_days := [
            day for day in selected_days if not self.folder(day).exists()
        ]:
            raise FileNotFoundError(str(self.folder(missing_days[0])))
        spark, (bucket_column, n_buckets) = self.path.spark, self.buckets
        data_schema = StructType(
            [column for column in self.schema if column.name != self.day_column]
        )
        folders = ",".join(
            self._folder_name(self.parts[day].write, day) for day in selected_days
        )
        pattern = (
            f"{SharedPath(spark, self.path.qualified()).as_pattern()}/{{{folders}}}"
        )
        location = re.sub(r"['\\]", r"\\\g<0>", pattern)
        with _temporary_table_name(spark) as table_name:
            storage_clause = f"USING parquet CLUSTERED BY (`{bucket_column}`) INTO {n_buckets} BUCKETS"
            spark.sql(
                f"CREATE TABLE {table_name} ({data_schema.toNullable().toDDL()}) {storage_clause} LOCATION '{location}'"
            )
            return spark.table(table_name)

    def with_rows(self, df: DataFrame) -> "Snapshot":
        """Write ``df``, replacing the partitions it contains, or the whole table if it is unpartitioned."""
        write_id = f"{self.version + 1:06}-{uuid4().hex[:12]}"
        self._write(df, self.path / f"{_WRITE_ID_FIELD.name}={write_id}")
        sizes = {
            day: (self.path / self._folder_name(write_id, day)).total_bytes()
            for day in self._days_of(write_id)
        }
        new_entries = {
            day: PartitionEntry(write_id, n_bytes, df.columns, {})
            for day, n_bytes in sizes.items()
        }
        all_columns = StructType(
            [
                *df.schema,
                *(
                    column
                    for column in self.all_columns
                    if column.name not in df.columns
                ),
            ]
        )
        return replace(
            self, all_columns=all_columns, parts={**self.parts, **new_entries}
        )

    def with_notes(self, notes: Mapping[Day, Mapping[str, Any]]) -> "Snapshot":
        """Merge JSON-serializable ``notes`` into the partition metadata. Overwriting a partition clears its notes."""
        updated_entries = {
            day: self.parts[day]._replace(notes={**self.parts[day].notes, **updates})
            for day, updates in notes.items()
        }
        return replace(self, parts={**self.parts, **updated_entries})

    def with_buckets(self, buckets: BucketSpec | None) -> "Snapshot":
        """Set the bucket spec for future writes. It can only change while the table is empty."""
        if self.days and buckets != self.buckets:
            raise ValueError(
                f"the buckets of {self.path} can change only when all of it is written again"
            )
        return replace(self, buckets=buckets)

    def without(self, days: Collection[Day]) -> "Snapshot":
        """Drop the given partitions from the snapshot."""
        return replace(
            self,
            parts={day: entry for day, entry in self.parts.items() if day not in days},
        )

    def without_rows(self, days: Collection[Day]) -> "Snapshot":
        """Mark the given partitions as empty, keeping their notes."""
        empty_entries = {
            day: self.parts[day]._replace(write=None, n_bytes=0) for day in days
        }
        return replace(self, parts={**self.parts, **empty_entries})

    def commit(self) -> "Snapshot":
        """Commit this snapshot as the next version. Raise :class:`ConflictError` if that version already exists."""
        metadata = {
            "day_column": self.day_column,
            "schema": self.all_columns.jsonValue(),
            "buckets": self.buckets,
            "parts": {
                str(day or ""): entry._asdict() for day, entry in self.parts.items()
            },
        }
        try:
            _commit_path(self.path, self.version + 1).write_once(
                json.dumps(metadata, sort_keys=True)
            )
        except FileExistsError as error:
            raise ConflictError(
                f"{self.path} was changed by another run; start this one again"
            ) from error
        return replace(self, version=self.version + 1)

    def unused_folders(self) -> list[SharedPath]:
        """List directories unreferenced by this or any later version: overwritten partitions and abandoned writes."""
        referenced = {(entry.write, day) for day, entry in self.parts.items()}
        unused_paths = []
        for name in sorted(self.path.list_names()):
            if (
                match := re.fullmatch(rf"{_WRITE_ID_FIELD.name}=(([0-9]+)-\w+)", name)
            ) and int(match[2]) <= self.version:
                write_id, days = match[1], self._days_of(match[1])
                stale_paths = [
                    self.path / self._folder_name(write_id, day)
                    for day in days
                    if (write_id, day) not in referenced
                ]
                unused_paths += (
                    stale_paths if len(stale_paths) < len(days) else [self.path / name]
                )
        return unused_paths

    def _chosen(self, days: Collection[Day] | None) -> list[Day]:
        return sorted(
            self.days if days is None else self.days.intersection(days), key=str
        )

    def _folder_name(self, write_id: str, day: Day) -> str:
        return f"{_WRITE_ID_FIELD.name}={write_id}" + (
            f"/{self.day_column}={day or NULL_PARTITION}" if self.day_column else ""
        )

    def _days_of(self, write_id: str) -> list[Day]:
        if not self.day_column:
            return [None]
        names = sorted((self.path / f"{_WRITE_ID_FIELD.name}={write_id}").list_names())
        values = (
            name.partition("=")[2]
            for name in names
            if name.startswith(f"{self.day_column}=")
        )
        return [
            None if value == NULL_PARTITION else date.fromisoformat(value)
            for value in values
        ]

    def _write(self, df: DataFrame, folder: SharedPath) -> None:
        # Rebalancing coalesces a small partition or bucket into one file and splits a skewed one across tasks.
        partition_columns = [self.day_column] if self.day_column else []
        if not self.buckets:
            (
                df.hint("rebalance", *partition_columns) if partition_columns else df
            ).write.partitionBy(partition_columns).parquet(str(folder))
            return
        bucket_column, n_buckets = self.buckets
        bucketed_df = df.withColumn(
            "_bucket", pmod(F.hash(bucket_column), lit(n_buckets))
        )
        writer = (
            bucketed_df.hint("rebalance", *partition_columns, "_bucket")
            .drop("_bucket")
            .write.partitionBy(partition_columns)
        )
        with _temporary_table_name(df.sparkSession) as table_name:
            path_options = {"path": folder.qualified(), "__globPaths__": False}
            writer.bucketBy(n_buckets, bucket_column).sortBy(bucket_column).saveAsTable(
                table_name, "parquet", **path_options
            )


def _commit_path(table_path: SharedPath, version: int) -> SharedPath:
    return table_path / f"_commits/{version:06}.json"


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table, and drop the table on exit, keeping its files.

    Spark only supports bucketing for tables registered in its catalog.
    """
    name = f"lagledger_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
