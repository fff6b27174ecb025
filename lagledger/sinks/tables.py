"""Plain Parquet tables partitioned by day, so an update only processes the affected partitions."""

import json
import re
import sys
from collections.abc import Callable, Collection
from datetime import date
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, map_from_arrays
from pyspark.sql.types import StructType

from lagledger.files import SharedPath
from lagledger.sinks.scratch import materialize

BATCHES_PER_EDITION = 32
PIECES_PER_BUNDLE = 32
# Size limit for compaction: a single task writes each bundle, and segments totaling more are already large enough.
BUNDLE_BYTES = 256 * 1024 * 1024

# Spark's directory name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def collect_distinct_days(rows: DataFrame, day_column: str) -> set[date | None]:
    """Collect the distinct dates in a column. Dates have low cardinality, so this is safe for any row count."""
    return {day for (day,) in rows.select(day_column).distinct().collect()}


def is_in_days(day: Column, days: Collection[date | None]) -> Column:
    """Return a null-safe predicate for whether ``day`` is in ``days``."""
    return coalesce(
        day.isin([value for value in days if value] or [None]),
        day.isNull() & lit(None in days),
    )


def no_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
        .limit(0)
    )


def overwrite_table(rows: DataFrame, path: SharedPath) -> DataFrame:
    """Overwrite an unpartitioned table with ``rows`` and read it back."""
    rows.write.mode("overwrite").parquet(str(path))
    return path.spark.read.schema(rows.schema).parquet(str(path))


class DatePartitionedTable:
    """A table partitioned by a date column and updated by overwriting whole partitions."""

    def __init__(self, path: SharedPath, schema: StructType | str, day_column: str):
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.day_column = day_column

    def day_path(self, day: date | None) -> SharedPath:
        return self.path / f"{self.day_column}={day or NULL_PARTITION}"

    def days(self) -> set[date]:
        """Return the dates that have a partition directory."""
        matches = (
            re.fullmatch(rf"{self.day_column}=([0-9-]+)", name)
            for name in self.path.list_names()
        )
        return {date.fromisoformat(match[1]) for match in matches if match}

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the table. If ``days`` is given, only those partitions are listed and scanned."""
        if days is None:
            paths = [self.path] if self.path.exists() else []
        else:
            paths = [
                self.day_path(day) for day in sorted(self.days().intersection(days))
            ]
        return self._read_folders(paths)

    def _read_folders(self, paths: list[SharedPath]) -> DataFrame:
        if not paths:
            return self.no_rows()
        reader = self.path.spark.read.schema(self.schema).option(
            "basePath", str(self.path)
        )
        return reader.parquet(*map(str, paths)).select(self.schema.names)

    def no_rows(self) -> DataFrame:
        return no_rows(self.path.spark, self.schema)

    def replace_days(self, rows: DataFrame, days: Collection[date | None] = ()) -> None:
        """Overwrite the partitions present in ``rows``, and truncate any others listed in ``days``.

        ``rows`` is evaluated twice if any partition in ``days`` already exists.
        """
        days_to_truncate = {day for day in days if self.day_path(day).exists()}
        if days_to_truncate:
            days_to_truncate -= collect_distinct_days(rows, self.day_column)
        self._write(rows, [self.day_column])
        for day in days_to_truncate:
            self.no_rows().drop(self.day_column).write.mode("overwrite").parquet(
                str(self.day_path(day))
            )

    def _write(self, rows: DataFrame, partition_columns: list[str]) -> None:
        # Rebalancing coalesces a small partition into one file and splits a skewed one across tasks.
        rebalanced_df = rows.select(self.schema.names).hint(
            "rebalance", self.day_column
        )
        writer = rebalanced_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(partition_columns).parquet(str(self.path))


class _Segment(NamedTuple):
    """Batches ``first`` through ``last`` of a partition: one batch at ``level`` 0, otherwise a compacted bundle."""

    level: int
    first: int
    last: int
    folder: SharedPath


class AppendTable(DatePartitionedTable):
    """An append-only table written in numbered batches, identified by a ``batch`` column.

    Each batch has its own subpartition within a day, so retries are idempotent and never create duplicates.

    Compaction is tiered: once a partition ends in ``PIECES_PER_BUNDLE`` small batches, they are copied into a single
    file (a bundle), and that many bundles are compacted in turn. The number of files per read therefore grows
    logarithmically with the batch count. Bundles are stored in a directory that plain Parquet readers ignore, and
    become visible once their ``.done`` marker is written. The original batches are never deleted.
    """

    def __init__(self, path: SharedPath, schema: str, day_column: str):
        super().__init__(path, f"{schema}, batch bigint", day_column)

    def append(self, batch: int, rows: DataFrame) -> None:
        self._write(rows.withColumn("batch", lit(batch)), [self.day_column, "batch"])
        if batch >= PIECES_PER_BUNDLE:
            for day in self.days():
                if (self.day_path(day) / f"batch={batch}").exists():
                    self._bundle_before(batch, day)

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        selected_days = sorted(
            self.days() if days is None else self.days().intersection(days)
        )
        compacted_days = [
            day for day in selected_days if (self.day_path(day) / "_bundles").exists()
        ]
        uncompacted_df = self._read_folders(
            [self.day_path(day) for day in selected_days if day not in compacted_days]
        )
        segments = [segment for day in compacted_days for segment in self._pieces(day)]
        return (
            uncompacted_df.union(self._read_pieces(segments))
            if segments
            else uncompacted_df
        )

    def read_before(self, batch: int, days: Collection[date]) -> DataFrame:
        """Read earlier batches for ``days``, ignoring any output from a failed attempt at ``batch``."""
        return self.read(days).filter(col("batch") < batch).drop("batch")

    def read_batch(self, batch: int) -> DataFrame:
        """Read a single batch, scanning only its own directories."""
        folders = (self.day_path(day) / f"batch={batch}" for day in sorted(self.days()))
        return self._read_folders(
            [folder for folder in folders if folder.exists()]
        ).drop("batch")

    def _bundle_before(self, batch: int, day: date) -> None:
        """Compact eligible segments. The current batch is excluded because a retry may overwrite it."""
        while True:
            candidates = [
                segment for segment in self._pieces(day) if segment.last < batch
            ][-PIECES_PER_BUNDLE:]
            is_tier_full = (
                len(candidates) == PIECES_PER_BUNDLE
                and len({segment.level for segment in candidates}) == 1
            )
            if (
                not is_tier_full
                or sum(segment.folder.total_bytes() for segment in candidates)
                > BUNDLE_BYTES
            ):
                return
            name = f"_bundles/{candidates[0].level + 1}-{candidates[0].first}-{candidates[-1].last}-{uuid4().hex}"
            self._read_pieces(candidates).coalesce(1).write.parquet(
                str(self.day_path(day) / name)
            )
            (self.day_path(day) / f"{name}.done").write_text()

    def _pieces(self, day: date) -> list[_Segment]:
        """Return the fewest segments that cover each batch in a partition exactly once, in batch order."""
        folder = self.day_path(day)
        candidates = []
        segments = []
        for name in folder.list_names():
            if match := re.fullmatch("batch=([0-9]+)", name):
                candidates.append(
                    _Segment(0, int(match[1]), int(match[1]), folder / name)
                )
        for name in (folder / "_bundles").list_names():
            if name.endswith(".done"):
                candidates.append(
                    _Segment(
                        *map(int, name.split("-")[:3]),
                        folder / "_bundles" / name.removesuffix(".done"),
                    )
                )
        for segment in sorted(
            candidates, key=lambda segment: (segment.first, -segment.level)
        ):
            if not segments or segment.first > segments[-1].last:
                segments.append(segment)
        return segments

    def _read_pieces(self, segments: list[_Segment]) -> DataFrame:
        batches_df = self._read_folders(
            [segment.folder for segment in segments if not segment.level]
        )
        bundle_paths = [str(segment.folder) for segment in segments if segment.level]
        return (
            batches_df.union(
                self.path.spark.read.schema(self.schema).parquet(*bundle_paths)
            )
            if bundle_paths
            else batches_df
        )


class ChangelogTable(DatePartitionedTable):
    """A table of distinct rows stored as a changelog, so each batch writes only the rows it changes.

    The ``change`` column is 1 for an insert and -1 for a retraction. Once a partition holds changes from
    ``BATCHES_PER_EDITION`` batches, the next batch compacts them into a new generation, identified by ``edition``.
    Older editions are never read again, and files from earlier batches are never rewritten.
    """

    def __init__(self, path: SharedPath, schema: str, day_column: str):
        super().__init__(
            path, f"{schema}, change bigint, edition bigint, batch bigint", day_column
        )
        self._columns = self.schema.names[:-3]

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        return self.read_before(
            sys.maxsize, self.days() if days is None else days, lambda df: df
        )

    def read_before(
        self,
        batch: int,
        days: Collection[date],
        filter_fn: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Read the state of ``days`` as of just before ``batch``. ``filter_fn`` is applied ahead of the shuffle."""
        return self._net(filter_fn(self._changes_before(batch, days))).drop("change")

    def revise(self, batch: int, old_df: DataFrame, new_df: DataFrame) -> None:
        """Retract ``old_df`` and insert ``new_df``. Rows present in both are not written."""
        signed_dfs = (
            df.select(*self._columns, lit(sign).alias("change"))
            for df, sign in ((old_df, -1), (new_df, 1))
        )
        changes_df = materialize(self._net(DataFrame.union(*signed_dfs)))
        batches_by_day = {
            day: self._batches_before(batch, day)
            for day in collect_distinct_days(changes_df, self.day_column)
        }
        editions = {
            day: batch_ids[0] if 0 < len(batch_ids) < BATCHES_PER_EDITION else batch
            for day, batch_ids in batches_by_day.items()
        }
        if editions:
            to_compact_df = self._changes_before(
                batch, [day for day, edition in editions.items() if edition == batch]
            )
            edition = map_from_arrays(
                lit(list(editions)), lit(list(editions.values()))
            )[col(self.day_column)]
            df = self._net(changes_df.union(to_compact_df)).withColumns(
                {"edition": edition, "batch": lit(batch)}
            )
            self._write(df, [self.day_column, "edition", "batch"])

    def _batches_before(self, batch: int, day: date) -> list[int]:
        """List the earlier batch IDs in a partition's latest edition. An edition's ID is that of its first batch."""

        def list_prior_ids(folder: SharedPath) -> list[int]:
            values = (
                int(name.partition("=")[2])
                for name in folder.list_names()
                if "=" in name
            )
            return sorted(value for value in values if value < batch)

        editions = list_prior_ids(self.day_path(day))
        return (
            list_prior_ids(self.day_path(day) / f"edition={editions[-1]}")
            if editions
            else []
        )

    def _changes_before(self, batch: int, days: Collection[date]) -> DataFrame:
        prior_batches = (
            (self.day_path(day), self._batches_before(batch, day)) for day in days
        )
        paths = [
            folder / f"edition={batch_ids[0]}"
            for folder, batch_ids in prior_batches
            if batch_ids
        ]
        return (
            self._read_folders(paths)
            .filter(col("batch") < batch)
            .select(*self._columns, "change")
        )

    def _net(self, changes_df: DataFrame) -> DataFrame:
        return (
            changes_df.groupBy(self._columns)
            .agg(F.sum("change").alias("change"))
            .filter(col("change") != 0)
        )


class MergedTable:
    """A table that applies each numbered delivery exactly once, even if a run fails partway through.

    Parquet has no transactions, so updated partitions are first written in full to ``staged`` and then
    published to ``table``. A failure during staging leaves the table untouched, and an interrupted publish
    is retried. ``applied`` holds a marker file per completed delivery. Concurrent writers are not
    supported.
    """

    def __init__(self, folder: SharedPath, schema: str, day_column: str):
        self.table = DatePartitionedTable(folder / "table", schema, day_column)
        self._staged = folder / "staged"
        self._applied = folder / "applied"

    def read(self) -> DataFrame:
        return self.table.read()

    def merge(
        self,
        delivery_id: int,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Union a delivery with the existing rows in the same partitions, apply ``merge_fn`` and store the result."""

        def build_update(table: DatePartitionedTable) -> tuple[DataFrame, set[date]]:
            incoming_df = materialize(rows)
            days = collect_distinct_days(incoming_df, table.day_column)
            return merge_fn(table.read(days).unionByName(incoming_df)), days

        self.apply(delivery_id, build_update)

    def apply(
        self,
        delivery_id: int,
        update_fn: Callable[[DatePartitionedTable], tuple[DataFrame, set[date]]],
    ) -> None:
        """Apply a delivery unless it was already applied. ``update_fn`` returns the arguments for ``replace_days``."""
        self._publish_staged()
        if (self._applied / str(delivery_id)).exists():
            return
        updated_df, days = update_fn(self.table)
        updated_df.to(self.table.schema).write.mode("overwrite").parquet(
            str(self._staged)
        )
        (self._staged / "_days").write_text(
            json.dumps(sorted(map(date.isoformat, days)))
        )
        (self._staged / f"_delivery_{delivery_id}").write_text()
        self._publish_staged()

    def _publish_staged(self) -> None:
        for name in self._staged.list_names():
            marker = self._applied / name.removeprefix("_delivery_")
            if name.startswith("_delivery_") and not marker.exists():
                days = [
                    date.fromisoformat(day)
                    for day in json.loads((self._staged / "_days").read_text())
                ]
                staged_df = self._staged.spark.read.schema(self.table.schema).parquet(
                    str(self._staged)
                )
                self.table.replace_days(staged_df, days)
                marker.write_text()
