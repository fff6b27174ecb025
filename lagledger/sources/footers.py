"""Parquet footer metadata: each file's schema fingerprint and min/max timestamps.

The fingerprints let schema validation check just one file per distinct schema. The timestamps form a zone map: Spark
does not skip row groups for TIMESTAMP_NTZ filters, so files outside the requested days are pruned before the scan.

Footers are cached in a manifest in the shared folder, keyed by file name, size and modification time, so later runs
open only new or changed files. Like Spark's own file listing, the manifest has one small row per file.
"""

from collections.abc import Collection, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from hashlib import sha256
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, unix_micros

from lagledger.files import SharedPath
from lagledger.functions.times import DAY, MILLISECOND
from lagledger.sinks.scratch import shared_folder
from lagledger.sources.schemas import SourceError, Table

MAX_CONCURRENT_FOOTER_READS = 32

_EPOCH = date(1970, 1, 1)
# Ticks per day, keyed by the prefix of the Parquet time unit.
_TICKS_PER_DAY = {"milli": DAY // MILLISECOND, "micro": DAY}
_FOOTER_SCHEMA = (
    "file string, layout string, time_type string, first_time long, last_time long"
)


class Footer(NamedTuple):
    """A file's footer metadata. ``layout`` is its schema fingerprint. The time fields are null if unknown."""

    file: str
    layout: str | None = None
    time_type: str | None = None
    first_time: int | None = None
    last_time: int | None = None

    def days(self, margin: int = 0) -> tuple[date, date]:
        """Return the range of possible start dates for the file's rows, widened by ``margin`` days on either side."""
        ticks_per_day = [
            count
            for unit, count in _TICKS_PER_DAY.items()
            if unit in (self.time_type or "").lower()
        ]
        if not ticks_per_day or self.first_time is None:
            return date.min, date.max
        return _epoch_day_to_date(
            self.first_time // ticks_per_day[0] - margin
        ), _epoch_day_to_date(self.last_time // ticks_per_day[0] + margin)


def read_folder_footers(
    listing_df: DataFrame, folder: SharedPath, table: Table
) -> list[Footer]:
    """Return the footers of the files in a folder's ``binaryFile`` listing, and update the folder's manifest."""
    spark = folder.spark
    versions_df = listing_df.select(
        "_metadata.file_path", concat_ws(":", "length", unix_micros("modificationTime"))
    )
    file_versions = dict(
        _arrow_to_tuples(
            versions_df.coalesce(spark.sparkContext.defaultParallelism).toArrow()
        )
    )

    manifest_path = (
        shared_folder(spark)
        / f"lagledger-footers/{sha256(folder.qualified().encode()).hexdigest()}.parquet"
    )
    cached_footers = [
        Footer(file, *rest)
        for version, file, *rest in _read_manifest_entries(manifest_path)
        if file_versions.get(file) == version
    ]
    if not (
        uncached_files := file_versions.keys()
        - {footer.file for footer in cached_footers}
    ):
        return cached_footers

    footers = cached_footers + read_footers(spark, uncached_files, table)
    buffer = pa.BufferOutputStream()
    pq.write_table(
        pa.Table.from_pylist(
            [
                {"version": file_versions[footer.file], **footer._asdict()}
                for footer in footers
            ]
        ),
        buffer,
    )
    manifest_path.write_bytes(buffer.getvalue().to_pybytes())
    return footers


def read_footers(
    spark: SparkSession, files: Collection[str], table: Table
) -> list[Footer]:
    """Read footers in a single Spark job, using Arrow on the executors.

    Directories are first resolved through Hadoop, so ViewFS and S3 paths also work. If only Hadoop supports the file
    system or has the credentials, this falls back to concurrent reads through Hadoop.
    """
    footers = _read_with_arrow(spark, files, table.time_column)
    fallback_footers = _read_with_hadoop(
        spark, [footer.file for footer in footers if not footer.layout], table
    )
    return [footer for footer in footers if footer.layout] + fallback_footers


def _read_manifest_entries(manifest_path: SharedPath) -> list[tuple]:
    """Read a manifest's entries. It is only a cache, so a missing or corrupt manifest is treated as empty."""
    try:
        return _arrow_to_tuples(
            pq.read_table(pa.BufferReader(manifest_path.read_bytes()))
        )
    except (Py4JJavaError, pa.ArrowException):
        return []


def _read_with_arrow(
    spark: SparkSession, files: Collection[str], time_column: str | None
) -> list[Footer]:
    schema = pa.schema(zip(Footer._fields, [pa.string()] * 3 + [pa.int64()] * 2))

    # These closures must not reference this library, which may not be installed on the executors.
    def parse_footer(file: str, address: str) -> dict:
        try:
            footer = pq.read_metadata(address)
        except (OSError, pa.ArrowException):
            return {"file": file}
        columns = [
            (column.path.lower(), column.physical_type, str(column.logical_type))
            for column in footer.schema
        ]
        record = {"file": file, "layout": sha256(repr(columns).encode()).hexdigest()}
        for column_index, (name, physical_type, time_type) in enumerate(columns):
            if (name, physical_type) == (time_column, "INT64"):
                row_group_stats = [
                    footer.row_group(i).column(column_index).statistics
                    for i in range(footer.num_row_groups)
                ]
                if row_group_stats and all(
                    stats and stats.has_min_max for stats in row_group_stats
                ):
                    min_time = min(stats.min_raw for stats in row_group_stats)
                    max_time = max(stats.max_raw for stats in row_group_stats)
                    record |= {
                        "time_type": time_type,
                        "first_time": min_time,
                        "last_time": max_time,
                    }
        return record

    def parse_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [parse_footer(**row) for row in batch.to_pylist()], schema
            )

    files_df = spark.createDataFrame(
        pa.table({"file": list(files), "address": _resolve_arrow_uris(spark, files)})
    )
    return [
        Footer(*row)
        for row in _arrow_to_tuples(
            files_df.mapInArrow(parse_footers, _FOOTER_SCHEMA).toArrow()
        )
    ]


def _resolve_arrow_uris(spark: SparkSession, files: Collection[str]) -> list[str]:
    """Resolve each file to an Arrow-compatible URI, with one Hadoop lookup per directory."""
    split_paths = [file.rsplit("/", 1) for file in files]
    folder_uris = {
        folder: SharedPath.from_uri(spark, folder).for_arrow()
        for folder in {folder for folder, _ in split_paths}
    }
    return [
        f"{folder_uris[folder].rstrip('/')}/{quote(unquote(name))}"
        for folder, name in split_paths
    ]


def _read_with_hadoop(
    spark: SparkSession, files: Collection[str], table: Table
) -> list[Footer]:
    # Py4J calls are expensive, so anything shared across files is looked up only once.
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_path_cls = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    read_footer = getattr(
        spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader"
    ).readFooter
    time_columns: dict[str, list[tuple[int, str]]] = {}

    def parse_footer(file: str) -> Footer:
        try:
            footer = read_footer(hadoop_conf, hadoop_path_cls(unquote(file)))
        except Py4JJavaError as error:
            raise SourceError(
                f"{table.name} cannot be read from {file}: {error.java_exception.toString()}"
            ) from error
        schema = footer.getFileMetaData().getSchema()
        fingerprint = sha256(schema.toString().encode()).hexdigest()
        if fingerprint not in time_columns:
            time_columns[fingerprint] = [
                (
                    column_index,
                    str(column.getPrimitiveType().getLogicalTypeAnnotation()),
                )
                for column_index, column in enumerate(schema.getColumns())
                if (".".join(column.getPath()).lower(), column.getType().name())
                == (table.time_column, "INT64")
            ]
        for column_index, time_type in time_columns[fingerprint]:
            row_groups = footer.getBlocks()
            row_group_stats = [
                row_groups.get(i).getColumns().get(column_index).getStatistics()
                for i in range(row_groups.size())
            ]
            if row_group_stats and all(
                stats.hasNonNullValue() for stats in row_group_stats
            ):
                min_time = min(stats.getMin() for stats in row_group_stats)
                max_time = max(stats.getMax() for stats in row_group_stats)
                return Footer(file, fingerprint, time_type, min_time, max_time)
        return Footer(file, fingerprint)

    with ThreadPoolExecutor(MAX_CONCURRENT_FOOTER_READS) as pool:
        return list(pool.map(parse_footer, files))


def _arrow_to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _epoch_day_to_date(epoch_day: int) -> date:
    return date.fromordinal(
        min(max(_EPOCH.toordinal() + epoch_day, 1), date.max.toordinal())
    )
