"""Read Parquet source tables from ``<folder>/<table>.parquet``, which may be a single file or a directory."""

import os
from collections.abc import Collection
from functools import lru_cache
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lagledger.files import SharedPath
from lagledger.session import run_concurrently
from lagledger.sinks.tables import no_rows
from lagledger.sources.days import Days
from lagledger.sources.footers import Footer, read_folder_footers, read_footers
from lagledger.sources.schemas import SourceError, Table
from lagledger.sources.store import load_table_snapshot

Folder = str | os.PathLike


def table_path(folder: SharedPath, table: Table) -> SharedPath:
    """Return the path of a table in a source folder."""
    return folder / f"{table.name}.parquet"


def read_parquet(
    folder: SharedPath,
    table: Table,
    days: Days = Days(),
    for_reports: bool = False,
    tz_aware: bool = False,
) -> DataFrame:
    """Read a table's declared columns with their stored types, after validating the schemas of the files to be read.

    Log files are pruned to those whose min/max timestamps overlap ``days``. Footers store timezone-aware timestamps
    in UTC, so ``tz_aware`` widens each file's range by one day on either side.
    """
    spark = folder.spark
    path = _require_table_path(folder, table)
    footers = _list_footers(path, table)
    if not footers:
        if not (path / "_SUCCESS").exists():
            raise SourceError(
                f"{table.name} has no files at {path}; its last load may have failed"
            )
        return no_rows(spark, table.schema)

    selected_footers = [
        footer
        for footer in footers
        if None in days or days.meets(*footer.days(margin=int(tz_aware)))
    ]
    schema = check_columns(
        spark, selected_footers or [max(footers)], table, for_reports
    )
    paths = (
        [path]
        if selected_footers == footers
        else [SharedPath.from_uri(spark, footer.file) for footer in selected_footers]
    )
    return (
        spark.read.schema(schema).parquet(*map(SharedPath.as_pattern, paths))
        if paths
        else no_rows(spark, schema)
    )


class StreamingSource:
    """Reads the tables in a folder as Structured Streaming file sources."""

    def __init__(
        self, spark: SparkSession, folder: Folder, files_per_batch: int | None = None
    ):
        self._root = SharedPath(spark, folder)
        self._files_per_batch = files_per_batch
        self._checked: dict[Table, set[str]] = {}

    def read(self, table: Table) -> DataFrame:
        """Return a streaming DataFrame with the table's declared schema."""
        if load_table_snapshot(self._root, table).version:
            raise SourceError(
                f"{self._root} is a log store, in which days are replaced; follow its source instead"
            )
        path = _require_table_path(self._root, table)
        self._checked.setdefault(table, set())
        self.check_new_files()
        reader = self._root.spark.readStream.schema(table.schema)
        # By default the stream skips files that are a week older than the newest one it has seen.
        reader = reader.option("maxFileAge", "36500d")
        if self._files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self._files_per_batch)
        # The file source requires a directory or a glob, so a single file is passed as a glob.
        location = str(path) if path.is_directory() else f"{self._root}/{{{path.name}}}"
        return reader.parquet(location).select(table.schema.names)

    def check_new_files(self) -> None:
        """Raise if a newly arrived file does not match the declared schema."""
        spark = self._root.spark
        for table, validated_files in self._checked.items():
            files = (
                spark.read.schema(table.schema)
                .parquet(str(table_path(self._root, table)))
                .inputFiles()
            )
            new_files = set(files) - validated_files
            footers = (
                read_footers(spark, new_files, table)
                if len(new_files) > 1
                else list(map(Footer, new_files))
            )
            if new_files and check_columns(spark, footers, table) != table.schema:
                raise SourceError(
                    f"{table.name} has zoned times or intervals, which a stream does not convert"
                )
            validated_files |= new_files


def check_columns(
    spark: SparkSession,
    footers: Collection[Footer],
    table: Table,
    for_reports: bool = False,
) -> StructType:
    """Validate one file per distinct schema and return the read schema.

    Without this check, a missing column would silently be read as nulls.
    """
    sample_files = {
        footer.layout: footer.file for footer in sorted(footers, reverse=True)
    }
    paths = [SharedPath.from_uri(spark, file) for file in sorted(sample_files.values())]
    file_schemas = run_concurrently(
        spark,
        lambda path: _read_file_schema(spark, path.as_pattern(), path.version()),
        paths,
    )
    read_schemas = [
        table.check(schema, for_reports, f" in {path}")
        for path, schema in zip(paths, file_schemas)
    ]
    for path, read_schema in zip(paths, read_schemas):
        if read_schema != read_schemas[0]:
            raise SourceError(
                f"{table.name} has other columns in {path} than in {paths[0]}"
            )
    return read_schemas[0]


def _list_footers(path: SharedPath, table: Table) -> list[Footer]:
    """List a table's footers. For a single file the footer is not read, as there is nothing to prune."""
    if not path.is_directory():
        return [Footer(quote(str(path)))]
    listing_df = path.spark.read.format("binaryFile").load(path.as_pattern())
    files = listing_df.inputFiles()
    return (
        read_folder_footers(listing_df, path, table)
        if len(files) > 1
        else list(map(Footer, files))
    )


@lru_cache(maxsize=256)
def _read_file_schema(
    spark: SparkSession, file: str, version: tuple[int, int]
) -> StructType:
    """Read a file's schema. The result is cached per file version, because reading a footer triggers a Spark job."""
    return spark.read.parquet(file).schema


def _require_table_path(folder: SharedPath, table: Table) -> SharedPath:
    path = table_path(folder, table)
    if not path.exists():
        raise SourceError(f"{table.name} was not found at {path}")
    return path
