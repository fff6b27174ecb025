"""Read and write HTML files."""

import re
import struct
from collections.abc import Iterator, Sequence
from urllib.parse import unquote
from uuid import uuid4
from zlib import crc32

import pyarrow as pa
from pyarrow.fs import FileSelector, LocalFileSystem, SubTreeFileSystem
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    left,
    length,
    lit,
    lower,
    raise_error,
    regexp_replace,
    replace,
    sha2,
    substring_index,
    udf,
    when,
)

from lagledger.files import SharedPath, TemporaryFolder
from lagledger.operators.presentation import (
    TABLE_END,
    render_html_rows,
    render_table_header,
)
from lagledger.session import run_concurrently
from lagledger.sinks.scratch import materialize, scratch_path, short_lived_tables

_ROW_END = "</tr>"
_MAX_NAME_LENGTH = 48
_BYTES_PER_CHECKSUM = 512


def write_html_table(df: DataFrame, file: SharedPath) -> None:
    """Overwrite a file with a DataFrame of any size rendered as an HTML table, preserving row order.

    Executors render the rows to part files in scratch space. The parts are concatenated into the target only once
    all have been written, so a failure leaves the existing file unchanged.
    """
    with short_lived_tables(file.spark):
        staging_folder = scratch_path(file.spark)
        # The text writer requires a line separator, so strip the closing tag and use it as the separator.
        unclosed_rows = render_html_rows(df).select(replace("html", lit(_ROW_END)))
        unclosed_rows.write.text(
            str(staging_folder), compression="none", lineSep=_ROW_END
        )
        part_names = [
            name for name in staging_folder.list_names() if name.startswith("part-")
        ]
        part_names.sort(
            key=lambda name: [int(number) for number in re.findall("[0-9]+", name)]
        )
        file.write_joined(
            [
                render_table_header(df.columns).encode(),
                *(staging_folder / name for name in part_names),
                TABLE_END.encode(),
            ]
        )


def write_html_files(pages: DataFrame, folder: SharedPath) -> None:
    """Write each row's ``html``, which must end in a tag, as the file at its own relative ``path`` in a folder.

    The executors write the files, in a folder of drafts. Only when all are complete is each given its name, which
    overwrites an earlier file whole. No content passes through the process that runs the job. The executors also
    give the names, unless Arrow cannot open the folder: then that process does, which suits only fewer files.
    """
    validated_html = when(col("html").endswith(">"), col("html")).otherwise(
        raise_error("a page must end in a tag")
    )
    partitioned_pages = _repartition_by_path(
        pages.select("path", validated_html.alias("html"))
    )
    with TemporaryFolder(folder) as staging_folder:
        if fs := folder.in_arrow():
            with short_lived_tables(folder.spark):
                _publish_staged_files(
                    _write_staged_files(partitioned_pages, fs, staging_folder.name), fs
                )
        else:
            _write_with_hadoop(partitioned_pages, folder, staging_folder / "drafts")


def read_html_files(
    folder: SharedPath, subfolders: Sequence[str], pattern: str = "*.html"
) -> DataFrame:
    """Read the relative ``path`` and ``html`` of the files in ``subfolders``, skipping subfolders that don't exist.

    The planner may greatly underestimate the size of the result, so joins should use a hint to avoid broadcasting it.
    """
    existing_subfolders = sorted(set(subfolders).intersection(folder.list_names()))
    if existing_subfolders and (fs := folder.in_arrow()):
        files_df = _read_with_arrow(folder.spark, fs, existing_subfolders, pattern)
    else:
        reader = folder.spark.read.format("binaryFile").option(
            "pathGlobFilter", pattern
        )
        files_df = reader.load(
            [(folder / name).as_pattern() for name in existing_subfolders]
        )
    return files_df.select(
        substring_index("path", "/", -2).alias("path"),
        col("content").cast("string").alias("html"),
    )


def file_name(label: Column) -> Column:
    """Map a label, or null, to a short, unique file name that is safe on any file system, even a case-insensitive one.

    A label that is already a lowercase slug is used as is. Any other is slugified and suffixed with a dot and its hash.
    """
    slug = left(regexp_replace(lower(label), "[^a-z0-9_]+", "-"), lit(_MAX_NAME_LENGTH))
    # Spark's readers skip files whose names start with a dot or an underscore.
    safe_slug = regexp_replace(slug, "^(?![a-z0-9])", "x")
    slug_with_hash = concat(safe_slug, lit("."), left(sha2(label, 256), lit(32)))
    return when(label == safe_slug, label).otherwise(
        coalesce(slug_with_hash, lit("none.null"))
    )


def _repartition_by_path(df: DataFrame) -> DataFrame:
    """Repartition by path with a fixed partition count, as Spark sizes by bytes but the cost depends on file count."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "path"
    )


def _write_staged_files(
    pages: DataFrame, fs: SubTreeFileSystem, staging_folder: str
) -> DataFrame:
    """Write all pages under ``staging_folder``, and return each staged path (``draft``) with its final ``path``."""
    is_local = isinstance(fs.base_fs, LocalFileSystem)

    # Functions that run in tasks must not reference this library, which may not be installed on the executors.
    def iter_output_files(path: str, html: bytes) -> Iterator[tuple[str, bytes]]:
        yield path, html
        # Local files written by Hadoop have a .crc sidecar, and Hadoop refuses to read them if it is stale.
        if (
            is_local
            and fs.get_file_info(
                crc_path := re.sub("[^/]+$", r".\g<0>.crc", path)
            ).is_file
        ):
            checksums = [
                crc32(html[offset : offset + _BYTES_PER_CHECKSUM])
                for offset in range(0, len(html), _BYTES_PER_CHECKSUM)
            ]
            yield crc_path, b"crc\0" + struct.pack(
                f">I{len(checksums)}I", _BYTES_PER_CHECKSUM, *checksums
            )

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Use a unique folder so that two attempts of the same task never share a staged file.
            batch_folder = f"{staging_folder}/{uuid4().hex}"
            staged_files = []
            fs.create_dir(batch_folder, recursive=False)
            for page_path, html in zip(batch["path"], batch["html"]):
                for path, content in iter_output_files(page_path.as_py(), html.as_py()):
                    with fs.open_output_stream(
                        staged_path := f"{batch_folder}/{len(staged_files)}"
                    ) as stream:
                        stream.write(content)
                    staged_files.append({"draft": staged_path, "path": path})
            yield pa.RecordBatch.from_pylist(staged_files)

    # Rows with the same path are concatenated into one file, matching Spark's text writer.
    encoded_pages = pages.groupBy("path").agg(
        array_join(collect_list("html"), "").cast("binary").alias("html")
    )
    return materialize(
        encoded_pages.mapInArrow(write_batches, "draft string, path string")
    )


def _publish_staged_files(staged_files: DataFrame, fs: SubTreeFileSystem) -> None:
    def publish_partition(rows: Iterator[Row]) -> None:
        created_folders = {""}
        for staged_path, path in rows:
            if (parent := path.rpartition("/")[0]) not in created_folders:
                fs.create_dir(parent)
                created_folders.add(parent)
            try:
                fs.move(staged_path, path)
            except OSError:
                # A previous task attempt may have already moved the file.
                if (
                    fs.get_file_info(staged_path).is_file
                    or not fs.get_file_info(path).is_file
                ):
                    raise

    staged_files.foreachPartition(publish_partition)


def _write_with_hadoop(
    pages: DataFrame, folder: SharedPath, staging_folder: SharedPath
) -> None:
    # The text writer requires a line separator, so strip the final ">" and use it as the separator.
    unclosed_pages = pages.select("path", left("html", length("html") - 1))
    unclosed_pages.write.partitionBy("path").text(
        str(staging_folder), compression="none", lineSep=">"
    )

    def publish_partition(partition: str) -> None:
        (part_name,) = (
            name
            for name in (staging_folder / partition).list_names()
            if name.startswith("part-")
        )
        (staging_folder / partition / part_name).publish_as(
            folder / unquote(partition.removeprefix("path="))
        )

    run_concurrently(
        folder.spark,
        publish_partition,
        [name for name in staging_folder.list_names() if name.startswith("path=")],
    )


def _read_with_arrow(
    spark: SparkSession, fs: SubTreeFileSystem, subfolders: list[str], pattern: str
) -> DataFrame:
    """Return each file's ``path`` and ``content``. Executors list the files and open them only if the content is used."""

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for subfolder in (
            name for batch in batches for name in batch["subfolder"].to_pylist()
        ):
            # Skip empty and hidden files, matching Spark's readers.
            names = (
                info.base_name
                for info in fs.get_file_info(FileSelector(subfolder))
                if info.is_file and info.size
            )
            paths = [
                f"{subfolder}/{name}"
                for name in names
                if not name.startswith((".", "_"))
            ]
            yield pa.record_batch({"path": pa.array(paths, pa.string())})

    # Use a non-Arrow UDF, as the content for a full Arrow batch of paths might not fit in task memory.
    @udf("binary", useArrow=False)
    def read_content(path: str) -> bytes:
        with fs.open_input_file(path) as stream:
            return stream.read()

    name_regex = (
        getattr(spark._jvm, "org.apache.hadoop.fs.GlobPattern")
        .compile(pattern)
        .pattern()
    )
    all_paths = spark.createDataFrame(pa.table({"subfolder": subfolders})).mapInArrow(
        list_files, "path string"
    )
    matching_paths = all_paths.filter(
        substring_index("path", "/", -1).rlike(rf"(?s)\A(?:{name_regex})\z")
    )
    return _repartition_by_path(matching_paths).withColumn(
        "content", read_content("path")
    )
