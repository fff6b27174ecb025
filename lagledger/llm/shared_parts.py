"""A partitioned table in the shared folder, from which tasks read partitions on demand.

Use it when a lookup table is too large to broadcast and the other side of the join is too large to shuffle.
"""

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from lagledger.sinks.scratch import scratch_path, shared_folder


class SharedPartitions:
    """A stored table partitioned by the integer column ``part``. Instances are lightweight handles to send to tasks."""

    def __init__(self, rows: DataFrame):
        spark = rows.sparkSession
        output_dir = scratch_path(spark)
        # If only Hadoop can access the file system, Spark copies the table to every current and future executor's disk.
        if needs_local_copy := not _arrow_can_open(shared_folder(spark).for_arrow()):
            output_dir = scratch_path(spark, lasting=True)
        rows.write.partitionBy("part").parquet(str(output_dir))
        if needs_local_copy:
            spark.sparkContext.addFile(output_dir.uri(), recursive=True)
        self._name = output_dir.name
        self._uri = None if needs_local_copy else output_dir.for_arrow()

    def fetch(self, part: int) -> pa.Table | None:
        """Read one partition without its ``part`` column, or return ``None`` if it is empty."""
        fs, root = (
            FileSystem.from_uri(self._uri)
            if self._uri
            else (LocalFileSystem(), SparkFiles.get(self._name))
        )
        entries = fs.get_file_info(
            FileSelector(f"{root}/part={part}", allow_not_found=True)
        )
        paths = sorted(
            entry.path for entry in entries if entry.base_name.startswith("part-")
        )
        if paths:
            return pa.concat_tables(
                pq.ParquetFile(path, filesystem=fs).read(use_threads=False)
                for path in paths
            )
        if not _is_directory(fs, root):
            raise FileNotFoundError(
                f"{root} is not in a folder that every executor can reach"
            )
        return None


def _arrow_can_open(uri: str) -> bool:
    try:
        return _is_directory(*FileSystem.from_uri(uri))
    except (OSError, pa.ArrowException):
        return False


def _is_directory(fs: FileSystem, path: str) -> bool:
    return fs.get_file_info(path).type == FileType.Directory
