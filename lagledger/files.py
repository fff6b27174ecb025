"""Paths on any file system accessible to the Spark session: local, HDFS or an object store."""

import os
import re
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from urllib.parse import unquote, urlsplit
from uuid import uuid4

from pyarrow import ArrowException
from pyarrow.fs import FileSystem, FileType, SubTreeFileSystem
from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory, accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, location: str | os.PathLike):
        self.spark = spark
        self._location = os.fspath(location)
        if not self._location:
            raise ValueError("a path must not be empty")

    @classmethod
    def from_uri(cls, spark: SparkSession, uri: str) -> "SharedPath":
        """Create a path from a percent-encoded URI, such as one returned by ``DataFrame.inputFiles``."""
        return cls(spark, unquote(uri))

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self.spark, f"{self._location.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self._location.rstrip("/").rpartition("/")[2]

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, so that equivalent paths compare equal."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toString()

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI for use with other libraries."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toUri().toASCIIString()

    def for_arrow(self) -> str:
        """Return the :meth:`uri` of an existing path using Arrow's scheme, with ViewFs mount points resolved."""
        file_system, path = self._resolve()
        return to_arrow_uri(
            self.spark, file_system.resolvePath(path).toUri().toASCIIString()
        )

    def as_pattern(self) -> str:
        """Return the path with glob characters escaped, since Spark's readers treat every path as a glob."""
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self._location)

    def in_hadoop(self):
        """Return the path as a JVM Hadoop ``Path`` object."""
        return self._hadoop_class("Path")(self._location)

    def in_arrow(self) -> SubTreeFileSystem | None:
        """Return an Arrow file system rooted at this existing directory, which can be serialized to tasks.

        Returns ``None`` if only Hadoop can open the directory.
        """
        try:
            arrow_fs, root = FileSystem.from_uri(self.for_arrow())
            return (
                SubTreeFileSystem(root, arrow_fs)
                if arrow_fs.get_file_info(root).type == FileType.Directory
                else None
            )
        except (OSError, ArrowException):
            return None

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def is_directory(self) -> bool:
        file_system, path = self._resolve()
        return file_system.getFileStatus(path).isDirectory()

    def list_names(self) -> list[str]:
        """Return the names of the directory's entries, or an empty list if it does not exist."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        return [status.getPath().getName() for status in file_system.listStatus(path)]

    def version(self) -> tuple[int, int]:
        """Return the file's size and modification time."""
        file_system, path = self._resolve()
        status = file_system.getFileStatus(path)
        return status.getLen(), status.getModificationTime()

    def total_bytes(self) -> int:
        """Return the total size of all files at or below the path, or 0 if it does not exist."""
        file_system, path = self._resolve()
        return (
            file_system.getContentSummary(path).getLength()
            if file_system.exists(path)
            else 0
        )

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def read_bytes(self) -> bytes:
        with closing(self._open()) as stream:
            return bytes(stream.readAllBytes())

    def write_text(self, text: str = "") -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        self.write_joined([content])

    def write_joined(self, parts: Iterable["bytes | SharedPath"]) -> None:
        """Create or overwrite the file with the concatenated parts, creating parent directories as needed.

        File parts are streamed rather than loaded into memory. The content is written to a temporary file and then
        renamed, so a failed write leaves the target unchanged.
        """
        with self._drafted(parts) as temp_file:
            temp_file.publish_as(self)

    def write_once(self, text: str) -> None:
        """Create a new file without exposing partial content. Raise ``FileExistsError`` if it already exists."""
        file_system, path = self._resolve()
        with self._drafted([text.encode()]) as temp_file:
            if file_system.exists(path) or not file_system.rename(
                temp_file.in_hadoop(), path
            ):
                raise FileExistsError(self._location)

    def publish_as(self, target: "SharedPath") -> None:
        """Rename a fully written temporary file to ``target``, overwriting any existing file."""
        (file_system, source_path), target_path = self._resolve(), target.in_hadoop()
        if not file_system.exists(target_path.getParent()):
            file_system.mkdirs(target_path.getParent())
        if self._hadoop_class("ChecksumFileSystem")._java_lang_class.isInstance(
            file_system
        ):
            # Local files are overwritten atomically, but the checksum sidecar file must be renamed too.
            raw_fs = file_system.getRawFileSystem()
            if not self._hadoop_class("LocalFileSystem")(raw_fs).rename(
                source_path, target_path
            ):
                raise OSError(f"{target} cannot be written")
            return
        rename_enum = self._hadoop_class("Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        self._hadoop_class("FileUtil").rename(
            file_system, source_path, target_path, options
        )

    @contextmanager
    def _drafted(self, parts: Iterable["bytes | SharedPath"]) -> Iterator["SharedPath"]:
        """Write the parts to a hidden sibling file and yield it. It is deleted on exit unless it was renamed."""
        parent_dir, separator, _ = self._location.rpartition("/")
        temp_file = SharedPath(
            self.spark, f"{parent_dir}{separator}.draft-{uuid4().hex}"
        )
        file_system, path = temp_file._resolve()
        try:
            with closing(file_system.create(path, False)) as output_stream:
                for part in parts:
                    if isinstance(part, bytes):
                        output_stream.write(part)
                    else:
                        with closing(part._open()) as input_stream:
                            input_stream.transferTo(output_stream)
            yield temp_file
        finally:
            file_system.delete(path, False)

    def _open(self):
        file_system, path = self._resolve()
        return file_system.open(path)

    def _resolve(self):
        path = self.in_hadoop()
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _hadoop_class(self, name: str):
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{name}")


class TemporaryFolder(SharedPath):
    """A randomly named temporary directory, deleted on application exit unless removed earlier."""

    def __init__(self, parent: SharedPath):
        super().__init__(parent.spark, str(parent / f"lagledger-work-{uuid4().hex}"))
        file_system, path = self._resolve()
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)

    def __enter__(self) -> "TemporaryFolder":
        return self

    def __exit__(self, *_) -> None:
        self.remove()

    def remove(self) -> None:
        file_system, path = self._resolve()
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)


def to_arrow_uri(spark: SparkSession, uri: str) -> str:
    """Convert Hadoop's ``s3a`` scheme to Arrow's ``s3``.

    The URI is unchanged if a custom endpoint is configured, because Arrow would resolve it to a different bucket.
    """
    scheme, bucket, *_ = urlsplit(uri)
    endpoint_keys = "fs.s3a.endpoint", f"fs.s3a.bucket.{bucket}.endpoint"
    if scheme != "s3a" or any(map(spark._jsc.hadoopConfiguration().get, endpoint_keys)):
        return uri
    return "s3" + uri[len(scheme) :]
