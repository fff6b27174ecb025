"""Helpers for running NumPy and Arrow code over corpus partitions in chunks of a few megabytes."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from importlib.resources import files
from importlib.resources.abc import Traversable
from typing import TypeVar
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from lagledger.sinks.scratch import scratch_path

Batches = Iterator[pa.RecordBatch]
State = TypeVar("State")

# Intermediate arrays are tens of times larger than the input text, so the chunk size bounds a task's memory usage.
CHUNK_BYTES = 2 * 1024 * 1024
BATCH_BYTES = 2 * CHUNK_BYTES

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def sanitize_text(text: Column) -> Column:
    """Make text safe to pass to Python by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def select_sanitized_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, applying :func:`sanitize_text` to the text."""
    return documents.select(
        col("doc_id").cast("long").alias("doc_id"),
        sanitize_text(col("text")).alias("text"),
    )


def quoted(name: str) -> Column:
    """Return a backtick-quoted column reference, so that the name can contain special characters."""
    return col(f"`{name.replace('`', '``')}`")


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Batches],
    schema: str,
    keeps_state: bool = False,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that depends on this library.

    Workers are reused across operators, so each task first releases memory left by earlier tasks. The
    :func:`worker_state` cache is cleared unless ``keeps_state`` is set.
    """

    def process_partition(batches: Batches) -> Batches:
        if not keeps_state:
            worker_state.cache_clear()
        _release_unused_memory()
        return func(batches)

    prepare_workers(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


@lru_cache(maxsize=1)
def worker_state(kind: Callable[[str], State], definition: str) -> State:
    """Return an object cached on the worker across tasks, such as a tokenizer with its word cache."""
    return kind(definition)


def steps(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> Batches:
    """Split batches at row boundaries into non-empty chunks with about ``chunk_bytes`` of data in ``column``."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in runs(np.cumsum(sizes, dtype=np.int64) // chunk_bytes):
            yield batch.slice(start, end - start)


def runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield the start and exclusive end index of each run of consecutive equal values."""
    if len(values):
        boundaries = (np.flatnonzero(values[1:] != values[:-1]) + 1).tolist()
        yield from zip([0, *boundaries], [*boundaries, len(values)])


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the executors, so that it only needs to be installed on the driver.

    Also limits Arrow batches to ``BATCH_BYTES`` unless the session already sets a limit. Several copies of each
    batch are held off-heap, and larger batches bring no benefit here.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    if spark.sparkContext in _prepared_contexts:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for name, module in _iter_module_files(files("lagledger"), "lagledger"):
            archive.writestr(name, module.read_bytes())
    scratch_dir = scratch_path(spark, lasting=True)
    zip_path = scratch_dir / f"lagledger-{scratch_dir.name}.zip"
    zip_path.write_bytes(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path.qualified())
    _prepared_contexts.add(spark.sparkContext)


def _release_unused_memory() -> None:
    pa.default_memory_pool().release_unused()
    # The system pool is the C library's heap, which NumPy and the tokenizer allocate from.
    pa.system_memory_pool().release_unused()


def _iter_module_files(
    directory: Traversable, path: str
) -> Iterator[tuple[str, Traversable]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_module_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry
