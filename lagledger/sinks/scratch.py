"""Scratch storage in the cluster's shared checkpoint folder, which survives executor loss."""

import logging
import os
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from lagledger.files import SharedPath, TemporaryFolder

logger = logging.getLogger(__name__)

Output = str | os.PathLike | None

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: WeakKeyDictionary[SparkContext, str] = WeakKeyDictionary()
_scoped_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)


def shared_folder(spark: SparkSession) -> SharedPath:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="lagledger-"))
        checkpoint_dir = sc.getCheckpointDir()
    return SharedPath(spark, checkpoint_dir)


def output_folder(spark: SparkSession, output: Output) -> SharedPath:
    """Return the job's output folder: ``output`` if given, otherwise a new one under the shared folder."""
    if output is not None:
        return SharedPath(spark, output)
    folder = shared_folder(spark) / f"lagledger-output-{uuid4().hex}"
    logger.info("no output folder was given; writing to %s", folder)
    return folder


def scratch_path(spark: SparkSession, lasting: bool = False) -> SharedPath:
    """Return a unique scratch path under the shared folder.

    Data written there is kept until the application ends. Inside a :func:`short_lived_tables` block, it is deleted
    when the block exits, unless ``lasting`` is set.
    """
    scoped_folder = None if lasting else _scoped_folder.get()
    return SharedPath(spark, scoped_folder or _application_folder(spark)) / uuid4().hex


def materialize(rows: DataFrame, folder: TemporaryFolder | None = None) -> DataFrame:
    """Write a DataFrame to a scratch table, kept until the application ends, and read it back.

    This avoids recomputation, truncates the lineage and survives executor loss. Parquet also allows column pruning
    and gives the planner an accurate size. If ``folder`` is given, the table is stored there and deleted with it.
    """
    spark = rows.sparkSession
    path = str(folder / uuid4().hex if folder else scratch_path(spark))
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_total(rows: DataFrame, total: Column) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return a count or sum observed during the write (0 for empty input)."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, total.alias("total")))
    return materialized_df, observation.get["total"] or 0


def checkpoint(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but preserve row order and allow arbitrary column names. About three times slower."""
    sc = rows.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(str(shared_folder(rows.sparkSession)))
    return rows.checkpoint()


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[None]:
    """Scope the tables created by :func:`materialize` to a ``with`` block, and delete them on exit."""
    with TemporaryFolder(shared_folder(spark)) as folder:
        token = _scoped_folder.set(str(folder))
        try:
            yield
        finally:
            _scoped_folder.reset(token)


def _application_folder(spark: SparkSession) -> str:
    if spark.sparkContext not in _application_folders:
        _application_folders[spark.sparkContext] = str(
            TemporaryFolder(shared_folder(spark))
        )
    return _application_folders[spark.sparkContext]
