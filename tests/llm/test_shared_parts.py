"""Test that partitions are read directly from shared storage, including through a Hadoop ViewFS path."""

from pathlib import Path

from pyspark import SparkFiles

from lagledger.files import SharedPath
from lagledger.llm import shared_parts
from lagledger.sinks import scratch
from tests.support import mount_viewfs


def test_shared_folder_on_viewfs_is_not_copied_to_executors(
    spark, tmp_path, monkeypatch
):
    viewfs_path = SharedPath(spark, mount_viewfs(spark, tmp_path))
    for module in (scratch, shared_parts):
        monkeypatch.setattr(module, "shared_folder", lambda session: viewfs_path)
    spark_files_before = set(Path(SparkFiles.getRootDirectory()).iterdir())
    with scratch.short_lived_tables(spark):
        partitions = shared_parts.SharedPartitions(
            spark.range(6).selectExpr("id", "id % 2 AS part")
        )
        assert len(list(tmp_path.glob("*/*/part=*"))) == 2
        assert sorted(partitions.fetch(1)["id"].to_pylist()) == [1, 3, 5]
        assert partitions.fetch(2) is None
    assert set(Path(SparkFiles.getRootDirectory()).iterdir()) == spark_files_before
