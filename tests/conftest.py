"""Fixtures shared by all tests."""

import os
import sys
from pathlib import Path

import pytest

from lagledger.session import start_session
from tests.awkward import generate_edge_case_tables
from tests.examples import EXAMPLE_TABLES
from tests.support import FORCE_SHUFFLE_CONF, session_settings, write_source

JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC -Xmn400m"
    # Hadoop spawns a process for every local file it creates, and vfork is the fastest launch mechanism on Linux.
    + " -Djdk.lang.Process.launchMechanism=vfork" * (sys.platform == "linux")
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = start_session(
        "local[*]",
        {
            "spark.driver.memory": "3g",
            # The tests run thousands of tiny queries, which gain nothing from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": f"{JVM_OPTIONS} -Dderby.system.home={scratch_dir}",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
            # A half-hour UTC offset and daylight saving expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_logs(data_dir) -> Path:
    return data_dir / "sf0.001"


@pytest.fixture(scope="session")
def sample_logs(data_dir) -> Path:
    return data_dir / "sf0.01"


@pytest.fixture(scope="session")
def example_logs(tmp_path_factory) -> Path:
    return write_source(tmp_path_factory.mktemp("example"), **EXAMPLE_TABLES)


@pytest.fixture(scope="session")
def awkward_logs(tmp_path_factory) -> Path:
    return write_source(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_logs(tmp_path_factory) -> Path:
    return write_source(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def spread_out(spark):
    """Simulate large inputs by disabling broadcast joins and partition coalescing and using tiny Arrow batches."""
    with session_settings(spark, FORCE_SHUFFLE_CONF):
        yield
