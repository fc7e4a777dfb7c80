"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest
from pyspark.sql import SparkSession

from tests.tables import write_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        # Retry failed tasks once to mimic task retries on a cluster.
        SparkSession.builder.master("local[*, 2]")
        .appName("wattlas-tests")
        .config("spark.driver.memory", "3g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        # Use a large UTC offset to verify that results do not depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        # AQE would otherwise coalesce tiny tables into one task, hiding partition boundary bugs.
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "2k")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(test_data_dir):
    """Realistic tables with about 600 communes."""
    return os.path.join(test_data_dir, "sf0.01")


@pytest.fixture(scope="session")
def large_dir(test_data_dir):
    """Realistic tables with about 6,000 communes, enough to evaluate estimates and models."""
    return os.path.join(test_data_dir, "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Small edge-case tables with ties, gaps, duplicates, hot keys and malformed lines."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))
