"""Shared fixtures. TEST_DATA_DIR points to the directory containing the sf0.001, sf0.01 and sf0.1 extracts."""

import os

import pytest

from chartloom import build_session, configure
from chartloom.operators.ordered import SLICE_ROWS_SETTING
from tests.support.awkward import write_edge_case_extract


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": "4",
        "spark.driver.memory": "6g",
        # Enlarge the codegen cache so that thousands of tiny queries don't recompile the same code.
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def splitting_spark(spark):
    """Return a session that treats keys with only a few rows as hot keys and splits them into slices."""
    session = configure(spark.newSession())
    session.conf.set(SLICE_ROWS_SETTING, 4)
    return session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, small_dir, tmp_path_factory):
    return write_edge_case_extract(tmp_path_factory.mktemp("awkward"), small_dir)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")
