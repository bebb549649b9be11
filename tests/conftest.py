"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders (required)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("backlog-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="backlog-tests-"))
    yield session


@pytest.fixture()
def scratch(spark) -> str:
    """A new folder for one test's outputs."""
    return tempfile.mkdtemp(prefix="backlog-test-")
