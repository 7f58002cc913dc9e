"""Fixtures: one local Spark session, and a fresh folder for a test's files."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from catalogmend.session import ship_package


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="catalogmend-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("catalogmend-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    ship_package(session)
    yield session
    session.stop()


@pytest.fixture
def scratch_dir():
    """A fresh folder for one test's files."""
    return tempfile.mkdtemp(prefix="catalogmend-test-")
