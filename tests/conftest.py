"""Shared Spark session and test-data locations.

Stored tables go to the session's ``spark.checkpoint.dir`` (a fresh
temporary folder only when the setting is absent) under a namespace unique
to this test run, so runs never read each other's tables.
"""

from __future__ import annotations

import os
import sys
import tempfile
import uuid
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parent))
sys.path.insert(0, str(Path(__file__).resolve().parent.parent))


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("arrearscope-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="run-")
        session.sparkContext.setCheckpointDir(folder)
    session.conf.set("arrearscope.namespace", f"tests-{uuid.uuid4().hex[:12]}")
    yield session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-")


@pytest.fixture()
def own_namespace(spark):
    """Keeps what a test trains and deploys on shared tables from all other tests."""
    before = spark.conf.get("arrearscope.namespace")
    spark.conf.set("arrearscope.namespace", f"{before}-{uuid.uuid4().hex[:8]}")
    yield
    spark.conf.set("arrearscope.namespace", before)
