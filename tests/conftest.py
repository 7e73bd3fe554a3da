"""Shared fixtures: one local Spark session and the test extracts folder."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir(scale: str = "sf0.001") -> str:
    """A folder of test extracts under TEST_DATA_DIR (no default: the variable must be set)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="crmhouse-tests-")
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("crmhouse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
    )
    session = builder.getOrCreate()
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def tmp_root():
    return tempfile.mkdtemp(prefix="crmhouse-wh-")


@pytest.fixture(scope="session")
def small_build(spark, tmp_root):
    """The warehouse built once from the smallest extracts."""
    from crmhouse.jobs.warehouse import ensure_warehouse

    return ensure_warehouse(spark, data_dir("sf0.001"), root=os.path.join(tmp_root, "small"))
