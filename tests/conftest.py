"""Shared fixtures: one local Spark session and the landed test tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from returnlens.session import build_session


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table sets (``TEST_DATA_DIR``)."""
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    path = os.path.join(data_root(), name)
    if not os.path.isdir(path):
        pytest.skip(f"table set {name} not present")
    return path


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[*]",
        app_name="returnlens-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "8g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="returnlens-tests-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session
    session.stop()


@pytest.fixture
def scratch(tmp_path) -> str:
    """A fresh folder for one test's outputs."""
    return str(tmp_path)
