"""Shared fixtures: a local Spark session and the test-data folders.

The folder that holds ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

ROOT = Path(__file__).resolve().parent.parent
sys.path.insert(0, str(ROOT))
sys.path.insert(0, str(Path(__file__).resolve().parent))


@pytest.fixture(scope="session")
def spark():
    os.environ.setdefault("PYTHONPATH", str(ROOT))
    session = (
        SparkSession.builder.master("local[*]")
        .appName("reelstats-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.executorEnv.PYTHONPATH", str(ROOT))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="reelstats-test-checkpoint-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)
