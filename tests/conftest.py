"""Shared fixtures: one local session and the folder of test tables."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import SparkSession

from social_signals.session import build_session

# Collected timestamps become naive local datetimes; tests compare them with
# UTC days and hours, so the test process runs in UTC.
os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    checkpoints = tmp_path_factory.mktemp("checkpoints")
    session = build_session("local[4]", "social_signals_tests", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(checkpoints),
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")
