"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os
import time

import pytest

from rillet.session import build_session

# Collected timestamps are naive local times; pin the process to UTC.
os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoints = tmp_path_factory.mktemp("checkpoints")
    session = build_session(
        app_name="rillet-tests", master="local[4]", shuffle_partitions=8,
        conf={"spark.checkpoint.dir": str(checkpoints), "spark.default.parallelism": "4"})
    yield session
    session.stop()


def write_table(rows, schema, path: str, spark) -> None:
    """Write test rows as one Parquet table file (a folder)."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("errorifexists").parquet(path)
