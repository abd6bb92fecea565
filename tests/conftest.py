"""Shared fixtures: one local Spark session and the sample-data folders.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` samples comes
from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from patronage.session import get_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sample_dir(scale: str) -> str:
    return os.path.join(data_root(), f"sf{scale}")


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="patronage-test-ckpt-")
    session = get_session(
        "patronage-tests", master="local[4]",
        conf={"spark.sql.shuffle.partitions": "8",
              "spark.default.parallelism": "8",
              "spark.checkpoint.dir": checkpoints})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_dir("0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return sample_dir("0.01")
