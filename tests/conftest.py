"""Shared fixtures: one local Spark session and the test data folders.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from venuescope.session import local_session


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="venuescope-test-")
    session = local_session(
        cores="*",
        shuffle_partitions=8,
        extra={"spark.checkpoint.dir": os.path.join(work, "checkpoints")},
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return data_dir("odd")


@pytest.fixture(scope="session")
def tiny_dir():
    return data_dir("sf0.001")
