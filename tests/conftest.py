"""Shared fixtures: one local Spark session and the test table folders.

``TEST_DATA_DIR`` names the folder holding sf0.001, sf0.01 and sf0.1 (and the
small ``odd`` copy with nulls, repeats and repeated keys).
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    from heliomap.session import build_session
    session = build_session("local[*]", "heliomap-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    # Tests set their own checkpoint folder; a cluster names a shared one.
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="heliomap-test-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_dir(), "odd")
