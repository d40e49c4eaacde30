"""Shared fixtures: one local session per test run, test tables from the
folder named by the TEST_DATA_DIR environment variable."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    from tooltally.session import build_session

    scratch = tempfile.mkdtemp(prefix="tooltally-test-")
    session = build_session("tooltally-tests", master="local[4]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", scratch)
        session.sparkContext.setCheckpointDir(scratch)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return data_dir("sf0.001")
