"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from nextwatch.session import local_session


def data_root() -> Path:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders (from TEST_DATA_DIR)."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="nextwatch-tests-")
    session = local_session("nextwatch-tests", cores=4, shuffle_partitions=4,
                            extra_conf={"spark.checkpoint.dir": f"{scratch}/checkpoints"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_root() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def small_root() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def large_root() -> str:
    return str(data_root() / "sf0.1")


@pytest.fixture(scope="session")
def odd_root() -> str:
    """Small tables with nulls, repeated rows and repeated keys (next to the sf folders)."""
    path = data_root() / "odd"
    if not path.exists():
        pytest.skip("no odd tables next to the scale folders")
    return str(path)
