"""Shared fixtures: one local session for the whole run and the test tables.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and
``sf0.1``; the copy with nulls, repeated rows and repeated keys sits beside it
as ``odd``.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from candlewick.session import build_session


def _data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        app="candlewick-tests",
        master="local[8]",
        shuffle_partitions=8,
        extra={"spark.ui.showConsoleProgress": "false"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="candlewick-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(_data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = os.path.join(_data_dir(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd copy of the tables")
    return path


@pytest.fixture(params=["small", "odd"], scope="session")
def table_dir(request, small_dir, odd_dir) -> str:
    return small_dir if request.param == "small" else odd_dir
