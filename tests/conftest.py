"""Shared fixtures: one local Spark session and the test feeds folders.

TEST_DATA_DIR names the folder holding the sf0.001, sf0.01 and sf0.1 feed
folders (and the ``odd`` folder of irregular rows next to them).
"""

from __future__ import annotations

import os
import tempfile

import pytest

from deskware.session import build_session


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    """Irregular copy of the feeds: NULLs, repeated rows and repeated keys."""
    path = os.path.join(os.path.dirname(data_root), "odd")
    if not os.path.isdir(path):
        path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd feeds folder next to the test data")
    return path


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="deskware-tests-", dir="/tmp")
    session = build_session(
        "local[4]",
        app_name="deskware-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "4",
            "spark.sql.warehouse.dir": f"{scratch}/warehouse",
            "spark.driver.memory": "6g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
