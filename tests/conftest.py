"""Shared Spark session for the test suite (local mode, small partitions)."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def spark():
    from cohortlens.session import build_session, checkpoint_dir

    session = build_session(
        master="local[4]", app_name="cohortlens-tests", shuffle_partitions=4,
        extra_conf={"spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    # use the configured checkpoint folder; a private one only when unset
    checkpoint_dir(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="cl-test-")
