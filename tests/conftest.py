"""Shared fixtures: one local Spark session with its own checkpoint folder."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))
sys.path.insert(0, os.path.dirname(os.path.dirname(__file__)))


@pytest.fixture(scope="session")
def spark():
    from patlink.session import build_session

    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01, sf0.1 and odd")
    work = tempfile.mkdtemp(prefix="patlink-test-")
    session = build_session("local[4]", app_name="patlink-tests", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": os.path.join(work, "shared"),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
