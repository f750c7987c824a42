"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import posixpath
import tempfile

import pytest

from tessera.session import build_session, ensure_checkpoint_dir


def data_dir(name: str) -> str:
    """A table folder under ``$TEST_DATA_DIR`` (which holds sf0.001, sf0.01, sf0.1, odd)."""
    root = os.environ["TEST_DATA_DIR"]
    return posixpath.join(root, name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", app_name="tessera-tests", shuffle_partitions=8,
                            extra={"spark.ui.showConsoleProgress": "false"})
    session.sparkContext.setLogLevel("ERROR")
    scratch = tempfile.mkdtemp(prefix="tessera-tests-")
    ensure_checkpoint_dir(session, posixpath.join(scratch, "checkpoints"))
    session.conf.set("spark.tessera.output.dir", posixpath.join(scratch, "out"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="tessera-scratch-")
