"""Shared fixtures: one local Spark session with a private storage folder."""

from __future__ import annotations

import os
import tempfile

import pytest

from data_folder import data_root


@pytest.fixture(scope="session")
def spark():
    from tallyloom.session import build_session

    session = build_session("local[4]", shuffle_partitions=4, app_name="tallyloom-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tallyloom-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_folder() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def medium_folder() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_folder() -> str:
    """Small tables with NULLs, repeated rows and repeated keys."""
    folder = os.path.join(data_root(), "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-rows tables")
    return folder
