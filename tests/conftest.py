"""One local Spark session for all tests."""

from __future__ import annotations

import tempfile

import pytest

from panelcast.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "panelcast-tests",
        master="local[*]",
        shuffle_partitions=8,
        extra={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="panelcast-tests-")},
    )
    yield session
    session.stop()
