"""Shared fixture: one local Spark session for all tests."""

from __future__ import annotations

import pytest
from helpers import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session()
    yield session
    session.stop()
