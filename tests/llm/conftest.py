"""Fixtures for the corpus tests."""

import pytest

from tierwise.llm.support import steps


@pytest.fixture
def without_broadcasts(monkeypatch, many_tasks):
    """Force small inputs to use the join strategies for tables too large to broadcast."""
    monkeypatch.setattr(steps, "BROADCAST_BYTES", -1)
