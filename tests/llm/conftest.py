"""Fixtures for testing size-aware joins with both broadcast and shuffle strategies."""

import pytest


@pytest.fixture(params=["broadcast", "shuffled"])
def with_and_without_broadcasts(request, monkeypatch):
    """Run a test twice: with the default size check, and with every table treated as too large to broadcast."""
    if request.param == "shuffled":
        monkeypatch.setattr("haggle.scaling.joins._fits", lambda rows, limit: False)
