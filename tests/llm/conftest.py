"""Fixtures for the corpus tests."""

import pytest

from lanewise.operators.joins import BROADCAST_SETTING
from lanewise.operators.sequence import SKEW_THRESHOLD_SETTING


@pytest.fixture
def as_if_large(request, setting, monkeypatch):
    """Optionally disable broadcast joins, force skew handling, and shuffle fingerprints in three stages."""
    if request.param:
        setting(BROADCAST_SETTING, -1)
        setting("spark.sql.autoBroadcastJoinThreshold", -1)
        setting(SKEW_THRESHOLD_SETTING, 3)
        monkeypatch.setattr("lanewise.llm.repeats.FAN_OUT", 5)
    return request.param
