import pytest

from sitetally.operators import joins
from tests.support import settings


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    """Disable broadcast joins so every join is planned as if both sides were large."""
    monkeypatch.setattr(joins, "BROADCAST_ROWS", -1)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
