import pytest

from tierflow.llm import skew


@pytest.fixture
def as_on_a_cluster(monkeypatch, settings):
    """Disable broadcast joins and partition coalescing to exercise the large-data code paths."""
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "4",
        }
    )
