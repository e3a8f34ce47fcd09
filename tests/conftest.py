"""Shared fixtures for the Spark session and test data directories."""

import os
from functools import partialmethod

import pytest

from claimlens.session import build_session, temporary_settings
from claimlens.sources.batches import BatchTable
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A Spark session with a large UTC offset, to expose results that depend on the time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    with build_session("local[*]", settings) as session:
        session.sparkContext.setLogLevel("OFF")
        if not session.conf.get("spark.checkpoint.dir", None):
            session.sparkContext.setCheckpointDir(
                str(tmp_path_factory.mktemp("checkpoints"))
            )
        yield session


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins to simulate lookup tables too large to broadcast."""
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def frequent_merges(monkeypatch):
    """Compact stored batches two at a time, so that a short stream behaves like a long one."""
    monkeypatch.setattr(
        BatchTable, "__init__", partialmethod(BatchTable.__init__, fan_in=2)
    )


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of claim tables with about 1,000 rows."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    """Directory of claim tables with about 10,000 rows."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Directory of claim tables with many edge-case values and hot keys."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), size=700)
