"""Check that sampling weights each point by its full row count while counting only a few points."""

import pytest

from claimlens.detectors import training
from claimlens.detectors.training import Settings, TrainingSet
from tests.support import row_multiset, capture_intermediate_tables

ROWS = 6000
SETTINGS = Settings(features=("amount",), logged=())


@pytest.fixture
def features(spark):
    """Return features where half the rows are unique and the rest repeat up to about 100 times."""
    return spark.range(ROWS).selectExpr(
        "double(if(id < 3000, floor(sqrt(id)), id)) AS amount"
    )


def test_sampling_does_not_materialize_all_points(features):
    training_set = TrainingSet(features, SETTINGS)
    with capture_intermediate_tables() as intermediate_tables:
        assert 50 < training_set.coreset(100, seed=1).count() < 150
    assert sum(map(len, intermediate_tables)) < 100


@pytest.mark.parametrize("draw", [TrainingSet.thinned, TrainingSet.coreset])
def test_sample_is_unchanged_when_all_points_are_counted(features, monkeypatch, draw):
    default_sample = row_multiset(draw(TrainingSet(features, SETTINGS), 200, 1))
    monkeypatch.setattr(training, "FREQUENT_HASHES", 1)
    assert default_sample == row_multiset(draw(TrainingSet(features, SETTINGS), 200, 1))
