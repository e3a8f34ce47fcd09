"""Tests that ECOD tail probability lookups shuffle only rare feature values."""

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose

from claimlens import schema as S
from claimlens.detectors import single
from claimlens.detectors.ecod import Ecod
from claimlens.detectors.training import Settings, TrainingSet
from tests import brute_force
from tests.support import (
    assert_same_rows,
    row_multiset,
    broadcast_threshold,
    capture_intermediate_tables,
    values,
)


def test_tail_lookups_are_deduplicated_by_rare_values(spark):
    rng = np.random.default_rng(5)
    points = rng.integers(0, 10, (4000, 2)).astype(float) ** 2
    points[:1000, 0] = np.repeat(rng.lognormal(size=100).round(6), 10)
    points[990:1090, 1] = rng.lognormal(size=100).round(6)
    settings = Settings(features=["x", "y"], logged=[])
    table = pa.table(
        {S.ROW_ID: range(len(points)), **dict(zip(settings.features, points.T))}
    )
    training_set = TrainingSet(spark.createDataFrame(table), settings)
    model = Ecod.fit(training_set, settings)
    expected_reasons = model.explain(
        training_set.table, settings.point(), settings.features
    ).toArrow()
    with broadcast_threshold(
        spark, "2k"
    ), capture_intermediate_tables() as intermediate_tables:
        scores = values(
            model.score(training_set.table, settings.point(), "score"), "score"
        )
        assert_same_rows(
            model.explain(training_set.table, settings.point(), settings.features),
            expected_reasons,
        )
    assert_allclose(scores, brute_force.ecod_scores(points, points))
    assert max(map(len, intermediate_tables)) == 99 + 100


def test_explain_scans_model_once_for_all_features(spark):
    settings = Settings(features=["x", "y", "z"], logged=[])
    df = spark.range(50).selectExpr(
        "id AS row_id", "id * id AS x", "id % 7 AS y", "id % 3 AS z"
    )
    training_set = TrainingSet(df, settings)
    model = Ecod.fit(training_set, settings)
    reasons_df = model.explain(training_set.table, settings.point(), settings.features)
    assert (
        reasons_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("Relation [feature")
        == 1
    )


@pytest.mark.parametrize("row_id", [7, None])
def test_flag_reasons_preserve_duplicate_rows_with_shared_or_null_ids(spark, row_id):
    points = (
        [(1.0, 1.0)] * 96 + [(9.0, 9.0)] * 2 + [(1.0, -5.0), (0.0, 1.0), (None, 99.0)]
    )
    df = spark.createDataFrame(
        [(row_id, *p) for p in points], "row_id long, x double, y double"
    )
    reasons_df = single.ecod_flag_reasons(df, Settings(features=["x", "y"], logged=[]))
    assert row_multiset(reasons_df, S.ROW_ID, "x", "top_feature", "tail") == {
        (row_id, 9.0, "x", "high"): 2,
        (row_id, 1.0, "y", "low"): 1,
        (row_id, 0.0, "x", "low"): 1,
    }
    assert "_claim" not in reasons_df.columns
