"""Tests for detector accuracy, reproducibility and handling of degenerate input."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from numpy.testing import assert_allclose

from claimlens import schema as S
from claimlens.detectors import compact_ecod, kmeans, single, training
from claimlens.detectors.cblof import count_large_clusters
from claimlens.detectors.ecod import Ecod
from claimlens.detectors.ensemble import fit_ensemble, model_agreement, score_claims
from claimlens.detectors.ocsvm import OneClassSvm
from claimlens.detectors.storage import load_ensemble, save_ensemble
from claimlens.detectors.training import Settings, TrainingSet
from claimlens.queries.features_sql import LABELLED_FEATURES
from claimlens.scratch import materialize
from claimlens.session import temporary_settings
from tests import brute_force
from tests.support import assert_same_rows, count_shuffled_rows, run_sql, values

SINGLE_FEATURE_SETTINGS = Settings(features=["x"], logged=[])


def line(spark, xs):
    """Create a claims DataFrame with the single feature ``x``."""
    return spark.createDataFrame(
        pa.table({S.ROW_ID: range(len(xs)), "x": pa.array(xs, "double")})
    )


def complete_rows(scored) -> pd.DataFrame:
    return scored.toArrow().to_pandas().dropna(subset=list(S.FEATURES))


def outlier_recall(scores, exact_scores) -> float:
    return brute_force.flag_outliers(scores)[
        brute_force.flag_outliers(exact_scores)
    ].mean()


@pytest.fixture(scope="module")
def features(spark, sample_dir):
    return spark.createDataFrame(run_sql(LABELLED_FEATURES, sample_dir))


@pytest.fixture(scope="module")
def fitted(features):
    return fit_ensemble(features)


@pytest.fixture(scope="module", params=["ordinary claims", "a third are copies"])
def scored(request, spark, fitted, awkward_dir):
    if request.param == "ordinary claims":
        return complete_rows(fitted[1])
    edge_case_features = spark.createDataFrame(run_sql(LABELLED_FEATURES, awkward_dir))
    return complete_rows(score_claims(edge_case_features))


def test_isolation_forest_matches_reference_implementation(scored):
    reference = brute_force.forest_scores(brute_force.log_feature_matrix(scored))
    reference -= np.percentile(reference, 95)
    assert brute_force.rank_correlation(scored.isolation_forest_score, reference) > 0.97
    assert np.abs(scored.isolation_forest_score - reference).mean() < 0.02
    assert outlier_recall(scored.isolation_forest_score, reference) > 0.7


def test_ocsvm_matches_exact_solution(scored):
    exact = brute_force.ocsvm_scores(
        brute_force.standardize(brute_force.log_feature_matrix(scored))
    )
    assert brute_force.rank_correlation(scored.ocsvm_score, exact) > 0.99
    assert np.abs(scored.ocsvm_score - exact).mean() < 0.005 * np.ptp(exact)
    assert outlier_recall(scored.ocsvm_score, exact) > 0.95


def test_ecod_matches_brute_force(scored):
    points = brute_force.log_feature_matrix(scored)
    assert_allclose(scored.ecod_score, brute_force.ecod_scores(points, points))


def test_identical_features_get_identical_scores(scored):
    assert (
        scored.groupby(list(S.FEATURES))[list(S.SCORES.values())]
        .nunique()
        .eq(1)
        .all(axis=None)
    )


def test_ocsvm_fits_full_dataset_not_just_sample(features, monkeypatch):
    monkeypatch.setattr("claimlens.detectors.ocsvm.SAMPLE_ROWS", 300)
    monkeypatch.setattr(training, "DIRECT_SUM_POINTS", 0)
    rows = complete_rows(single.ocsvm(features))
    exact = brute_force.ocsvm_scores(
        brute_force.standardize(brute_force.log_feature_matrix(rows))
    )
    assert brute_force.rank_correlation(rows.ocsvm_score, exact) > 0.995


def test_kmeans_converges_on_full_dataset_not_just_samples(features, monkeypatch):
    monkeypatch.setattr(kmeans, "START_ROWS", 100)
    rows = complete_rows(single.kmeans_clusters(features))
    points = pd.DataFrame(brute_force.standardize(brute_force.log_feature_matrix(rows)))
    assigned_centroids = points.groupby(rows.cluster_id.to_numpy()).transform("mean")
    assert_allclose(
        rows.distance, np.linalg.norm(points - assigned_centroids, axis=1), atol=0.011
    )


def test_small_outlier_group_gets_cluster_and_landmark(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "START_ROWS", 500)
    monkeypatch.setattr("claimlens.detectors.ocsvm.SAMPLE_ROWS", 500)
    xs = np.append(
        np.random.default_rng(2).normal(size=30_000).round(6), [60.0, 61.0, 62.0]
    )
    training_set = TrainingSet(line(spark, xs), SINGLE_FEATURE_SETTINGS)
    points = brute_force.standardize(xs[:, None])
    model = kmeans.KMeans.fit(training_set, SINGLE_FEATURE_SETTINGS)
    cost = ((points - model.centres.T) ** 2).min(axis=1).sum()
    assert model.sizes[-1] == 3 and cost < 1.05 * brute_force.kmeans_cost(points)
    assert (
        OneClassSvm.fit(training_set, SINGLE_FEATURE_SETTINGS).landmarks.max()
        > points[-3, 0] - 1e-6
    )


@pytest.mark.parametrize("model", [kmeans.KMeans, OneClassSvm])
def test_fit_raises_when_not_converged(features, monkeypatch, model):
    monkeypatch.setattr(f"{model.__module__}.MAX_STEPS", 1)
    with pytest.raises(Exception, match="not (settled|converged) in 1 steps"):
        model.fit(TrainingSet(features, Settings()), Settings())


def test_scoring_shuffles_claims_once(features, without_broadcasts):
    plans = []

    def recording_materialize(scores):
        plans.append(scores._jdf.queryExecution().executedPlan().toString())
        return materialize(scores)

    fit_ensemble(features, detectors=["ecod"], store=recording_materialize)
    # Expect one exchange for the claims and one for the scored points.
    assert plans[0].count("Exchange hashpartitioning") == 2


def test_ecod_tail_lookup_shuffles_only_claims_with_rare_values(spark):
    rng = np.random.default_rng(4)
    points = rng.integers(0, 5, (6000, 3)).astype(float) ** 2
    points[:500, 0], points[300:800, 2] = rng.lognormal(size=(2, 500)).round(6)
    model_settings = Settings(features=["x", "y", "z"], logged=[])
    table = pa.table(
        {S.ROW_ID: range(len(points)), **dict(zip(model_settings.features, points.T))}
    )
    training_set = TrainingSet(spark.createDataFrame(table), model_settings)
    model = Ecod.fit(training_set, model_settings)
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "2k",
        "spark.sql.adaptive.enabled": "false",
    }
    with temporary_settings(spark, spark_conf):
        scored = model.score(training_set.table, model_settings.point(), "score")
        assert 0 < count_shuffled_rows(scored) <= 2 * 800
        scores = [row.score for row in sorted(scored.collect())]
    assert_allclose(scores, brute_force.ecod_scores(points, points))


def test_scores_ignore_labels_ids_row_order_and_partitioning(features, fitted):
    unlabelled = features.drop(*S.LABEL_COLUMNS).withColumnRenamed(S.ROW_ID, "place")
    rescored = fit_ensemble(unlabelled.repartition(5, S.PATIENT))[1]
    expected = fitted[1].drop(*S.LABEL_COLUMNS).withColumnRenamed(S.ROW_ID, "place")
    assert_same_rows(rescored, expected)


def test_ensemble_save_load_round_trip_preserves_scores(
    spark, features, fitted, tmp_path
):
    ensemble, expected = fitted
    with pytest.raises(FileNotFoundError):
        load_ensemble(spark, str(tmp_path))
    save_ensemble(spark, ensemble, str(tmp_path))
    with pytest.raises(FileExistsError):
        save_ensemble(spark, ensemble, str(tmp_path))
    subset_filter = "row_id % 3 = 0"
    rescored = load_ensemble(spark, str(tmp_path)).score(features.where(subset_filter))
    assert_same_rows(rescored, model_agreement(expected.where(subset_filter)))


def test_scores_are_null_without_complete_claims(spark):
    rows = score_claims(
        line(spark, [None, float("nan"), float("inf")]), SINGLE_FEATURE_SETTINGS
    ).collect()
    assert [tuple(row[2:]) for row in rows] == [(None, 0) * 4 + (0,)] * 3


def test_single_claim_is_not_flagged(spark, caplog):
    ensemble, scored = fit_ensemble(line(spark, [3.0]), SINGLE_FEATURE_SETTINGS)
    assert tuple(scored.first()[2:]) == (0.0, 0, None, 0, 0.0, 0, 0.0, 0)
    assert ensemble.thresholds["isolation_forest"].origin == 0.5
    assert "cannot be split into large and small" in caplog.text


def test_kmeans_clusters_rare_points_and_breaks_ties_by_first_row(spark, monkeypatch):
    monkeypatch.setattr("claimlens.detectors.kmeans.START_ROWS", 4)
    clustered = single.kmeans_clusters(
        line(spark, [9.0, -5.0, 7.0] + [0.0] * 2000), SINGLE_FEATURE_SETTINGS
    )
    assert values(clustered, "cluster_id")[:4] == [1, 2, 3, 0]
    assert max(values(clustered, "distance")) < 1e-9


def test_ecod_uses_both_tails_for_symmetric_feature(spark):
    scores = values(
        single.ecod(line(spark, [1.0, 2.0, 2.0, 3.0, None]), SINGLE_FEATURE_SETTINGS),
        "ecod_score",
    )
    tail_score = np.log(4)
    middle_score = 2 * np.log(4 / 3)
    assert scores == pytest.approx(
        [tail_score, middle_score, middle_score, tail_score, None]
    )


def test_sampling_is_frequency_weighted_and_without_replacement(spark):
    training_set = TrainingSet(
        line(spark, [0.0] * 10_000 + list(range(1, 20_001))), SINGLE_FEATURE_SETTINGS
    )
    samples = np.concatenate(
        training_set.fit_on_samples(lambda rows, _: [rows[:, 0]], 20, 256, seed=1)
    )
    assert [len(sample) for sample in samples] == [256] * 20
    assert np.mean(np.equal(samples, 0)) == pytest.approx(1 / 3, abs=0.03)
    assert all(len(set(sample[sample > 0])) == sum(sample > 0) for sample in samples)


def test_compact_ecod_stays_within_tolerance_after_tree_merge(spark, monkeypatch):
    monkeypatch.setattr(compact_ecod, "BRANCHES", 3)
    xs = np.append(np.random.default_rng(1).lognormal(size=8000).round(6), [1.0] * 4000)
    compact_settings = Settings(features=["x"], logged=[], exact_tails=False)
    ensemble, scored = fit_ensemble(
        line(spark, xs).repartition(6), compact_settings, ["ecod"]
    )
    assert len(ensemble.models["ecod"].value) < 2000
    exact = brute_force.ecod_scores(xs[:, None], xs[:, None])
    assert_allclose(
        values(scored, "ecod_score"), exact, atol=3 * compact_ecod.TAIL_ERROR
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 10**6) | st.integers(1, 5), min_size=1, max_size=200))
def test_compress_knots_keeps_tail_counts_within_error_bound(counts):
    positions = np.arange(len(counts))
    row_counts = np.array(counts)
    knots, weights = compact_ecod.compress_knots(positions, row_counts)
    for compare in (np.less_equal, np.greater_equal):
        estimated = compare(knots, positions[:, None]) @ weights
        exact = compare(positions, positions[:, None]) @ row_counts
        assert_allclose(estimated, exact, rtol=compact_ecod.TAIL_ERROR)


@pytest.mark.parametrize(
    ("sizes", "n_large"),
    [
        ([60, 32, 3, 1, 1, 1, 1, 1], 2),
        ([50, 41, 20, 20, 1], 4),
        ([500, 400, 90, 9, 1], 3),
        ([40, 30, 20, 10], 3),
        ([50, 10, 10], 1),
        ([10] * 8, 0),
        ([7], 0),
    ],
)
def test_count_large_clusters(sizes, n_large):
    assert count_large_clusters(sizes) == n_large
