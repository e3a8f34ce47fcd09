"""Tests that queries using fitted models match brute-force references and each other."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from claimlens import schema as S
from claimlens.queries import detection, referrals, streams, validation
from claimlens.queries.features_sql import LABELLED_FEATURES, RAW_CLAIM_FEATURES
from claimlens.queries.profiles_sql import (
    PAYMENT_BANDS,
    PHYSICIAN_OVERLAP,
    PHYSICIAN_RINGS,
)
from claimlens.queries.streams_sql import MESSAGE_FEATURES
from tests import brute_force
from tests.support import assert_same_rows, run_queries, run_sql

QUERIES = [
    detection.score_claims,
    detection.isolation_forest_scores,
    detection.cblof_scores,
    detection.ocsvm_scores,
    detection.kmeans_claim_clusters,
    detection.approx_ecod_scores,
    detection.score_histograms,
    detection.score_density_curves,
    detection.score_feed_with_saved_models,
    detection.ring_aware_scoring,
    referrals.raw_claims_to_referrals,
    streams.stream_referrals_on_arrival,
    referrals.referral_list,
    referrals.provider_referral_ranking,
    referrals.referred_patient_histories,
    referrals.flags_per_model,
    referrals.agreement_distribution,
    validation.validation_report,
    validation.validation_curve,
    validation.recall_by_pattern,
    validation.tune_referral_rule,
    validation.chart_tables,
    validation.detector_ranking_quality,
    referrals.referral_list_assigned_drgs,
]


@pytest.fixture(scope="module")
def results(spark, awkward_dir):
    with run_queries(spark, QUERIES, awkward_dir) as futures:
        yield futures


@pytest.fixture(scope="module")
def frame(results):
    return (
        lambda query, *keys: results[query]
        .result()
        .to_pandas()
        .set_index(list(keys))
        .sort_index()
    )


@pytest.fixture(scope="module")
def scored(frame):
    return frame(detection.score_claims, S.ROW_ID)


@pytest.fixture(scope="module")
def complete(scored):
    return scored.dropna(subset=list(S.FEATURES))


@pytest.fixture(scope="module")
def claims(awkward_dir):
    pdf = run_sql("FROM labelled_claims", awkward_dir).to_pandas(date_as_object=False)
    return pdf.set_index(S.ROW_ID).sort_index()


def assert_flags_and_votes(pdf: pd.DataFrame) -> None:
    for detector in S.DETECTORS:
        assert_array_equal(
            pdf[S.FLAGS[detector]], brute_force.flag_outliers(pdf[S.SCORES[detector]])
        )
    assert_array_equal(pdf[S.VOTE_COUNT], pdf[list(S.FLAGS.values())].sum(axis=1))


def test_scoring_preserves_all_claims_and_features(
    results, scored, complete, awkward_dir
):
    features = run_sql(LABELLED_FEATURES, awkward_dir)
    table = results[detection.score_claims].result()
    assert_same_rows(table.select(features.column_names), features)
    for score_col in S.SCORES.values():
        assert scored[score_col].dropna().index.equals(complete.index)
    assert_flags_and_votes(scored)


@pytest.mark.parametrize("detector", ["isolation_forest", "cblof", "ocsvm"])
def test_standalone_detector_scores_match_ensemble(detector, frame, scored):
    columns = [S.SCORES[detector], S.FLAGS[detector]]
    standalone = frame(getattr(detection, f"{detector}_scores"), S.ROW_ID)
    assert_allclose(standalone[columns], scored[columns], atol=1e-8)


def test_clusters_are_converged_ordered_by_size_and_near_optimal(frame, complete):
    clustered = frame(detection.kmeans_claim_clusters, S.ROW_ID)
    points = brute_force.standardize(brute_force.log_feature_matrix(complete))
    centroids = np.array(
        [points[clustered.cluster_id == c].mean(axis=0) for c in range(8)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert_allclose(clustered.distance, distances.min(axis=1), atol=0.011)
    assert clustered.cluster_id.value_counts().sort_index().is_monotonic_decreasing
    assert (clustered.distance**2).sum() <= 1.05 * brute_force.kmeans_cost(points)

    cblof = frame(detection.cblof_scores, S.ROW_ID).loc[complete.index]
    n_large = cblof.cluster_id[cblof.is_large.astype(bool)].nunique()
    assert_array_equal(cblof.cluster_id, clustered.cluster_id)
    assert_array_equal(cblof.is_large, cblof.cluster_id < n_large)
    assert_allclose(cblof.cblof_score, distances[:, :n_large].min(axis=1), atol=0.011)


def test_approx_ecod_scores_are_within_tolerance(frame, scored):
    approximate = frame(detection.approx_ecod_scores, S.ROW_ID)
    assert_array_equal(approximate.is_complete, scored.ecod_score.notna())
    assert_allclose(approximate.ecod_score, scored.ecod_score, atol=0.1)


@pytest.mark.parametrize("detector", S.DETECTORS)
def test_histograms_and_densities(detector, frame, complete):
    scores = complete[S.SCORES[detector]].to_numpy()
    counts, edges = np.histogram(scores, 25)
    histogram = frame(detection.score_histograms, "model", "bin").loc[detector]
    assert_allclose(
        histogram, np.column_stack([edges[:-1], edges[1:], counts]), atol=1e-8
    )

    x = np.linspace(edges[0], edges[-1], 200)
    bandwidth = scores.std(ddof=1) * len(scores) ** -0.2
    kernels = np.exp(-0.5 * ((x[:, None] - scores) / bandwidth) ** 2)
    density = kernels.mean(axis=1) / (bandwidth * np.sqrt(2 * np.pi))
    expected = np.column_stack(
        [x, density, density * len(scores) * np.ptp(scores) / 25]
    )
    curve = frame(detection.score_density_curves, "model", "point").loc[detector]
    assert_allclose(curve, expected, atol=1e-8)


def test_saved_models_score_feed_against_training_thresholds(
    frame, complete, awkward_dir
):
    feed = frame(detection.score_feed_with_saved_models, S.FEED_ID)
    messages = (
        run_sql(MESSAGE_FEATURES, awkward_dir)
        .to_pandas()
        .set_index(S.FEED_ID)
        .sort_index()
    )
    assert feed.index.equals(messages.index)
    points = brute_force.log_feature_matrix(messages.dropna(subset=list(S.FEATURES)))
    expected = brute_force.ecod_scores(brute_force.log_feature_matrix(complete), points)
    assert_allclose(feed.ecod_score.dropna(), expected)
    for detector, score_col in S.SCORES.items():
        assert_array_equal(
            feed[S.FLAGS[detector]],
            feed[score_col] > complete[score_col].quantile(0.95),
        )


def test_ring_aware_scoring_adds_ring_size_feature(
    frame, scored, complete, awkward_dir
):
    rings = run_sql(PHYSICIAN_RINGS, awkward_dir).to_pandas().set_index("npi")
    attending = scored[S.ATTENDING]
    operating = scored[S.OPERATING]
    in_same_ring = attending.map(rings.ring_id) == operating.map(rings.ring_id)
    is_ring_claim = in_same_ring & (attending != operating)
    ring_scored = frame(detection.ring_aware_scoring, S.ROW_ID)
    assert is_ring_claim.any()
    assert_array_equal(
        ring_scored.ring_size, attending.map(rings.ring_size).where(is_ring_claim, 0)
    )

    points = brute_force.log_feature_matrix(
        complete.join(ring_scored.ring_size), (S.RING_SIZE,)
    )
    assert_allclose(
        ring_scored.ecod_score.dropna(), brute_force.ecod_scores(points, points)
    )
    exact = brute_force.ocsvm_scores(brute_force.standardize(points))
    assert np.abs(ring_scored.ocsvm_score.dropna() - exact).mean() < 0.01 * np.ptp(
        exact
    )
    assert_flags_and_votes(ring_scored)


def test_raw_claims_to_referrals_end_to_end(results, awkward_dir):
    table = results[referrals.raw_claims_to_referrals].result()
    features = run_sql(RAW_CLAIM_FEATURES, awkward_dir)
    assert_same_rows(table.select(features.column_names), features)
    pdf = table.to_pandas()
    points = brute_force.log_feature_matrix(pdf.dropna(subset=list(S.FEATURES)))
    assert_allclose(pdf.ecod_score.dropna(), brute_force.ecod_scores(points, points))
    assert_flags_and_votes(pdf)
    assert_array_equal(pdf.referred, pdf[S.VOTE_COUNT] >= 3)


def test_stream_emits_one_decision_per_message_in_arrival_order(frame, awkward_dir):
    decisions = frame(streams.stream_referrals_on_arrival, S.FEED_ID)
    feed_ids = run_sql(
        "SELECT DISTINCT feed_id FROM claim_feed ORDER BY 1", awkward_dir
    )[0]
    assert_array_equal(decisions.index, feed_ids)
    assert decisions.sort_values(S.RECEIVED_AT).batch.is_monotonic_increasing
    assert decisions.batch.nunique() == 3
    assert_array_equal(decisions.referred, decisions[S.VOTE_COUNT] >= 3)


def test_referral_list(frame, scored):
    expected = scored[scored[S.VOTE_COUNT] >= 3].drop(columns=list(S.LABEL_COLUMNS))
    expected = expected.assign(unassigned_drg=expected[S.DRG] == "000")
    assert len(expected)
    actual = frame(referrals.referral_list, S.ROW_ID)
    pd.testing.assert_frame_equal(actual, expected, check_dtype=False)


def test_provider_ranking(frame, scored):
    expected = []
    for provider in set(scored[S.PROVIDER]):
        group = scored[[value == provider for value in scored[S.PROVIDER]]]
        payments = group[group[S.VOTE_COUNT] >= 3][S.PAYMENT]
        counts = (len(group), group.ecod_score.count(), len(payments))
        expected.append(
            (
                provider,
                *counts,
                len(payments) / len(group),
                pytest.approx(payments.sum()),
            )
        )
    expected.sort(key=lambda row: (-row[3], row[0] is None, row[0]))
    ranking = frame(referrals.provider_referral_ranking, "ordinal")
    assert list(ranking.itertuples(name=None)) == [
        (i, *row) for i, row in enumerate(expected, 1)
    ]


def test_patient_histories(frame, scored, claims):
    claims = claims.assign(referred=scored[S.VOTE_COUNT] >= 3)
    patients = set(claims[claims.referred][S.PATIENT]) - {None, "", "Unknown"}
    expected = claims[claims[S.PATIENT].isin(patients)].sort_values(
        [S.START_DATE, S.ROW_ID]
    )
    expected = expected.assign(
        ordinal=expected.groupby(S.PATIENT).cumcount() + 1
    ).sort_index()
    columns = [S.PATIENT, "ordinal", S.DRG, S.DIAGNOSIS, "referred"]
    histories = frame(referrals.referred_patient_histories, S.ROW_ID)
    pd.testing.assert_frame_equal(histories[columns], expected[columns])


def test_flag_and_vote_counts(frame, scored, complete):
    flags = scored[list(S.FLAGS.values())].to_numpy()
    per_model = frame(referrals.flags_per_model, "model").loc[list(S.DETECTORS)]
    exclusive_counts = flags[scored[S.VOTE_COUNT] == 1].sum(axis=0)
    expected = np.column_stack(
        [[len(complete)] * 4, flags.sum(axis=0), exclusive_counts, flags.T @ flags]
    )
    assert_array_equal(per_model, expected)

    votes = scored[S.VOTE_COUNT]
    distribution = [
        (v, (votes == v).sum(), (votes >= v).sum()) for v in sorted(set(votes))
    ]
    assert (
        list(
            frame(referrals.agreement_distribution, S.VOTE_COUNT).itertuples(name=None)
        )
        == distribution
    )


def test_validation_report_and_curve(frame, scored):
    is_positive = scored[S.LABEL] == 1
    predictions = {
        detector: scored[flag_col] == 1 for detector, flag_col in S.FLAGS.items()
    }
    predictions |= {
        f"ensemble_agree>={votes}": scored[S.VOTE_COUNT] >= votes
        for votes in range(1, 5)
    }
    report = frame(validation.validation_report, "model")
    assert len(report) == 8
    for model, flagged in predictions.items():
        tp = sum(flagged & is_positive)
        fp = sum(flagged & ~is_positive)
        fn = sum(~flagged & is_positive)
        metrics = [tp / max(tp + fp, 1), tp / (tp + fn), 2 * tp / (2 * tp + fp + fn)]
        assert_allclose(report.loc[model], [tp + fn, tp, fp, fn, *metrics])

    curve = frame(validation.validation_curve, "min_votes")
    shared_columns = ["tp", *S.QUALITY_METRICS]
    assert list(curve.index) == [1, 2, 3, 4]
    assert_allclose(
        curve[shared_columns], report.filter(like="ensemble", axis=0)[shared_columns]
    )


def test_recall_by_pattern(frame, scored):
    positives = scored[scored[S.LABEL] == 1].assign(referred=scored[S.VOTE_COUNT] >= 3)
    aggregations = {S.LABEL: "size", "ecod_score": "count", "referred": ["sum", "mean"]}
    expected = positives.groupby(S.PATTERN).agg(aggregations)
    assert_allclose(frame(validation.recall_by_pattern, S.PATTERN), expected)


def test_tuning_selects_rule_on_training_split_only(frame, scored, claims):
    trials = frame(validation.tune_referral_rule, "flag_percentile", "min_votes")
    is_training = claims[S.START_DATE] < "2010-01-01"
    is_positive = scored[S.LABEL] == 1
    assert len(trials) == 40
    for (percentile, min_votes), trial in trials.drop(columns="chosen").iterrows():
        votes = sum(
            brute_force.flag_outliers(scored[score_col], percentile)
            for score_col in S.SCORES.values()
        )
        expected = []
        for in_split in (is_training, ~is_training):
            is_referred = in_split & (votes >= min_votes)
            n_positive = sum(in_split & is_positive)
            n_referred = sum(is_referred)
            tp = sum(is_referred & is_positive)
            expected += [n_positive, n_referred, tp, 2 * tp / (n_positive + n_referred)]
        assert_allclose(trial, expected)
    best_rule = max(trials.index, key=lambda rule: (trials.train_f1[rule], rule))
    assert list(trials.index[trials.chosen]) == [best_rule]


def test_chart_tables(frame, scored, awkward_dir):
    charts = frame(validation.chart_tables, "chart", "series", "ordinal").value
    for chart, sql in (
        ("payment_bands", PAYMENT_BANDS),
        ("physician_overlap", PHYSICIAN_OVERLAP),
    ):
        assert_array_equal(
            charts[chart], run_sql(sql, awkward_dir).sort_by("ordinal")["n"]
        )
    assert (
        charts["model_agreement"]["claims"].to_dict()
        == scored[S.VOTE_COUNT].value_counts().to_dict()
    )
    curve = frame(validation.validation_curve, "min_votes")
    for metric in S.QUALITY_METRICS:
        assert_allclose(charts["validation_curve"][metric], curve[metric])


@pytest.mark.parametrize("detector", S.DETECTORS)
def test_ranking_metrics_match_pairwise_computation(detector, frame, complete):
    scores = complete[S.SCORES[detector]].to_numpy()
    is_positive = complete[S.LABEL] == 1
    positives = scores[is_positive, None]
    negatives = scores[~is_positive]
    roc_auc = np.mean((positives > negatives) + (positives == negatives) / 2)
    precisions = (positives.T >= positives).sum(axis=1) / (scores >= positives).sum(
        axis=1
    )
    actual = frame(validation.detector_ranking_quality, "model").loc[detector]
    assert_allclose(actual, [len(scores), len(positives), roc_auc, precisions.mean()])


def test_assigned_drg_referrals_use_zero_zscores_for_ungrouped_drgs(frame, complete):
    actual = frame(referrals.referral_list_assigned_drgs, S.ROW_ID)
    features = complete[list(S.FEATURES)].copy()
    features.loc[
        complete[S.DRG].isin(S.UNGROUPED_DRGS), [S.PAYMENT_ZSCORE, S.LOS_ZSCORE]
    ] = 0.0
    points = brute_force.log_feature_matrix(features)
    features["ecod_score"] = brute_force.ecod_scores(points, points)
    assert len(actual) and actual[S.VOTE_COUNT].min() >= 3
    assert_allclose(actual[features.columns], features.loc[actual.index], atol=1e-9)
