"""Tests for score and flag reports on edge-case detector results."""

import datetime

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose

from claimlens import schema as S
from claimlens.operators import evaluation, referrals
from claimlens.operators.distributions import score_density, score_histogram
from tests.support import make_arrow_table, values

RESULTS_SCHEMA = S.declared_schema(
    (
        S.START_DATE,
        *S.LABEL_COLUMNS,
        *S.SCORES.values(),
        *S.FLAGS.values(),
        S.VOTE_COUNT,
    )
)


def results(spark, **columns):
    defaults = dict.fromkeys((*S.FLAGS.values(), S.VOTE_COUNT, S.LABEL), 0)
    return spark.createDataFrame(make_arrow_table(RESULTS_SCHEMA, **defaults | columns))


def test_metrics_are_zero_without_flags(spark):
    scored_df = results(
        spark, is_injected_fraud=[1, 1, 0, 0], ecod_is_fraud=[1, 0, 1, 0]
    )
    metrics = {
        row.model: row[-3:] for row in evaluation.model_metrics(scored_df).collect()
    }
    assert metrics == dict.fromkeys(S.DETECTORS, (0, 0, 0)) | {"ecod": (0.5, 0.5, 0.5)}


def test_referrals_require_at_least_three_votes(spark):
    scored_df = results(spark, model_agreement_count=[0, 2, 3, 4])
    assert referrals.count_referrals(scored_df).first().n == 2


def test_reports_return_all_rows_for_empty_input(spark):
    empty_df = results(spark, ecod_score=[])
    assert evaluation.validation_report(empty_df).count() == 8
    assert referrals.count_flags_per_model(empty_df).count() == 4
    sweep = evaluation.sweep_contamination(empty_df, "ecod_score").collect()
    assert [tuple(row) for row in sweep] == [
        (p, None, 0, 0, 0, 0, 0) for p in range(90, 100)
    ]
    trials = evaluation.tune_referral_rule(
        empty_df, datetime.date(2010, 1, 1)
    ).collect()
    assert len(trials) == 40
    assert [row[:2] for row in trials if row.chosen] == [(99, 4)]


def test_constant_scores_yield_padded_histogram_and_empty_density(spark):
    scored_df = results(spark, ecod_score=[2.0, 2.0, None])
    bins = sorted(score_histogram(scored_df).collect())
    assert {row.model for row in bins} == {"ecod"}
    assert (bins[0].lo, bins[-1].hi) == (1.5, 2.5)
    assert [row.n for row in bins] == [0] * 12 + [2] + [0] * 12
    assert score_density(scored_df).isEmpty()


def test_histogram_bins_include_lower_edge(spark):
    scored_df = results(spark, ecod_score=list(np.linspace(0.1, 0.8, 26)))
    assert values(score_histogram(scored_df), "n", "bin") == [1] * 24 + [2]


@pytest.mark.parametrize("size", [2, 20_000])
def test_density_matches_exact_gaussian_kde(spark, size):
    scores = np.random.default_rng(5).lognormal(sigma=1.5, size=size)
    curve = score_density(
        spark.createDataFrame(pa.table({"s": scores})), {"model": "s"}
    ).toPandas()
    bandwidth = scores.std(ddof=1) * size**-0.2
    kernels = np.exp(-0.5 * ((curve.x.to_numpy()[:, None] - scores) / bandwidth) ** 2)
    expected = kernels.mean(axis=1) / (bandwidth * np.sqrt(2 * np.pi))
    assert_allclose(curve.density, expected, rtol=1e-12, atol=1e-15)


def test_single_feature_evaluation_counts_true_positives_per_pattern(spark):
    patterns = ["none", "ring", "none", "ring", "upcoding"]
    table = pa.table(
        {"x": [1.0, 2.0, 9.0, 8.0, 3.0], S.LABEL: [0, 1, 0, 1, 1], S.PATTERN: patterns}
    )
    metrics_df = evaluation.evaluate_single_features(
        spark.createDataFrame(table), ["x"], 50
    )
    assert sorted(metrics_df.collect()) == [
        ("x", "ring", 2, 2, 1, 0.5, 0.5),
        ("x", "upcoding", 2, 1, 0, 0.0, 0.0),
    ]
