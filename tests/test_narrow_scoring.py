"""Tests that referral lists and reports prune unneeded columns before scoring all claims."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark.sql.functions import expr

from claimlens import schema as S
from claimlens.detectors import ensemble
from claimlens.operators.features import build_claim_features
from claimlens.operators.referrals import is_referred
from claimlens.plans.scoring import get_referred_claims
from claimlens.queries import referrals, tables, validation
from claimlens.sources.locations import ParquetFiles
from tests.support import assert_same_rows


class FeatureSumDetector:
    """Stub detector that scores each row by summing its features and requires no fitting."""

    def score(self, df, feature_cols, output_col):
        return df.withColumn(output_col, sum(feature_cols))


@pytest.fixture(autouse=True)
def quick_detectors(monkeypatch):
    models = dict.fromkeys(S.DETECTORS, FeatureSumDetector())
    monkeypatch.setattr(ensemble, "_fit_models", lambda *_: models)


@contextmanager
def columns_beside_scores():
    """Capture the non-score column names of raw score tables written within this context."""
    original_replace = ParquetFiles.replace
    columns = set()

    def recording_replace(location, df):
        if S.SCORES["ecod"] in df.columns:
            columns.update(set(df.columns) - set(S.SCORES.values()))
        return original_replace(location, df)

    with patch.object(ParquetFiles, "replace", recording_replace):
        yield columns


@pytest.mark.parametrize(
    "row_id", ["row_id", "row_id % 50", "if(row_id % 2 = 0, row_id, NULL)"]
)
def test_referred_claims_preserve_context_with_duplicate_or_null_ids(
    spark, awkward_dir, row_id
):
    claims_df = tables.labelled_claims(spark, awkward_dir).withColumn(
        S.ROW_ID, expr(row_id)
    )
    expected_df = (
        ensemble.score_claims(build_claim_features(claims_df))
        .filter(is_referred())
        .drop(*S.LABEL_COLUMNS)
    )
    assert not expected_df.isEmpty()
    assert_same_rows(get_referred_claims(claims_df), expected_df)


@pytest.mark.parametrize(
    "query",
    [
        referrals.referral_list,
        referrals.referral_list_assigned_drgs,
        referrals.referred_patient_histories,
    ],
)
def test_referral_queries_materialize_only_ids_and_features_with_scores(
    spark, sample_dir, query
):
    with columns_beside_scores() as stored_columns:
        assert not query(spark, sample_dir).isEmpty()
    assert stored_columns == {S.ROW_ID, *S.FEATURES}


@pytest.mark.parametrize(
    ("query", "read"),
    [
        (referrals.provider_referral_ranking, [S.PROVIDER, S.PAYMENT]),
        (validation.validation_report, S.LABEL_COLUMNS),
        (validation.recall_by_pattern, S.LABEL_COLUMNS),
        (validation.chart_tables, S.LABEL_COLUMNS),
        (validation.validation_curve, [S.LABEL]),
        (validation.tune_referral_rule, [S.START_DATE, S.LABEL]),
    ],
)
def test_summary_queries_materialize_only_required_columns_with_scores(
    spark, sample_dir, query, read
):
    with columns_beside_scores() as stored_columns:
        assert not query(spark, sample_dir).isEmpty()
    assert stored_columns == set(read)
