"""Queries that identify claims, providers and patients for review."""

from pyspark.sql import DataFrame, SparkSession

from claimlens import schema as S
from claimlens.detectors.ensemble import score_claims
from claimlens.operators import referrals
from claimlens.operators.features import build_claim_features
from claimlens.plans.rescreening import run_rescreening
from claimlens.plans.scoring import get_referred_claims, run_referrals
from claimlens.plans.screening import ScreeningPipeline
from claimlens.queries import tables
from claimlens.scratch import scratch_path
from claimlens.sources.locations import resolve_location


def _inputs(spark: SparkSession, data_dir: str, *passthrough_columns: str) -> DataFrame:
    claims = tables.labelled_claims(spark, data_dir)
    features = build_claim_features(claims, keep=(S.ROW_ID, S.START_DATE))
    return features.select(S.ROW_ID, *passthrough_columns, *S.FEATURES)


def scored_claims(
    spark: SparkSession, data_dir: str, *passthrough_columns: str
) -> DataFrame:
    """Return each labelled claim's ID, passthrough columns, features, scores, flags and votes."""
    return score_claims(_inputs(spark, data_dir, *passthrough_columns))


def claim_verdicts(
    spark: SparkSession, data_dir: str, *passthrough_columns: str
) -> DataFrame:
    """Return ``scored_claims`` without the ID and feature columns, which summaries do not use."""
    return score_claims(
        _inputs(spark, data_dir, *passthrough_columns), drop=(S.ROW_ID, *S.FEATURES)
    )


def raw_claims_to_referrals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen raw claims end to end and return each cleaned claim with its referral decision."""
    source = tables.path(data_dir, tables.RAW_CLAIMS)
    return _load_screening_results(
        ScreeningPipeline(spark, source, scratch_path(spark, "screening"), is_raw=True)
    )


def export_files_to_referrals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen manual exports end to end and return each loaded line with its referral decision."""
    source = tables.path(data_dir, tables.EXPORT_LINES)
    output_dir = scratch_path(spark, "screening")
    return _load_screening_results(
        ScreeningPipeline(
            spark, source, output_dir, is_hand_saved=True, history_order=True
        )
    )


def _load_screening_results(pipeline: ScreeningPipeline) -> DataFrame:
    pipeline.run()
    results = resolve_location(pipeline.output("scores")).read(pipeline.spark)
    return results.withColumn("referred", referrals.is_referred())


def rescreen_after_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the labelled claims before and after adding the feed, and report referral changes."""
    export_path, feed_path = (
        tables.path(data_dir, t) for t in (tables.LABELLED_CLAIMS, tables.CLAIM_FEED)
    )
    baseline = ScreeningPipeline(
        spark, export_path, scratch_path(spark, "screening"), distributions=False
    )
    for stage in ("features", "scores"):
        baseline.run_stage(stage)
    return run_rescreening(
        spark, baseline, feed_path, scratch_path(spark, "rescreening")
    ).select(
        *S.SOURCE_KEYS,
        S.CLAIM_ID,
        "earlier_ecod_score",
        referrals.EARLIER_VOTES,
        *(
            columns[detector]
            for detector in S.DETECTORS
            for columns in (S.SCORES, S.FLAGS)
        ),
        S.VOTE_COUNT,
        referrals.STATUS,
    )


def referral_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the claims flagged by at least three detectors, with supporting evidence."""
    results = get_referred_claims(tables.labelled_claims(spark, data_dir))
    return run_referrals(results, scratch_path(spark, "referrals.csv"))


def referral_list_assigned_drgs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the referral list, excluding the inflated z-scores of placeholder DRGs."""
    claims = tables.labelled_claims(spark, data_dir)
    results = get_referred_claims(claims, exclude_drgs=S.UNGROUPED_DRGS)
    return run_referrals(results, scratch_path(spark, "referrals.csv"))


def provider_referral_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank providers by their referred claims to prioritize reviews."""
    results = claim_verdicts(spark, data_dir, S.PROVIDER, S.PAYMENT)
    return referrals.rank_providers_by_referrals(results)


def referred_patient_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full claim history of every patient with a referred claim, for case review."""
    claims = tables.labelled_claims(spark, data_dir)
    return referrals.get_referred_patient_histories(claims, get_referred_claims(claims))


def flags_per_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each detector's unique and shared flags to assess how independent the votes are."""
    return referrals.count_flags_per_model(scored_claims(spark, data_dir))


def agreement_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count claims by vote count to show the review workload at each threshold."""
    return referrals.compute_vote_distribution(scored_claims(spark, data_dir))
