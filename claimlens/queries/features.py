"""Queries for the seven claim features and their diagnostic tables."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from claimlens import schema as S
from claimlens.operators import drift, duplicates, features, scaling, stays
from claimlens.operators.cleaning import export_claims
from claimlens.operators.quantiles import flag_by_contamination
from claimlens.plans.features import FeatureTable, run_features
from claimlens.queries import tables
from claimlens.scratch import materialize, scratch_path
from claimlens.sources.locations import CsvFiles

# Exclusive upper bounds on claim end date for the first two batches of an incremental refresh.
DELIVERY_CUTOFFS = (datetime.date(2010, 7, 1), datetime.date(2010, 12, 1))


def labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table for the labelled claims without writing it."""
    return features.build_claim_features(tables.labelled_claims(spark, data_dir))


def claim_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature job on the labelled claims and return its CSV output."""
    claims_path = tables.path(data_dir, tables.LABELLED_CLAIMS)
    return run_features(spark, claims_path, scratch_path(spark, "features.csv"))


def raw_claims_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw claims, export them as headerless CSV, and run the feature job."""
    export = CsvFiles(scratch_path(spark, "export.csv"), header=False)
    export = export.hand_over(export_claims(tables.raw_claims(spark, data_dir)))
    return run_features(spark, export, scratch_path(spark, "features.csv"))


def refresh_features_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge three batches into the stored feature table, then replay the last batch."""
    claims = tables.labelled_claims(spark, data_dir)
    before_first_cutoff, before_second_cutoff = (
        col(S.END_DATE) < lit(d) for d in DELIVERY_CUTOFFS
    )
    batch_id_col = (
        when(before_first_cutoff, 0).when(before_second_cutoff, 1).otherwise(2)
    )
    table = FeatureTable(spark, scratch_path(spark, "feature_table"))
    for batch_id in (0, 1, 2, 2):
        table.merge(batch_id, claims.filter(batch_id_col == batch_id))
    return table.read()


def drg_peer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-DRG statistics to identify small or mostly unpaid DRGs that distort z-scores."""
    return features.compute_drg_peer_stats(tables.labelled_claims(spark, data_dir))


def peer_zscores_assigned_drgs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute payment and length-of-stay z-scores by DRG, excluding null and ungrouped DRGs."""
    claims = tables.labelled_claims(spark, data_dir).select(
        S.ROW_ID, S.DRG, S.PAYMENT, S.LENGTH_OF_STAY
    )
    is_excluded = isnull(S.DRG) | col(S.DRG).isin(*S.UNGROUPED_DRGS)
    return features.with_peer_zscores(claims, exclude_groups=S.UNGROUPED_DRGS).select(
        S.ROW_ID, S.DRG, is_excluded.alias("excluded"), S.PAYMENT_ZSCORE, S.LOS_ZSCORE
    )


def physician_pair_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the claim volume concentration of each attending/operating physician pair."""
    counts = features.pair_counts(tables.labelled_claims(spark, data_dir))
    return features.compute_pair_concentration(counts.drop(features.N_ROWS))


def duplicate_billing_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the claim pairs counted by the duplicate feature for side-by-side review."""
    return duplicates.duplicate_billing_pairs(tables.labelled_claims(spark, data_dir))


def duplicate_billing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each duplicate claim to a single earlier claim, even if it has multiple matches."""
    return duplicates.duplicate_billing_links(tables.labelled_claims(spark, data_dir))


def duplicate_billing_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive near-duplicate claims into episodes and total their payments."""
    return duplicates.duplicate_billing_episodes(
        tables.labelled_claims(spark, data_dir)
    )


def overlapping_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """List admissions that occur during the patient's stay at another provider.

    This catches double billing even when the claims use different codes.
    """
    claims = tables.labelled_claims(spark, data_dir)
    return stays.find_overlapping_stays(
        claims.select(S.ROW_ID, S.PATIENT, S.PROVIDER, *S.DATE_COLUMNS)
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between the detectors' training data and the claim feed."""
    deduplicated_feed = materialize(tables.claim_feed(spark, data_dir).distinct())
    feed_features = features.build_claim_features(deduplicated_feed)
    return drift.feature_drift(labelled_features(spark, data_dir), feed_features)


def scaled_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the detector input by log-transforming three features and standardising all seven."""
    return scaling.build_scaled_feature_matrix(labelled_features(spark, data_dir))


def flag_top_daily_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the top 5% of claims by payment per day of stay, using the detectors' percentile rule."""
    daily_payments = features.payment_per_los(tables.labelled_claims(spark, data_dir))
    return flag_by_contamination(
        daily_payments.select(S.ROW_ID, S.DAILY_PAYMENT), S.DAILY_PAYMENT
    )
