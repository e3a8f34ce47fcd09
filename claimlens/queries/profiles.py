"""Profiling queries for payments, providers, physicians and the physician network."""

from pyspark.sql import DataFrame, SparkSession

from claimlens import schema as S
from claimlens.operators import estimates, physicians, profiles, rings
from claimlens.queries.tables import labelled_claims
from claimlens.scratch import scratch_path
from claimlens.sources.locations import ParquetFiles


def payment_band_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of claims in each charted payment band."""
    return profiles.compute_payment_band_distribution(labelled_claims(spark, data_dir))


def approx_payment_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the payment quartiles, overall and per DRG, in a single scan."""
    return estimates.approx_payment_quartiles(labelled_claims(spark, data_dir))


def top_payment_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 claims with the highest payments relative to their DRG peers."""
    return profiles.get_top_payment_outliers(labelled_claims(spark, data_dir))


def provider_peak_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare peak and typical daily claim counts per provider to separate spikes from high volume."""
    return profiles.find_provider_peak_days(labelled_claims(spark, data_dir))


def provider_payment_excess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find providers paid more than their case mix predicts, even if the excess is evenly spread."""
    return profiles.compute_provider_payment_excess(labelled_claims(spark, data_dir))


def claims_in_history_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all claims in patient-history order and return each with its row number."""
    ordered = profiles.number_claims_in_history_order(labelled_claims(spark, data_dir))
    stored = ParquetFiles(scratch_path(spark, "history_order")).replace(ordered)
    return stored.select(S.ROW_ID, *S.HISTORY_DAY_KEYS, "ordinal")


def physician_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each known physician as attending only, operating only or both."""
    return physicians.physician_roles(labelled_claims(spark, data_dir))


def physician_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap between the sets of attending and operating physicians."""
    return physicians.physician_overlap(labelled_claims(spark, data_dir))


def approx_physician_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate attending/operating overlap from two sketches to avoid shuffling physician IDs."""
    return estimates.approx_physician_overlap(labelled_claims(spark, data_dir))


def physician_ring_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate self-referral rings: connected components of near-exclusive physician pairs."""
    return rings.find_physician_rings(labelled_claims(spark, data_dir))


def physician_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count triangles per physician to measure local clustering in the co-billing graph."""
    return rings.count_physician_triangles(labelled_claims(spark, data_dir))


def physician_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect physician communities in the co-billing graph."""
    return rings.detect_physician_communities(labelled_claims(spark, data_dir))


def physician_ring_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each injected ring is recovered by ring and community detection."""
    return rings.evaluate_ring_detection(labelled_claims(spark, data_dir))
