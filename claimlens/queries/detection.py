"""Anomaly scoring queries for individual detectors, the four-detector ensemble and saved models."""

from pyspark.sql import DataFrame, SparkSession

from claimlens import schema as S
from claimlens.detectors import ensemble, single
from claimlens.detectors.training import Settings
from claimlens.operators import distributions
from claimlens.operators.referrals import is_scored
from claimlens.plans import scoring
from claimlens.queries import tables
from claimlens.queries.features import labelled_features
from claimlens.scratch import scratch_path
from claimlens.sources.locations import ParquetFiles


def _inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_features(spark, data_dir).select(S.ROW_ID, *S.FEATURES)


def _score_and_flag_columns(*detectors: str) -> list[str]:
    return [column for name in detectors for column in (S.SCORES[name], S.FLAGS[name])]


def score_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labelled claims' features and run the full scoring job on them."""
    scratch_dir = scratch_path(spark, "scoring")
    features = ParquetFiles(f"{scratch_dir}/features")
    features.replace(labelled_features(spark, data_dir))
    return scoring.run_scoring(
        spark, features, f"{scratch_dir}/results.csv", scratch_dir
    )


def isolation_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score claims with Isolation Forest and flag the top 5%."""
    scored = single.isolation_forest(_inputs(spark, data_dir))
    return scored.select(
        S.ROW_ID, "raw_score", *_score_and_flag_columns("isolation_forest")
    )


def kmeans_claim_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign claims to eight k-means clusters, numbered by descending size."""
    clustered = single.kmeans_clusters(_inputs(spark, data_dir))
    return clustered.select(S.ROW_ID, "cluster_id", "distance")


def cblof_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score claims with CBLOF (distance from the large clusters) and flag the top 5%."""
    scored = single.cblof(_inputs(spark, data_dir))
    return scored.select(
        S.ROW_ID, "cluster_id", "is_large", *_score_and_flag_columns("cblof")
    )


def ecod_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score claims with ECOD (per-feature tail probabilities) and flag the top 5%."""
    return single.ecod(_inputs(spark, data_dir)).select(
        S.ROW_ID, *_score_and_flag_columns("ecod")
    )


def approx_ecod_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ECOD scores from compact summaries to avoid shuffles in the tail lookups."""
    scored = single.ecod(_inputs(spark, data_dir), Settings(exact_tails=False))
    return scored.select(
        S.ROW_ID, is_scored().alias("is_complete"), *_score_and_flag_columns("ecod")
    )


def ecod_flag_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top contributing feature for each claim flagged by ECOD."""
    return single.ecod_flag_reasons(_inputs(spark, data_dir)).select(
        S.ROW_ID, S.SCORES["ecod"], "top_feature", "tail", "top_term", "top_share"
    )


def ocsvm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score claims with a one-class SVM and flag the top 5%."""
    return single.ocsvm(_inputs(spark, data_dir)).select(
        S.ROW_ID, *_score_and_flag_columns("ocsvm")
    )


def score_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give each detector's histogram, to see where ordinary claims end and the tail begins."""
    return distributions.score_histogram(
        ensemble.score_claims(_inputs(spark, data_dir))
    )


def score_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the density curve to overlay on each detector's score histogram."""
    return distributions.score_density(ensemble.score_claims(_inputs(spark, data_dir)))


def score_feed_with_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the detectors on the labelled claims, then load them to score the feed."""
    scratch_dir = scratch_path(spark, "saved_models")
    models_dir = f"{scratch_dir}/models"
    feed_path = tables.path(data_dir, tables.CLAIM_FEED)
    scoring.run_training(
        spark, tables.path(data_dir, tables.LABELLED_CLAIMS), models_dir
    )
    scored = scoring.run_saved_scoring(
        spark, feed_path, models_dir, f"{scratch_dir}/results"
    )
    return scored.select(
        S.FEED_ID, *_score_and_flag_columns(*S.DETECTORS), S.VOTE_COUNT
    )


def ring_aware_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score claims with an additional physician ring feature.

    Rings are the fraud pattern on which the seven base features perform worst.
    """
    claims_path = tables.path(data_dir, tables.LABELLED_CLAIMS)
    scored = scoring.run_ring_aware_scoring(
        spark, claims_path, scratch_path(spark, "results")
    )
    return scored.select(
        S.ROW_ID, S.RING_SIZE, *_score_and_flag_columns(*S.DETECTORS), S.VOTE_COUNT
    )
