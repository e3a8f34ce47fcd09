"""Queries that replay a stored table through each streaming job, stopping between deliveries."""

from pyspark.sql import DataFrame, SparkSession

from claimlens import schema as S
from claimlens.detectors.storage import load_ensemble
from claimlens.detectors.training import Settings
from claimlens.operators.features import compute_drg_peer_stats
from claimlens.plans.scoring import run_training
from claimlens.queries import tables
from claimlens.scratch import scratch_path
from claimlens.streaming import alerts, ingest, summaries
from claimlens.streaming.referrals import ArrivalReferrals
from claimlens.streaming.replay import assign_deliveries_by_time, replay


def stream_export_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest export files as they arrive, loading each line exactly once."""
    job = ingest.ExportIngest(spark, scratch_path(spark, "export_ingest"))
    return replay(job, tables.export_lines(spark, data_dir))


def stream_clean_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean claims incrementally, retracting a claim when its reversal arrives."""
    job = ingest.ContinuousCleaning(spark, scratch_path(spark, "cleaning"))
    return replay(job, tables.raw_claims(spark, data_dir))


def stream_intake_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the feed's daily volume, redeliveries, invalid claims and late claims."""
    job = summaries.IntakeAudit(spark, scratch_path(spark, "intake_audit"))
    return replay(job, tables.claim_feed(spark, data_dir))


def stream_provider_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain claim counts per provider and start date to detect bursts early."""
    job = summaries.ProviderVelocity(spark, scratch_path(spark, "provider_velocity"))
    return replay(job, tables.claim_feed(spark, data_dir))


def stream_pair_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update physician pair concentration incrementally to detect emerging exclusive pairs."""
    job = summaries.PairConcentration(spark, scratch_path(spark, "pair_concentration"))
    return replay(job, tables.claim_feed(spark, data_dir))


def stream_drg_peer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each DRG's payment and length-of-stay baselines incrementally."""
    job = summaries.PeerBaselines(spark, scratch_path(spark, "peer_baselines"))
    return replay(job, tables.claim_feed(spark, data_dir))


def stream_duplicate_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise duplicate-billing alerts, updating earlier claims when a duplicate arrives later."""
    job = alerts.DuplicateAlerts(spark, scratch_path(spark, "duplicate_alerts"))
    return replay(job, tables.claim_feed(spark, data_dir))


def stream_payment_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on incoming claims paid far above their DRG baseline from the labelled claims."""
    baseline = compute_drg_peer_stats(tables.labelled_claims(spark, data_dir))
    job = alerts.PaymentAlerts(spark, scratch_path(spark, "payment_alerts"), baseline)
    return replay(job, tables.claim_feed(spark, data_dir))


def stream_referrals_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save detectors on the labelled claims, then screen each message on arrival."""
    job_dir = scratch_path(spark, "arrival_referrals")
    model_dir = f"{job_dir}/models"
    export_path = tables.path(data_dir, tables.LABELLED_CLAIMS)
    run_training(spark, export_path, model_dir, Settings(exact_tails=False))
    history = tables.labelled_claims(spark, data_dir)
    feed = tables.claim_feed(spark, data_dir)
    job = ArrivalReferrals(spark, job_dir, load_ensemble(spark, model_dir), history)
    return replay(job, feed, assign_deliveries_by_time(feed, S.RECEIVED_AT))
