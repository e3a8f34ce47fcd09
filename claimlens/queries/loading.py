"""Queries that load manually saved exports and the claim feed."""

from pyspark.sql import DataFrame, SparkSession

from claimlens import schema as S
from claimlens.plans.loading import CurrentClaims, run_export_load
from claimlens.queries import tables
from claimlens.scratch import scratch_path
from claimlens.session import repartition_if_small
from claimlens.sources import exports
from claimlens.streaming.replay import DELIVERIES, assign_deliveries_by_time


def load_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write typed claims from the export files and quarantine malformed lines."""
    scratch_dir = scratch_path(spark, "load")
    lines = tables.export_lines(spark, data_dir)
    return run_export_load(lines, f"{scratch_dir}/claims", f"{scratch_dir}/quarantine")


def audit_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report header presence, skipped lines and unparseable values for each export file."""
    return exports.audit_export_files(
        repartition_if_small(tables.export_lines(spark, data_dir))
    )


def upsert_claim_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed in batches and return the latest version of each active claim."""
    feed = tables.claim_feed(spark, data_dir)
    batch_id_col = assign_deliveries_by_time(feed, S.RECEIVED_AT)
    current_claims = CurrentClaims(spark, scratch_path(spark, "current_claims"))
    for batch_id in range(DELIVERIES):
        current_claims.upsert(batch_id, feed.filter(batch_id_col == batch_id))
    return current_claims.read().drop(S.RECEIVED_AT)
