"""Queries that audit, clean and publish the raw claims."""

from pyspark.sql import DataFrame, SparkSession

from claimlens.operators import audits, cleaning, estimates, profiles
from claimlens.plans.preprocessing import (
    PreprocessingOutputs,
    run_preprocessing,
    run_quarantine,
)
from claimlens.queries import tables
from claimlens.scratch import scratch_path
from claimlens.sources.batches import BatchTable
from claimlens.sources.locations import ParquetFiles
from claimlens.sources.monthly import MonthlyClaims, claim_month


def _cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.export_claims(tables.raw_claims(spark, data_dir))


def clean_claims_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full preprocessing job and return the 15 exported columns as strings."""
    outputs = PreprocessingOutputs.in_folder(scratch_path(spark, "preprocessing"))
    return run_preprocessing(spark, tables.path(data_dir, tables.RAW_CLAIMS), outputs)


def audit_raw_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, negative amounts and unparseable numbers in the raw claims."""
    return audits.audit_raw_claims(tables.raw_claims(spark, data_dir))


def rejected_claim_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw rows dropped during cleaning, with their rejection reasons."""
    source_path = tables.path(data_dir, tables.RAW_CLAIMS)
    return run_quarantine(spark, source_path, scratch_path(spark, "quarantine"))


def cleaning_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the counts of dropped, retained and filled rows for each provider."""
    return audits.cleaning_reconciliation(tables.raw_claims(spark, data_dir))


def repeated_claim_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List repeated claim IDs, distinguishing claim segments from exact duplicates.

    Both inflate the velocity and duplicate features.
    """
    return audits.repeated_claim_ids(tables.raw_claims(spark, data_dir))


def publish_claims_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write typed claims by month, overwrite the latest partition, and return control totals."""
    claims = cleaning.type_claims(_cleaned(spark, data_dir))
    table = MonthlyClaims(spark, scratch_path(spark, "monthly"))
    table.publish(claims)
    if latest_month := table.latest_month():
        table.replace_months(claims.filter(claim_month() == latest_month))
    return table.control_totals()


def payment_range_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleaned claims in the four payment ranges of the preprocessing summary."""
    return profiles.payment_range_counts(_cleaned(spark, data_dir))


def diagnosis_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return primary diagnoses ranked by distinct patient count."""
    ranked = profiles.diagnosis_frequency(_cleaned(spark, data_dir))
    return ParquetFiles(scratch_path(spark, "diagnosis_frequency")).replace(ranked)


def provider_claim_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return providers ranked by distinct claim count."""
    ranked = profiles.provider_claim_counts(_cleaned(spark, data_dir))
    return ParquetFiles(scratch_path(spark, "provider_claim_counts")).replace(ranked)


def approx_frequency_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate both frequency tables from stored sketches that can be merged with later batches."""
    table = BatchTable(
        spark, scratch_path(spark, "sketches"), estimates.merge_frequency_sketches
    )
    table.replace(0, estimates.build_frequency_sketches(_cleaned(spark, data_dir)))
    return estimates.estimate_frequencies(table.read())
