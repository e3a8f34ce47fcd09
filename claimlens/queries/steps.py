"""Queries that run individual pipeline steps in isolation to show their effect on the claims."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from claimlens import schema as S
from claimlens.operators import baskets, cleaning, features, itemsets, physicians
from claimlens.queries.tables import labelled_claims, raw_claims


def _load_working_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.select_claim_columns(raw_claims(spark, data_dir))


def drop_negative_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop all raw rows that belong to a reversed claim."""
    return cleaning.drop_negative_claims(_load_working_claims(spark, data_dir))


def drop_all_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the raw rows that have at least one physician ID."""
    return cleaning.drop_all_blank(_load_working_claims(spark, data_dir))


def fill_blank_nominals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill blank physician IDs and codes in the raw rows with ``Unknown``."""
    return cleaning.fill_blank_nominals(_load_working_claims(spark, data_dir))


def payment_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each claim's payment z-score within its DRG."""
    zscores = features.with_peer_zscores(labelled_claims(spark, data_dir))
    return zscores.select(S.ROW_ID, S.PAYMENT_ZSCORE)


def los_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each claim's length-of-stay z-score within its DRG."""
    return features.with_peer_zscores(labelled_claims(spark, data_dir)).select(
        S.ROW_ID, S.LOS_ZSCORE
    )


def provider_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each claim, count the claims with the same provider and start date."""
    claims = labelled_claims(spark, data_dir).select(
        S.ROW_ID, S.CLAIM_ID, *S.PROVIDER_DAY_KEYS
    )
    return features.provider_velocity(claims)


def pair_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how exclusively each claim's attending and operating physician bill together."""
    claims = labelled_claims(spark, data_dir).select(
        S.ROW_ID, S.CLAIM_ID, *S.PHYSICIAN_PAIR_KEYS
    )
    return features.pair_concentration(features.with_same_physician_flag(claims))


def duplicate_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each claim's near-duplicates."""
    claims = labelled_claims(spark, data_dir).select(S.ROW_ID, *S.HISTORY_DAY_KEYS)
    return features.with_duplicate_counts(claims)


def payment_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each claim its exact payment quartile and length-of-stay bucket."""
    bucketed = baskets.with_los_bucket(
        baskets.with_payment_quartile(labelled_claims(spark, data_dir))
    )
    return bucketed.select(S.ROW_ID, baskets.PAYMENT_BUCKET, baskets.STAY_BUCKET)


def rules_by_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all association rules by descending lift."""
    rules = itemsets.mine_rules(
        baskets.build_claim_baskets(labelled_claims(spark, data_dir))
    )
    return itemsets.rank_rules(itemsets.format_rule_report(rules))


def known_physicians(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the attending and operating physicians, each tagged with the source column name."""
    claims = labelled_claims(spark, data_dir)
    attending, operating = (
        physicians.get_known_physicians(claims, role).withColumn("named_in", lit(role))
        for role in S.PHYSICIAN_PAIR_KEYS
    )
    return attending.unionByName(operating)


def physicians_in_both_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the physicians who appear in both the attending and operating roles."""
    return physicians.get_physicians_in_both_roles(labelled_claims(spark, data_dir))


def physicians_in_one_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the physicians who appear in either the attending or operating role, but not both."""
    return physicians.get_physicians_in_one_role(labelled_claims(spark, data_dir))
