"""Frequent itemset and association rule queries over codes, payments, stays and physicians."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from claimlens import schema as S
from claimlens.functions.buckets import PAYMENT_BUCKETS, format_itemset
from claimlens.operators import baskets, estimates, itemsets
from claimlens.plans.loading import run_export_load
from claimlens.plans.mining import run_mining, run_rule_recheck
from claimlens.queries import tables
from claimlens.scratch import scratch_path


def _load_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    claims = tables.labelled_claims(spark, data_dir)
    return baskets.build_claim_baskets(claims.select(S.ROW_ID, *baskets.INPUT_COLUMNS))


def association_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the mining job on the labelled claims and return the association rules."""
    claims_path = tables.path(data_dir, tables.LABELLED_CLAIMS)
    return run_mining(spark, claims_path, scratch_path(spark, "rules.csv"))


def export_files_to_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the manually saved exports and run the mining job on them."""
    scratch_dir = scratch_path(spark, "export_rules")
    lines = tables.export_lines(spark, data_dir)
    run_export_load(lines, f"{scratch_dir}/claims", f"{scratch_dir}/quarantine")
    return run_mining(spark, f"{scratch_dir}/claims", f"{scratch_dir}/rules.csv")


def claim_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the basket items and item count for each claim."""
    items = col(baskets.ITEMS)
    return _load_baskets(spark, data_dir).select(
        S.ROW_ID,
        format_itemset(items).alias(baskets.ITEMS),
        size(items).alias("n_items"),
    )


def payment_stay_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count claims by payment and length-of-stay bucket, with the payment quartile boundaries."""
    return baskets.payment_stay_buckets(tables.labelled_claims(spark, data_dir))


def basket_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the baskets, distinct items and frequent items in the mining input."""
    return itemsets.summarise_baskets(_load_baskets(spark, data_dir))


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine all itemsets with at least 1% support."""
    return itemsets.format_itemset_report(
        itemsets.mine_frequent_itemsets(_load_baskets(spark, data_dir))
    )


def approx_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate frequent itemsets in a single scan, pruning only those rare within each batch."""
    approx_itemsets = estimates.approx_frequent_itemsets(_load_baskets(spark, data_dir))
    return itemsets.format_itemset_report(approx_itemsets).drop("freq")


def top_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten association rules by lift."""
    return itemsets.get_top_rules(
        itemsets.format_rule_report(itemsets.mine_rules(_load_baskets(spark, data_dir)))
    )


def rule_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count itemsets and rules across support and confidence thresholds, for tuning on new data."""
    return itemsets.sweep_rule_thresholds(_load_baskets(spark, data_dir))


def high_payment_rule_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the claims that support rules whose consequent is the highest payment bucket."""
    baskets_df = _load_baskets(spark, data_dir)
    return itemsets.find_supporting_baskets(
        baskets_df, itemsets.mine_rules(baskets_df), PAYMENT_BUCKETS[-1]
    )


def recheck_rules_on_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate rules mined from the labelled claims against newer claims in the feed."""
    claims_path, feed_path = (
        tables.path(data_dir, t) for t in (tables.LABELLED_CLAIMS, tables.CLAIM_FEED)
    )
    return run_rule_recheck(
        spark, claims_path, feed_path, scratch_path(spark, "rechecked_rules")
    )
