"""Mine association rules. The rules are descriptive only and are not used by the detectors."""

from pyspark.sql import DataFrame, SparkSession

from claimlens import schema as S
from claimlens.operators import itemsets
from claimlens.operators.baskets import (
    INPUT_COLUMNS,
    build_claim_baskets,
    payment_quartile_edges,
)
from claimlens.plans.reporting import log, collect_and_log_rows
from claimlens.scratch import with_scratch_scope, materialize
from claimlens.session import run_concurrently
from claimlens.sources.exports import read_export
from claimlens.sources.locations import LocationLike, resolve_location


@with_scratch_scope
def run_mining(
    spark: SparkSession,
    export: LocationLike,
    output: LocationLike,
    min_support: float = itemsets.MIN_SUPPORT,
    min_confidence: float = itemsets.MIN_CONFIDENCE,
) -> DataFrame:
    """Mine association rules from claims, write them sorted by descending lift and return them."""
    baskets = build_claim_baskets(read_export(spark, export).select(*INPUT_COLUMNS))
    item_stats = itemsets.compute_item_stats(baskets, min_support).first()
    log.info(
        "Mining %d baskets with %d different items.",
        item_stats.n_baskets,
        item_stats.n_items,
    )
    if not item_stats.n_frequent_items:
        log.warning(
            "No itemset is frequent at a support of %s; try a lower one.", min_support
        )
    frequent_itemsets = itemsets.mine_frequent_itemsets(
        baskets, min_support, item_stats
    )
    rules = itemsets.with_rule_metrics(
        itemsets.generate_association_rules(frequent_itemsets, min_confidence)
    )
    written_rules = resolve_location(output).replace(
        itemsets.sort_rules_by_lift(itemsets.format_rule_report(rules))
    )
    run_concurrently(
        spark,
        lambda: log.info("Rules found: %d", written_rules.count()),
        lambda: collect_and_log_rows(
            "Rules of highest lift", itemsets.get_top_rules(written_rules)
        ),
    )
    return written_rules


@with_scratch_scope
def run_rule_recheck(
    spark: SparkSession,
    export: LocationLike,
    new_claims: LocationLike,
    output: LocationLike,
    min_support: float = itemsets.MIN_SUPPORT,
    min_confidence: float = itemsets.MIN_CONFIDENCE,
) -> DataFrame:
    """Evaluate the export's rules on new claims, then write and return them with the new metrics.

    New payments are binned using the export's quartile edges. Redelivered feed messages are
    deduplicated.
    """
    history_df = read_export(spark, export).select(*INPUT_COLUMNS)
    new_df = read_export(spark, new_claims)
    if S.FEED_ID in new_df.columns:
        new_df = materialize(new_df.select(S.FEED_ID, *INPUT_COLUMNS).distinct())
    edges = payment_quartile_edges(history_df)
    thresholds = (min_support, min_confidence)
    rules = itemsets.mine_rules(
        build_claim_baskets(history_df, edges=edges), *thresholds
    )
    rechecked_rules = itemsets.recheck_rules(
        rules, build_claim_baskets(new_df, edges=edges), *thresholds
    )
    written_rules = resolve_location(output).replace(
        itemsets.sort_rules_by_lift(rechecked_rules)
    )
    collect_and_log_rows(
        "Rules on the new claims", written_rules.groupBy("still_holds").count()
    )
    return written_rules
