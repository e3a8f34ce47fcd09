"""Mine frequent itemsets and association rules from small baskets.

A claim's basket has at most six items and therefore at most 63 non-empty subsets. Counting them
directly takes two aggregations with map-side combining, whereas FP-growth would build one tree per
item, skewed towards the most common items. At support ``s``, at most ``63 / s`` itemsets are
frequent, regardless of the number of claims.

Baskets are sorted arrays of distinct items in the ``items`` column. Thresholds are inclusive and
evaluated on integer counts, because in floating point 1% of 700 baskets is greater than 7.
"""

import math
from collections.abc import Sequence
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    expr,
    get,
    getbit,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from claimlens import schema as S
from claimlens.functions.buckets import format_itemset
from claimlens.functions.numbers import round_for_comparison
from claimlens.operators.baskets import BASKET_ITEMS, ITEMS
from claimlens.operators.joins import join_lookup
from claimlens.operators.ranking import ORDINAL, get_top_n, with_ordinal
from claimlens.scratch import materialize

MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.5

# Maximum number of frequent items sent to executors to prune baskets. If the support is low enough
# that there could be more, pruning is skipped and every subset is counted, with the same result.
MAX_PRUNING_ITEMS = 100_000


def min_support_count(min_support: float, n_baskets: int) -> int:
    """Return the minimum number of baskets an itemset must appear in to be frequent."""
    if not 0 < min_support <= 1:
        raise ValueError(f"min_support must lie in (0, 1], not {min_support}")
    return math.ceil(Fraction(str(min_support)) * n_baskets)


def _count_items(baskets: DataFrame) -> DataFrame:
    items = baskets.select(explode_outer(ITEMS).alias("item")).filter(isnotnull("item"))
    return items.groupBy("item").agg(count("*").alias("freq"))


def _explode_subset_masks(items_column: str) -> Column:
    """Generate one row per non-empty subset of the array, as a bitmask over its positions."""
    return explode(expr(f"sequence(1, shiftleft(1, size({items_column})) - 1)")).alias(
        "mask"
    )


def _filter_by_mask(items_column: str, bit: int) -> Column:
    return F.filter(items_column, lambda _, position: getbit("mask", position) == bit)


def compute_item_stats(
    baskets: DataFrame, min_support: float = MIN_SUPPORT
) -> DataFrame:
    """Return the ``summarise_baskets`` counts plus ``frequent_items`` (null if it may be too big)."""
    n_baskets = baskets.count()
    is_frequent = col("freq") >= min_support_count(min_support, n_baskets)
    can_collect = BASKET_ITEMS / min_support <= MAX_PRUNING_ITEMS
    frequent_items = (
        collect_list(when(is_frequent, col("item"))) if can_collect else lit(None)
    )
    return _count_items(baskets).agg(
        lit(n_baskets).cast("long").alias("n_baskets"),
        count("*").alias("n_items"),
        count_if(is_frequent).alias("n_frequent_items"),
        frequent_items.alias("frequent_items"),
    )


def summarise_baskets(
    baskets: DataFrame, min_support: float = MIN_SUPPORT
) -> DataFrame:
    """Return one row with the counts of baskets, distinct items and frequent items."""
    return compute_item_stats(baskets, min_support).drop("frequent_items")


def mine_frequent_itemsets(
    baskets: DataFrame, min_support: float = MIN_SUPPORT, item_stats: Row | None = None
) -> DataFrame:
    """Return the ``items``, ``freq`` and ``support`` of every itemset that meets ``min_support``.

    Pass the ``compute_item_stats`` row for the same support as ``item_stats`` to save a scan.
    """
    n_baskets, _, _, frequent_items = (
        item_stats or compute_item_stats(baskets, min_support).first()
    )
    is_frequent = col("freq") >= min_support_count(min_support, n_baskets)
    itemsets = _count_subsets(baskets, frequent_items).filter(is_frequent)
    return itemsets.withColumn("support", col("freq") / max(n_baskets, 1))


def _count_subsets(baskets: DataFrame, allowed_items: list[str] | None) -> DataFrame:
    """Compute ``freq`` for every non-empty basket subset, limited to ``allowed_items`` if given."""
    pruned_items = (
        col(ITEMS)
        if allowed_items is None
        else F.filter(ITEMS, lambda item: item.isin(allowed_items))
    )
    return (
        baskets.select(pruned_items.alias(ITEMS))
        .groupBy(ITEMS)
        .agg(count("*").alias("copies"))
        .select(ITEMS, "copies", _explode_subset_masks(ITEMS))
        .select(_filter_by_mask(ITEMS, 1).alias(ITEMS), "copies")
        .groupBy(ITEMS)
        .agg(F.sum("copies").alias("freq"))
        .filter(size(ITEMS) > 0)
    )


def _meets_min_confidence(
    min_confidence: float,
    freq_column: str = "freq",
    antecedent_freq_column: str = "antecedent_freq",
) -> Column:
    return col(freq_column) >= col(antecedent_freq_column) * lit(
        Decimal(str(min_confidence))
    )


def generate_association_rules(
    itemsets: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Generate all rules that meet ``min_confidence``. Either side may contain multiple items."""
    if not 0 <= min_confidence <= 1:
        raise ValueError(f"min_confidence must lie in [0, 1], not {min_confidence}")
    counts = materialize(itemsets).select(ITEMS, "freq", "support")
    rules = counts.select("*", _explode_subset_masks(ITEMS)).select(
        _filter_by_mask(ITEMS, 1).alias("antecedent"),
        _filter_by_mask(ITEMS, 0).alias("consequent"),
        "freq",
        "support",
    )
    for side in ("antecedent", "consequent"):
        side_counts = counts.toDF(side, f"{side}_freq", f"{side}_support")
        rules = join_lookup(rules, side_counts, [side], "inner")
    return rules.filter(_meets_min_confidence(min_confidence))


def with_rule_metrics(rules: DataFrame) -> DataFrame:
    """Add confidence, lift, leverage and conviction. Conviction is infinite when confidence is 1."""
    confidence = col("freq") / col("antecedent_freq")
    expected_support = col("antecedent_support") * col("consequent_support")
    conviction = try_divide(1 - col("consequent_support"), 1 - confidence)
    return rules.withColumns(
        {
            "confidence": confidence,
            "lift": col("support") / expected_support,
            "leverage": col("support") - expected_support,
            "conviction": coalesce(conviction, lit(math.inf)),
        }
    )


def mine_rules(
    baskets: DataFrame,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Mine association rules and their metrics, keeping antecedents and consequents as arrays."""
    return with_rule_metrics(
        generate_association_rules(
            mine_frequent_itemsets(baskets, min_support), min_confidence
        )
    )


def format_itemset_report(itemsets: DataFrame) -> DataFrame:
    """Format itemsets as readable text and add their item counts."""
    n_items = size(ITEMS).alias("n_items")
    return itemsets.select(
        format_itemset(col(ITEMS)).alias(ITEMS), n_items, "freq", "support"
    )


def _format_rule_sides() -> list[Column]:
    return [
        format_itemset(col(side)).alias(f"{side}s")
        for side in ("antecedent", "consequent")
    ]


def format_rule_report(rules: DataFrame) -> DataFrame:
    """Format antecedents and consequents as readable text, followed by the rule metrics."""
    return rules.select(*_format_rule_sides(), *S.RULE_METRICS)


def recheck_rules(
    rules: DataFrame,
    baskets: DataFrame,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Recompute the counts and metrics of rules from ``mine_rules`` on another set of baskets.

    ``still_holds`` is true if a rule meets both thresholds there. Division by zero yields null.
    Basket subsets are counted as in mining, which avoids a cross join of baskets and rules.
    """
    rule_itemset = sort_array(concat("antecedent", "consequent"))
    rules = materialize(rules.withColumn("both", rule_itemset))
    item_rows = rules.select(explode("both")).distinct().take(MAX_PRUNING_ITEMS + 1)
    allowed_items = (
        [item for (item,) in item_rows] if len(item_rows) <= MAX_PRUNING_ITEMS else None
    )
    counts = materialize(_count_subsets(baskets, allowed_items))
    n_baskets = baskets.count()
    count_columns = {
        join_key: f"n_{join_key}" for join_key in ("antecedent", "consequent", "both")
    }
    for join_key, count_column in count_columns.items():
        rules = join_lookup(
            rules, counts.toDF(join_key, count_column), [join_key]
        ).fillna({count_column: 0})

    n_antecedent, n_consequent, n_both = map(col, count_columns.values())
    confidence = try_divide(n_both, n_antecedent)
    is_frequent = n_both >= max(min_support_count(min_support, n_baskets), 1)
    is_confident = _meets_min_confidence(min_confidence, "n_both", "n_antecedent")
    return rules.select(
        *_format_rule_sides(),
        *("support", "confidence", "lift"),
        *count_columns.values(),
        try_divide(n_both, lit(n_baskets)).alias("new_support"),
        confidence.alias("new_confidence"),
        try_divide(confidence * n_baskets, n_consequent).alias("new_lift"),
        (is_frequent & is_confident).alias("still_holds"),
    )


def _lift_sort_order() -> list[Column]:
    """Order by descending lift, breaking ties by text since a rule and its reverse have equal lift."""
    return [-round_for_comparison(col("lift")), *map(col, S.RULE_SIDES)]


def sort_rules_by_lift(report: DataFrame) -> DataFrame:
    """Sort a rule report by descending lift."""
    return report.orderBy(*_lift_sort_order())


def rank_rules(report: DataFrame) -> DataFrame:
    """Rank the rules in a report by descending lift."""
    return with_ordinal(report, _lift_sort_order()).select(ORDINAL, *report.columns)


def get_top_rules(report: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` rules by lift, with their ranks."""
    return get_top_n(report, _lift_sort_order(), limit).select(ORDINAL, *report.columns)


def sweep_rule_thresholds(
    baskets: DataFrame,
    supports: Sequence[float] = (0.0025, 0.005, 0.01, 0.02, 0.05),
    confidences: Sequence[float] = (0.5, 0.7, 0.9),
) -> DataFrame:
    """Compute the itemset count, rule count and maximum lift for each (support, confidence) pair.

    Mining runs only once, at the lowest thresholds.
    """
    item_stats = compute_item_stats(baskets, min(supports)).first()
    itemsets = materialize(mine_frequent_itemsets(baskets, min(supports), item_stats))
    rules = with_rule_metrics(generate_association_rules(itemsets, min(confidences)))
    rules_and_itemsets = rules.select("freq", "antecedent_freq", "lift").unionByName(
        itemsets.select("freq"), allowMissingColumns=True
    )

    def build_metrics_expr(support: float, confidence: float) -> Column:
        is_frequent = col("freq") >= min_support_count(support, item_stats.n_baskets)
        is_rule = is_frequent & _meets_min_confidence(confidence)
        return struct(
            lit(float(support)).alias("min_support"),
            lit(float(confidence)).alias("min_confidence"),
            count_if(is_frequent & isnull("lift")).alias("n_itemsets"),
            count_if(is_rule).alias("n_rules"),
            F.max(when(is_rule, col("lift"))).alias("max_lift"),
        )

    agg_exprs = [
        build_metrics_expr(support, confidence)
        for support in supports
        for confidence in confidences
    ]
    return rules_and_itemsets.agg(array(*agg_exprs).alias("outcomes")).select(
        inline("outcomes")
    )


def find_supporting_baskets(
    baskets: DataFrame, rules: DataFrame, consequent: str, key: str = S.ROW_ID
) -> DataFrame:
    """Find the baskets that support a rule predicting the single item ``consequent``.

    Returns each basket's number of matching rules and its highest-confidence match. A basket is
    joined only to rules whose first antecedent item it contains.
    """
    consequent_rules = rules.filter(col("consequent") == lit([consequent])).select(
        get("antecedent", 0).alias("item"),
        "antecedent",
        struct(
            (-round_for_comparison(col("confidence"))).alias("rank"),
            format_itemset(col("antecedent")).alias("antecedents"),
            "confidence",
            "lift",
        ).alias("rule"),
    )
    candidates = baskets.filter(array_contains(ITEMS, consequent))
    return (
        candidates.select(key, ITEMS, explode(ITEMS).alias("item"))
        .transform(join_lookup, consequent_rules, ["item"], "inner")
        .filter(size(array_except("antecedent", ITEMS)) == 0)
        .groupBy(key)
        .agg(count("*").alias("n_rules"), F.min("rule").alias("best"))
        .select(key, "n_rules", "best.antecedents", "best.confidence", "best.lift")
    )
