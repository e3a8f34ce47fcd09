"""Cheaper approximations of the exact summaries, each with a known error bound."""

from collections import Counter
from collections.abc import Iterator
from functools import partial, reduce
from itertools import chain, combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    struct,
    theta_difference,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)

from claimlens import schema as S
from claimlens.functions.numbers import finite_or_null
from claimlens.functions.text import is_known_id
from claimlens.operators.baskets import ITEMS
from claimlens.operators.itemsets import MIN_SUPPORT, min_support_count
from claimlens.operators.physicians import ROLE_CATEGORIES
from claimlens.operators.profiles import compute_category_distribution
from claimlens.scratch import materialize

# Log2 of the sketch sizes, giving relative standard errors of 0.8% and 0.4% respectively.
HLL_PRECISION = 14
THETA_PRECISION = 16

# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 4000

# Maximum underestimate of an itemset's support, as a fraction of the minimum support.
PREVIEW_ERROR = 0.1

# Maps each frequency table to its (grouping column, distinct-count column).
FREQUENCY_TABLES = {
    "diagnosis": (S.DIAGNOSIS, S.PATIENT),
    "provider": (S.PROVIDER, S.CLAIM_ID),
}


def build_frequency_sketches(claims: DataFrame) -> DataFrame:
    """Build mergeable HyperLogLog sketches of patients per diagnosis and claims per provider."""

    def build_entry(kind: str, group_column: str, id_column: str) -> Column:
        # Sketches ignore empty strings, which are valid IDs here, so hash the ID first.
        hashed_id = when(isnotnull(id_column), xxhash64(id_column)).alias("member")
        return struct(
            lit(kind).alias("kind"), col(group_column).alias("code"), hashed_id
        )

    entries = array(
        *(build_entry(kind, *columns) for kind, columns in FREQUENCY_TABLES.items())
    )
    groups = claims.select(inline(entries)).groupBy("kind", "code")
    return groups.agg(
        count("*").alias("n_rows"),
        hll_sketch_agg("member", HLL_PRECISION).alias("sketch"),
    )


def merge_frequency_sketches(*deliveries: DataFrame) -> DataFrame:
    """Merge the sketches and row counts of several data deliveries by kind and code."""
    return (
        reduce(DataFrame.unionByName, deliveries)
        .groupBy("kind", "code")
        .agg(F.sum("n_rows").alias("n_rows"), hll_union_agg("sketch").alias("sketch"))
    )


def estimate_frequencies(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct count from each sketch."""
    estimate = hll_sketch_estimate("sketch").alias("estimate")
    return sketches.select("kind", "code", "n_rows", estimate)


def approx_payment_quartiles(claims: DataFrame) -> DataFrame:
    """Estimate payment quartiles per DRG and overall in a single scan."""
    payments = claims.select(S.DRG, S.PAYMENT).filter(
        finite_or_null(col(S.PAYMENT)).isNotNull()
    )
    quartiles = percentile_approx(S.PAYMENT, [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    scope = when(grouping(S.DRG) == 1, "all").otherwise("drg")
    return (
        payments.rollup(S.DRG)
        .agg(scope.alias("scope"), count("*").alias("n"), quartiles.alias("q"))
        .filter((col("n") > 0) & ((col("scope") == "all") | isnotnull(S.DRG)))
        .selectExpr("scope", S.DRG, "n", "q[0] AS q25", "q[1] AS q50", "q[2] AS q75")
    )


def approx_physician_overlap(claims: DataFrame) -> DataFrame:
    """Estimate the overlap of attending and operating physicians with one theta sketch per role."""
    known_npis = {
        role: when(is_known_id(col(role)), col(role)) for role in S.PHYSICIAN_PAIR_KEYS
    }
    sketches = claims.agg(
        *(
            theta_sketch_agg(npi, THETA_PRECISION).alias(role)
            for role, npi in known_npis.items()
        )
    )
    category_sketches = (
        theta_intersection(S.ATTENDING, S.OPERATING),
        theta_difference(S.ATTENDING, S.OPERATING),
        theta_difference(S.OPERATING, S.ATTENDING),
    )
    sizes = [F.max(theta_sketch_estimate(sketch)) for sketch in category_sketches]
    categories = dict(zip(ROLE_CATEGORIES.values(), sizes))
    return compute_category_distribution(sketches, categories, "category").select(
        "category", "n", "pct"
    )


def approx_frequent_itemsets(
    baskets: DataFrame, min_support: float = MIN_SUPPORT
) -> DataFrame:
    """Find all frequent itemsets in one scan, possibly including some just below ``min_support``.

    Each batch emits only the itemsets above a local count threshold, and the partial counts are
    summed. The undercount stays within the ``PREVIEW_ERROR`` bound regardless of basket order.
    """
    summarise = partial(_find_local_frequent_itemsets, PREVIEW_ERROR * min_support)
    totals = materialize(
        baskets.select(ITEMS)
        .mapInArrow(summarise, f"{ITEMS} array<string>, freq long, unreported long")
        .groupBy(ITEMS)
        .agg(F.sum("freq").alias("freq"), F.sum("unreported").alias("unreported"))
    )
    _, n_baskets, max_undercount = totals.filter(F.size(ITEMS) == 0).first() or (
        [],
        0,
        0,
    )
    upper_bound = col("freq") + max_undercount - col("unreported")
    frequent = totals.filter(
        (upper_bound >= min_support_count(min_support, n_baskets)) & (F.size(ITEMS) > 0)
    )
    return frequent.select(
        ITEMS, "freq", (col("freq") / max(n_baskets, 1)).alias("support")
    )


def _find_local_frequent_itemsets(
    rare_share: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's itemsets above the count threshold, including the empty itemset.

    ``unreported`` holds that threshold, which is the highest count an omitted itemset can have.
    """
    for batch in batches:
        baskets = batch[ITEMS].to_numpy(zero_copy_only=False)
        threshold = int(rare_share * len(baskets))
        frequent_items = {
            item
            for item, n in Counter(chain.from_iterable(baskets)).items()
            if n > threshold
        }
        pruned = Counter(
            tuple(filter(frequent_items.__contains__, basket)) for basket in baskets
        )
        counts = Counter()
        for basket, basket_count in pruned.items():
            for size in range(len(basket) + 1):
                for subset in combinations(basket, size):
                    counts[subset] += basket_count
        itemsets, freqs = zip(
            *(entry for entry in counts.items() if entry[1] > threshold)
        )
        items = pa.array(itemsets, pa.list_(pa.string()))
        yield pa.record_batch(
            {ITEMS: items, "freq": freqs, "unreported": [threshold] * len(itemsets)}
        )
