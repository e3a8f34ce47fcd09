"""Tests for baskets, frequent itemsets and association rules against known results and MLlib."""

import math

import pytest
from pyspark.ml.fpm import FPGrowth

from claimlens.operators import baskets, itemsets
from claimlens.queries.tables import labelled_claims
from claimlens.session import create_local_df
from tests.support import make_typed_claims, values


def make_baskets(spark, basket_strings):
    """Create a DataFrame with one basket per string, treating each character as an item."""
    return create_local_df(
        spark, [(sorted(basket),) for basket in basket_strings], "items array<string>"
    )


def collect_itemset_frequencies(itemsets_df) -> dict[str, int]:
    return {"".join(sorted(row["items"])): row.freq for row in itemsets_df.collect()}


def test_quartile_edges_are_interpolated(spark):
    claims_df = make_typed_claims(spark, clm_pmt_amt=[1, 2, 3, 10, math.nan])
    assert baskets.payment_quartile_edges(claims_df) == [1, 1.75, 2.5, 4.75, 10]
    expected = ["pmt_low", "pmt_med", "pmt_high", "pmt_very_high", None]
    assert (
        values(baskets.with_payment_quartile(claims_df), baskets.PAYMENT_BUCKET)
        == expected
    )


def test_baskets_omit_missing_values_by_default(spark):
    claims_df = make_typed_claims(
        spark, clm_utlztn_day_cnt=[0, 2, 3, 10, 11, 1001, math.nan]
    )
    length_of_stay_items = [
        [],
        ["los_1-2"],
        ["los_3-5"],
        ["los_6-10"],
        ["los_10+"],
        [],
        [],
    ]
    expected = [["SOLO_PHYSICIAN", *items] for items in length_of_stay_items]
    assert values(baskets.build_claim_baskets(claims_df), baskets.ITEMS) == expected
    filled_baskets = values(
        baskets.build_claim_baskets(claims_df, missing_item="nan"), baskets.ITEMS
    )
    assert filled_baskets[0] == [
        "DRG=nan",
        "DX=nan",
        "PRC=nan",
        "SOLO_PHYSICIAN",
        "nan",
    ]


def test_rules_support_multi_item_consequents(spark):
    rules_df = itemsets.mine_rules(
        make_baskets(spark, ["abc", "abc", "ab", "d"]), 0.5, 0.5
    )
    rules = {row[:2]: row for row in itemsets.format_rule_report(rules_df).collect()}
    assert len(rules) == 12
    assert rules["c", "a, b"][2:] == pytest.approx(
        (0.5, 0.75, 0.5, 1, 4 / 3, 0.125, math.inf)
    )
    assert rules["a", "c"].conviction == pytest.approx(1.5)


def test_min_support_is_applied_to_integer_counts(spark):
    itemsets_df = itemsets.mine_frequent_itemsets(
        make_baskets(spark, ["a"] * 7 + ["b"] * 6 + [""] * 687), 0.01
    )
    assert collect_itemset_frequencies(itemsets_df) == {"a": 7}


@pytest.mark.parametrize("max_pruning_items", [itemsets.MAX_PRUNING_ITEMS, 3])
def test_itemsets_match_fp_growth(spark, sample_dir, monkeypatch, max_pruning_items):
    monkeypatch.setattr(itemsets, "MAX_PRUNING_ITEMS", max_pruning_items)
    baskets_df = baskets.build_claim_baskets(labelled_claims(spark, sample_dir))
    expected_df = FPGrowth(minSupport=0.0125).fit(baskets_df).freqItemsets
    assert collect_itemset_frequencies(
        itemsets.mine_frequent_itemsets(baskets_df, 0.0125)
    ) == collect_itemset_frequencies(expected_df)


@pytest.mark.parametrize("limits", [(0, 0.5), (1.5, 0.5), (0.5, 2)])
def test_mine_rules_rejects_out_of_range_thresholds(spark, limits):
    with pytest.raises(ValueError, match="must lie in"):
        itemsets.mine_rules(make_baskets(spark, ["a"]), *limits)
