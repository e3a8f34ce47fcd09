"""Tests that approximate results stay within their stated error bounds."""

import numpy as np
import pytest
from pyspark.sql.functions import array, array_compact, col, when

from claimlens import schema as S
from claimlens.operators import estimates
from claimlens.queries import (
    cleaning,
    cleaning_sql,
    mining,
    mining_sql,
    profiles,
    profiles_sql,
)
from claimlens.queries.features_sql import FINITE_CLAIMS
from tests.support import assert_same_rows, run_sql


def test_frequency_estimates_handle_edge_case_codes_and_ids(spark, awkward_dir):
    exact = run_sql(
        f"""SELECT 'diagnosis', icd9_dgns_cd_1, count(*), count(DISTINCT desynpuf_id)
        FROM ({cleaning_sql.CLEANED_CLAIMS}) GROUP BY ALL
        UNION ALL SELECT 'provider', prvdr_num, count(*), count(DISTINCT clm_id)
        FROM ({cleaning_sql.CLEANED_CLAIMS}) GROUP BY ALL""",
        awkward_dir,
    )
    expected = {
        (kind, code): (n_rows, pytest.approx(n_distinct, rel=0.03))
        for kind, code, n_rows, n_distinct in (
            row.values() for row in exact.to_pylist()
        )
    }
    actual = cleaning.approx_frequency_tables(spark, awkward_dir).collect()
    assert {row[:2]: row[2:] for row in actual} == expected


def test_merges_sketches_of_overlapping_batches(spark):
    def build_batch_sketches(start: int, end: int):
        ids = (f"string(id) AS {column}" for column in (S.PATIENT, S.CLAIM_ID))
        codes = (f"'A' AS {column}" for column in (S.DIAGNOSIS, S.PROVIDER))
        return estimates.build_frequency_sketches(
            spark.range(start, end).selectExpr(*ids, *codes)
        )

    merged = estimates.merge_frequency_sketches(
        build_batch_sketches(0, 200_000), build_batch_sketches(100_000, 300_000)
    )
    actual = [row[2:] for row in estimates.estimate_frequencies(merged).collect()]
    assert actual == [(400_000, pytest.approx(300_000, rel=0.03))] * 2


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_approx_quartiles_are_within_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    claims = run_sql(FINITE_CLAIMS, data_dir).to_pandas().dropna(subset=S.PAYMENT)
    groups = {
        ("drg", drg): payments for drg, payments in claims.groupby(S.DRG)[S.PAYMENT]
    }
    groups["all", None] = claims[S.PAYMENT]
    actual = profiles.approx_payment_quartiles(spark, data_dir).collect()
    assert {row[:2]: row.n for row in actual} == {
        key: len(payments) for key, payments in groups.items()
    }
    for row in actual:
        payments = groups[row[:2]].to_numpy()
        for quantile, estimate in zip((0.25, 0.5, 0.75), row[3:]):
            assert np.sum(payments < estimate) <= (quantile + 0.001) * row.n + 1
            assert np.sum(payments <= estimate) >= (quantile - 0.001) * row.n - 1


def test_approx_physician_overlap_is_exact_at_low_cardinality(spark, awkward_dir):
    exact = run_sql(profiles_sql.PHYSICIAN_OVERLAP, awkward_dir).drop_columns("ordinal")
    assert_same_rows(profiles.approx_physician_overlap(spark, awkward_dir), exact)


def test_approx_physician_overlap_is_within_tolerance_at_high_cardinality(spark):
    claims = (
        spark.range(500_000)
        .selectExpr("string(id)", "string(id + 400000)")
        .toDF(*S.PHYSICIAN_PAIR_KEYS)
    )
    sizes = [row.n for row in estimates.approx_physician_overlap(claims).collect()]
    assert sizes == pytest.approx([100_000, 400_000, 400_000], abs=9000)


def test_approx_itemsets_are_exact_for_small_input(spark, awkward_dir):
    exact = run_sql(mining_sql.FREQUENT_ITEMSETS, awkward_dir).drop_columns("freq")
    assert_same_rows(mining.approx_frequent_itemsets(spark, awkward_dir), exact)


def test_approx_itemset_frequency_counts_all_baskets(spark):
    baskets = spark.range(1_200_000).selectExpr(
        "if(id % 7 = 0, array('a'), array()) AS items"
    )
    assert estimates.approx_frequent_itemsets(baskets).first().freq == 171_429


def test_approx_itemsets_are_within_tolerance_for_large_sorted_input(spark):
    n_baskets = 2_000_000
    supports = {"a": 0.5, "b": 0.04, "c": 0.012, "d": 0.0079}
    items = [
        when(col("id") < support * n_baskets, item)
        for item, support in supports.items()
    ]
    baskets = spark.range(n_baskets).select("id", array_compact(array(*items)))
    actual = estimates.approx_frequent_itemsets(
        baskets.toDF(S.ROW_ID, "items")
    ).collect()
    assert {"".join(row["items"]): row.support for row in actual} == pytest.approx(
        {
            itemset: supports[itemset[-1]]
            for itemset in ("a", "b", "c", "ab", "ac", "bc", "abc")
        },
        abs=0.002,
    )
