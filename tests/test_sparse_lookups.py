"""Tests that unmatched claims skip the shuffle when a lookup table is too large to broadcast."""

from hashlib import sha256

import pytest
from pyspark.sql.functions import col, expr

from claimlens import schema as S
from claimlens.operators import features, joins
from claimlens.queries.features import labelled_features
from claimlens.queries.features_sql import LABELLED_FEATURES
from claimlens.scratch import materialize
from claimlens.session import temporary_settings
from tests.support import (
    assert_same_rows,
    row_multiset,
    broadcast_threshold,
    day,
    count_shuffled_rows,
    run_sql,
    make_typed_claims,
    values,
)

ROWS = 4000


def shuffled_columns(plan) -> set[str]:
    exchange_columns = (
        plan.schema().fieldNames() if plan.nodeName() == "Exchange" else ()
    )
    children = plan.children()
    return set(exchange_columns).union(
        *(shuffled_columns(children.apply(i)) for i in range(children.size()))
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("limit", ["16", "512"])
def test_bloom_filter_join_matches_plain_join(spark, how, limit):
    df = spark.range(ROWS).selectExpr("nullif(id % 1500, 7) AS key", "id")
    lookup_df = spark.range(400).selectExpr(
        "nullif(id % 300 * 7, 7) AS key", "id AS value"
    )
    with broadcast_threshold(spark, limit):
        actual = row_multiset(joins.join_with_bloom_filter(df, lookup_df, ["key"], how))
    assert actual == row_multiset(df.join(lookup_df, "key", how))


def test_duplicate_candidates_include_all_duplicates_and_few_false_positives(spark):
    key = expr("CASE WHEN id < 100 THEN id % 50 WHEN id >= 102 THEN id END")
    df = spark.range(ROWS).select("id", key.alias("key"))
    with broadcast_threshold(spark, "512"):
        candidate_ids = values(joins.find_duplicate_candidates(df, ["key"]), "id", "id")
    assert candidate_ids[:102] == list(range(102))
    assert len(candidate_ids) < 200


def test_features_avoid_shuffling_singleton_claims_and_unused_columns(spark):
    # Synthetic IDs, long enough to push the lookup tables over the broadcast threshold.
    synthetic_ids = [
        sha256(b"%d" % (i // 2 if i < 400 else i)).hexdigest() for i in range(ROWS)
    ]
    claims_df = make_typed_claims(
        spark,
        clm_id=list(map(str, range(ROWS))),
        desynpuf_id=synthetic_ids,
        prvdr_num=synthetic_ids,
        clm_from_dt=day(0),
    )
    with broadcast_threshold(spark, "4k"):
        features_df = features.build_claim_features(materialize(claims_df)).select(
            S.ROW_ID, *S.FEATURES
        )
        assert count_shuffled_rows(features_df) < ROWS
        assert S.CLAIM_ID not in shuffled_columns(
            features_df._jdf.queryExecution().executedPlan()
        )
        assert row_multiset(features_df, S.VELOCITY, S.DUPLICATE_COUNT) == {
            (2, 1): 400,
            (1, 0): ROWS - 400,
        }


def test_velocity_counts_singleton_claim_only_with_id_provider_and_date(spark):
    claims_df = make_typed_claims(
        spark,
        clm_id=["1", None, "3", None, "5", "6"],
        prvdr_num=["A", "B", "C", "C", None, "A"],
        clm_from_dt=[day(0)] * 5 + [None],
    )
    external_counts_df = features.count_claims_by_provider_day(
        claims_df.filter(col(S.PROVIDER) != "A")
    )
    with broadcast_threshold(spark, "512"):
        default_velocity_df, external_velocity_df = (
            features.provider_velocity(claims_df, counts_df)
            for counts_df in (None, external_counts_df)
        )
        assert values(default_velocity_df, S.VELOCITY) == [1, 0, 1, 1, None, None]
        assert values(external_velocity_df, S.VELOCITY) == [None, 0, 1, 1, None, None]


def test_features_with_bloom_filtered_lookups_match_reference_sql(spark, awkward_dir):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        actual = labelled_features(spark, awkward_dir).toArrow()
    assert_same_rows(actual, run_sql(LABELLED_FEATURES, awkward_dir))


def test_single_claim_physician_pairs_skip_shuffle(spark):
    # Synthetic IDs, long enough to push the pair lookup over the broadcast threshold.
    claims_df = spark.range(ROWS).selectExpr(
        "id AS row_id",
        "if(id % 97 = 0, NULL, string(id)) AS clm_id",
        "if(id % 89 = 0, NULL, sha2(string(id % 3800 % 101), 256)) AS at_physn_npi",
        "sha2(string(id % 3800 % 103), 256) AS op_physn_npi",
    )
    lookup_df = features.build_pair_lookup(features.pair_counts(claims_df))
    expected = features.pair_concentration(claims_df, lookup_df).toArrow()
    with broadcast_threshold(spark, "24k"):
        actual_df = features.pair_concentration(claims_df)
        assert count_shuffled_rows(actual_df) < ROWS / 4
        assert_same_rows(actual_df, expected)


@pytest.mark.parametrize("size", [ROWS, 25 * ROWS])
def test_bloom_filter_selectivity_is_stable_as_key_count_grows(spark, size):
    df = spark.range(size).selectExpr("id - int(id % 10 = 1) AS key")
    with broadcast_threshold(spark, "512"):
        assert (
            0.2 * size
            <= joins.find_duplicate_candidates(df, ["key"]).count()
            < 0.22 * size
        )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_saturated_bloom_filter_does_not_drop_rows(spark, how):
    df = spark.range(ROWS).selectExpr("nullif(id % 1500, 7) AS key", "id")
    lookup_df = spark.range(400).selectExpr(
        "nullif(id % 300 * 7, 7) AS key", "id AS value"
    )
    small_filter_conf = {"spark.sql.optimizer.runtime.bloomFilter.maxNumBits": "64"}
    with broadcast_threshold(spark, "16"), temporary_settings(spark, small_filter_conf):
        joined_df = joins.join_with_bloom_filter(df, lookup_df, ["key"], how)
        assert count_shuffled_rows(joined_df) > ROWS
        assert row_multiset(joined_df) == row_multiset(df.join(lookup_df, "key", how))
