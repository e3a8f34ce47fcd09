"""Tests for matching injected physician rings to groups found by unsupervised detection."""

from claimlens.operators.rings import evaluate_ring_detection, with_best_matching_group
from tests.support import row_multiset, make_typed_claims


def test_best_match_maximizes_jaccard_and_breaks_ties_by_smallest_id(spark):
    members_df = spark.createDataFrame(
        zip("abcdefgh", "aaaaeegg"), "npi string, planted_id string"
    )
    rings_df = (
        members_df.groupBy("planted_id").count().toDF("planted_id", "planted_size")
    )
    groups_df = spark.createDataFrame(
        zip("abcdef", "wwwxzy", [40, 40, 40, 2, 3, 3]),
        "npi string, ring_id string, ring_size long",
    )
    assert set(
        row_multiset(with_best_matching_group(rings_df, members_df, groups_df, "ring"))
    ) == {
        ("a", 4, "x", 2, 1, 1 / 5),
        ("e", 2, "y", 3, 1, 1 / 4),
        ("g", 2, None, 0, 0, 0.0),
    }


def test_injected_ring_edges_require_two_labelled_claims_in_either_role(spark):
    injected_pairs = [
        *["AB"] * 3,
        "BC",
        "CB",
        "CD",
        "EF",
        "FE",
        *[("G", "Unknown")] * 2,
        "HH",
        "HH",
    ]
    attending_npis, operating_npis = map(list, zip(*injected_pairs, *["IJ"] * 3))
    claims_df = make_typed_claims(
        spark,
        clm_id="1",
        at_physn_npi=attending_npis,
        op_physn_npi=operating_npis,
        is_injected_fraud=[1] * len(injected_pairs) + [0] * 3,
        fraud_pattern="physician_ring",
    )
    chain_ring, pair_ring = sorted(row_multiset(evaluate_ring_detection(claims_df)))
    assert chain_ring[:6] == ("A", 3, "A", 2, 2, 2 / 3)
    assert pair_ring == ("E", 2, None, 0, 0, 0.0, "E", 2, 2, 1.0)
