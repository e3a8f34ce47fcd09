"""Tests for connected components, triangle counts and communities on graphs with known results."""

import itertools
import random
import re
from collections import Counter

import pytest

from claimlens import scratch
from claimlens.operators.graphs import (
    detect_communities,
    connected_components,
    count_triangles,
)
from claimlens.operators.rings import detect_physician_communities
from claimlens.queries import profiles
from claimlens.session import create_local_df, temporary_settings
from tests.support import make_typed_claims


def make_edges_df(spark, edges):
    return create_local_df(spark, edges, "a long, b long")


@pytest.mark.parametrize("batch_edges", ["10000", "3"])
def test_long_path_and_star_each_form_one_component(spark, batch_edges):
    path_nodes = random.Random(1).sample(range(300), 300)
    edges = [
        *itertools.pairwise(path_nodes),
        *((2000, spoke) for spoke in range(1000, 1200)),
    ]
    expected = dict.fromkeys(path_nodes, 0) | dict.fromkeys(
        [2000, *range(1000, 1200)], 1000
    )
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_edges}
    ):
        assert (
            dict(connected_components(make_edges_df(spark, edges)).collect())
            == expected
        )


def test_counts_triangles_in_wheel_graph(spark):
    rim = range(1, 101)
    edges = [*((0, node) for node in rim), *((node, node % 100 + 1) for node in rim)]
    counts = {
        node: tuple(stats)
        for node, *stats in count_triangles(make_edges_df(spark, edges)).collect()
    }
    assert counts == {0: (100, 100, 200 / 9900)} | dict.fromkeys(rim, (3, 2, 2 / 3))


def test_communities_separate_practices_from_loosely_attached_ring(spark):
    group_sizes = {"a": 7, "b": 7, "ring": 3}
    members = {
        name: [f"{name}{i}" for i in range(size)] for name, size in group_sizes.items()
    }
    internal_edges = [
        pair for group in members.values() for pair in itertools.combinations(group, 2)
    ]
    invalid_edges = [("a0", "a0"), ("a0", "Unknown"), (None, "b0"), ("", "b1")]
    attending, operating = map(
        list, zip(*internal_edges * 4, ("a0", "b0"), ("ring1", "a3"), *invalid_edges)
    )
    claims = make_typed_claims(spark, at_physn_npi=attending, op_physn_npi=operating)
    actual = {row.npi: row for row in detect_physician_communities(claims).collect()}
    expected = {npi: group[0] for group in members.values() for npi in group}
    assert {npi: row.community_id for npi, row in actual.items()} == expected
    assert actual["ring1"][1:] == (9, "ring0", 3, 12, 1, pytest.approx(12 / 13))


def test_no_single_node_move_improves_modularity(spark):
    rng = random.Random(3)
    edges = {
        tuple(sorted((a, (a + rng.randint(1, 9)) % 150))) for a in list(range(150)) * 2
    }
    actual = detect_communities(
        make_edges_df(spark, list(edges)).selectExpr("*", "1L AS weight")
    ).collect()
    membership = {row.node: row.community for row in actual}

    def compute_scaled_modularity(assignment):
        volumes = Counter(assignment[node] for edge in edges for node in edge).values()
        n_internal_edges = sum(assignment[a] == assignment[b] for a, b in edges)
        return 4 * len(edges) * n_internal_edges - sum(volume**2 for volume in volumes)

    candidates = (
        membership | {a: membership[b]} for edge in edges for a, b in (edge, edge[::-1])
    )
    assert max(map(compute_scaled_modularity, candidates)) <= compute_scaled_modularity(
        membership
    )


def test_no_iteration_broadcasts_nodes_or_communities(spark, monkeypatch):
    original_write = scratch._write
    broadcast_keys = set()

    def recording_write(df, path):
        plan = df._jdf.queryExecution().executedPlan().toString()
        broadcast_keys.update(re.findall(r"BroadcastHashJoin \[(\w+)#", plan))
        return original_write(df, path)

    monkeypatch.setattr(scratch, "_write", recording_write)
    edges = make_edges_df(spark, [(1, 2), (3, 4)]).selectExpr("*", "1L AS weight")
    membership = {
        row.node: row.community for row in detect_communities(edges).collect()
    }
    assert membership[1] == membership[2] != membership[3] == membership[4]
    assert broadcast_keys <= {"_bucket", "sort_range"}


def test_hub_keeps_all_edges_when_adjacency_list_is_split(spark, monkeypatch):
    monkeypatch.setattr("claimlens.operators.graphs.LINKS_PER_LIST", 2)
    edges = make_edges_df(spark, [(0, spoke) for spoke in range(1, 8)]).selectExpr(
        "*", "1L AS weight"
    )
    actual = detect_communities(edges).collect()
    assert {row.node: row.strength for row in actual} == {0: 7} | dict.fromkeys(
        range(1, 8), 1
    )
    assert len({row.community for row in actual}) == 1


def test_physician_communities_have_high_modularity(spark, medium_dir):
    physicians = profiles.physician_communities(spark, medium_dir).toPandas()
    communities = physicians.drop_duplicates("community_id")
    assert physicians.npi.is_unique and communities.community_size.sum() == len(
        physicians
    )
    total_volume = physicians.shared_claims.sum()
    volumes = 2 * communities.internal_claims + communities.external_claims
    modularity = (
        2 * communities.internal_claims / total_volume - (volumes / total_volume) ** 2
    ).sum()
    assert volumes.sum() == total_volume
    assert modularity > 0.8


def test_community_totals_are_not_broadcast(spark):
    claims = make_typed_claims(
        spark, at_physn_npi=["A", "A", "C"], op_physn_npi=["B", "B", "D"]
    )
    actual = detect_physician_communities(claims)
    plan = actual._jdf.queryExecution().executedPlan().toString()
    assert set(re.findall(r"BroadcastHashJoin \[(\w+)#", plan)) <= {"_bucket"}
    internal_claims = {row.npi: row.internal_claims for row in actual.collect()}
    assert internal_claims == {"A": 2, "B": 2, "C": 1, "D": 1}
