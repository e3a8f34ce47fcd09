"""Connected components, triangle counts and communities for an undirected edge list ``(a, b)``.

Per-node values are aggregated and joined back with ``join_lookup``, so the edges of a high-degree
node are spread across many tasks. Iterative algorithms materialize the result of every iteration.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from claimlens.functions.numbers import share
from claimlens.operators.joins import join_lookup, join_shuffled, materialize_if_large
from claimlens.operators.ranking import ORDINAL, with_ordinal
from claimlens.scratch import materialize, materialize_and_cleanup
from claimlens.session import get_shuffle_partitions

# Percentage of nodes that may change community per iteration. If all nodes updated at once, two
# neighbours would swap communities indefinitely.
NODE_UPDATE_PERCENT = 75

# Target adjacency list size. A high-degree node gets multiple lists, which spreads it across tasks.
LINKS_PER_LIST = 256


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions, as ``node`` and ``partner``."""
    endpoints = expr(
        "inline(array(struct(a AS node, b AS partner), struct(b AS node, a AS partner)))"
    )
    return edges.select(endpoints, *edges.drop("a", "b").columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the component's smallest node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the
    lowest-hash node it is known to be connected to. Each iteration shrinks the graph by a constant
    factor, so the iteration count is logarithmic even for a long chain. Tasks also resolve
    components within each batch of edges, avoiding many final iterations over a nearly empty graph.
    """
    merge_mappings = []
    edges = materialize(edges.select("a", "b"))
    while not merge_mappings or not edges.isEmpty():
        merge_mappings.append(
            materialize(_find_merge_targets(edges, seed=len(merge_mappings)))
        )
        edges = materialize(_contract_edges(edges, merge_mappings[-1]))

    roots = merge_mappings.pop().select("node", "target")
    for mapping in reversed(merge_mappings):
        joined = join_lookup(mapping, roots.toDF("target", "root"), ["target"])
        roots = joined.select("node", coalesce("root", "target").alias("target"))
    roots = materialize_if_large(roots)
    component_labels = roots.groupBy("target").agg(
        F.min("node").alias("component"), count("*").alias("n")
    )
    return join_lookup(roots, component_labels, ["target"], weight="n").drop("target")


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    node_type = edges.schema["a"].dataType.simpleString()
    return (
        edges.selectExpr("a", "b", f"xxhash64({seed}, a)", f"xxhash64({seed}, b)")
        .mapInArrow(
            _find_batch_merge_targets,
            f"node {node_type}, degree long, target {node_type}, draw long",
        )
        .groupBy("node")
        .agg(min_by("target", "draw").alias("target"), F.sum("degree").alias("degree"))
    )


def _find_batch_merge_targets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each node's degree and lowest-hash reachable node within each batch."""
    for batch in batches:
        endpoints = pa.concat_arrays(batch.columns[:2])
        hashes = pa.concat_arrays(batch.columns[2:])
        nodes = endpoints.take(pc.sort_indices(hashes)).unique()
        node_indices = pc.index_in(endpoints, nodes).to_numpy()
        targets = nodes.take(
            _label_local_components(*node_indices.reshape(2, -1), len(nodes))
        )
        target_hashes = hashes.take(pc.index_in(targets, endpoints))
        columns = [nodes, np.bincount(node_indices), targets, target_hashes]
        yield pa.record_batch(columns, names=["node", "degree", "target", "draw"])


def _label_local_components(a: np.ndarray, b: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label each of ``n_nodes`` nodes with the lowest node index in its connected component."""
    root = np.arange(n_nodes)
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return root


def _contract_edges(edges: DataFrame, targets: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = join_lookup(
            edges,
            targets.toDF(endpoint, f"new_{endpoint}", "n"),
            [endpoint],
            weight="n",
        )
    return (
        edges.filter(col("new_a") != col("new_b"))
        .select(
            least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
        )
        .distinct()
    )


def count_triangles(edges: DataFrame) -> DataFrame:
    """Compute the degree, triangle count and local clustering coefficient of each ``node``.

    Each edge must appear once, in one direction. Edges are oriented towards their higher-degree
    endpoint, which bounds the out-degree by ``sqrt(2 * edges)``. Each triangle is then found once
    by intersecting two short adjacency lists, without enumerating pairs of neighbours.
    """
    edges = materialize(edges.select("a", "b"))
    degrees = materialize_if_large(
        _symmetrize_edges(edges).groupBy("node").agg(count("*").alias("degree"))
    )
    rank_keys = []
    for endpoint in ("a", "b"):
        lookup = degrees.selectExpr(
            f"node AS {endpoint}", "degree", f"degree AS degree_{endpoint}"
        )
        edges = join_lookup(edges, lookup, [endpoint], weight="degree")
        rank_keys.append(
            expr(f"struct(degree_{endpoint} AS degree, {endpoint} AS node)")
        )
    src = least(*rank_keys)
    dst = greatest(*rank_keys)
    edges_by_src = edges.groupBy(src["node"].alias("node"))
    sorted_neighbours = sort_array(collect_list(dst))["node"]
    adjacency = materialize(edges_by_src.agg(sorted_neighbours.alias("busier")))
    # The third vertex ranks highest, so each edge only needs neighbours ranked above its destination.
    triangle_nodes = (
        adjacency.select(
            "node", "busier", posexplode("busier").alias("place", "second")
        )
        .filter("place + 1 < size(busier)")
        .selectExpr(
            "node", "second", "slice(busier, place + 2, size(busier)) AS busier"
        )
        .transform(join_lookup, adjacency.toDF("second", "beyond"), ["second"], "inner")
        .select(
            "node",
            "second",
            explode(array_intersect("busier", "beyond")).alias("third"),
        )
        .select(explode(array("node", "second", "third")).alias("node"))
    )
    degree = col("n_partners")
    n_triangles = col("n_triangles")
    return (
        triangle_nodes.unionByName(degrees, allowMissingColumns=True)
        .groupBy("node")
        .agg(F.max("degree").alias("n_partners"), (count("*") - 1).alias("n_triangles"))
        .withColumn("clustering", share(2.0 * n_triangles, degree * (degree - 1.0)))
    )


def detect_communities(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``strength`` and ``community``. Edges must have a ``weight``.

    Uses modularity label propagation (Barber and Clark, 2009): a node joins the neighbouring
    community whose shared edge weight most exceeds the weight expected from their sizes, which
    prevents hubs from absorbing every node. Iteration stops only when no node can increase
    modularity by moving.

    Convergence takes dozens of iterations, so nodes and communities are not broadcast. Shuffles use
    integer IDs instead of node names, assigned in name order to preserve tie-breaking.
    """
    symmetric_edges = _symmetrize_edges(
        materialize_if_large(edges).select("a", "b", "weight")
    )
    node_stats = symmetric_edges.groupBy(col("node").alias("name")).agg(
        count("*").alias("degree"), F.sum("weight").alias("strength")
    )
    nodes = materialize(with_ordinal(materialize(node_stats), ["name"]))
    nodes = nodes.withColumnRenamed(ORDINAL, "node")
    adjacency = materialize(_build_adjacency_lists(symmetric_edges, nodes))
    total_strength = nodes.agg(F.sum("strength")).first()[0]

    members = nodes.selectExpr("*", "node AS community", "false AS settled")
    iteration = 0
    # Partition by the join key and cache to avoid reshuffling the adjacency lists each iteration.
    adjacency = adjacency.repartition(
        get_shuffle_partitions(edges.sparkSession), "partner", "list"
    ).persist()
    try:
        while not members.filter("NOT settled").isEmpty():
            update_labels = partial(
                _propagate_labels, adjacency, members, total_strength, seed=iteration
            )
            members = materialize_and_cleanup(edges.sparkSession, update_labels)
            iteration += 1
    finally:
        adjacency.unpersist()
    community_names = nodes.selectExpr("node AS community", "name AS community_name")
    joined = join_shuffled(members, community_names, ["community"])
    return materialize(
        joined.selectExpr("name AS node", "strength", "community_name AS community")
    )


def _adjacency_list_count() -> Column:
    return ceil(col("degree") / LINKS_PER_LIST)


def _build_adjacency_lists(symmetric_edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Collect neighbours, their strengths and edge weights per ``partner`` ID and ``list`` bucket."""
    # A zero-weight self-loop lets a node stay in a community that contains none of its neighbours.
    self_loops = nodes.selectExpr("name", "name AS partner_name", "0 AS weight")
    neighbours = nodes.selectExpr("name AS partner_name", "node AS partner", "degree")
    neighbours = neighbours.withColumn("n_lists", _adjacency_list_count())
    return (
        self_loops.union(symmetric_edges.select("node", "partner", "weight"))
        .transform(join_shuffled, nodes, ["name"], weight="degree")
        .transform(join_shuffled, neighbours, ["partner_name"], weight="degree")
        .groupBy("partner", pmod(xxhash64("node"), col("n_lists")).alias("list"))
        .agg(collect_list(struct("node", "strength", "weight")).alias("links"))
        .select("partner", "list", "links.node", "links.strength", "links.weight")
    )


def _propagate_labels(
    lists: DataFrame, members: DataFrame, total: int, seed: int
) -> DataFrame:
    volumes = members.groupBy("community").agg(
        F.sum("strength").alias("volume"), count("*").alias("n")
    )
    neighbours = (
        members.selectExpr("node AS partner", "degree", "community")
        .transform(join_shuffled, materialize(volumes), ["community"], weight="n")
        .withColumn("list", explode(sequence(lit(0), _adjacency_list_count() - 1)))
    )
    candidates = (
        lists.join(neighbours.hint("shuffle_hash"), ["partner", "list"])
        .selectExpr(
            "partner",
            "community",
            "volume",
            "inline(arrays_zip(node, strength, weight))",
        )
        .groupBy("node", "strength", "community", "volume")
        .agg(
            F.sum("weight").alias("shared"),
            expr("bool_or(partner = node)").alias("is_own"),
        )
    )
    modularity_gain = expr(
        f"shared - strength * ((volume - if(is_own, strength, 0)) / {total})"
    )
    best_community = max_by("community", struct(modularity_gain, "is_own", "community"))
    can_update = f"pmod(xxhash64({seed}, name), 100) < {NODE_UPDATE_PERCENT}"
    return (
        candidates.groupBy("node")
        .agg(best_community.alias("best"))
        .join(members.hint("shuffle_hash"), "node")
        .selectExpr(
            "node",
            "name",
            "degree",
            "strength",
            f"if({can_update}, best, community) AS community",
            "best = community AS settled",
        )
    )
