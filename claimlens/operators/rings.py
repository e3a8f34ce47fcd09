"""Build the physician co-billing graph and detect rings that pair-level features miss."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
)

from claimlens import schema as S
from claimlens.functions.text import is_known_id
from claimlens.operators.features import pair_counts, compute_pair_concentration
from claimlens.operators.graphs import (
    detect_communities,
    connected_components,
    count_triangles,
)
from claimlens.operators.joins import join_lookup, join_shuffled, materialize_if_large
from claimlens.scratch import materialize
from claimlens.session import run_concurrently

MIN_RING_CLAIMS = 3
MIN_RING_CONCENTRATION = 0.8

# Pattern label of injected ring claims, and the minimum number needed to link two physicians.
RING_PATTERN = "physician_ring"
MIN_INJECTED_CLAIMS = 2


def _has_distinct_physicians() -> Column:
    attending, operating = map(col, S.PHYSICIAN_PAIR_KEYS)
    return is_known_id(attending) & is_known_id(operating) & (attending != operating)


def build_physician_edges(claims_df: DataFrame) -> DataFrame:
    """Build one undirected edge per physician pair, weighted by their shared claim count."""
    return (
        claims_df.filter(_has_distinct_physicians())
        .groupBy(
            least(*S.PHYSICIAN_PAIR_KEYS).alias("a"),
            greatest(*S.PHYSICIAN_PAIR_KEYS).alias("b"),
        )
        .agg(count("*").alias("weight"))
    )


def find_physician_rings(
    claims_df: DataFrame,
    min_claims: int = MIN_RING_CLAIMS,
    min_concentration: float = MIN_RING_CONCENTRATION,
) -> DataFrame:
    """Assign physicians to rings, the connected components of nearly exclusive billing pairs."""
    is_exclusive = (col("pair_claims") >= min_claims) & (
        col(S.CONCENTRATION) >= min_concentration
    )
    exclusive_pairs_df = compute_pair_concentration(pair_counts(claims_df)).filter(
        _has_distinct_physicians() & is_exclusive
    )
    edges_df = materialize(
        exclusive_pairs_df.select(*S.PHYSICIAN_PAIR_KEYS, "pair_claims").toDF(
            "a", "b", "claims"
        )
    )
    attending_counts_df = edges_df.groupBy(col("a").alias("npi")).agg(
        F.sum("claims").alias("claims")
    )
    members_df = materialize_if_large(
        join_lookup(
            connected_components(edges_df).toDF("npi", "ring_id"),
            attending_counts_df,
            ["npi"],
        )
    )
    ring_stats_df = members_df.groupBy("ring_id").agg(
        count("*").alias(S.RING_SIZE), F.sum("claims").alias("ring_claims")
    )
    return join_lookup(members_df.drop("claims"), ring_stats_df, ["ring_id"])


def with_ring_size(claims_df: DataFrame, rings_df: DataFrame) -> DataFrame:
    """Add the size of the ring containing both of the claim's physicians, or 0 if there is none."""
    members_df = materialize_if_large(rings_df.select("npi", "ring_id", S.RING_SIZE))
    joined_df = claims_df.transform(
        join_lookup,
        members_df.toDF(S.ATTENDING, "_attending_ring", "_size"),
        [S.ATTENDING],
    ).transform(
        join_lookup,
        members_df.drop(S.RING_SIZE).toDF(S.OPERATING, "_operating_ring"),
        [S.OPERATING],
    )
    in_same_ring = _has_distinct_physicians() & (
        col("_attending_ring") == col("_operating_ring")
    )
    ring_size = when(in_same_ring, col("_size")).otherwise(0)
    return joined_df.select(*claims_df.columns, ring_size.alias(S.RING_SIZE))


def count_physician_triangles(claims_df: DataFrame) -> DataFrame:
    """Count triangles per physician to measure how interconnected their billing partners are."""
    return count_triangles(build_physician_edges(claims_df)).withColumnRenamed(
        "node", "npi"
    )


def detect_physician_communities(claims_df: DataFrame) -> DataFrame:
    """Assign each physician with a billing partner to a community in the co-billing graph.

    ``community_id`` is the smallest member id. ``internal_claims`` counts claims shared by two
    members, and ``external_claims`` those shared with a non-member. A small community with many
    claims and an ``internal_share`` near 1 is a candidate ring.
    """
    edges_df = materialize(build_physician_edges(claims_df))
    members_df = detect_communities(edges_df)
    for endpoint in ("a", "b"):
        edges_df = join_shuffled(
            edges_df,
            members_df.toDF(endpoint, "n", f"home_{endpoint}"),
            [endpoint],
            weight="n",
        )
    internal_edges_df = edges_df.filter(col("home_a") == col("home_b")).select(
        col("home_a").alias("community"), "weight"
    )
    internal_claims = coalesce(F.sum("weight"), lit(0))
    community_stats_df = (
        members_df.unionByName(internal_edges_df, allowMissingColumns=True)
        .groupBy("community")
        .agg(
            F.min("node").alias("community_id"),
            count("node").alias("community_size"),
            internal_claims.alias("internal_claims"),
            (F.sum("strength") - 2 * internal_claims).alias("external_claims"),
            (internal_claims / (F.sum("strength") - internal_claims)).alias(
                "internal_share"
            ),
        )
    )
    physicians_df = members_df.toDF("npi", "shared_claims", "community")
    return join_shuffled(
        physicians_df, materialize(community_stats_df), ["community"]
    ).drop("community")


def find_injected_rings(
    claims_df: DataFrame, min_claims: int = MIN_INJECTED_CLAIMS
) -> DataFrame:
    """Return each ``npi`` linked by labelled ring claims; ``planted_id`` is its ring's lowest id."""
    injected_df = claims_df.filter(
        (col(S.LABEL) == 1) & (col(S.PATTERN) == RING_PATTERN)
    )
    edges_df = build_physician_edges(injected_df).filter(col("weight") >= min_claims)
    return connected_components(edges_df).toDF("npi", "planted_id")


def with_best_matching_group(
    rings_df: DataFrame, members_df: DataFrame, groups_df: DataFrame, prefix: str
) -> DataFrame:
    """Add the group that best overlaps each injected ring, breaking ties by smallest id.

    ``members_df`` is the output of ``find_injected_rings``, and ``groups_df`` maps each ``npi`` to
    one ``{prefix}_id`` and its ``{prefix}_size``. Overlap is the Jaccard similarity of the two sets
    of physicians. A ring with no overlapping group gets a null id and zeros.
    """
    id_col, size_col, shared_col, overlap_col = (
        f"{prefix}_{suffix}" for suffix in ("id", "size", "shared", "overlap")
    )
    best_match = min_by(
        struct(id_col, size_col, shared_col, overlap_col),
        struct(-col(overlap_col), id_col),
    )
    matches_df = (
        members_df.join(groups_df.select("npi", id_col, size_col), "npi")
        .groupBy("planted_id", id_col, size_col)
        .agg(count("*").alias(shared_col))
        .transform(
            join_lookup, rings_df.select("planted_id", "planted_size"), ["planted_id"]
        )
        .withColumn(
            overlap_col,
            expr(f"{shared_col} / (planted_size + {size_col} - {shared_col})"),
        )
        .groupBy("planted_id")
        .agg(best_match.alias("closest"))
        .select("planted_id", "closest.*")
    )
    return rings_df.join(matches_df, "planted_id", "left").fillna(
        0, [size_col, shared_col, overlap_col]
    )


def evaluate_ring_detection(claims_df: DataFrame) -> DataFrame:
    """Match each injected ring to the most similar ring and community detected without labels."""
    S.require_columns(claims_df, S.LABEL_COLUMNS, "the claims export")
    members_df, detected_rings_df, communities_df = run_concurrently(
        claims_df.sparkSession,
        lambda: materialize(find_injected_rings(claims_df)),
        lambda: find_physician_rings(claims_df),
        lambda: detect_physician_communities(claims_df),
    )
    injected_rings_df = materialize(
        members_df.groupBy("planted_id").agg(count("*").alias("planted_size"))
    )
    ring_matches_df = with_best_matching_group(
        injected_rings_df, members_df, detected_rings_df, "ring"
    )
    community_matches_df = with_best_matching_group(
        injected_rings_df, members_df, communities_df, "community"
    )
    return ring_matches_df.join(community_matches_df.drop("planted_size"), "planted_id")
