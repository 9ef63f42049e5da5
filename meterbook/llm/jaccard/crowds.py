"""Pre-cluster very large groups of near duplicates to avoid most pairwise comparisons.

Each set in an oversized neighborhood is first compared only within two random blocks. This takes linear time and
connects nearly all of a group. The connected sets form a cluster, and `verification` skips pairs within the same
cluster. All other pairs are still checked, so the result does not depend on the random assignment. Each cluster
then only needs to be compared with the sets outside it that `tiling` cannot prune.

Both functions return (set_id, root, links) rows, where `root` is the lowest set id in the cluster.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.llm.frames import materialize
from meterbook.llm.jaccard.similarity import Similarity
from meterbook.llm.jaccard.verification import Neighborhoods
from meterbook.plans.components import connected_components

# Up to this many blocks, an all-pairs comparison is cheap enough that pre-clustering does not pay off.
_BLOCKS_OF_A_CROWD = 16


def find_connected_clusters(neighborhoods: Neighborhoods) -> DataFrame | None:
    """Return clusters of sets known to be connected, without link counts, or None if no neighborhood is oversized."""
    oversized = neighborhoods.larger_than(_BLOCKS_OF_A_CROWD)
    if oversized.isEmpty():
        return None
    edges = neighborhoods.links_in_random_blocks(oversized).selectExpr(
        "set_id AS node", "root AS neighbor"
    )
    return materialize(
        connected_components(edges).selectExpr(
            "node AS set_id", "root", "bigint(NULL) AS links"
        ),
        "camps",
    )


def find_cluster_cliques(
    clusters: DataFrame, ranked: DataFrame, similarity: Similarity
) -> DataFrame:
    """Find a clique within each cluster, so that its links can be counted without pairwise comparison.

    A cluster's center is the set of tokens present in a majority of its members. Jaccard distance satisfies the
    triangle inequality, so any two sets within half the distance threshold of the center are guaranteed to link.
    """
    members = clusters.select("set_id", F.col("root").alias("camp")).join(
        ranked, "set_id"
    )
    sizes = materialize(
        clusters.groupBy(F.col("root").alias("camp")).agg(F.count("*").alias("voters")),
        "camp-sizes",
    )
    token_counts = (
        members.select("camp", F.explode("tokens").alias("token"))
        .groupBy("camp", "token")
        .count()
    )
    majority_tokens = materialize(
        token_counts.join(sizes, "camp").where("2 * count > voters"), "center-tokens"
    )
    centers = materialize(
        majority_tokens.groupBy("camp").agg(F.collect_list("token").alias("center")),
        "centers",
    )

    overlap = F.size(F.array_intersect("tokens", "center")).cast("long")
    is_near_center = similarity.is_within_half(overlap, F.col("size"), F.size("center"))
    core = materialize(
        members.join(centers, "camp")
        .where(is_near_center)
        .select("set_id", "camp", "copies"),
        "cores",
    )
    totals = materialize(
        core.groupBy("camp").agg(
            F.min("set_id").alias("root"), F.sum("copies").alias("total")
        ),
        "cliques",
    )
    return materialize(
        core.join(totals, "camp").selectExpr(
            "set_id", "root", "total - copies AS links"
        ),
        "clique-links",
    )
