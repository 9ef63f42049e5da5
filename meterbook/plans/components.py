"""Compute connected components using parent linking and pointer jumping.

Follows Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components" (2019).
The edge count never grows, and the number of iterations is logarithmic in path length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.plans.groups import Groups
from meterbook.plans.workspace import materialize


def link_by_shared_value(memberships: DataFrame) -> DataFrame:
    """Link nodes that share a value and return the resulting components, as in `connected_components`.

    Args:
        memberships: distinct (node, shared) rows. Each node is linked only to the smallest node with the same
            value, so a value shared by n nodes produces n edges instead of one per pair.
    """
    value_groups = Groups.of(memberships, ["shared"])
    edges = value_groups.with_aggregates(memberships, {"neighbor": F.min("node")})
    return connected_components(edges.select("node", "neighbor"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for each linked node, where `root` is the smallest node in its component.

    A node's parent is its smallest neighbor less than itself. Parents are aggregated before the shuffle and
    materialized before the join, so adaptive execution can split a high-degree node's edges across tasks.

    Args:
        edges: (node, neighbor) rows of any orderable type. Self-loops are ignored.
    """
    edges = materialize(
        _orient_edges(
            edges.selectExpr("node AS one", "neighbor AS other", "true AS has_moved")
        ),
        "edges",
    )
    while not edges.where("has_moved").isEmpty():
        parents_df = materialize(
            edges.groupBy("node").agg(F.min("neighbor").alias("parent")), "parents"
        )
        joined_df = edges.join(parents_df, "node").join(
            parents_df.toDF("neighbor", "its_parent"), "neighbor", "left"
        )
        # Redirect each parent edge to the grandparent, and every other edge to the parents of its endpoints.
        relinked_df = joined_df.selectExpr(
            "if(neighbor = parent, node, parent) AS one",
            "coalesce(its_parent, neighbor) AS other",
            "neighbor <> parent OR its_parent IS NOT NULL AS has_moved",
        )
        edges = materialize(_orient_edges(relinked_df), "edges")
    members_df = edges.selectExpr("node", "neighbor AS root")
    return members_df.union(members_df.selectExpr("root AS node", "root").distinct())


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate (one, other) edges and direct each from the larger `node` to the smaller `neighbor`."""
    endpoints = F.greatest("one", "other").alias("node"), F.least("one", "other").alias(
        "neighbor"
    )
    return (
        edges.where("one <> other")
        .groupBy(*endpoints)
        .agg(F.bool_or("has_moved").alias("has_moved"))
    )
