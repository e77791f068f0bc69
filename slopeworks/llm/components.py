"""Distributed connected components for graphs that do not fit on one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopeworks.llm.frames import materialize
from slopeworks.sources.folders import Folder


def connected_components(edge_list: DataFrame, folder: Folder) -> DataFrame:
    """Map each non-root ``node`` to ``root``, the smallest node in its connected component.

    Edges point from the larger node to the smaller. In each iteration, a node keeps its smallest
    target and reattaches its other targets to that one. Pointer jumping then redirects every edge
    to its target's target. Both steps halve path lengths. A high-degree node only appears as a
    target, so it is not used as a grouping key, and Spark splits the one join that it skews.
    """
    pairs = edge_list.toDF("a", "b").where("a != b")
    edges = pairs.selectExpr("greatest(a, b) AS node", "least(a, b) AS root").distinct()
    edges = materialize(edges, folder)
    while not _is_star_forest(edges):
        min_targets = materialize(
            edges.groupBy("node").agg(F.min("root").alias("target")), folder
        )
        reattached = edges.join(min_targets, "node").selectExpr(
            "if(root = target, node, root) AS node", "target"
        )
        two_hop = reattached.join(
            min_targets.toDF("target", "beyond"), "target", "left"
        )
        edges = materialize(
            two_hop.selectExpr("node", "nvl(beyond, target) AS root").distinct(), folder
        )
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every source node has one outgoing edge and no target has any."""
    grouped_endpoints = edges.selectExpr(
        "posexplode(array(node, root)) AS (is_root, id)"
    ).groupBy("id")
    role_counts = grouped_endpoints.agg(
        F.expr("sum(1 - is_root) + max(is_root) AS roles")
    )
    return role_counts.where("roles > 1").isEmpty()
