"""Connected components of a graph represented as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelreport.llm.corpus import settle


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in the two-column ``edge_list`` to ``root``, its component's minimum node.

    Roots are omitted from the result. In each iteration, a node takes its minimum neighbor as its
    parent and shortcuts to its grandparent, while its other edges are redirected to the parents of
    their endpoints (Liu and Tarjan, "Simple Concurrent Labeling Algorithms", 2019). Path lengths
    halve, and the number of edges never grows.
    """
    edges = _canonicalize_edges(
        edge_list.toDF("one", "other").withColumn("moved", F.lit(True))
    )
    while not edges.filter("moved").isEmpty():
        edges = edges.filter("node != root")
        parents = settle(
            edges.groupBy("node").agg(F.min("root").alias("parent")), "parents"
        )
        edges = _canonicalize_edges(
            edges.join(parents, "node")
            .join(parents.toDF("root", "beyond"), "root", "left")
            .selectExpr(
                "IF(root = parent, node, parent) AS one",
                "coalesce(beyond, root) AS other",
                "root != parent OR beyond IS NOT NULL AS moved",
            )
        )
    return edges.select("node", "root")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.greatest("one", "other").alias("node"), F.least("one", "other").alias(
        "root"
    )
    return settle(
        edges.groupBy(*endpoints).agg(F.bool_or("moved").alias("moved")), "links"
    )
