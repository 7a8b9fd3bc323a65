"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glycotrace.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest reachable node.

    Each iteration picks every node's smallest neighbour as its parent and rewires edges to the
    parents, until every component is a star (after Liu and Tarjan, 2019). Each iteration is
    materialized, so losing an executor reruns only a few tasks and Spark can split skewed joins
    on high-degree roots.
    """
    src_col, dst_col = edges.columns
    edges = materialize(_orient_edges(edges, src_col, dst_col).distinct())
    while True:
        parents = materialize(edges.groupBy("node").agg(F.min("root").alias("parent")))
        root_parents = parents.selectExpr("node AS root", "parent AS parent_of_root")
        rewired = (
            edges.join(parents, "node")
            .join(root_parents, "root", "left")
            .selectExpr(
                "if(root = parent, node, parent) AS one",
                "coalesce(parent_of_root, root) AS other",
                "root != parent OR parent_of_root IS NOT NULL AS changed",
            )
        )
        grouped_edges = _orient_edges(rewired, "one", "other", "changed").groupBy(
            "node", "root"
        )
        next_edges = materialize(grouped_edges.agg(F.max("changed").alias("changed")))
        edges = next_edges.drop("changed")
        if next_edges.filter("changed").isEmpty():
            return edges.union(edges.select("root", "root").distinct())


def _orient_edges(
    edges: DataFrame, src_col: str, dst_col: str, *extra_cols: str
) -> DataFrame:
    endpoints = F.greatest(src_col, dst_col).alias("node"), F.least(
        src_col, dst_col
    ).alias("root")
    return edges.select(*endpoints, *extra_cols).filter("node != root")
