"""Connected components by alternating large-star and small-star steps.

Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected components in MapReduce and beyond", 2014. Adjacency
lists are never collected: a step only aggregates each neighbourhood's minimum and joins it back to the edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terroir.operators.joins import join_lookup
from terroir.workspace import materialize, materialize_with_metrics


def star_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (`src`, `dst`) with the minimum node in its `component`.

    Nodes must be non-null. Self-loops are ignored and duplicate edges are allowed. Each iteration is materialized to
    shared storage.
    """
    oriented_edges = materialize(
        edges.filter("src != dst").selectExpr(
            "greatest(src, dst) AS high", "least(src, dst) AS low"
        )
    )
    # At convergence every component is a star, so a node with a smaller neighbour has no other neighbours.
    is_internal_node = F.expr("component < node AND greatest_neighbour > component")
    while True:
        neighbourhoods = (
            oriented_edges.selectExpr(
                "stack(2, high, low, low, high) AS (node, neighbour)"
            )
            .groupBy("node")
            .agg(
                F.least("node", F.min("neighbour")).alias("component"),
                F.max("neighbour").alias("greatest_neighbour"),
            )
        )
        labels, metrics = materialize_with_metrics(
            neighbourhoods, inner=F.count_if(is_internal_node)
        )
        if not metrics["inner"]:
            return labels.select("node", "component")
        oriented_edges = materialize(
            _small_star(_large_star(oriented_edges, labels)).distinct()
        )


def _large_star(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    return edges.join(labels, F.col("low") == F.col("node")).select(
        "high", F.col("component").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    edges_with_min = join_lookup(
        edges, edges.groupBy("high").agg(F.min("low").alias("least")), ["high"]
    )
    return edges_with_min.selectExpr(
        "IF(low = least, high, low) AS high", "least AS low"
    )
