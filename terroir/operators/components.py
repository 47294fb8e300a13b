"""Connected components by iterative graph contraction.

Each task finds the local components of the edges in its partition and labels each with one of its
nodes. A node seen by several tasks links their local components, and those links form a much smaller
graph for the next iteration. Labelling a component with its minimum-hash node, reseeding the hash on
each iteration, shrinks even a long chain by a constant factor per iteration (Bögeholz, Brand and Todor,
"In-database connected component analysis", 2020).
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terroir.operators.joins import join_lookup
from terroir.workspace import materialize_with_metrics

# Number of Arrow batches merged at once. Limits a task to about two million edges in memory.
_BATCHES_PER_MERGE = 200


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every `node` of the undirected edges (`src`, `dst`) with a `component`.

    The label is one of the component's nodes; which one depends on the partitioning. Nodes must be non-null
    strings or integers. Convergence is fastest when the input edges are grouped by neighbourhood.
    """
    node_type = edges.schema["src"].dataType.simpleString()
    layers = []
    while True:
        # Sort so that a task retried after executor loss finds the same local components.
        sorted_edges = edges.select("src", "dst").sortWithinPartitions("src", "dst")
        local_roots = sorted_edges.mapInPandas(
            partial(_merge_locally, seed=len(layers)),
            f"node {node_type}, root {node_type}",
        )
        # A node has one root per task that saw it, regardless of its degree.
        roots = local_roots.groupBy("node").agg(
            F.min("root").alias("component"), F.collect_set("root").alias("roots")
        )
        roots, metrics = materialize_with_metrics(
            roots, shared=F.count_if(F.size("roots") > 1)
        )
        layers.append(roots.select("node", "component"))
        if not metrics["shared"]:
            return _resolve_component_labels(layers)
        edges = _contract_edges(roots)


def _contract_edges(roots: DataFrame) -> DataFrame:
    """Return the contracted graph's edges, partitioned by source node with skewed partitions split."""
    edges = roots.select(
        "component",
        F.explode(F.array_remove("roots", F.col("component"))).alias("root"),
    )
    symmetric_edges = edges.distinct().selectExpr(
        "stack(2, component, root, root, component) AS (src, dst)"
    )
    return symmetric_edges.hint("rebalance", "src")


def _resolve_component_labels(layers: list[DataFrame]) -> DataFrame:
    """Propagate component labels from the smallest contracted graph back to the original nodes."""
    labels = layers[-1]
    for layer in reversed(layers[:-1]):
        merged = join_lookup(
            layer, labels.toDF("component", "merged"), ["component"], "left"
        )
        labels = merged.select(
            "node", F.coalesce("merged", "component").alias("component")
        )
    return labels


def _merge_locally(
    batches: Iterator[pd.DataFrame], seed: int
) -> Iterator[pd.DataFrame]:
    while buffered_batches := list(islice(batches, _BATCHES_PER_MERGE)):
        edges = pd.concat(buffered_batches)
        endpoint_codes, nodes = pd.factorize(
            np.concatenate([edges["src"], edges["dst"]])
        )
        hash_order = np.argsort(
            pd.util.hash_array(pd.util.hash_array(nodes) + np.uint64(seed))
        )
        src, dst = np.argsort(hash_order)[endpoint_codes].reshape(2, -1)
        nodes = nodes[hash_order]
        yield pd.DataFrame(
            {"node": nodes, "root": nodes[min_component_labels(src, dst, len(nodes))]}
        )


def min_component_labels(src: np.ndarray, dst: np.ndarray, size: int) -> np.ndarray:
    """Label each node from 0 to size - 1 with the smallest node ID in its connected component."""
    root = np.arange(size)
    while (roots_differ := root[src] != root[dst]).any():
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root[root], root):
            root = root[root]
    return root
