"""Link 64-bit fingerprints within a given Hamming distance using a self-join on a binary trie.

Pairs of nodes at the same depth are traversed together, accumulating the Hamming distance between their prefixes. A
pair and its subtrees are pruned as soon as that distance exceeds the budget. Spark expands the top of the trie four
levels at a time until a node pair fits in one task, which finishes the traversal locally. Dense regions of the trie
are therefore expanded further before they are assigned to a task.

By the pigeonhole principle, one 32-bit half of two fingerprints holds at most half of their differing bits. The trie is
built twice, once with each half first, so the top 32 levels, where nodes are dense, need only half the budget.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terroir.operators.components import min_component_labels
from terroir.operators.evaluation import get_shuffle_partitions
from terroir.workspace import materialize, materialize_with_metrics

_BITS, _HALF = 64, 32
_LEVELS_PER_STEP = 4
_PAIRS_PER_BATCH = 100_000
# A node pair is keyed by its trie's bit rotation, the smaller of the two prefixes, and the XOR of the prefixes.
_NODE_PAIR_KEYS = ["turn", "lesser", "differing"]


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, task_size: int = 500_000
) -> DataFrame:
    """Return edges (`src`, `dst`) with the same connected components as all `fingerprint` pairs within `max_distance`.

    Each task returns a spanning forest of the pairs it finds, so dense clusters produce few edges. No task holds
    more than `task_size` fingerprints.
    """
    if max_distance < 0 or task_size < 2:
        raise ValueError(
            "the distance cannot be negative, and a task must hold two fingerprints"
        )
    rotations = (
        fingerprints.select("fingerprint")
        .distinct()
        .withColumn("turn", F.explode(F.lit([0, _HALF])))
    )
    path = F.expr(
        f"shiftleft(fingerprint, turn) | shiftrightunsigned(fingerprint, {_BITS} - turn)"
    )
    frontier = rotations.select(
        "turn", path.alias("path"), F.lit(0).cast("long").alias("differing")
    )
    task_inputs = []
    for depth in range(_LEVELS_PER_STEP, _BITS + 1, _LEVELS_PER_STEP):
        frontier = _expand_node_pairs(
            frontier, depth, _distance_budget(depth, max_distance)
        )
        pair_sizes, metrics = materialize_with_metrics(
            _candidate_pair_sizes(frontier), largest=F.max("size")
        )
        frontier = frontier.join(pair_sizes, _NODE_PAIR_KEYS)
        small_pairs = frontier.filter(F.col("size") <= task_size)
        task_inputs.append(
            small_pairs.select(F.lit(depth).alias("depth"), *_NODE_PAIR_KEYS, "path")
        )
        if (metrics["largest"] or 0) <= task_size:
            break
        frontier = materialize(
            frontier.filter(F.col("size") > task_size).select(
                "turn", "path", "differing"
            )
        )

    def build_edges(group: pa.Table) -> pa.Table:
        return _spanning_forest(group, max_distance)

    partitioned = reduce(DataFrame.union, task_inputs).repartition(
        get_shuffle_partitions(fingerprints), "depth", *_NODE_PAIR_KEYS
    )
    return partitioned.groupBy("depth", *_NODE_PAIR_KEYS).applyInArrow(
        build_edges, "src long, dst long"
    )


def _distance_budget(depth: int, max_distance: int) -> int:
    return max_distance // 2 if depth <= _HALF else max_distance


def _expand_node_pairs(frontier: DataFrame, depth: int, budget: int) -> DataFrame:
    """Explode each path into one row per pair that its node at `depth` can form within the distance budget."""
    xor_masks = F.lit(
        [bits for bits in range(2**_LEVELS_PER_STEP) if bits.bit_count() <= budget]
    )
    extended_masks = F.transform(
        xor_masks,
        lambda bits: F.shiftleft("differing", _LEVELS_PER_STEP).bitwiseOR(bits),
    )
    expanded = frontier.withColumn(
        "differing",
        F.explode(F.filter(extended_masks, lambda bits: F.bit_count(bits) <= budget)),
    )
    node = F.shiftrightunsigned("path", _BITS - depth)
    return expanded.withColumns(
        {"node": node, "lesser": F.least(node, node.bitwiseXOR(F.col("differing")))}
    )


def _candidate_pair_sizes(frontier: DataFrame) -> DataFrame:
    """Return the `size` of each node pair that can still yield an edge: both nodes non-empty, at least two paths."""
    has_two_nodes = (F.min("node") != F.max("node")).alias("two_nodes")
    pairs = frontier.groupBy(*_NODE_PAIR_KEYS).agg(
        F.count("*").alias("size"), has_two_nodes
    )
    return pairs.filter("two_nodes OR (differing = 0 AND size > 1)").drop("two_nodes")


def _spanning_forest(group: pa.Table, max_distance: int) -> pa.Table:
    depth = group["depth"][0].as_py()
    rotation = group["turn"][0].as_py()
    paths = np.sort(group["path"].to_numpy().view(np.uint64))
    roots = np.arange(len(paths))
    for left, right in _find_close_leaf_pairs(paths, depth, max_distance):
        roots = min_component_labels(roots[left], roots[right], len(paths))[roots]
    fingerprints = (paths << rotation | paths >> rotation).view(np.int64)
    non_roots = np.flatnonzero(roots != np.arange(len(paths)))
    return pa.table(
        {"src": fingerprints[roots[non_roots]], "dst": fingerprints[non_roots]}
    )


def _find_close_leaf_pairs(
    paths: np.ndarray, depth: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield matching leaf pairs under one node pair. The trie is implicit: a node is a range of the sorted `paths`."""
    nodes = paths >> (_BITS - depth)
    first_end = np.searchsorted(nodes, nodes[0], "right")
    second_start = np.searchsorted(nodes, nodes[-1])
    prefix_distance = int(nodes[0] ^ nodes[-1]).bit_count()
    # Traverse depth-first in batches to bound the number of pending pairs.
    stack = [
        (
            depth,
            np.array(
                [[0, first_end, second_start, len(paths), prefix_distance]], np.int32
            ).T,
        )
    ]
    while stack:
        depth, pairs = stack.pop()
        left, left_end, right, right_end, _ = pairs
        is_leaf_pair = (left_end - left == 1) & (right_end - right == 1)
        is_match = (
            is_leaf_pair
            & (left != right)
            & (np.bitwise_count(paths[left] ^ paths[right]) <= max_distance)
        )
        if is_match.any():
            yield left[is_match], right[is_match]
        if not is_leaf_pair.all():
            children = _child_pairs(
                paths,
                pairs[:, ~is_leaf_pair],
                depth,
                _distance_budget(depth + 1, max_distance),
            )
            for offset in range(0, children.shape[1], _PAIRS_PER_BATCH):
                stack.append(
                    (depth + 1, children[:, offset : offset + _PAIRS_PER_BATCH])
                )


def _child_pairs(
    paths: np.ndarray, pairs: np.ndarray, depth: int, budget: int
) -> np.ndarray:
    left, left_end, right, right_end, prefix_distance = pairs
    shift = _BITS - 1 - depth
    left_split, right_split = (
        np.searchsorted(paths, (paths[node] >> shift | 1) << shift)
        for node in (left, right)
    )
    under_budget = prefix_distance < budget
    children = np.concatenate(
        [
            np.stack([left, left_split, right, right_split, prefix_distance]),
            np.stack([left_split, left_end, right_split, right_end, prefix_distance]),
            np.stack([left, left_split, right_split, right_end, prefix_distance + 1])[
                :, under_budget
            ],
            # Skip self-pairs, where this would be a symmetric duplicate of the pair above.
            np.stack([left_split, left_end, right, right_split, prefix_distance + 1])[
                :, under_budget & (left != right)
            ],
        ],
        axis=1,
        dtype=np.int32,
    )
    return children[:, (children[0] < children[1]) & (children[2] < children[3])]
