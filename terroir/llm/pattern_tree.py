"""An array-backed frequent-pattern tree (FP-tree; Han, Pei and Yin, 2000), built within a single task.

Rows of consistently ordered items are inserted as paths from the root. Rows with a common prefix share nodes, so a
computation on a pair of items runs once for all rows that pass through the deeper of the two nodes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

ROOT = -1


@dataclass(frozen=True)
class PatternTree:
    """Parallel arrays of each node's parent, item and weight (the total count of the rows that pass through it)."""

    parents: np.ndarray
    items: np.ndarray
    weights: np.ndarray

    @classmethod
    def of_rows(
        cls, items: np.ndarray, offsets: np.ndarray, row_counts: np.ndarray
    ) -> "PatternTree":
        """Build the tree level by level. Row i holds the zero-based item ids `items[offsets[i]:offsets[i + 1]]`."""
        num_items = int(items.max(initial=0)) + 1
        lengths = np.diff(offsets)
        rows = np.arange(len(lengths))
        current_nodes = np.full(len(lengths), ROOT)
        levels = [np.empty((3, 0), np.int64)]
        num_nodes = 0
        for depth in range(lengths.max(initial=0)):
            is_active = lengths[rows] > depth
            rows = rows[is_active]
            current_nodes = current_nodes[is_active]
            child_keys, child_index = np.unique(
                current_nodes * num_items + items[offsets[rows] + depth],
                return_inverse=True,
            )
            weights = np.zeros(len(child_keys), np.int64)
            np.add.at(weights, child_index, row_counts[rows])
            levels.append(np.stack([*np.divmod(child_keys, num_items), weights]))
            current_nodes = num_nodes + child_index
            num_nodes = num_nodes + len(child_keys)
        return cls(*np.hstack(levels))

    def nodes_and_ancestors(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield arrays covering every (node, ancestor) pair once: parents first, then grandparents, and so on."""
        nodes = np.arange(len(self.parents))
        ancestors = self.parents
        while (has_ancestor := ancestors != ROOT).any():
            nodes = nodes[has_ancestor]
            ancestors = ancestors[has_ancestor]
            yield nodes, ancestors
            ancestors = self.parents[ancestors]
