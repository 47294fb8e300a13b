"""Merkle trees stored in the van Emde Boas layout (Prokop, "Cache-oblivious algorithms", 1999).

A tree is split at half its height. The top half is stored first, followed by each bottom subtree, all laid out
recursively. A path and its siblings then occupy few contiguous memory regions for any cache line or page size.
Node offsets are computed arithmetically, so no pointers are needed.
"""

import hashlib
from dataclasses import dataclass
from itertools import batched

import numpy as np

DIGEST_BYTES = 32

# The concatenated hex digests of a node's left siblings and of its right siblings.
ProofStep = tuple[str, str]


def node_offsets(
    fanout: int, levels: int, depth: int, indices: np.ndarray
) -> np.ndarray:
    """Return the storage offsets of the nodes at `depth`, given their left-to-right `indices` within that level."""
    if levels == 1:
        return np.zeros_like(indices)
    top_levels = levels // 2
    if depth < top_levels:
        return node_offsets(fanout, top_levels, depth, indices)
    subtrees, indices = np.divmod(indices, fanout ** (depth - top_levels))
    base_offsets = tree_size(fanout, top_levels) + subtrees * tree_size(
        fanout, levels - top_levels
    )
    return base_offsets + node_offsets(
        fanout, levels - top_levels, depth - top_levels, indices
    )


def tree_size(fanout: int, levels: int) -> int:
    """Return the number of nodes in a full tree."""
    return (fanout**levels - 1) // (fanout - 1)


@dataclass(frozen=True)
class Block:
    """A subtree of the given `height` with `width` leaves. Missing `nodes` of a partial subtree are zero-filled."""

    fanout: int
    height: int
    width: int
    nodes: bytes | bytearray

    @classmethod
    def build(cls, fanout: int, height: int, leaves: list[bytes]) -> "Block":
        """Build a block bottom-up. A parent is the SHA-256 of its children's hex digests, even with only one child."""
        last_offset = node_offsets(
            fanout, height + 1, height, np.array(len(leaves) - 1)
        )
        block = cls(
            fanout,
            height,
            len(leaves),
            bytearray(DIGEST_BYTES * (int(last_offset) + 1)),
        )
        block._store(0, leaves)
        for level in range(height):
            sibling_groups = batched(block._load(level), fanout)
            block._store(
                level + 1,
                [
                    hashlib.sha256("".join(group).encode()).digest()
                    for group in sibling_groups
                ],
            )
        return block

    @property
    def root(self) -> bytes:
        """The root digest."""
        return bytes(self.nodes[:DIGEST_BYTES])

    def paths(self, leaf_indices: list[int]) -> list[list[ProofStep]]:
        """Return the proof path of each given leaf. Only the required sibling groups are read, once each."""
        paths, indices = [[] for _ in leaf_indices], leaf_indices
        for level in range(self.height):
            steps = {}
            for start in {index - index % self.fanout for index in indices}:
                group = self._load(level, start, start + self.fanout)
                steps |= {
                    start + i: ("".join(group[:i]), "".join(group[i + 1 :]))
                    for i in range(len(group))
                }
            for path, index in zip(paths, indices):
                path.append(steps[index])
            indices = [index // self.fanout for index in indices]
        return paths

    def _addresses(
        self, level: int, start: int = 0, end: int | None = None
    ) -> np.ndarray:
        num_nodes = -(-self.width // self.fanout**level)
        indices = np.arange(start, min(end or num_nodes, num_nodes))
        return node_offsets(self.fanout, self.height + 1, self.height - level, indices)

    def _cells(self) -> np.ndarray:
        return np.frombuffer(self.nodes, f"V{DIGEST_BYTES}")

    def _load(self, level: int, start: int = 0, end: int | None = None) -> list[str]:
        return [
            digest.hex()
            for digest in self._cells()[self._addresses(level, start, end)].tolist()
        ]

    def _store(self, level: int, digests: list[bytes]) -> None:
        self._cells()[self._addresses(level)] = np.frombuffer(
            b"".join(digests), f"V{DIGEST_BYTES}"
        )
