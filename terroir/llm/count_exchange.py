"""Aggregate key counts across a corpus and return the global totals to each block that contains those keys.

Blocks pre-aggregate their counts, so even a hot key costs only one entry per block. Keys are uniform hashes,
range-partitioned across the nodes that sum them. A request packs a block's sorted keys for one range into a single
row, and the reply contains only their totals, in the same order.

With many blocks, requests are routed through relays that merge them, resolving one digit of the node ID per hop. Each
node exchanges rows with at most `radix` nodes per hop, and rows stay densely packed at any scale.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from terroir.llm.words import sizes_to_offsets

KEY_BITS = 56
REQUESTS_SCHEMA = (
    "sender bigint, receiver bigint, keys array<binary>, counts array<binary>"
)
_REPLIES_SCHEMA = "sender bigint, receiver bigint, totals array<binary>, odd_count bigint, odd_keys bigint"


class Totals(NamedTuple):
    """The global `counts` of a node's keys, plus corpus-wide statistics for odd keys.

    `odd_count` is the total count of all odd keys, and `odd_keys` is the number of odd keys with a nonzero count.
    """

    counts: np.ndarray
    odd_count: int
    odd_keys: int

    @classmethod
    def from_replies(cls, replies: pa.Table) -> "Totals":
        """Combine the replies to one node's requests."""
        counts = np.concatenate(
            [
                _unpack_byte_planes(totals)
                for totals in replies.sort_by("sender")["totals"].to_pylist()
            ]
        )
        return cls(
            counts,
            *(int(replies[name].to_numpy().sum()) for name in ("odd_count", "odd_keys"))
        )


@dataclass(frozen=True)
class CountExchange:
    """An exchange among `radix` ** `hops` nodes, numbered from 0. Each block is one node."""

    radix: int
    hops: int

    @classmethod
    def among(cls, blocks: int, max_radix: int) -> "CountExchange":
        """Create an exchange with at least `blocks` nodes and as few hops as `max_radix` allows."""
        hops = next(hops for hops in range(1, 64) if max_radix**hops >= blocks)
        return cls(
            next(radix for radix in range(1, max_radix + 1) if radix**hops >= blocks),
            hops,
        )

    @property
    def nodes(self) -> int:
        return self.radix**self.hops

    def requests(
        self, node: int, keys: np.ndarray, counts: np.ndarray, hop: int = 0
    ) -> pa.Table:
        """Build the `REQUESTS_SCHEMA` rows that report a node's counts for its sorted keys and request their totals."""
        stride = self.radix ** (self.hops - 1 - hop)
        first_owner = node - node % (stride * self.radix)
        owners = range(first_owner, first_owner + stride * self.radix, stride)
        split_points = np.searchsorted(
            keys,
            np.array([(owner << KEY_BITS) // self.nodes for owner in owners], np.int64),
        )
        key_ranges = [slice(*bounds) for bounds in pairwise([*split_points, len(keys)])]
        return pa.table(
            {
                "sender": [node] * self.radix,
                "receiver": [owner + node % stride for owner in owners],
                "keys": [
                    _pack_byte_planes(np.diff(keys[key_range], prepend=0))
                    for key_range in key_ranges
                ],
                "counts": [
                    _pack_byte_planes(counts[key_range]) for key_range in key_ranges
                ],
            }
        )

    def replies(self, requests: DataFrame, hop: int = 0) -> DataFrame:
        """Return one reply per request, for `Totals.from_replies`. Each reply's `receiver` is the requesting node."""

        def aggregate_and_reply(received: pa.Table) -> pa.Table:
            merged = _MergedRequests(received)
            odd_key_counts = merged.counts[merged.keys % 2 == 1]
            return merged.replies(
                Totals(
                    merged.counts,
                    int(odd_key_counts.sum()),
                    np.count_nonzero(odd_key_counts),
                )
            )

        def relay_requests(received: pa.Table) -> pa.Table:
            merged = _MergedRequests(received)
            return self.requests(merged.node, merged.keys, merged.counts, hop + 1)

        def relay_replies(received: pa.Table, replies: pa.Table) -> pa.Table:
            return _MergedRequests(received).replies(Totals.from_replies(replies))

        by_node = requests.groupBy("receiver")
        if hop == self.hops - 1:
            return by_node.applyInArrow(aggregate_and_reply, _REPLIES_SCHEMA)
        next_hop_replies = self.replies(
            by_node.applyInArrow(relay_requests, REQUESTS_SCHEMA), hop + 1
        )
        return by_node.cogroup(next_hop_replies.groupBy("receiver")).applyInArrow(
            relay_replies, _REPLIES_SCHEMA
        )


def distinct_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct keys, the index of one occurrence of each in `keys`, and the inverse indices.

    `np.sort` is several times faster than `np.argsort`, so each key's high bits are first sorted with its index packed
    into the low bits. The exact sort then runs on nearly sorted input.
    """
    index_bits = len(keys).bit_length()
    key_offsets = keys - keys.min(initial=2**KEY_BITS)
    excess_bits = max(0, int(key_offsets.max(initial=0)).bit_length() + index_bits - 63)
    indices = np.sort(
        key_offsets >> excess_bits << index_bits | np.arange(len(keys))
    ) & (2**index_bits - 1)
    sorted_keys = keys[indices]
    exact_order = np.argsort(sorted_keys, kind="stable")
    indices = indices[exact_order]
    sorted_keys = sorted_keys[exact_order]
    is_first = np.diff(sorted_keys, prepend=-1) > 0
    inverse = np.empty(len(keys), np.int32)
    inverse[indices] = np.cumsum(is_first, dtype=np.int32) - 1
    return sorted_keys[is_first], indices[is_first], inverse


class _MergedRequests:
    """The requests received by one node, merged into sorted distinct `keys` and their summed `counts`."""

    def __init__(self, requests: pa.Table):
        self.node = requests["receiver"][0].as_py()
        self._senders = requests["sender"]
        requested_keys = [
            np.cumsum(_unpack_byte_planes(keys.as_py())) for keys in requests["keys"]
        ]
        self._bounds = sizes_to_offsets([len(keys) for keys in requested_keys])
        self.keys, _, self._places = distinct_keys(np.concatenate(requested_keys))
        self.counts = np.zeros(len(self.keys), np.int64)
        np.add.at(
            self.counts,
            self._places,
            np.concatenate(
                [_unpack_byte_planes(counts.as_py()) for counts in requests["counts"]]
            ),
        )

    def replies(self, totals: Totals) -> pa.Table:
        n_senders = len(self._senders)
        return pa.table(
            {
                "sender": [self.node] * n_senders,
                "receiver": self._senders,
                "totals": [
                    _pack_byte_planes(totals.counts[self._places[start:end]])
                    for start, end in pairwise(self._bounds)
                ],
                "odd_count": [totals.odd_count] * n_senders,
                "odd_keys": [totals.odd_keys] * n_senders,
            }
        )


def _pack_byte_planes(values: np.ndarray) -> list[bytes]:
    """Split integers into byte planes, least significant first, and compress each. Unused high planes are omitted."""
    planes = values.astype("<i8").view(np.uint8).reshape(-1, 8).T
    n_planes = (int(values.max(initial=1)).bit_length() + 7) // 8
    return [zstandard.compress(plane, 1) for plane in planes[:n_planes].copy()]


def _unpack_byte_planes(planes: list[bytes]) -> np.ndarray:
    decompressed = (
        np.frombuffer(zstandard.decompress(plane), np.uint8).astype(np.int64)
        for plane in planes
    )
    return sum(plane << 8 * byte_index for byte_index, plane in enumerate(decompressed))
