"""Vectorized helpers for flattening, tokenizing and hashing Arrow string arrays in Python tasks."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Bytes of text per batch. Intermediate arrays use about twenty times as much memory.
_BATCH_BYTES = 4 * 2**20
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TokenizedTexts:
    """The flattened tokens of several texts. Text i has the tokens from `bounds[i]` up to `bounds[i + 1]`."""

    spellings: pa.LargeBinaryArray
    first_bytes: np.ndarray
    bounds: np.ndarray

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each token."""
        return hash_strings(self.spellings)


def split_words(texts: pa.Array, separators: bytes) -> TokenizedTexts:
    """Lowercase A-Z and tokenize on the ASCII `separators`. Null texts produce no tokens."""
    data, offsets = flatten_to_bytes(texts)
    lowercased = data.tobytes().lower()
    starts, ends = _find_word_boundaries(lowercased, offsets, separators)
    tokens = binary_array(
        lowercased.translate(None, separators), sizes_to_offsets(ends - starts)
    )
    return TokenizedTexts(tokens, starts, np.searchsorted(starts, offsets))


def _find_word_boundaries(
    data: bytes, offsets: np.ndarray, separators: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each word in `data`. Words never cross the text boundaries in `offsets`."""
    in_word = np.frombuffer(
        data.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    return (
        np.flatnonzero(in_word & ~continues_word[:-1]),
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, hashing each distinct value only once."""
    encoded = strings.dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )[encoded.indices.to_numpy()]


def chain_hashes(sequences: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Combine each hash in `sequences` with the hash of its next element in `following`."""
    mixed = sequences * _ODD_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    mixed += following
    mixed *= _ODD_MULTIPLIER
    return mixed


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets. Nulls are treated as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a zero-copy Arrow binary array from a data buffer and offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def iter_batch_slices(
    texts: pa.Array, batch_bytes: int = _BATCH_BYTES
) -> Iterator[slice]:
    """Yield slices of about `batch_bytes` bytes each, without splitting any text."""
    offsets = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    batch_starts = np.flatnonzero(np.diff(offsets // batch_bytes, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*batch_starts, len(texts)]))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous groups with the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def group_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, given the sizes of contiguous groups."""
    groups = np.repeat(np.arange(len(sizes)), sizes)
    return groups, np.arange(len(groups)) - sizes_to_offsets(sizes)[groups]
