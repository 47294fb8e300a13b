"""Winnowing (Schleimer, Wilkerson and Aiken, 2003): sparse fingerprints guaranteed to detect long shared spans.

A span of n words contains n - k + 1 consecutive k-grams, and their minimum hash is selected as its fingerprint. The
selection depends only on the span's words, so texts that share a span also share its fingerprint. Adjacent spans
usually select the same k-gram, so there are far fewer fingerprints than words.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from terroir.llm.words import (
    TokenizedTexts,
    sizes_to_offsets,
    chain_hashes,
    group_indices,
)

# `words` covers all spans that selected the fingerprint; `start` is the index of the first word within its text.
FINGERPRINTS_TYPE = (
    "array<struct<fingerprint: bigint, span: int, start: bigint, words: array<string>>>"
)


def winnow(
    words: TokenizedTexts,
    span_masks: dict[int, np.ndarray],
    gram_size: int,
    predicate: Callable[[np.ndarray], np.ndarray] | None = None,
) -> pa.ListArray:
    """Return each text's fingerprints as `FINGERPRINTS_TYPE`, optionally filtered by `predicate`.

    `span_masks` maps each span length to a mask of the texts to fingerprint at that length; it must not be empty.
    """
    results = [
        _winnow_span(words, span, min(gram_size, span), mask, predicate)
        for span, mask in span_masks.items()
    ]
    text_ids = np.concatenate([part[0] for part in results])
    fingerprints = pa.concat_arrays([part[1] for part in results])
    offsets = sizes_to_offsets(np.bincount(text_ids, minlength=len(words.bounds) - 1))
    return pa.ListArray.from_arrays(
        offsets, fingerprints.take(np.argsort(text_ids, kind="stable"))
    )


def _winnow_span(
    words: TokenizedTexts,
    span: int,
    gram_size: int,
    text_mask: np.ndarray,
    predicate: Callable | None,
) -> tuple[np.ndarray, pa.StructArray]:
    min_hashes, min_offsets = _sliding_minima(words.hashes, span, gram_size)
    starts = (
        np.flatnonzero(predicate(min_hashes))
        if predicate
        else np.arange(len(min_hashes))
    )
    text_ids = np.searchsorted(words.bounds, starts, "right") - 1
    is_valid = text_mask[text_ids] & (starts + span <= words.bounds[text_ids + 1])
    starts = starts[is_valid]
    text_ids = text_ids[is_valid]

    run_starts = np.flatnonzero(np.diff(starts + min_offsets[starts], prepend=-1))
    word_counts = np.diff(run_starts, append=len(starts)) + span - 1
    starts = starts[run_starts]
    text_ids = text_ids[run_starts]
    run_ids, word_offsets = group_indices(word_counts)
    tokens = words.spellings.take(starts[run_ids] + word_offsets).cast("string")
    fields = {
        "fingerprint": pa.array(min_hashes[starts].view(np.int64)),
        "span": pa.array(np.full(len(starts), span, np.int32)),
        "start": pa.array(starts - words.bounds[text_ids]),
        "words": pa.ListArray.from_arrays(sizes_to_offsets(word_counts), tokens),
    }
    return text_ids, pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _sliding_minima(
    hashes: np.ndarray, span: int, gram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sliding window's minimum k-gram hash and its offset in the window, taking the rightmost on ties."""
    gram_hashes = hashes
    for i in range(1, gram_size):
        gram_hashes = chain_hashes(gram_hashes[:-1], hashes[i:])
    num_windows = max(0, len(hashes) - span + 1)
    min_hashes = gram_hashes[:num_windows]
    min_offsets = np.zeros(num_windows, np.int32)
    for offset in range(1, span - gram_size + 1):
        candidates = gram_hashes[offset : offset + num_windows]
        min_offsets = np.where(candidates <= min_hashes, np.int32(offset), min_offsets)
        min_hashes = np.minimum(min_hashes, candidates)
    return min_hashes, min_offsets
