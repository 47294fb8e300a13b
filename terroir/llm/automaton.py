"""An n-gram model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, 2003).

Each history seen in training is a state, and each n-gram is an arc from its history, weighted by its smoothed
log-probability. A state with no arc for the next token follows its failure arc, which adds the backoff weight and
drops the oldest token from the history. The empty history, state 0, has an arc for every token.

Only the states and arcs reachable from the input texts are built, so no task has to hold the full model in memory.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from terroir.llm.corpus import ASCII_WHITESPACE
from terroir.llm.count_exchange import KEY_BITS, distinct_keys
from terroir.llm.words import (
    sizes_to_offsets,
    chain_hashes,
    group_indices,
    iter_batch_slices,
    split_words,
)

# The end-of-text token, which is also the history of the next text's first word. It sorts first, so its ID is 1.
_END_HASH, _END = 0, 1
_LANE_TOKENS = 256


@dataclass(frozen=True)
class Smoothing:
    """Parameters for p(w | h) = (c(hw) + m p(w | shorter h)) / (c(h) + m), with add-one smoothing for unigrams.

    This is Witten-Bell interpolation, with the number of distinct successors of a history estimated by Heaps' law as
    m = `strength` * c(h) ** `exponent`. Each state's probabilities sum to 1, treating all unknown words as one token.
    """

    strength: float = 8.0
    exponent: float = 0.75


def count_ngrams(
    texts: pa.Array, is_training: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys of all n-grams of up to `order` tokens, and their counts in the training texts."""
    hashes, lengths = _token_hashes(texts)
    is_counted = np.append(False, np.repeat(is_training, lengths))
    flagged_keys = np.concatenate(
        [
            keys << 1 | is_counted[ends]
            for ends, keys in _ngram_keys_by_size(hashes, lengths, order)
        ]
    )
    flagged_keys.sort()
    run_starts = np.flatnonzero(np.diff(flagged_keys >> 1, prepend=-1))
    return flagged_keys[run_starts] >> 1, np.add.reduceat(flagged_keys & 1, run_starts)


class NGramIndex:
    """An index of the distinct n-grams of up to `order` tokens. IDs are ordered by length, and 0 is the empty n-gram.

    Indexed by n-gram ID, `history` is the n-gram without its last token, `suffix` is the n-gram without its first
    token, and `last` is its last token. `tokens` holds the unigram IDs of all texts, concatenated, and `lengths` holds
    the token count of each text.
    """

    def __init__(self, texts: pa.Array, order: int):
        hashes, self.lengths = _token_hashes(texts)
        columns = [[np.zeros(1, np.int32)] * 4]
        self.firsts = [1]
        self.order = order
        lower_order_ids = np.zeros(len(hashes), np.int32)
        for size, (ends, keys) in enumerate(
            _ngram_keys_by_size(hashes, self.lengths, order), start=1
        ):
            keys, positions, inverse = distinct_keys(keys)
            ngram_ids = np.zeros(len(hashes), np.int32)
            positions = ends[positions]
            ngram_ids[ends] = self.firsts[-1] + inverse
            tokens = ngram_ids if size == 1 else tokens
            columns.append(
                [
                    keys,
                    lower_order_ids[positions - 1],
                    lower_order_ids[positions],
                    tokens[positions],
                ]
            )
            self.firsts.append(self.firsts[-1] + len(keys))
            lower_order_ids = ngram_ids
        self._keys, self.history, self.suffix, self.last = map(
            np.concatenate, zip(*columns)
        )
        self.tokens = tokens[1:]

    def by_number(self, counts_by_key: np.ndarray) -> np.ndarray:
        """Reorder counts from the key order of `count_ngrams` to n-gram ID order."""
        sorted_ids = np.argsort(self._keys[1:], kind="stable") + 1
        ranks = np.cumsum(np.diff(self._keys[sorted_ids], prepend=-1) > 0)
        if ranks[-1] != len(counts_by_key):
            raise ValueError(
                "the counts are those of other texts: the documents changed between two readings"
            )
        counts = np.zeros(len(self._keys), np.int64)
        counts[sorted_ids] = counts_by_key[ranks - 1]
        return counts

    def sum_by_text(self, token_values: np.ndarray) -> np.ndarray:
        """Sum per-token values, aligned with `tokens`, for each text."""
        return np.add.reduceat(token_values, sizes_to_offsets(self.lengths)[:-1])


class BackoffAutomaton:
    """An automaton built from n-gram `counts`, the total number of training `tokens` and the vocabulary size."""

    def __init__(
        self,
        ngrams: NGramIndex,
        counts: np.ndarray,
        tokens: int,
        vocab_size: int,
        smoothing: Smoothing,
    ):
        history_counts = np.maximum(counts[: ngrams.firsts[-2]], 1)
        backoff_mass = smoothing.strength * history_counts**smoothing.exponent
        probability = (counts + 1) / (tokens + vocab_size + 1)
        targets = np.zeros(len(counts), np.int32)
        for size in range(1, ngrams.order + 1):
            id_range = slice(ngrams.firsts[size - 1], ngrams.firsts[size])
            history = ngrams.history[id_range]
            suffix = ngrams.suffix[id_range]
            if size > 1:
                smoothed = (
                    counts[id_range] + backoff_mass[history] * probability[suffix]
                )
                probability[id_range] = (
                    smoothed / (history_counts + backoff_mass)[history]
                )
            is_state = (
                (size < ngrams.order)
                & (counts[id_range] > 0)
                & ((size == 1) | (ngrams.last[id_range] != _END))
            )
            targets[id_range] = np.where(
                is_state, np.arange(id_range.start, id_range.stop), targets[suffix]
            )

        arcs = np.flatnonzero((counts > 0) | (ngrams.history == 0))
        self._arcs = pd.Index(_transition_keys(ngrams.history[arcs], ngrams.last[arcs]))
        self._weights = np.log10(probability[arcs])
        self._targets = targets[arcs]
        self._failure_weights = np.log10(backoff_mass / (history_counts + backoff_mass))
        self._failure_targets = ngrams.suffix
        self._memory = ngrams.order - 1

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Run the automaton over `tokens` from left to right and return the log10 probability of each.

        The stream is split into lanes that advance in lockstep. A state depends only on the last few tokens, so each
        lane recovers its initial state by replaying the tokens just before it.
        """
        padded = np.pad(
            tokens, (self._memory, -len(tokens) % _LANE_TOKENS), constant_values=_END
        )
        lanes = np.lib.stride_tricks.sliding_window_view(
            padded, self._memory + _LANE_TOKENS
        )[::_LANE_TOKENS]
        states = np.zeros(len(lanes), np.int32)
        weights = [self._advance(states, column) for column in lanes.T]
        return np.column_stack(weights[self._memory :]).ravel()[: len(tokens)]

    def _advance(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Advance `states` in place by one token, following failure arcs as needed, and return the summed weights."""
        total_weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arc = self._arcs.get_indexer(
                _transition_keys(states[pending], tokens[pending])
            )
            has_arc = arc >= 0
            matched = pending[has_arc]
            pending = pending[~has_arc]
            total_weights[matched] += self._weights[arc[has_arc]]
            states[matched] = self._targets[arc[has_arc]]
            total_weights[pending] += self._failure_weights[states[pending]]
            states[pending] = self._failure_targets[states[pending]]
        return total_weights


def _transition_keys(states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Encode (state, token) pairs as integers. The odd multiplier exceeds any token ID and reduces hash collisions."""
    return states.astype(np.int64) * 2_654_435_761 + tokens


def _ngram_keys_by_size(
    hashes: np.ndarray, lengths: np.ndarray, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the end positions and keys of the n-grams of each size from 1 to `order`. Only unigram keys are odd."""
    # An n-gram cannot start before the previous text's end token.
    max_sizes = np.append(1, group_indices(lengths)[1] + 2)
    ngram_hashes = hashes
    for size in range(1, order + 1):
        if size > 1:
            ngram_hashes = chain_hashes(
                np.roll(ngram_hashes, 1) + np.uint64(size), hashes
            )
        ends = np.flatnonzero(max_sizes >= size).astype(np.int32)
        yield ends, (ngram_hashes[ends] >> (65 - KEY_BITS) << 1).view(np.int64) | (
            size == 1
        )


def _token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the token hashes, with an end token at the start and after each text, and each text's token count."""
    hashes = [np.array([_END_HASH], np.uint64)]
    lengths = []
    for batch_slice in iter_batch_slices(texts):
        words = split_words(texts[batch_slice], ASCII_WHITESPACE.encode())
        hashes.append(np.insert(words.hashes, words.bounds[1:], _END_HASH))
        lengths.append(np.diff(words.bounds) + 1)
    return np.concatenate(hashes), np.concatenate(lengths)
