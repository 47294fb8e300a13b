"""Split texts into passages and extract a fixed-width feature vector for each."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from terroir.llm.corpus import ASCII_WHITESPACE
from terroir.llm.words import chain_hashes, flatten_to_bytes, group_indices, split_words

PASSAGE_BYTES = 384

# Byte classes for the histogram. All remaining bytes are control characters and form one extra class.
_BYTE_CLASSES = [
    *(
        group.encode()
        for group in (
            string.ascii_lowercase,
            string.ascii_uppercase,
            string.digits,
            " ",
            "\n",
            "\t",
        )
    ),
    *(char.encode() for char in string.punctuation),
    # UTF-8 continuation bytes, then the lead bytes of two-, three- and four-byte sequences.
    *(range(0x80, 0xC0), range(0xC0, 0xE0), range(0xE0, 0xF0), range(0xF0, 0x100)),
]
_BYTE_TO_CLASS = np.array(
    [
        next(
            (i for i, group in enumerate(_BYTE_CLASSES) if byte in group),
            len(_BYTE_CLASSES),
        )
        for byte in range(256)
    ],
    np.uint8,
)
_WORD_LENGTH_BINS = [2, 3, 4, 6, 8, 11, 16, 24, 48]
_WORD_BUCKETS = 64
_MAX_NGRAM_SIZE = 3


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the passage count of each text.

    Each text is split in full into evenly sized passages of at most `PASSAGE_BYTES`; null and empty texts have one
    empty passage. Features are square roots of relative frequencies: bytes by class, words by length and by hash
    bucket, and repeated word n-grams. They depend only on the text itself.
    """
    data, offsets = flatten_to_bytes(texts)
    lengths = np.diff(offsets)
    passage_counts = np.maximum(1, -(-lengths // PASSAGE_BYTES))
    text_index, position = group_indices(passage_counts)
    sizes = np.diff(
        offsets[text_index]
        + position * lengths[text_index] // passage_counts[text_index],
        append=len(data),
    )
    byte_to_passage = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)

    words = split_words(texts, ASCII_WHITESPACE.encode())
    word_to_passage = byte_to_passage[words.first_bytes]
    length_bin = np.digitize(
        pc.binary_length(words.spellings).to_numpy(), _WORD_LENGTH_BINS
    )
    bucket = (words.hashes % _WORD_BUCKETS).astype(np.int32)
    word_features = [
        _histograms(
            word_to_passage, length_bin, len(sizes), len(_WORD_LENGTH_BINS) + 1
        ),
        # Scale the hash buckets to a combined weight of one feature to avoid overfitting a small sample.
        _histograms(word_to_passage, bucket, len(sizes), _WORD_BUCKETS) / _WORD_BUCKETS,
        _count_repeated_ngrams(word_to_passage, words.hashes, len(sizes)),
    ]
    byte_features = _histograms(
        byte_to_passage, _BYTE_TO_CLASS[data], len(sizes), len(_BYTE_CLASSES) + 1
    )
    word_counts = np.bincount(word_to_passage, minlength=len(sizes))
    ratios = [
        byte_features / np.maximum(sizes, 1)[:, None],
        np.hstack(word_features) / np.maximum(word_counts, 1)[:, None],
        sizes[:, None] / PASSAGE_BYTES,
    ]
    return np.sqrt(np.hstack(ratios), dtype=np.float32), passage_counts


def _histograms(
    passage_ids: np.ndarray, bin_ids: np.ndarray, num_passages: int, num_bins: int
) -> np.ndarray:
    return np.bincount(
        passage_ids * num_bins + bin_ids, minlength=num_passages * num_bins
    ).reshape(num_passages, num_bins)


def _count_repeated_ngrams(
    passage_ids: np.ndarray, word_hashes: np.ndarray, num_passages: int
) -> np.ndarray:
    """Count, per passage and n-gram size, the n-grams that already occurred earlier in the same passage."""
    columns, ngram_hashes = [], word_hashes
    for offset in range(_MAX_NGRAM_SIZE):
        if offset:
            ngram_hashes = chain_hashes(ngram_hashes[:-1], word_hashes[offset:])
        same_passage = passage_ids[: len(ngram_hashes)] == passage_ids[offset:]
        sorted_keys = np.sort(
            passage_ids[offset:][same_passage].astype(np.uint64) << 40
            | ngram_hashes[same_passage] >> 24
        )
        duplicates = sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]]
        columns.append(
            np.bincount((duplicates >> 40).astype(np.int64), minlength=num_passages)
        )
    return np.column_stack(columns)
