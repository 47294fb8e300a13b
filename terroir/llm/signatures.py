"""Shingle sets of texts, and their MinHash signatures (Broder, 1997), computed on arrays inside tasks."""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from terroir.llm.corpus import ASCII_WHITESPACE
from terroir.llm.words import sizes_to_offsets, chain_hashes, split_words

# Signatures keep this many bits of each minimum (Li and König, "b-bit minwise hashing", 2010).
PLANES = 4
# Few enough for their hash values to stay in the processor's cache.
_SHINGLES_PER_BATCH = 2**15


@dataclass(frozen=True)
class MinHash:
    """What makes two texts near copies, and the hashing that finds them.

    They are near copies if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least `percent`
    in 100. A pair right at that limit is overlooked with a probability under `miss_rate`, half of it for the bands and
    half for the comparison of signatures; closer pairs far more rarely. Longer bands, of `band_rows` minima, cost more
    hashing and bring fewer unlike texts together.
    """

    shingle_words: int = 5
    percent: int = 80
    band_rows: int = 6
    miss_rate: float = 1e-6
    seed: int = 1

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.band_rows) < 1
            or not 0 < self.percent < 100
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(f"unusable settings: {self}")

    @property
    def words_per_plane(self) -> int:
        """The number of hash functions, in 64s."""
        bands = math.log(self.miss_rate / 2) / math.log1p(
            -((self.percent / 100) ** self.band_rows)
        )
        return math.ceil(math.ceil(bands) * self.band_rows / 64)

    @property
    def most_differing(self) -> int:
        """In how many minima the signatures of near copies may differ."""
        size = 64 * self.words_per_plane
        apart = (1 - self.percent / 100) * (1 - 2**-PLANES)
        chances = (
            math.exp(
                math.log(math.comb(size, k))
                + k * math.log(apart)
                + (size - k) * math.log1p(-apart)
            )
            for k in range(size, 0, -1)
        )
        return sum(tail > self.miss_rate / 2 for tail in accumulate(chances))

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Each text's distinct shingles, as sorted 64-bit hashes. Too few words make one shingle; none make none."""
        words = split_words(texts, ASCII_WHITESPACE.encode())
        width = self.shingle_words
        padded = np.concatenate([words.hashes, np.zeros(width, np.uint64)])
        following = (
            padded[skipped : skipped + len(words.hashes)] for skipped in range(width)
        )
        by_length = [
            hashes.view(np.int64) for hashes in accumulate(following, chain_hashes)
        ]

        def distinct(first: int, end: int) -> np.ndarray:
            length = min(max(end - first, 1), width)
            ordered = np.sort(by_length[length - 1][first : end - length + 1])
            return np.concatenate(
                [ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]]
            )

        return [distinct(first, end) for first, end in pairwise(words.bounds.tolist())]

    def minima(self, sets: list[np.ndarray]) -> np.ndarray:
        """A row for each set, with its least value under every hash function.

        The functions are drawn from Dietzfelbinger's strongly universal family, (a x + b mod 2^64) div 2^32.
        """
        keys = np.concatenate(sets).view(np.uint64) >> np.uint64(32)
        bounds = sizes_to_offsets(np.array([len(shingles) for shingles in sets]))
        least = np.full((len(self._functions), len(sets)), 2**64 - 1, np.uint64)
        for at in range(0, len(keys), _SHINGLES_PER_BATCH):
            some = keys[at : at + _SHINGLES_PER_BATCH]
            within = np.clip(bounds - at, 0, len(some))
            owners = np.flatnonzero(np.diff(within))
            values = np.empty_like(some)
            starts = within[owners]
            found = np.empty((len(least), len(owners)), np.uint64)
            for (a, b), row in zip(self._functions, found):
                np.minimum.reduceat(
                    np.add(np.multiply(some, a, values), b, values), starts, out=row
                )
            least[:, owners] = np.minimum(least[:, owners], found)
        return np.ascontiguousarray(least.T) >> np.uint64(32)

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        """A row for each set, with a hash of every band's number and minima."""
        bands = minima.shape[1] // self.band_rows
        keys = np.arange(1, bands + 1, dtype=np.uint64) + np.zeros(
            (len(minima), 1), np.uint64
        )
        for row in range(self.band_rows):
            keys = chain_hashes(keys, minima[:, row * bands : (row + 1) * bands])
        return keys.view(np.int64)

    def signatures(self, minima: np.ndarray) -> np.ndarray:
        """A row for each set, with the lowest bit of all its minima in 64-bit words, then the next bit, and so on."""
        low = minima.astype(np.uint8)
        return np.hstack(
            [np.packbits(low >> plane & 1, axis=1) for plane in range(PLANES)]
        ).view(np.int64)

    @cached_property
    def _functions(self) -> list[tuple[np.uint64, np.uint64]]:
        return list(
            zip(*np.random.PCG64(self.seed).random_raw((2, 64 * self.words_per_plane)))
        )
