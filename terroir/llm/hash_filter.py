"""A bitmap filter over 64-bit hashes that lets tasks drop non-matching rows before a write or shuffle."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 27


@dataclass(frozen=True)
class HashFilter:
    """A membership filter of 2 ** `bits` bits. It has no false negatives; false positives increase as it fills."""

    occupied: Broadcast
    bits: int

    @classmethod
    def of(
        cls, df: DataFrame, hash_column: Column, bits: int = FILTER_BITS
    ) -> "HashFilter":
        """Build and broadcast the filter, collecting at most 2 ** (`bits` - 6) nonzero 64-bit words for any `df`."""
        bit_indices = df.select(hash_column.bitwiseAND(2**bits - 1).alias("bit"))
        word = F.expr("bit_or(shiftleft(1L, int(bit % 64))) AS word")
        nonzero_words = (
            bit_indices.groupBy(F.shiftright("bit", 6).alias("place"))
            .agg(word)
            .toArrow()
        )
        return cls(df.sparkSession.sparkContext.broadcast(nonzero_words), bits)

    def admits(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that may be in the filter."""
        bit_indices = hashes.view(np.int64) & (2**self.bits - 1)
        return (self._words[bit_indices >> 6] >> (bit_indices & 63) & 1).astype(bool)

    @cached_property
    def _words(self) -> np.ndarray:
        words = np.zeros(max(1, 2**self.bits // 64), np.int64)
        words[self.occupied.value["place"].to_numpy()] = self.occupied.value[
            "word"
        ].to_numpy()
        return words
