"""A Bloom filter of 64-bit hashes, built with Spark and probed with NumPy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    shiftright,
    shiftrightunsigned,
)

# Caps the filter at 32 MB. Beyond about four million hashes, the false positive rate rises.
MAX_ADDRESS_BITS = 28

_BITS_PER_HASH = 64
_NUM_PROBES = 8


@dataclass(frozen=True)
class BloomFilter:
    """A bitset of 64-bit words, probed by double hashing on a hash's low and high 32 bits."""

    words: np.ndarray

    @classmethod
    def of(cls, hashes: DataFrame) -> BloomFilter:
        """Build a filter from a single-column DataFrame of hashes, which is scanned twice."""
        num_bits = 1 << min(
            MAX_ADDRESS_BITS, (_BITS_PER_HASH * (hashes.count() + 1)).bit_length()
        )
        start = col("hash").bitwiseAND(0xFFFFFFFF)
        step = shiftrightunsigned("hash", 32).bitwiseOR(1)
        bit_indices = array(
            *((start + probe * step) % num_bits for probe in range(_NUM_PROBES))
        )
        nonzero_words = (
            hashes.toDF("hash")
            .select(explode(bit_indices.cast("array<int>")).alias("address"))
            .groupBy(shiftright("address", 6))
            .agg(expr("bit_or(shiftleft(1L, address & 63))"))
            .toArrow()
        )
        words = np.zeros(num_bits // 64, np.int64)
        words[nonzero_words.column(0).to_numpy()] = nonzero_words.column(1).to_numpy()
        return cls(words)

    def possible(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of unsigned hashes that may be present, with no false negatives."""
        candidate_indices = np.arange(len(hashes))
        for probe in range(_NUM_PROBES):
            probe_hashes = hashes + probe * (hashes >> 32 | 1) if probe else hashes
            bit_indices = probe_hashes.view(np.int64) & (64 * len(self.words) - 1)
            hits = np.flatnonzero(
                self.words[bit_indices >> 6] >> (bit_indices & 63) & 1
            )
            candidate_indices = candidate_indices[hits]
            hashes = hashes[hits]
        return candidate_indices
