"""Compute shingle sets and tensored MinHash keys for locality-sensitive hashing (LSH).

Standard banding needs ``2 * r`` independent minhashes per hash table. This scheme computes ``m`` half keys of ``r``
minhashes each, and uses every pair as the key of one table: ``m * (m - 1) / 2`` tables from ``m * r`` minhashes
(Andoni and Indyk, "Efficient algorithms for substring near neighbor problem", 2006).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from millrace.llm.arrays import GOLDEN_RATIO_64, distinct_per_row, mix64
from millrace.llm.words import WHITESPACE_BYTES, Words, shingle_hashes

MAX_HALF_SIZE = 4
MAX_HALVES = 32


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as a flat array of 64-bit hashes, along with the row offsets."""
    words = Words.split(texts, WHITESPACE_BYTES)
    shingles, _, offsets = distinct_per_row(
        *shingle_hashes(words.hashes(), words.counts, shingle_words)
    )
    return shingles, offsets


@dataclass(frozen=True)
class TensoredBands:
    n_halves: int
    half_size: int

    @classmethod
    def for_threshold(cls, similarity: float, miss_rate: float) -> "TensoredBands":
        """Choose the longest keys, then the fewest, with a false negative rate <= ``miss_rate`` at ``similarity``."""
        for half_size in range(MAX_HALF_SIZE, 0, -1):
            for n_halves in range(2, MAX_HALVES + 1):
                if cls(n_halves, half_size).miss_rate(similarity) <= miss_rate:
                    return cls(n_halves, half_size)
        raise ValueError(
            f"no banding finds pairs of similarity {similarity} with a miss rate of {miss_rate}"
        )

    def miss_rate(self, similarity: float) -> float:
        """Return the probability that two sets share no LSH bucket, i.e. that fewer than two half keys match."""
        match_prob = similarity**self.half_size
        return (1 - match_prob) ** (self.n_halves - 1) * (
            1 + (self.n_halves - 1) * match_prob
        )

    def halves(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Compute one row of half keys per non-empty set. Each key is seeded by its column index."""
        values = (shingles >> 32).astype(np.uint32)
        seeds = mix64(
            np.arange(1, self.n_halves * self.half_size + 1, dtype=np.uint64)
            * GOLDEN_RATIO_64
        )
        permuted = np.empty_like(values)
        keys = np.empty((len(starts), self.n_halves), np.uint64)
        for half_idx, half_seeds in enumerate(
            seeds.reshape(self.n_halves, self.half_size)
        ):
            key = half_seeds[:1]
            for multiplier in half_seeds.astype(np.uint32) | 1:
                key = mix64(
                    key
                    + np.minimum.reduceat(
                        np.multiply(values, multiplier, out=permuted), starts
                    )
                )
            keys[:, half_idx] = key
        return keys
