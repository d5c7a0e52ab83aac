"""Word-level multi-pattern search.

Based on Wu and Manber, "A fast algorithm for multi-pattern searching", 1994.
"""

import numpy as np
import pyarrow.compute as pc

from millrace.llm.arrays import concat_ranges
from millrace.llm.words import Words, ngram_hashes

MAX_BLOCK_WORDS = 3
SLOTS_PER_PATTERN = 16
# Chunks of this many words are scanned together, so each NumPy operation advances many cursors.
LANE_WORDS = 128


class WuManber:
    """Matcher for fixed-length patterns: the ``size``-word n-grams of ``words`` beginning at ``pattern_starts``."""

    def __init__(
        self, words: Words, hashes: np.ndarray, pattern_starts: np.ndarray, size: int
    ):
        self.size = size
        self._words = words
        self._block = min(MAX_BLOCK_WORDS, (size + 1) // 2)
        self._slot_bits = max(
            16, (SLOTS_PER_PATTERN * len(pattern_starts)).bit_length()
        )

        # Shift table: how far a window ending in a given block can advance without missing a match.
        prefix_length = size - self._block
        self._shifts = np.full(
            1 << self._slot_bits, prefix_length + 1, np.min_scalar_type(size)
        )
        for offset in range(prefix_length + 1):
            self._shifts[self._slots(hashes, pattern_starts + offset)] = (
                prefix_length - offset
            )

        keys = self._bucket_keys(hashes, pattern_starts)
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        pattern_starts = pattern_starts[order]
        # Deduplicate patterns shared by several texts, so each is stored and compared once.
        ties = np.flatnonzero(keys[1:] == keys[:-1]) + 1
        distinct = np.delete(
            np.arange(len(keys)),
            ties[self._equal(words, pattern_starts[ties], pattern_starts[ties - 1])],
        )
        self._keys = keys[distinct]
        self._firsts = pattern_starts[distinct]
        self._sources = words.text_of(pattern_starts)
        self._source_bounds = np.append(distinct, len(keys))

    def find(self, words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word position and pattern index of every match. Matches never span texts."""
        starts = self._unskipped(hashes)
        starts = starts[starts + self.size <= words.bounds[words.text_of(starts) + 1]]
        keys = self._bucket_keys(hashes, starts)
        low = np.searchsorted(self._keys, keys)
        n_candidates = np.searchsorted(self._keys, keys, side="right") - low
        starts = np.repeat(starts, n_candidates)
        pattern_ids = concat_ranges(low, n_candidates)
        is_match = self._equal(words, starts, self._firsts[pattern_ids])
        return starts[is_match], pattern_ids[is_match]

    def sources(self, pattern_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each pattern's source text indices as the values and lengths of a ragged array."""
        starts = self._source_bounds[pattern_ids]
        lengths = self._source_bounds[pattern_ids + 1] - starts
        return self._sources[concat_ranges(starts, lengths)], lengths

    def _unskipped(self, hashes: np.ndarray) -> np.ndarray:
        """Return the start positions of candidate windows that the shift table cannot rule out."""
        n_windows = len(hashes) - self.size + 1
        cursors = np.arange(0, n_windows, LANE_WORDS)
        limits = np.minimum(cursors + LANE_WORDS, n_windows)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[
                self._slots(hashes, cursors + (self.size - self._block))
            ]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(candidates)

    def _slots(self, hashes: np.ndarray, block_starts: np.ndarray) -> np.ndarray:
        return ngram_hashes(hashes, block_starts, self._block) >> (64 - self._slot_bits)

    def _bucket_keys(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Build keys that bucket by suffix block and sort by prefix hash, so lookups stay fast in large buckets."""
        prefix_length = self.size - self._block
        bucket = self._slots(hashes, starts + prefix_length) << (64 - self._slot_bits)
        return bucket | (ngram_hashes(hashes, starts, prefix_length) >> self._slot_bits)

    def _equal(
        self, words: Words, starts: np.ndarray, pattern_starts: np.ndarray
    ) -> np.ndarray:
        """Compare windows of ``words`` with patterns, byte for byte."""
        is_match = np.ones(len(starts), bool)
        for offset in range(self.size):
            word_matches = pc.equal(
                words.take(starts + offset), self._words.take(pattern_starts + offset)
            )
            is_match &= word_matches.to_numpy(zero_copy_only=False)
        return is_match
