"""Vectorized byte-pair encoding (BPE) merges over batches of pre-tokens.

Pre-tokens are concatenated into one flat array. Each round merges the lowest-ranked pair in every
pre-token, so the Python loop runs once per round rather than once per merge.
"""

import heapq
from collections.abc import Iterable

import numpy as np
import pandas as pd

from millrace.llm.arrays import (
    lengths_to_offsets,
    iter_row_chunks,
    concat_ranges,
    reduce_rows,
)

NO_RANK = (1 << 30) - 1
# Sentinel that appears in no merge rule. It separates sequences and marks symbols removed by a merge.
GAP_SENTINEL = (1 << 31) - 1
# Vectorized merging is quadratic in sequence length, so the rare longer sequences fall back to a heap.
MAX_VECTORIZED_LENGTH = 512
# Number of symbols merged per chunk; small enough to fit in the CPU cache.
CHUNK_SYMBOLS = 1 << 17


class MergeRules:
    """BPE merge rules ``(left, right, rank, merged)`` over symbol ids. Rank ties go to the leftmost pair."""

    def __init__(self, rules: Iterable[tuple[int, int, int, int]]):
        left, right, ranks, merged = np.array(list(rules), np.int64).reshape(-1, 4).T
        self._pairs = pd.Index(_pair_keys(left, right))
        # The index returns -1 for a missing pair, which selects these trailing sentinels.
        self._ranks = np.append(ranks, NO_RANK)
        self._merged = np.append(merged, GAP_SENTINEL)

    def apply(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each row of a ragged array until no rule applies. Return the resulting symbols and row lengths."""
        offsets = lengths_to_offsets(lengths)
        result = symbols.astype(np.int32)
        for chunk in iter_row_chunks(offsets, CHUNK_SYMBOLS):
            short_lengths = np.where(
                lengths[chunk] <= MAX_VECTORIZED_LENGTH, lengths[chunk], 0
            )
            positions = concat_ranges(offsets[chunk], short_lengths)
            result[positions] = self._merge_in_step(symbols[positions], short_lengths)
        for row in np.flatnonzero(lengths > MAX_VECTORIZED_LENGTH):
            result[offsets[row] : offsets[row + 1]] = self._merge_by_heap(
                symbols[offsets[row] : offsets[row + 1]]
            )
        keep = result != GAP_SENTINEL
        return result[keep], reduce_rows(np.add, keep, offsets)

    def _merge_in_step(
        self, flat_symbols: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Merge all sequences at once. Symbols stay in place in a linked list; ranks are pruned as sequences finish."""
        widths = lengths + 1
        offsets = lengths_to_offsets(widths)
        positions = concat_ranges(offsets[:-1] + 1, lengths)
        symbols = np.full(offsets[-1] + 1, GAP_SENTINEL, np.int64)
        symbols[positions] = flat_symbols
        indices = np.arange(len(symbols))
        prev_idx, next_idx = indices - 1, indices + 1
        merged_symbols = np.empty_like(symbols)

        def rank_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            rule_idx = self._pairs.get_indexer(
                _pair_keys(symbols[left], symbols[right])
            )
            merged_symbols[left] = self._merged[rule_idx]
            return self._ranks[rule_idx] << 32 | left

        packed_ranks = rank_pairs(indices[:-1], indices[1:])
        offsets = rank_offsets = offsets[:-1]
        while True:
            best_pairs = np.minimum.reduceat(packed_ranks, rank_offsets)
            active = best_pairs < NO_RANK << 32
            if not active.any():
                return symbols[positions]
            if not active.all():
                packed_ranks = packed_ranks[np.repeat(active, widths)]
                widths = widths[active]
                offsets = offsets[active]
                rank_offsets = lengths_to_offsets(widths)[:-1]
            left = best_pairs[active] & 0xFFFFFFFF
            right = next_idx[left]
            predecessor = prev_idx[left]
            successor = next_idx[right]
            symbols[left], symbols[right] = merged_symbols[left], GAP_SENTINEL
            next_idx[left], prev_idx[successor] = successor, left
            shift = rank_offsets - offsets
            packed_ranks[right + shift] = NO_RANK << 32
            packed_ranks[predecessor + shift] = rank_pairs(predecessor, left)
            packed_ranks[left + shift] = rank_pairs(left, successor)

    def _merge_by_heap(self, sequence: np.ndarray) -> list[int]:
        symbols = [GAP_SENTINEL, *sequence.tolist(), GAP_SENTINEL]
        prev_idx = list(range(-1, len(symbols) - 1))
        next_idx = list(range(1, len(symbols) + 1))
        heap = []

        def push_pair(left: int) -> None:
            pair_key = _pair_keys(symbols[left], symbols[next_idx[left]])
            if pair_key in self._pairs:
                rule_idx = self._pairs.get_loc(pair_key)
                heapq.heappush(
                    heap,
                    (
                        int(self._ranks[rule_idx]),
                        left,
                        pair_key,
                        int(self._merged[rule_idx]),
                    ),
                )

        for position in range(1, len(symbols) - 1):
            push_pair(position)
        while heap:
            _, left, pair_key, merged = heapq.heappop(heap)
            right = next_idx[left]
            if pair_key == _pair_keys(symbols[left], symbols[right]):
                symbols[left], symbols[right] = merged, GAP_SENTINEL
                next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                push_pair(prev_idx[left])
                push_pair(left)
        return symbols[1:-1]


def _pair_keys(left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray | int:
    # An odd multiplier larger than any symbol id keeps keys unique and their low bits well distributed for hashing.
    return left * 0x9E3779B1 + right
