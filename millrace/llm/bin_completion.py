"""Bin packing by bin completion (Korf, "An improved algorithm for optimal bin packing", 2003).

The search fills one bin at a time, starting with the largest remaining item and branching on its undominated
completions. Best-fit decreasing provides the initial incumbent, and a branch is pruned as soon as it has wasted
too much capacity to beat the incumbent. Items are positive sizes; a bin is a list of them.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice

import numpy as np

Bins = list[list[int]]

# There can be very many completions, so they are generated in batches and tried fullest first within each batch.
COMPLETION_BATCH_SIZE = 24


def pack_sizes(sizes: Sequence[int], capacity: int, max_steps: int) -> Bins:
    """Return the best packing found in ``max_steps``: never worse than best fit, and optimal if the search completes."""
    return _BinCompletionSearch(sizes, capacity, max_steps).run()


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> Bins:
    bins: Bins = []
    open_bins: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        best_fit = bisect_left(open_bins, (size, 0))
        free_space, bin_index = (
            open_bins.pop(best_fit)
            if best_fit < len(open_bins)
            else (capacity, len(bins))
        )
        if bin_index == len(bins):
            bins.append([])
        bins[bin_index].append(size)
        if free_space > size:
            insort(open_bins, (free_space - size, bin_index))
    return bins


def lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Compute the Martello-Toth lower bound: space beside a large item is wasted unless smaller items can fill it."""
    counts = np.bincount(np.asarray(sizes, np.int64), minlength=capacity + 1)
    suffix_counts = np.append(np.cumsum(counts[::-1])[::-1], 0)
    suffix_volumes = np.append(
        np.cumsum((counts * np.arange(capacity + 1))[::-1])[::-1], 0
    )
    small_cutoffs = np.arange(capacity // 2 + 1)
    large_cutoffs = capacity - small_cutoffs + 1
    bounds = (
        suffix_counts[large_cutoffs]
        - (suffix_volumes[large_cutoffs] - suffix_volumes[small_cutoffs]) // capacity
    )
    return int(max(bounds.max(), suffix_counts[capacity // 2 + 1]))


class _BinCompletionSearch:
    """Depth-first search over the unpacked items. Bit ``s`` of ``_present`` is set if an item of size ``s`` remains."""

    def __init__(self, sizes: Sequence[int], capacity: int, max_steps: int):
        self._sizes = sizes
        self._capacity = capacity
        self._steps_left = max_steps
        self._counts = Counter(sizes)
        self._present = sum(1 << size for size in self._counts)
        self._volume = sum(sizes)
        self._incumbent = best_fit_decreasing(sizes, capacity)
        self._closed: Bins = []
        self._waste = 0

    def run(self) -> Bins:
        min_bins = lower_bound(self._sizes, self._capacity)
        stack = [self._fill_next_bin()]
        while stack and len(self._incumbent) > min_bins:
            if not self._present or self._steps_left <= 0:
                candidate = self._closed + best_fit_decreasing(
                    self._counts.elements(), self._capacity
                )
                self._incumbent = min(self._incumbent, candidate, key=len)
                if self._steps_left <= 0:
                    break
                stack.pop()
            while stack and not next(stack[-1], False):
                stack.pop()
            if stack:
                stack.append(self._fill_next_bin())
        return self._incumbent

    @property
    def _spare(self) -> int:
        """The capacity that the current packing can still waste while beating the incumbent."""
        return (len(self._incumbent) - 1) * self._capacity - self._volume - self._waste

    def _fill_next_bin(self) -> Iterator[bool]:
        """Apply each viable completion of the largest item's bin, yielding after each and then backtracking."""
        largest = self._largest_up_to(self._capacity)
        self._move([largest], -1)
        free_space = self._capacity - largest
        for completion in self._fullest_first(
            self._completions(free_space), free_space
        ):
            waste = free_space - sum(completion)
            if waste <= self._spare:
                self._move(completion, -1)
                self._closed.append([largest, *completion])
                self._waste += waste
                yield True
                self._waste -= waste
                self._closed.pop()
                self._move(completion, +1)
        self._move([largest], +1)

    @staticmethod
    def _fullest_first(
        completions: Iterator[list[int]], free_space: int
    ) -> Iterator[list[int]]:
        """Yield exact fits immediately, then the rest of each batch in descending order of total size."""
        while True:
            buffered, n_seen = [], 0
            for n_seen, completion in enumerate(
                islice(completions, COMPLETION_BATCH_SIZE), 1
            ):
                if sum(completion) == free_space:
                    yield completion
                else:
                    buffered.append(completion)
            yield from sorted(buffered, key=sum, reverse=True)
            if n_seen < COMPLETION_BATCH_SIZE:
                return

    def _completions(self, free_space: int) -> Iterator[list[int]]:
        """Yield undominated sets of unpacked items that fit ``free_space`` within the waste bound, large items first."""
        selected: list[int] = []
        used_counts: Counter[int] = Counter()
        smallest = (self._present & -self._present).bit_length() - 1
        max_size, is_new = free_space, True
        while self._steps_left > 0 and self._spare >= 0:
            self._steps_left -= 1
            size = self._largest_up_to(min(max_size, free_space))
            if size:
                selected.append(size)
                used_counts[size] += 1
                free_space = free_space - size
                max_size = size - (used_counts[size] == self._counts[size])
                is_new = True
                continue
            if (
                is_new
                and free_space <= self._spare
                and not self._is_dominated(selected, used_counts, free_space)
            ):
                yield list(selected)
            if not selected:
                return
            size = selected.pop()
            used_counts[size] -= 1
            # A smaller replacement is dominated by the removed item unless it leaves space for another item.
            free_space, max_size, is_new = (
                free_space + size,
                max(0, min(size - 1, free_space + size - smallest)),
                False,
            )

    def _is_dominated(
        self, selected: list[int], used_counts: Counter[int], free_space: int
    ) -> bool:
        """Check whether an excluded item could be added, or could replace a subset that is no larger than it."""
        excluded_mask = self._present
        size_mask = 0
        subset_sum_mask = 0
        for size in selected:
            subset_sum_mask |= (subset_sum_mask | size_mask) << size
            size_mask |= 1 << size
            if used_counts[size] == self._counts[size]:
                excluded_mask &= ~(1 << size)
        # Swapping items of equal size changes nothing, so the replacement for a single item must be strictly larger.
        return bool(
            excluded_mask
            & (
                _dilate_bits(subset_sum_mask, free_space + 1)
                | _dilate_bits(size_mask | 1, free_space) << 1
            )
        )

    def _largest_up_to(self, max_size: int) -> int:
        """Return the largest unpacked size that is at most ``max_size``, or 0 if there is none."""
        return (self._present & ((2 << max_size) - 1) | 1).bit_length() - 1

    def _move(self, sizes: Iterable[int], delta: int) -> None:
        for size in sizes:
            was_present = self._counts[size] > 0
            self._counts[size] += delta
            if was_present != (self._counts[size] > 0):
                self._present ^= 1 << size


def _dilate_bits(bits: int, width: int) -> int:
    """Expand each set bit into a run of ``width`` bits, extending towards the high-order end."""
    run_length = 1
    while run_length < width:
        shift = min(run_length, width - run_length)
        bits = bits | bits << shift
        run_length = run_length + shift
    return bits if width else 0
