"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007), for a single task's text.

The sample suffixes, whose start positions modulo the period are in the cover, are ranked first. For any two
positions there is a shift smaller than the period that maps both into the sample, so two suffixes that match
for one period can be ordered with a single rank comparison, however long their common prefix is. The remaining
suffixes are then sorted bucket by bucket, so only the sample ranks and one bucket's working arrays are in
memory at the same time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from rowtide.llm.arrays import (
    uint64_windows,
    is_run_start,
    group_offsets,
    stable_argsort,
)

COVER_PERIOD = 64
# Every residue modulo the period is the difference of two of these elements.
DIFFERENCE_COVER = np.array([0, 1, 2, 5, 14, 16, 34, 42, 59])
SUFFIXES_PER_BUCKET = 2**15

# For each gap, a cover element r such that (r + gap) modulo the period is also in the cover.
_COVER_RESIDUE_BY_GAP = np.array(
    [
        DIFFERENCE_COVER[
            np.isin((DIFFERENCE_COVER + gap) % COVER_PERIOD, DIFFERENCE_COVER)
        ][0]
        for gap in range(COVER_PERIOD)
    ]
)
_COVER_INDEX = np.searchsorted(DIFFERENCE_COVER, np.arange(COVER_PERIOD))
_SAMPLES_PER_SPLITTER = 32
_BUCKETS_PER_PASS = 8


class SuffixSorter:
    """Sorts the suffixes of a text in byte order. A suffix that is a prefix of another sorts first."""

    def __init__(self, text: bytes) -> None:
        self._size = len(text)
        self._loads = uint64_windows(text + bytes(3 * COVER_PERIOD), ">")
        self._random = np.random.default_rng(0)
        self._ranks = self._rank_sample()

    def buckets(
        self, suffixes: np.ndarray, size: int = SUFFIXES_PER_BUCKET
    ) -> Iterator[np.ndarray]:
        """Return the suffix array of the given start positions as consecutive buckets of about `size` suffixes."""
        sample_size = min(len(suffixes), len(suffixes) // size * _SAMPLES_PER_SPLITTER)
        sample = self._sorted(self._random.choice(suffixes, sample_size, replace=False))
        splitters = sample[_SAMPLES_PER_SPLITTER - 1 :: _SAMPLES_PER_SPLITTER]

        def partition_by_bucket(chunk: np.ndarray) -> list[np.ndarray]:
            bucket_ids = self._bucket_numbers(chunk, splitters)
            sizes = np.bincount(bucket_ids, minlength=len(splitters) + 1)
            return np.split(
                chunk[stable_argsort(bucket_ids)], group_offsets(sizes)[1:-1]
            )

        partitioned_chunks = map(
            partition_by_bucket,
            np.array_split(suffixes, 1 + len(suffixes) // (_BUCKETS_PER_PASS * size)),
        )
        return (
            self._sorted(bucket)
            for bucket in map(np.concatenate, zip(*partitioned_chunks))
            if len(bucket)
        )

    def agree(self, left: np.ndarray, right: np.ndarray, length: int) -> np.ndarray:
        """Return whether each pair of suffixes shares its first `length` bytes. Both must be at least that long."""
        candidates = np.arange(len(left))
        for offset in range(0, length, 8):
            diff_bits = self._load(left[candidates] + offset) ^ self._load(
                right[candidates] + offset
            )
            candidates = candidates[diff_bits >> 8 * max(0, offset + 8 - length) == 0]
        is_match = np.zeros(len(left), bool)
        is_match[candidates] = True
        return is_match

    def _load(self, positions: np.ndarray) -> np.ndarray:
        return self._loads[positions].astype(np.uint64)

    def _rank_sample(self) -> np.ndarray:
        """Rank the sample suffixes by sorting on their first period, then resolving ties by prefix doubling."""
        positions = (
            np.arange(0, self._size + COVER_PERIOD, COVER_PERIOD)[:, None]
            + DIFFERENCE_COVER
        ).ravel()
        num_in_bounds = int(np.searchsorted(positions, self._size))
        order, is_group_start = self._order_by_period(positions[:num_in_bounds])
        # Past the end of the text, later positions rank lower, so that shorter suffixes sort before longer ones.
        ranks = -np.arange(len(positions), dtype=np.int32)
        tied_indices = np.arange(num_in_bounds)
        step = len(DIFFERENCE_COVER)
        while len(tied_indices):
            ranks[order[tied_indices]] = np.maximum.accumulate(
                np.where(is_group_start[tied_indices], tied_indices, 0)
            )
            tied_indices = _find_tied_positions(tied_indices, is_group_start)
            shifted = order[tied_indices] + step
            _refine_groups(
                order,
                is_group_start,
                tied_indices,
                np.where(
                    shifted < num_in_bounds,
                    ranks[np.minimum(shifted, num_in_bounds - 1)],
                    -shifted,
                ),
            )
            step *= 2
        return ranks

    def _order_by_period(self, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the argsort of the suffixes by their first period, and a mask of where each group of ties starts."""
        prefixes = self._load(suffixes)
        order = np.argsort(prefixes)
        is_group_start = is_run_start(prefixes[order])
        tied_indices = np.arange(len(order))
        for offset in range(8, COVER_PERIOD, 8):
            tied_indices = _find_tied_positions(tied_indices, is_group_start)
            _refine_groups(
                order,
                is_group_start,
                tied_indices,
                self._load(suffixes[order[tied_indices]] + offset),
            )
        return order, is_group_start

    def _sorted(self, suffixes: np.ndarray) -> np.ndarray:
        """Sort the suffixes. Ties beyond one period are broken by a quicksort on sample ranks, in all groups at once."""
        order, is_group_start = self._order_by_period(suffixes)
        tied_indices = np.arange(len(order))
        while len(tied_indices := _find_tied_positions(tied_indices, is_group_start)):
            tied_suffixes = suffixes[order[tied_indices]]
            group_starts = np.flatnonzero(is_group_start[tied_indices])
            sizes = np.diff(group_starts, append=len(tied_indices))
            pivots = np.repeat(
                tied_suffixes[group_starts + self._random.integers(sizes)], sizes
            )
            _refine_groups(
                order,
                is_group_start,
                tied_indices,
                np.sign(self._compare_ranks(tied_suffixes, pivots)),
            )
        return suffixes[order]

    def _compare_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare pairs of suffixes that match for one period. The result is negative where `left` is smaller."""
        shift = (
            _COVER_RESIDUE_BY_GAP[(right - left) % COVER_PERIOD] - left
        ) % COVER_PERIOD
        return self._rank_at(left + shift) - self._rank_at(right + shift)

    def _rank_at(self, positions: np.ndarray) -> np.ndarray:
        return self._ranks[
            positions // COVER_PERIOD * len(DIFFERENCE_COVER)
            + _COVER_INDEX[positions % COVER_PERIOD]
        ]

    def _bucket_numbers(
        self, suffixes: np.ndarray, splitters: np.ndarray
    ) -> np.ndarray:
        """Count the splitters below each suffix. The first eight bytes resolve most; the rest need a binary search."""
        prefixes = self._load(suffixes)
        splitter_prefixes = self._load(splitters)
        low = np.searchsorted(splitter_prefixes, prefixes, "left")
        high = np.searchsorted(splitter_prefixes, prefixes, "right")
        unresolved = np.flatnonzero(low < high)
        while len(unresolved):
            mid = (low[unresolved] + high[unresolved]) // 2
            is_above = self._is_smaller(splitters[mid], suffixes[unresolved])
            low[unresolved[is_above]], high[unresolved[~is_above]] = (
                mid[is_above] + 1,
                mid[~is_above],
            )
            unresolved = unresolved[low[unresolved] < high[unresolved]]
        return low

    def _is_smaller(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_smaller = self._compare_ranks(left, right) < 0
        for offset in reversed(range(0, COVER_PERIOD, 8)):
            left_keys = self._load(left + offset)
            right_keys = self._load(right + offset)
            is_smaller = np.where(
                left_keys == right_keys, is_smaller, left_keys < right_keys
            )
        return is_smaller


def _find_tied_positions(indices: np.ndarray, is_group_start: np.ndarray) -> np.ndarray:
    """Return the indices that belong to a group of two or more. `indices` must cover whole groups."""
    is_start = is_group_start[indices]
    return indices[~(is_start & np.roll(is_start, -1))]


def _refine_groups(
    order: np.ndarray, is_group_start: np.ndarray, indices: np.ndarray, keys: np.ndarray
) -> None:
    """Sort the groups at `indices` in place by an additional key, and split them where the key changes."""
    is_start = is_group_start[indices]
    group_ids = np.cumsum(is_start)
    needs_split = np.zeros(len(indices) + 1, bool)
    needs_split[group_ids[is_run_start(keys) & ~is_start]] = True
    to_sort = np.flatnonzero(needs_split[group_ids])
    permutation = to_sort[np.argsort(keys[to_sort])]
    permutation = permutation[stable_argsort(group_ids[permutation])]
    order[indices[to_sort]] = order[indices[permutation]]
    is_group_start[indices[to_sort]] |= is_run_start(keys[permutation])
