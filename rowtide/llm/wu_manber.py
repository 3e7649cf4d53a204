"""Multi-pattern byte string search, based on Wu and Manber (1994).

A window the length of the shortest pattern slides over the text. Its last block of bytes is looked up in a
shift table, which gives the distance the window can advance without missing a match. When the shift is zero,
the block's hash selects a bucket of patterns, a prefix hash filters the bucket, and the remaining candidates
are verified against the text. The scan is vectorized: one window per text segment, all advanced together.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from rowtide.llm.arrays import (
    GOLDEN_GAMMA,
    LEADING_BYTE_MASKS,
    bounded_slices,
    uint64_windows,
    concat_ranges,
    item_lengths,
)

# Patterns shorter than these thresholds get separate tables, so they do not limit the shifts of longer patterns.
_LENGTH_CLASSES = (8, 20)
_MAX_WINDOW_BYTES = 64
_MAX_TABLE_BITS = 24
_SEGMENT_BYTES = 256


class PatternSet:
    """A set of non-empty patterns, preprocessed for searching."""

    def __init__(self, patterns: Sequence[bytes]) -> None:
        if not all(patterns):
            raise ValueError("a pattern must not be empty")
        self._patterns = patterns
        class_ids = np.searchsorted(_LENGTH_CLASSES, item_lengths(patterns), "right")
        self._tables = [
            _SearchTables(patterns, np.flatnonzero(class_ids == class_id))
            for class_id in np.unique(class_ids)
        ]

    def find(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern index of every match, including overlaps, in no particular order."""
        blocks = uint64_windows(text)
        matches = (
            (start, pattern_id)
            for tables in self._tables
            for start, pattern_id in tables.candidates(blocks, len(text))
            if text.startswith(self._patterns[pattern_id], start)
        )
        starts, pattern_ids = np.fromiter(matches, (np.int64, 2)).T
        return starts, pattern_ids


class _SearchTables:
    """The shift table and hash buckets for the patterns at the given indices."""

    def __init__(self, patterns: Sequence[bytes], pattern_ids: np.ndarray) -> None:
        self._window = min(
            _MAX_WINDOW_BYTES,
            min(len(patterns[pattern_id]) for pattern_id in pattern_ids),
        )
        self._block = min(8, (self._window + 1) // 2)
        self._last_block = self._window - self._block
        self._bits = min(
            _MAX_TABLE_BITS, (len(pattern_ids) * self._window).bit_length() + 4
        )

        blocks = uint64_windows(
            b"".join(patterns[pattern_id][: self._window] for pattern_id in pattern_ids)
        )
        starts = np.arange(len(pattern_ids)) * self._window
        self._shifts = np.full(2**self._bits, self._last_block + 1, np.uint8)
        for offset in range(self._last_block + 1):
            self._shifts[self._hash(blocks[starts + offset])] = (
                self._last_block - offset
            )

        keys = self._bucket_keys(blocks, starts)
        order = np.argsort(keys)
        self._keys = keys[order]
        self._numbers = pattern_ids[order]

    def candidates(
        self, blocks: np.ndarray, text_length: int
    ) -> Iterator[tuple[int, int]]:
        """Yield (offset, pattern index) for each zero-shift window and each pattern in its bucket."""
        offsets = self._stops(blocks, text_length)
        keys = self._bucket_keys(blocks, offsets)
        bucket_starts = np.searchsorted(self._keys, keys, "left")
        bucket_sizes = np.searchsorted(self._keys, keys, "right") - bucket_starts
        for batch in bounded_slices(bucket_sizes, 2**16):
            pattern_ids = self._numbers[
                concat_ranges(bucket_starts[batch], bucket_sizes[batch])
            ]
            yield from zip(
                np.repeat(offsets[batch], bucket_sizes[batch]).tolist(),
                pattern_ids.tolist(),
            )

    def _stops(self, blocks: np.ndarray, text_length: int) -> np.ndarray:
        starts = np.arange(0, text_length - self._window + 1, _SEGMENT_BYTES)
        limits = np.minimum(starts + _SEGMENT_BYTES, text_length - self._window + 1)
        candidate_offsets = [starts[:0]]
        while len(starts):
            shifts = self._shifts[self._hash(blocks[starts + self._last_block])]
            candidate_offsets.append(starts[shifts == 0])
            starts = starts + np.maximum(shifts, 1)
            is_active = starts < limits
            starts = starts[is_active]
            limits = limits[is_active]
        return np.concatenate(candidate_offsets)

    def _bucket_keys(self, blocks: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return self._hash(blocks[starts + self._last_block]) << 32 | self._hash(
            blocks[starts]
        )

    def _hash(self, blocks: np.ndarray) -> np.ndarray:
        return (
            (blocks & LEADING_BYTE_MASKS[self._block]) * GOLDEN_GAMMA >> 64 - self._bits
        ).view(np.int64)
