"""Single-pass Bloom prefilter for benchmarks that are too large to match against all at once.

It discards nearly all text that shares no word window (n-gram) with the benchmark.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.arrays import (
    to_list_array,
    is_run_start,
    mix64,
    group_offsets,
    group_indices,
    concat_ranges,
    run_length_encode,
)
from rowtide.llm.documents import collect_as_arrays, flat_map_texts
from rowtide.llm.words import ALPHANUMERIC, Words, hash_windows

SEGMENTS_SCHEMA = "offsets array<int>, stretches array<binary>"

# The filter has about one cell per window, capped at 64 MB. Overfilling it only raises the false positive rate.
MAX_CELLS = 2**23
_TEXT_BYTES_PER_CELL = 8
_BITS_PER_WINDOW = 6


@dataclass(frozen=True)
class WindowBloomFilter:
    """A Bloom filter over the word windows of benchmark items. `widths` lists the window sizes in words."""

    cells: np.ndarray
    widths: list[int]

    @classmethod
    def of(cls, items: DataFrame, width: int, total_bytes: int) -> WindowBloomFilter:
        """Build a filter from the `text` column of `items`, whose combined size is `total_bytes`.

        The text is hashed on the executors and is never collected to the driver.
        """
        cells = np.zeros(
            min(total_bytes // _TEXT_BYTES_PER_CELL + 1, MAX_CELLS), np.int64
        )
        cell_count = len(cells)

        def get_window_widths(texts: list[bytes]) -> list:
            return [np.setdiff1d(np.minimum(_words(texts).counts, width), [0])]

        def compute_filter_bits(texts: list[bytes]) -> list:
            words = _words(texts)
            word_hashes = words.hashes()
            item_widths = np.minimum(words.counts, width)
            window_hashes = [np.zeros(0, np.uint64)]
            for item_width in np.setdiff1d(item_widths, [0]).tolist():
                window_hashes.append(
                    hash_windows(word_hashes, item_width)[
                        _find_window_starts(
                            words, item_width, item_widths == item_width
                        )
                    ]
                )
            return _hash_to_cells_and_bits(np.concatenate(window_hashes), cell_count)

        cell_indices, bits = collect_as_arrays(
            flat_map_texts(items, compute_filter_bits, "cell int, bits bigint")
            .groupBy("cell")
            .agg(F.bit_or("bits"))
        )
        cells[cell_indices] = bits
        return cls(
            cells,
            collect_as_arrays(
                flat_map_texts(items, get_window_widths, "width int").distinct()
            )[0].tolist(),
        )

    def stretches(self, texts: list[bytes]) -> list:
        """Return, for each text, the word offsets and contents of the segments that may contain a matching window."""
        words = _words(texts)
        word_hashes = words.hashes()
        is_candidate = np.zeros(len(words.starts), bool)
        for width in self.widths:
            starts = _find_window_starts(words, width)
            cell_indices, bits = _hash_to_cells_and_bits(
                hash_windows(word_hashes, width)[starts], len(self.cells)
            )
            is_candidate[
                starts[self.cells[cell_indices] & bits == bits, None] + np.arange(width)
            ] = True

        candidates = np.flatnonzero(is_candidate)
        text_indices = group_indices(words.counts)[candidates]
        # Gaps and islands: the run id is constant only across consecutive words of the same text.
        run_ids = candidates - np.arange(len(candidates)) + text_indices
        first_words = candidates[is_run_start(run_ids)]
        text_indices = text_indices[is_run_start(run_ids)]
        last_words = first_words + run_length_encode(run_ids)[1] - 1
        byte_ranges = zip(
            words.starts[first_words].tolist(),
            (words.starts[last_words] + words.lengths[last_words]).tolist(),
        )
        segments = pa.array(
            [words.data[start:end] for start, end in byte_ranges], pa.binary()
        )
        segment_counts = np.bincount(text_indices, minlength=len(texts))
        return [
            to_list_array(
                first_words - group_offsets(words.counts)[text_indices], segment_counts
            ),
            to_list_array(segments, segment_counts),
        ]


def _words(texts: list[bytes]) -> Words:
    return Words.split(texts, ALPHANUMERIC, lower=True)


def _find_window_starts(
    words: Words, width: int, text_mask: np.ndarray | bool = True
) -> np.ndarray:
    """Return the start index of every `width`-word window that fits within a text selected by `text_mask`."""
    return concat_ranges(
        group_offsets(words.counts)[:-1],
        np.maximum(words.counts - width + 1, 0) * text_mask,
    )


def _hash_to_cells_and_bits(hashes: np.ndarray, cell_count: int) -> list[np.ndarray]:
    mixed, bits = mix64(hashes), np.zeros_like(hashes)
    for _ in range(_BITS_PER_WINDOW):
        bits |= np.uint64(1) << (mixed & 63)
        mixed >>= 6
    return [mixed.view(np.int64) % cell_count, bits.view(np.int64)]
