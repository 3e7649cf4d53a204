"""Vectorized word tokenization for batches of texts, with word and n-gram hashing."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from rowtide.llm.arrays import (
    GOLDEN_GAMMA,
    LEADING_BYTE_MASKS,
    uint64_windows,
    mix64,
    group_offsets,
    item_lengths,
)


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching `pattern` to 1 and all other bytes to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


def byte_class_mask(data: bytes, class_table: bytes) -> np.ndarray:
    return np.frombuffer(data.translate(class_table), bool)


# Word character classes: any byte except ASCII whitespace, or ASCII alphanumerics plus all non-ASCII bytes.
NON_BLANK = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")

PACKED_BYTES = 15
# Words up to this length use the vectorized hash. Longer words are rare and are hashed individually.
_MAX_CHAINED_HASH_BYTES = 32


@dataclass(frozen=True)
class Words:
    """A batch of UTF-8 texts tokenized into words.

    Attributes:
        data: The concatenated texts, with a space before and after each.
        starts, lengths: The byte offset and length of each word in `data`.
        text_starts: The byte offset of each text in `data`, plus a final end offset.
        counts: The number of words in each text.
    """

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    text_starts: np.ndarray
    counts: np.ndarray

    @classmethod
    def split(
        cls,
        texts: Sequence[bytes],
        class_table: bytes = NON_BLANK,
        *,
        lower: bool = False,
    ) -> Words:
        """Tokenize texts into maximal runs of the bytes in `class_table`. `lower` only affects A to Z."""
        data = b" ".join([b"", *texts, b""])
        is_word_byte = byte_class_mask(data, class_table)
        bounds = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts = bounds[::2] + 1
        text_starts = group_offsets(item_lengths(texts) + 1) + 1
        counts = np.diff(np.searchsorted(starts, text_starts))
        return cls(
            data.lower() if lower else data,
            starts,
            bounds[1::2] - bounds[::2],
            text_starts,
            counts,
        )

    def cut(self, offsets: np.ndarray) -> Words:
        """Split words before each of the given byte offsets, which must fall inside a word."""
        bounds = self.starts, self.starts + self.lengths
        starts, ends = (
            np.sort(np.concatenate([existing, offsets]), kind="mergesort")
            for existing in bounds
        )
        counts = np.diff(np.searchsorted(starts, self.text_starts))
        return Words(self.data, starts, ends - starts, self.text_starts, counts)

    def hashes(self, max_bytes: int | None = None, *, seed: int = 0) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word, or of its first `max_bytes` bytes.

        The hash is initialized from the length and the seed, then chained over 8-byte blocks. Using a random seed
        per run prevents input from being crafted in advance to cause collisions.
        """
        lengths = (
            self.lengths if max_bytes is None else np.minimum(self.lengths, max_bytes)
        )
        blocks = uint64_windows(self.data)
        length_hashes = mix64(
            np.arange(_MAX_CHAINED_HASH_BYTES + 1, dtype=np.uint64) + np.uint64(seed)
        )
        hashes = mix64(
            length_hashes.take(lengths, mode="clip")
            ^ _block(blocks, self.starts, lengths)
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _MAX_CHAINED_HASH_BYTES, 8):
            hashes[pending] = mix64(
                hashes[pending]
                ^ _block(
                    blocks, self.starts[pending] + offset, lengths[pending] - offset
                )
            )
            pending = pending[lengths[pending] > offset + 8]
        hashes[pending] = np.fromiter(
            (
                xxh3_64_intdigest(word[:max_bytes], seed)
                for word in self.spelled(pending)
            ),
            "u8",
        )
        return hashes

    def packed(self) -> tuple[np.ndarray, np.ndarray]:
        """Pack each word and its length into two uint64 values. Lossless for words of up to `PACKED_BYTES` bytes."""
        blocks = uint64_windows(self.data)
        long_indices = np.flatnonzero(self.lengths > 8)
        tails = np.minimum(self.lengths, PACKED_BYTES + 1).view(np.uint64)
        tails[long_indices] |= (
            _block(
                blocks, self.starts[long_indices] + 8, self.lengths[long_indices] - 8
            )
            << 8
        )
        return _block(blocks, self.starts, self.lengths), tails

    def numbered(
        self, indices: np.ndarray | slice = slice(None)
    ) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the selected words by their exact bytes. Return the dictionary and each word's index."""
        starts = self.starts[indices]
        offsets = np.append(
            np.stack([starts, starts + self.lengths[indices]], axis=1), len(self.data)
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), 2 * len(starts), buffers
        )
        encoded = words_and_gaps.take(2 * np.arange(len(starts))).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def spelled(self, indices: np.ndarray) -> list[bytes]:
        """Return the bytes of the words at the given indices."""
        starts = self.starts[indices]
        return [
            self.data[start:end]
            for start, end in zip(
                starts.tolist(), (starts + self.lengths[indices]).tolist()
            )
        ]

    def in_code_points(
        self, indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each selected word's text index and its start and end offsets in that text, in code points."""
        continuation_offsets = np.flatnonzero(
            np.frombuffer(self.data, np.uint8) >> 6 == 2
        )
        starts = self.starts[indices]
        text_indices = np.searchsorted(self.text_starts, starts, "right") - 1
        text_offsets, starts, ends = (
            byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
            for byte_offsets in (
                self.text_starts[text_indices],
                starts,
                starts + self.lengths[indices],
            )
        )
        return text_indices, starts - text_offsets, ends - text_offsets


def hash_windows(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the n-gram of `width` words starting at each position, zero-padding past the end."""
    padded = np.concatenate([word_hashes, np.zeros(width - 1, np.uint64)])
    hashes = word_hashes.copy()
    for shift in range(1, width):
        hashes *= GOLDEN_GAMMA
        hashes += padded[shift : shift + len(hashes)]
    return hashes


def _block(blocks: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Read `min(length, 8)` bytes at each start offset as a uint64."""
    return blocks[starts] & LEADING_BYTE_MASKS.take(lengths, mode="clip")
