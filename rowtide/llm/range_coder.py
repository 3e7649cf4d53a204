"""Compress blocks of token ids with an adaptive, context-mixing range coder.

Three predictions are mixed for each id. Order 0 uses the frequencies of the ids seen so far. Orders 1 and 2 each
predict the id that has usually followed the previous one or two ids, with a confidence. The mixing weights depend
on both confidences and are learned online. All state is reset for each block.

A block is split into lanes that share the model but each have their own range coder, so one vectorised operation
codes the next id of every lane. All arithmetic is exact, so encoded blocks are portable across machines.

Block layout (little-endian): the header; a bitmap of the ids present; the code word count of each lane (16 bits);
the code words (32 bits), interleaved across lanes; and a CRC-32 of all preceding bytes. The header contains a
magic number, the number of ids, the bitmap size and a CRC-32 of the ids.
"""

from __future__ import annotations

import struct
from zlib import crc32

import numpy as np

MAX_ID = 2**20 - 1

_MAGIC = b"RTC1"
_HEADER_FORMAT = "<4sQII"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_IDS_PER_LANE = 512

# Renormalisation keeps a coder's range between these powers of two by shifting out a 32-bit code word.
_LOW_BITS, _HIGH_BITS = 30, 62
_WEIGHT_BITS = 8
_ORDER_2_BITS = 16
_CONFIDENCE_BITS = 4
_MAX_CONFIDENCE = 2**_CONFIDENCE_BITS - 1
# A hit raises a prediction's confidence by this much. A miss lowers it by one, or replaces the prediction at zero.
_CONFIDENCE_INCREMENT = 3
_REFRESH_STEPS = 32


def compress(ids: np.ndarray) -> bytes:
    """Compress any number of ids, each from 0 to `MAX_ID`, into one block."""
    if ids.min(initial=0) < 0 or ids.max(initial=0) > MAX_ID:
        raise ValueError(f"token ids must be from 0 to {MAX_ID}")
    is_present = np.bincount(ids) > 0
    lanes, steps = _get_lane_shape(len(ids))
    symbols = np.zeros(lanes * steps, np.int32)
    symbols[: len(ids)] = (np.cumsum(is_present, dtype=np.int32) - 1).take(ids)

    model = _ContextMixer(int(is_present.sum()), lanes)
    encoder = _RangeEncoder(lanes, steps)
    for column in _blocked_transpose(symbols.reshape(lanes, steps)):
        model.predict()
        encoder.write(*model.learn(column), model.total_bits)
    counts, words = encoder.finish()

    bitmap = np.packbits(is_present).tobytes()
    header = struct.pack(
        _HEADER_FORMAT, _MAGIC, len(ids), len(bitmap), crc32(ids.astype("<u4"))
    )
    body = b"".join(
        [header, bitmap, counts.astype("<u2").tobytes(), words.astype("<u4").tobytes()]
    )
    return body + crc32(body).to_bytes(4, "little")


def decompress(block: bytes) -> np.ndarray:
    """Decompress a block into little-endian uint32 ids. Raises `ValueError` if the block is corrupt."""
    if (
        not block.startswith(_MAGIC)
        or crc32(block[:-4]).to_bytes(4, "little") != block[-4:]
    ):
        raise ValueError("not a token block, or a damaged one")
    _, n_ids, bitmap_size, checksum = struct.unpack_from(_HEADER_FORMAT, block)
    lanes, steps = _get_lane_shape(n_ids)
    alphabet = np.flatnonzero(
        np.unpackbits(np.frombuffer(block, np.uint8, bitmap_size, _HEADER_BYTES))
    )
    counts = np.frombuffer(block, "<u2", lanes, _HEADER_BYTES + bitmap_size)
    words = np.frombuffer(
        block[_HEADER_BYTES + bitmap_size + counts.nbytes : -4], "<u4"
    )

    model = _ContextMixer(len(alphabet), lanes)
    decoder = _RangeDecoder(counts, words)
    symbols = np.empty((steps, lanes), np.int32)
    for column in symbols:
        model.predict()
        column[:] = model.symbols_at(decoder.read(model.total_bits))
        decoder.consume(*model.learn(column))

    ids = alphabet.astype("<u4").take(_blocked_transpose(symbols).ravel()[:n_ids])
    if crc32(ids) != checksum:
        raise ValueError("a token block does not decode to the ids that were written")
    return ids


def _get_lane_shape(n_ids: int) -> tuple[int, int]:
    """Return the number of lanes and the number of ids per lane."""
    lanes = max(1, -(-n_ids // _IDS_PER_LANE))
    return lanes, -(-n_ids // lanes)


def _blocked_transpose(matrix: np.ndarray) -> np.ndarray:
    """Transpose a matrix a few rows at a time, for CPU cache locality."""
    result = np.empty(matrix.shape[::-1], matrix.dtype)
    for row in range(0, len(matrix), 64):
        result[:, row : row + 64] = matrix[row : row + 64].T
    return result


class _ContextMixer:
    """Probability model that splits [0, 2**`total_bits`) into one interval per symbol, separately for each lane.

    A symbol's interval size is its weighted order-0 frequency, plus the mass of each higher order that predicts it.
    Arrays with two rows hold order 1 and order 2.
    """

    def __init__(self, alphabet_size: int, lanes: int) -> None:
        self._frequency_bits = max(16, (alphabet_size - 1).bit_length() + 2)
        self.total_bits = self._frequency_bits + _WEIGHT_BITS
        self._counts = np.ones(alphabet_size, np.int64)
        self._uncounted = []
        self._step = 0
        # Each entry packs a predicted symbol (high bits) and its confidence (low bits). Order-2 entries come first.
        self._table = np.zeros(2**_ORDER_2_BITS + alphabet_size, np.int32)
        self._contexts = np.zeros((2, lanes), np.intp)
        self._last = np.zeros(lanes, np.uint32)
        # Per mixer context (`_situation`), how much of the coded symbols' probability came from orders 1, 2 and 0.
        self._credit = (
            np.repeat([[1], [1], [2]], 2 ** (2 * _CONFIDENCE_BITS + 1), axis=1)
            << _WEIGHT_BITS
        )
        self._refresh()

    def predict(self) -> None:
        self._entries = self._table.take(self._contexts)
        self._guesses, self._confidence = (
            self._entries >> _CONFIDENCE_BITS,
            self._entries & _MAX_CONFIDENCE,
        )
        packed_confidence = (
            self._confidence[0] << _CONFIDENCE_BITS | self._confidence[1]
        )
        self._situation = (
            2 * packed_confidence + (self._guesses[0] == self._guesses[1])
        ).astype(np.intp)
        self._masses = self._mass_by_situation.take(self._situation, axis=1)
        self._base_weight = 2**_WEIGHT_BITS - (
            (self._masses[0] + self._masses[1]) >> self._frequency_bits
        )

    def symbols_at(self, targets: np.ndarray) -> np.ndarray:
        """Return the symbol whose interval contains each target.

        Subtracting the higher-order mass below a target reduces the search to an order-0 lookup.
        """
        offsets = targets - self._base_weight * self._starts.take(self._guesses)
        first_is_lower = self._guesses[0] <= self._guesses[1]
        offsets[0] -= self._masses[1] * ~first_is_lower
        offsets[1] -= self._masses[0] * first_is_lower
        mass_below = np.minimum(np.maximum(offsets, 0), self._masses)
        return self._symbol_by_slot.take(
            (targets - mass_below[0] - mass_below[1]) // self._base_weight
        )

    def learn(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Update the model with the symbols, and return the start and size of their intervals before the update."""
        indices = symbols.astype(np.intp)
        is_hit = self._guesses == symbols
        mass_below = self._masses * (self._guesses < symbols)
        hit_mass = self._masses * is_hit
        order_0_mass = self._base_weight * self._frequencies.take(indices)
        starts = (
            self._base_weight * self._starts.take(indices)
            + mass_below[0]
            + mass_below[1]
        )
        sizes = order_0_mass + hit_mass[0] + hit_mass[1]

        confidence = np.minimum(
            self._confidence + is_hit * np.int32(_CONFIDENCE_INCREMENT + 1) - 1,
            _MAX_CONFIDENCE,
        )
        updated = self._entries - self._confidence + confidence
        replace_mask = confidence >> 31
        self._table[self._contexts.ravel()] = (
            updated ^ (updated ^ symbols << _CONFIDENCE_BITS) & replace_mask
        ).ravel()
        symbols_u32 = symbols.view(np.uint32)
        self._contexts[0] = indices + 2**_ORDER_2_BITS
        self._contexts[1] = (self._last + symbols_u32) * np.uint32(
            0x9E3779B1
        ) >> 32 - _ORDER_2_BITS
        self._last = symbols_u32 * np.uint32(0x85EBCA6B)

        self._step += 1
        self._uncounted.append(indices)
        if self._step % _REFRESH_STEPS == 0 or self._step.bit_count() == 1:
            self._counts += np.bincount(
                np.concatenate(self._uncounted), minlength=len(self._counts)
            )
            self._uncounted.clear()
            self._credit -= self._credit >> 2
            for credit, mass in zip(self._credit, (*hit_mass, order_0_mass)):
                contributions = (mass.astype(np.int64) << _WEIGHT_BITS) // sizes
                credit += np.bincount(
                    self._situation, contributions, len(credit)
                ).astype(np.int64)
            self._refresh()
        return starts, sizes

    def _refresh(self) -> None:
        """Normalise counts to frequencies and `_credit` to weights. All stay nonzero, so any symbol can be coded."""
        free_slots = 2**self._frequency_bits - len(self._counts)
        self._frequencies = (
            1 + self._counts * free_slots // max(1, self._counts.sum())
        ).astype(np.int32)
        self._starts = np.cumsum(self._frequencies, dtype=np.int32) - self._frequencies
        self._symbol_by_slot = np.repeat(
            np.arange(len(self._counts), dtype=np.int32), self._frequencies
        )
        weights = 1 + self._credit[:2] * (2**_WEIGHT_BITS - 3) // self._credit.sum(
            axis=0
        )
        self._mass_by_situation = (weights << self._frequency_bits).astype(np.int32)


class _RangeEncoder:
    """One range encoder per lane. Carry propagation is deferred until `finish`."""

    def __init__(self, lanes: int, steps: int) -> None:
        self._low = np.zeros(lanes, np.int64)
        self._range = np.full(lanes, 2**_HIGH_BITS)
        self._words = np.zeros((steps + 1, lanes), np.int64)
        self._next = np.arange(lanes)

    def write(self, starts: np.ndarray, sizes: np.ndarray, total_bits: int) -> None:
        unit = self._range >> total_bits
        self._low += unit * starts
        self._range = unit * sizes
        renorm_lanes = np.flatnonzero(self._range < 2**_LOW_BITS)
        low = self._low[renorm_lanes]
        positions = self._next[renorm_lanes]
        self._words.put(positions, low >> _LOW_BITS)
        self._next[renorm_lanes] = positions + len(self._next)
        self._low[renorm_lanes] = (low & 2**_LOW_BITS - 1) << 32
        self._range[renorm_lanes] <<= 32

    def finish(self) -> tuple[np.ndarray, np.ndarray]:
        """Flush the encoders, and return the code word count per lane and the code words.

        Each lane's final word is chosen so that, when zero-padded, it lies within the remaining range.
        """
        self._words.put(self._next, (self._low + 2**_LOW_BITS - 1) >> _LOW_BITS)
        counts = self._next // len(self._next) + 1
        words = self._words[: counts.max()]
        for row in reversed(range(1, len(words))):
            words[row - 1] += words[row] >> 32
        return counts, words[np.arange(len(words))[:, None] < counts] & 0xFFFFFFFF


class _RangeDecoder:
    """One range decoder per lane, each storing its code as an offset from the lower bound of its range."""

    def __init__(self, counts: np.ndarray, words: np.ndarray) -> None:
        padded_words = np.zeros((int(counts.max()) + 2, len(counts)), np.int64)
        padded_words[np.arange(len(padded_words))[:, None] < counts] = words
        # The range is two bits narrower than two code words, so each refill spans a word boundary.
        spare_bits = 32 - _LOW_BITS
        word_pairs = padded_words[:-1] << _LOW_BITS | padded_words[1:] >> spare_bits
        self._code = word_pairs[0].copy()
        self._refills = (word_pairs[1:] & 0xFFFFFFFF).ravel()
        self._range = np.full(len(counts), 2**_HIGH_BITS)
        self._next = np.arange(len(counts))

    def read(self, total_bits: int) -> np.ndarray:
        self._unit = self._range >> total_bits
        return (self._code // self._unit).astype(np.int32)

    def consume(self, starts: np.ndarray, sizes: np.ndarray) -> None:
        self._code -= self._unit * starts
        self._range = self._unit * sizes
        renorm_lanes = np.flatnonzero(self._range < 2**_LOW_BITS)
        positions = self._next[renorm_lanes]
        self._next[renorm_lanes] = positions + len(self._next)
        self._code[renorm_lanes] = (
            self._code[renorm_lanes] << 32 | self._refills[positions]
        )
        self._range[renorm_lanes] <<= 32
