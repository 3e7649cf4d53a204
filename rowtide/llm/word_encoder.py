"""Encode texts with a word-level BPE from the `tokenizers` library, caching the token ids of each distinct word."""

from __future__ import annotations

from dataclasses import replace
from functools import partial
from itertools import batched, chain, compress
from pathlib import Path

import numpy as np
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from rowtide.llm.arrays import (
    GOLDEN_GAMMA,
    group_sums,
    mix64,
    group_offsets,
    concat_ranges,
    item_lengths,
)
from rowtide.llm.token_files import Encoder
from rowtide.llm.words import PACKED_BYTES, Words, byte_class, byte_class_mask

_SLOT_BITS = 21
_MAX_CACHED_IDS = 2**24
_WORDS_PER_CALL = 256

# No token spans an ASCII letter followed by one of these marks, so words and punctuation are cached separately.
_LETTER = byte_class(rb"[A-Za-z]")
_PUNCTUATION = byte_class(rb'[!"#$%&()*,.:;?]')
_PROBE_TEXT = ' It\'s  "one"\tshort\r\nline,\x0b2\x0cwords (or so): Très bien?! '


def load_word_encoder(spark: SparkSession, path: str) -> Encoder:
    """Load a tokenizer from a local file and return an encoder for it. The encoder adds no special tokens.

    Raises `ValueError` unless the tokenizer lowercases its input, uses an end-of-word suffix, drops whitespace
    and splits words from punctuation.
    """
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    expected_ids = tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
    if WordCache(tokenizer).encode([_PROBE_TEXT.encode()])[0].tolist() != expected_ids:
        raise ValueError(
            f"the tokenizer in {path} does not encode each word on its own"
        )
    # Python workers reuse a broadcast value across tasks, so a cache stored in it is reused too.
    broadcast_state = spark.sparkContext.broadcast({"definition": tokenizer_json})

    def encode(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        if "cache" not in broadcast_state.value:
            broadcast_state.value["cache"] = WordCache(
                Tokenizer.from_str(broadcast_state.value["definition"])
            )
        return broadcast_state.value["cache"].encode(texts)

    return encode


class WordCache:
    """Caches the token ids of recently seen words, using at most about 120 MB.

    Each word hashes to two candidate slots. A slot stores the word itself and a packed span, with the offset of its
    token ids in the high 32 bits and their count in the low 32. Words too long for a slot are encoded once per call.
    """

    def __init__(
        self,
        tokenizer: Tokenizer,
        slot_bits: int = _SLOT_BITS,
        capacity: int = _MAX_CACHED_IDS,
    ) -> None:
        end_of_word_suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        vocabulary = tokenizer.get_vocab()
        if not end_of_word_suffix:
            raise ValueError("the tokenizer does not mark the ends of words")
        self._tokenizer = tokenizer
        self._slot_mask = 2**slot_bits - 1
        self._capacity = capacity
        self._model_only = Tokenizer(tokenizer.model)
        self._model_only.pre_tokenizer = WhitespaceSplit()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(end_of_word_suffix)
            ]
        ] = True
        self._clear()

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the token count of each text."""
        if self._used > self._capacity:
            self._clear()
        words = _split_cacheable_words(texts)
        spans = self._places(words)
        token_counts = spans & 0xFFFFFFFF
        return self._ids.take(concat_ranges(spans >> 32, token_counts)), group_sums(
            token_counts, words.counts
        )

    def _places(self, words: Words) -> np.ndarray:
        heads, tails = (half.view(np.int64) for half in words.packed())
        hashes = mix64(
            heads.view(np.uint64) + tails.view(np.uint64) * GOLDEN_GAMMA
        ).view(np.int64)
        cached_heads, cached_tails, spans = self._slots.take(
            hashes & self._slot_mask, axis=0
        ).T
        misses = np.flatnonzero((cached_heads != heads) | (cached_tails != tails))
        cached_heads, cached_tails, spans[misses] = self._slots.take(
            hashes[misses] >> 32 & self._slot_mask, axis=0
        ).T
        misses = misses[
            (cached_heads != heads[misses]) | (cached_tails != tails[misses])
        ]

        unique_words, codes = words.numbered(misses)
        spans[misses] = self._tokenise(
            [word.decode(errors="replace") for word in unique_words.to_pylist()]
        )[codes]
        to_insert = np.empty(len(unique_words), np.int64)
        to_insert[codes] = misses
        to_insert = to_insert[words.lengths[to_insert] <= PACKED_BYTES]
        is_free = self._slots[hashes[to_insert] & self._slot_mask, 1] == 0
        slots = (
            np.where(is_free, hashes[to_insert], hashes[to_insert] >> 32)
            & self._slot_mask
        )
        self._slots[slots] = np.stack(
            [heads[to_insert], tails[to_insert], spans[to_insert]], axis=1
        )
        return spans

    def _tokenise(self, words: list[str]) -> np.ndarray:
        """Tokenise the words, store their token ids and return their packed spans.

        Alphabetic words are batched into a single string. ASCII ones need only the tokenizer's model, which is faster.
        """
        is_alpha, is_ascii = (
            np.fromiter(map(predicate, words), bool, len(words))
            for predicate in (str.isalpha, str.isascii)
        )
        strategies = [
            (
                is_alpha & is_ascii,
                lambda batch: self._encode_joined(
                    self._model_only, tuple(map(str.lower, batch))
                ),
            ),
            (is_alpha & ~is_ascii, partial(self._encode_joined, self._tokenizer)),
            (~is_alpha, partial(_encode_texts, self._tokenizer)),
        ]
        spans = np.empty(len(words), np.int64)
        for mask, encode in strategies:
            if mask.any():
                token_ids, token_counts = zip(
                    *map(
                        encode, batched(compress(words, mask.tolist()), _WORDS_PER_CALL)
                    )
                )
                spans[mask] = self._store(
                    np.concatenate(token_ids), np.concatenate(token_counts)
                )
        return spans

    def _encode_joined(
        self, tokenizer: Tokenizer, words: tuple[str, ...]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words as one string and split at end-of-word tokens, falling back to encoding them separately.

        Every word yields at least one end-of-word token, so the split is correct if there are as many as there are words.
        """
        token_ids, _ = _encode_texts(tokenizer, (" ".join(words),))
        word_ends = np.flatnonzero(self._ends_word[token_ids])
        return (
            (token_ids, np.diff(word_ends, prepend=-1))
            if len(word_ends) == len(words)
            else _encode_texts(tokenizer, words)
        )

    def _store(self, token_ids: np.ndarray, token_counts: np.ndarray) -> np.ndarray:
        offsets = self._used + group_offsets(token_counts)
        if offsets[-1] > len(self._ids):
            self._ids = np.pad(self._ids, (0, offsets[-1] - len(self._ids)))
        self._ids[self._used : offsets[-1]], self._used = token_ids, offsets[-1]
        return offsets[:-1] << 32 | token_counts

    def _clear(self) -> None:
        self._slots = np.zeros((self._slot_mask + 1, 3), np.int64)
        self._ids, self._used = np.zeros(self._capacity, np.int32), 0


def _encode_texts(
    tokenizer: Tokenizer, texts: tuple[str, ...]
) -> tuple[np.ndarray, np.ndarray]:
    encoded = [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]
    return np.fromiter(chain.from_iterable(encoded), np.int32), item_lengths(encoded)


def _split_cacheable_words(texts: list[bytes]) -> Words:
    """Split texts into words and trailing punctuation, lowercasing each initial letter unless an accent may follow it."""
    words = Words.split(texts)
    is_letter = byte_class_mask(words.data, _LETTER)
    data = np.frombuffer(words.data, np.uint8).copy()
    data[words.starts[is_letter[words.starts] & (data[words.starts + 1] < 128)]] |= ord(
        "a"
    ) - ord("A")
    split_points = (
        np.flatnonzero(is_letter[:-1] & byte_class_mask(words.data, _PUNCTUATION)[1:])
        + 1
    )
    return replace(words, data=data.tobytes()).cut(split_points)
