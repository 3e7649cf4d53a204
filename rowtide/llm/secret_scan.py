"""Detect credentials using well-known patterns and a model that separates random strings from identifiers.

Two second-order character Markov models are trained, one on random strings and one on ordinary
identifiers. A token's score is its log-likelihood ratio under the two models.
"""

from __future__ import annotations

import re
import string
from base64 import b32encode, b64encode, urlsafe_b64encode
from binascii import hexlify
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import shake_256
from itertools import batched, cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.arrays import (
    group_sums,
    group_offsets,
    group_indices,
    concat_ranges,
    item_lengths,
    value_counts,
)
from rowtide.llm.documents import annotate, collect_as_arrays, flat_map_texts
from rowtide.llm.sampling import sample_texts
from rowtide.llm.spans import SPANS_SCHEMA, Detector, Span, detect_spans, sort_spans
from rowtide.llm.words import Words

MAX_SAMPLE_DOCUMENTS = 5_000

# Characters allowed in tokens (keys and identifiers). Symbol 0 marks a token boundary.
_ALPHABET = (string.ascii_letters + string.digits + "+/_=-").encode()
_BYTE_TO_SYMBOL = bytes(_ALPHABET.find(value) + 1 for value in range(256))
_IS_TOKEN_BYTE = bytes(map(bool, _BYTE_TO_SYMBOL))
_NUM_SYMBOLS = len(_ALPHABET) + 1
# Minimum interpolation weight given to the next lower-order model.
_MIN_BACKOFF = 0.1

_PLAIN_WORD_PATTERN = re.compile(
    rb"(?<![%b])(?:[A-Za-z][a-z]{0,14}|[A-Z]{2,15})(?![%b])" % (_ALPHABET, _ALPHABET)
)
_MIN_TEXTS_PER_WORD = 3
_NUM_WORD_LISTS = 64
_KEYS_PER_WORD_LIST = 400

_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_MIN_VALUE_LENGTH = 12


def _find_secret_assignments(text: str) -> Iterator[tuple[int, int]]:
    return (
        match.span()
        for match in _ASSIGNMENT_PATTERN.finditer(text)
        if len(match[2]) >= _MIN_VALUE_LENGTH
    )


def _make_regex_detector(pattern: str) -> Detector:
    return Detector(
        pattern, lambda text: (match.span() for match in re.finditer(pattern, text))
    )


PATTERNS = {
    "assign": Detector(f"(?i){_ASSIGNMENT_PATTERN.pattern}", _find_secret_assignments),
    "access": _make_regex_detector("AKIA[A-Z0-9]{14,}"),
    "hex": _make_regex_detector("[0-9a-f]{16,}"),
}
RANDOM_KIND = "random"


@dataclass(frozen=True)
class RandomnessModel:
    """Per-trigram log2 ratios of the last symbol's conditional probability in random strings versus identifiers."""

    log_ratios: np.ndarray

    def bits_per_character(self, tokens: list[bytes]) -> np.ndarray:
        """Return each token's log-likelihood ratio divided by its length."""
        return group_sums(
            self.log_ratios[_encode_trigrams(tokens)], item_lengths(tokens)
        ) / item_lengths(tokens)


def train(samples: DataFrame) -> RandomnessModel:
    """Train a model on every token in the `text` column, labelled by the boolean `is_secret` column.

    Rows with a null text or label are ignored. If either class has no tokens, the model is neutral and flags nothing.
    """
    num_trigrams = _NUM_SYMBOLS**3

    def count_trigrams(
        texts: list[bytes], labels: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        tokens = Words.split(texts, _IS_TOKEN_BYTE)
        char_labels = np.repeat(
            labels.to_numpy()[group_indices(tokens.counts)], tokens.lengths
        )
        return value_counts(
            char_labels * num_trigrams
            + _encode_trigrams(tokens.spelled(np.arange(len(tokens.starts))))
        )

    label = F.col("is_secret").cast("bigint")
    partial_counts = flat_map_texts(
        samples.where(label.isNotNull()),
        count_trigrams,
        "cell bigint, count bigint",
        label,
    )
    counts = np.bincount(
        *collect_as_arrays(partial_counts.groupBy("cell").sum("count")),
        2 * num_trigrams,
    ).reshape(2, *[_NUM_SYMBOLS] * 3)
    benign_counts, secret_counts = counts
    if not (benign_counts.any() and secret_counts.any()):
        return RandomnessModel(np.zeros(num_trigrams))
    return RandomnessModel(
        np.log2(_smooth_counts(secret_counts) / _smooth_counts(benign_counts)).ravel()
    )


def bootstrap_samples(
    docs: DataFrame, max_documents: int = MAX_SAMPLE_DOCUMENTS
) -> DataFrame:
    """Generate labelled training samples from at most `max_documents` texts of an unlabelled corpus.

    The texts may contain secrets of any kind, so only their plain words are used: short, standalone runs of letters
    that occur in several distinct texts. Each word counts once, regardless of frequency. Negative samples are these
    words, identifiers built from them in common naming styles, numbers and separator lines. Positive samples are hashes
    in common key encodings. Corpus tokens long enough to be scored are never used for training, so a text's own
    secrets cannot be learnt as benign.
    """

    def generate_labelled_samples(word_lists: list[bytes]) -> list:
        texts = [
            *map(_generate_benign_tokens, word_lists),
            *map(_generate_random_tokens, word_lists),
        ]
        return [texts, np.repeat([False, True], len(word_lists))]

    sample = sample_texts(docs, docs.select("doc_id"), max_documents)
    words = flat_map_texts(
        sample,
        lambda texts: [
            [w for text in texts for w in set(_PLAIN_WORD_PATTERN.findall(text))]
        ],
        "word string",
    )
    frequent_words = (
        words.groupBy("word").count().where(F.col("count") >= _MIN_TEXTS_PER_WORD)
    )
    shuffled_words = F.array_sort(F.collect_list(F.struct(F.xxhash64("word"), "word")))[
        "word"
    ]
    word_lists = frequent_words.groupBy(F.crc32("word") % _NUM_WORD_LISTS).agg(
        F.array_join(shuffled_words, " ").alias("text")
    )
    return flat_map_texts(
        word_lists, generate_labelled_samples, "text string, is_secret boolean"
    )


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    *,
    min_length: int = 16,
    min_bits: float = 1.0,
) -> DataFrame:
    """Add a `spans` column of detected secrets, sorted by start and kind. Null and empty texts have no spans.

    - 'assign': a name such as password or token, assigned a value of 12 or more characters; the span covers both.
    - 'access': an access key ID, AKIA followed by 14 or more uppercase letters or digits.
    - 'hex': 16 or more lowercase hexadecimal digits.
    - 'random': any other token of at least `min_length` characters that scores at least `min_bits` per character.
    """

    def scan_batch(texts: list[bytes]) -> list:
        spans_by_text = detect_spans(texts, PATTERNS)
        tokens = Words.split(texts, _IS_TOKEN_BYTE)
        candidate_indices = np.flatnonzero(tokens.lengths >= min_length)
        flagged_indices = candidate_indices[
            model.bits_per_character(tokens.spelled(candidate_indices)) >= min_bits
        ]
        for text_index, start, end in zip(
            *(values.tolist() for values in tokens.in_code_points(flagged_indices))
        ):
            spans_by_text[text_index].append(Span(RANDOM_KIND, start, end))
        return [
            [
                list(_drop_covered_spans(sort_spans(spans, [*PATTERNS, RANDOM_KIND])))
                for spans in spans_by_text
            ]
        ]

    return annotate(docs, scan_batch, f"spans {SPANS_SCHEMA}")


def _drop_covered_spans(spans: list[Span]) -> Iterator[Span]:
    max_end = 0
    for span in spans:
        if span.kind != RANDOM_KIND or span.end > max_end:
            yield span
        max_end = max(max_end, span.end)


def _encode_trigrams(tokens: list[bytes]) -> np.ndarray:
    """Return a trigram ID for each character in the tokens, encoding its symbol and the two preceding symbols."""
    symbols = np.frombuffer(
        b"  ".join([b"", *tokens]).translate(_BYTE_TO_SYMBOL), np.uint8
    ).astype(np.int64)
    sizes = item_lengths(tokens)
    positions = concat_ranges(group_offsets(sizes + 2)[:-1], sizes)
    return (
        symbols[positions] * _NUM_SYMBOLS + symbols[positions + 1]
    ) * _NUM_SYMBOLS + symbols[positions + 2]


def _smooth_counts(counts: np.ndarray) -> np.ndarray:
    """Estimate the probability of the last index given the others, interpolating down to a uniform distribution.

    As in Good-Turing estimation, a context's backoff weight is the fraction of its observations that are singletons.
    """
    lower_order_probs = (
        _smooth_counts(counts.sum(axis=0)) if counts.ndim > 1 else 1 / _NUM_SYMBOLS
    )
    totals = counts.sum(axis=-1, keepdims=True)
    backoff = np.maximum(
        ((counts == 1).sum(axis=-1, keepdims=True) + 1) / (totals + 1), _MIN_BACKOFF
    )
    return (1 - backoff) * counts / np.maximum(totals, 1) + backoff * lower_order_probs


def _generate_benign_tokens(word_list: bytes) -> str:
    words = word_list.decode().split()
    digits = str(int.from_bytes(shake_256(word_list).digest(50)))
    numbers = [
        delimiter.join(map("".join, batched(digits, size)))
        for delimiter, size in zip("-/_-", (4, 2, 8, 3))
    ]
    separator_lines = [chr(symbol) * 4 for symbol in _ALPHABET]
    naming_styles = (
        "_".join,
        "-".join,
        "/".join,
        lambda parts: "_".join(parts).upper(),
        lambda parts: "".join(map(str.capitalize, parts)),
        lambda parts: parts[0] + "".join(map(str.capitalize, parts[1:])),
        lambda parts: "_".join([*parts, str(sum(map(len, parts)))]),
    )
    return " ".join(
        [
            *words,
            *(style(parts) for parts in batched(words, 3) for style in naming_styles),
            *numbers,
            *separator_lines,
        ]
    )


def _generate_random_tokens(seed: bytes) -> str:
    encoders = (
        b64encode,
        urlsafe_b64encode,
        b32encode,
        hexlify,
        lambda key: b32encode(key).lower(),
    )
    keys = batched(shake_256(seed).digest(40 * _KEYS_PER_WORD_LIST), 40)
    return b" ".join(
        encode(bytes(key)) for encode, key in zip(cycle(encoders), keys)
    ).decode()
