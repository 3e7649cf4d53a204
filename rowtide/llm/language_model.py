"""Text scoring with a byte-level context-tree weighting model and a unigram baseline.

Both models lower-case ASCII letters and are trained on all texts without pruning. Their counts stay in DataFrames.
The subtree under each two-byte context is built in a single task; its size is bounded by the depth, regardless of
corpus size. Only the top two levels, at most 65,535 nodes, are collected to the driver and sent to every task.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from secrets import randbits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.arrays import (
    LEADING_BYTE_MASKS,
    uint64_windows,
    group_sums,
    group_offsets,
    concat_ranges,
    item_lengths,
)
from rowtide.llm.blocks import KeyLookupResult, DocumentBlocks, aggregate_shards
from rowtide.llm.context_tree import TreeLevel, bit_decisions, grow, predict
from rowtide.llm.documents import chunk_slices, collect_as_arrays, count_keys
from rowtide.llm.words import Words
from rowtide.plans.checkpoints import materialize, materialize_with_count
from rowtide.table import union_with_label

MAX_DEPTH = 6
BLOCK_BYTES = 2**23

# End-of-text marker, also used to left-pad the initial context. This byte never occurs in UTF-8.
_BOUNDARY = b"\xff"
# Sentinel word hash for the end-of-text token.
_END_TOKEN = 0
# Fixed-point scale for looking up log probabilities as integers.
_LOG_SCALE = 2**40
_NGRAMS_PER_SHARD = 50_000
_SCORING_CHUNK_BYTES = 2**21
_SCORES_SCHEMA = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double, bits_per_byte double"


@dataclass(frozen=True)
class LanguageModel:
    """A trained model, as returned by `train`.

    Attributes:
        grams, tokens: The `key` and `count` of each byte n-gram (a byte and its context) and each 64-bit token hash.
        top: The top two tree levels: the nodes with one byte of context, and the roots.
        seed: The token hash seed. It is random per model, so that text cannot be crafted to cause hash collisions.
    """

    depth: int
    grams: DataFrame
    top: tuple[TreeLevel, TreeLevel]
    tokens: DataFrame
    token_count: int
    vocabulary_size: int
    seed: int


def train(docs: DataFrame, depth: int = 4) -> LanguageModel:
    """Train a model on all texts, with contexts of up to `depth` bytes.

    A null or empty text contributes only an end-of-text marker, and duplicate rows are counted each time. With
    empty input, the model assigns probability 0.5 to every bit and the baseline assigns 1 to every token.
    """
    if not 2 <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be from 2 to {MAX_DEPTH}, not {depth}")
    grams, gram_count = materialize_with_count(
        count_keys(docs, lambda texts: _extract_ngrams(texts, depth)[0])
    )
    seed = randbits(63)
    tokens = materialize(count_keys(docs, lambda texts: _tokens(texts, seed)[0]))
    token_count, vocabulary_size = tokens.agg(F.sum("count"), F.count("*")).first()
    top_levels = _top_levels(grams, depth, shards=1 + gram_count // _NGRAMS_PER_SHARD)
    return LanguageModel(
        depth, grams, top_levels, tokens, token_count or 0, vocabulary_size, seed
    )


def score(
    docs: DataFrame, model: LanguageModel, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Score each row of `docs`. The output keeps `doc_id`, even if null, and drops the other input columns.

    - `score`: the log10 probability of the text and its end-of-text marker. Scoring does not update the model.
    - `bits_per_byte`: the corresponding code length per byte, counting the marker as one byte.
    - `n_tokens`, `n_known`: the number of whitespace-separated words plus the marker, and how many are in the vocabulary.
    - `base_score`: the log10 probability of these tokens under the unigram baseline with add-one smoothing.

    A null or empty text is scored on its end-of-text marker alone. Identical texts get identical scores.
    """
    blocks = DocumentBlocks.deal(docs, block_bytes)
    depth = model.depth
    seed = model.seed
    log_total = math.log10(model.token_count + model.vocabulary_size + 1)

    def score_block(block: pa.Table, lookup_rows: pa.Table) -> list:
        by_gram, by_token = (
            KeyLookupResult.of(lookup_rows.filter(pc.field("about") == label))
            for label in ("grams", "tokens")
        )
        chunk_scores = []
        for chunk in chunk_slices(block["text"], _SCORING_CHUNK_BYTES):
            texts = block["text"][chunk].to_pylist()
            (grams, n_bytes), (tokens, n_tokens) = _extract_ngrams(
                texts, depth
            ), _tokens(texts, seed)
            counts = by_token[tokens]
            log_probs = group_sums(by_gram[grams] / _LOG_SCALE, n_bytes)
            base_scores = group_sums(np.log10(counts + 1.0) - log_total, n_tokens)
            chunk_scores.append(
                [
                    n_tokens,
                    group_sums(counts > 0, n_tokens),
                    base_scores,
                    log_probs,
                    -log_probs * math.log2(10) / n_bytes,
                ]
            )
        return [
            block["doc_id"].combine_chunks(),
            *map(np.concatenate, zip(*chunk_scores)),
        ]

    lookups = {
        "grams": blocks.look_up(
            _log_probabilities(docs, model),
            lambda texts: _extract_ngrams(texts, depth)[0],
            depth + 1,
        ),
        "tokens": blocks.look_up(model.tokens, lambda texts: _tokens(texts, seed)[0]),
    }
    return blocks.finish_documents(
        union_with_label("about", lookups), score_block, _SCORES_SCHEMA
    )


def _log_probabilities(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute the scaled log probability of each n-gram in `docs`, deduplicated so that frequent ones cause no skew."""
    depth, top_levels = model.depth, model.top
    query_grams = count_keys(
        docs, lambda texts: _extract_ngrams(texts, depth)[0]
    ).withColumn("count", F.lit(0))

    def evaluate_shard(keys: np.ndarray, counts: np.ndarray) -> list:
        grams, log_probs = keys[counts == 0], 0.0
        for bit in range(8):
            levels = [
                *grow(*bit_decisions(keys, depth, bit), counts, depth - 1),
                *top_levels,
            ]
            log_probs += np.log10(predict(levels, *bit_decisions(grams, depth, bit)))
        return [grams, np.rint(log_probs * _LOG_SCALE).astype(np.int64)]

    query_grams, query_count = materialize_with_count(query_grams)
    shards = 1 + (query_count + model.grams.count()) // _NGRAMS_PER_SHARD
    shard_key = partial(_subtree_key, depth=depth)
    return materialize(
        aggregate_shards(
            query_grams.union(model.grams),
            shards,
            shard_key,
            evaluate_shard,
            "key bigint, scaled bigint",
        )
    )


def _top_levels(
    grams: DataFrame, depth: int, shards: int
) -> tuple[TreeLevel, TreeLevel]:
    def sum_by_parent(keys: np.ndarray, counts: np.ndarray) -> list:
        subtrees = (
            grow(*bit_decisions(keys, depth, bit), counts, depth - 1)[-1]
            for bit in range(8)
        )
        return list(
            map(np.concatenate, zip(*(level.sums_by_parent() for level in subtrees)))
        )

    schema = "key bigint, zeros double, ones double, log_children double"
    partial_sums = aggregate_shards(
        grams, shards, partial(_subtree_key, depth=depth), sum_by_parent, schema
    )
    level = TreeLevel.of(
        *collect_as_arrays(
            partial_sums.groupBy("key").sum("zeros", "ones", "log_children")
        )
    )
    return level, level.parents()


def _subtree_key(grams: np.ndarray, depth: int) -> np.ndarray:
    """Return the two most recent context bytes of each n-gram."""
    return (grams >> 8 * (depth - 2)) & 0xFFFF


def _extract_ngrams(texts: list[bytes], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each byte and end-of-text marker, and the number of n-grams per text."""
    sizes = item_lengths(texts) + 1
    data = (_BOUNDARY * depth).join([b"", *texts, b""]).lower()
    grams = uint64_windows(data)[: len(data) - depth] & LEADING_BYTE_MASKS[depth + 1]
    padding = concat_ranges(
        group_offsets(sizes + depth - 1)[:-1] + sizes, np.full(len(texts), depth - 1)
    )
    return np.delete(grams, padding).view(np.int64), sizes


def _tokens(texts: list[bytes], seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes, with an end-of-text token after each text, and the number of tokens per text."""
    words = Words.split(texts, lower=True)
    return (
        np.insert(
            words.hashes(seed=seed).view(np.int64), np.cumsum(words.counts), _END_TOKEN
        ),
        words.counts + 1,
    )
