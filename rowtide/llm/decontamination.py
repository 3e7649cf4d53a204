"""Benchmark contamination detection using Wu-Manber search over normalised text.

Documents and benchmark items are normalised to words delimited by single spaces. Each n-gram of an item then
becomes a space-padded byte pattern that can only match whole words. The search never shuffles the documents.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.arrays import (
    to_list_array,
    group_sums,
    group_offsets,
    concat_ranges,
    item_lengths,
    value_counts,
)
from rowtide.llm.documents import annotate, row_key, text_bytes, temp_column_name
from rowtide.llm.window_screen import SEGMENTS_SCHEMA, WindowBloomFilter
from rowtide.llm.words import ALPHANUMERIC
from rowtide.llm.wu_manber import PatternSet
from rowtide.plans.checkpoints import materialize
from rowtide.plans.joins import salted_join
from rowtide.table import union_all

# Approximate amount of benchmark text collected to the driver and sent to tasks at a time.
SHARD_BYTES = 2**21

_SPACE = ord(" ")
_NORMALISATION_TABLE = bytes(
    value if ALPHANUMERIC[value] else _SPACE for value in range(256)
).lower()
_MATCH_COLUMNS = ("hit_words", "item_ids")
_RESULT_SCHEMA = "n_words bigint, hit_words array<int>, item_ids array<string>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 10,
    *,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Search documents for every `width`-word n-gram of each benchmark item (`item_id`, `text`).

    Items shorter than `width` words are matched in full. Words are runs of ASCII letters, digits and non-ASCII
    characters, with A-Z lowercased. Adds these columns:

    - `n_words` and `hit_words`: the word count and the zero-based positions of words covered by a match.
    - `item_ids`: the matched item ids, as sorted distinct strings. Items with a null id match but are not listed.
    - `contaminated`: whether any word is covered by a match.

    Null and empty texts have no words, in both documents and items. An empty benchmark flags no documents.

    A benchmark of up to `shard_bytes` needs one pass over the documents; a larger one needs two. The first pass
    extracts candidate segments with a fixed-size Bloom filter, and each shard is matched only against those.
    """
    if width < 1:
        raise ValueError(f"width must be positive, not {width}")
    items = benchmark.select(
        F.col("item_id").cast("string").alias("id"), text_bytes().alias("text")
    ).distinct()
    total_bytes = items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    if total_bytes <= shard_bytes:
        result = annotate(
            docs, _NgramIndex(items.collect(), width).search, _RESULT_SCHEMA
        )
    else:
        result = _search_in_shards(
            docs,
            materialize(items),
            width,
            math.ceil(total_bytes / shard_bytes),
            total_bytes,
        )
    return result.withColumn("contaminated", F.size("hit_words") > 0)


def _search_in_shards(
    docs: DataFrame, items: DataFrame, width: int, shards: int, total_bytes: int
) -> DataFrame:
    key_col = temp_column_name()
    matches_col = temp_column_name()
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        WindowBloomFilter.of(items, width, total_bytes)
    )
    keyed_docs = docs.select("text", row_key().alias(key_col))
    doc_segments = materialize(
        annotate(
            keyed_docs,
            lambda texts: bloom_filter.value.stretches(texts),
            SEGMENTS_SCHEMA,
        ).drop("text")
    )
    segments = doc_segments.select(
        key_col, F.inline(F.arrays_zip("offsets", "stretches")).alias("offset", "text")
    )
    candidates = materialize(segments.select("text").distinct())

    def search_shard(shard: int) -> DataFrame:
        index = _NgramIndex(
            items.where(
                F.pmod(F.xxhash64("id", "text"), F.lit(shards)) == shard
            ).collect(),
            width,
        )
        return materialize(
            annotate(candidates, index.search, _RESULT_SCHEMA).where(
                F.size("hit_words") > 0
            )
        )

    union_aggs = [
        F.sort_array(F.array_distinct(F.flatten(F.collect_set(name)))).alias(name)
        for name in _MATCH_COLUMNS
    ]
    matches = (
        union_all(map(search_shard, range(shards))).groupBy("text").agg(*union_aggs)
    )
    segment_matches = salted_join(segments, matches, ["text"], "inner")
    segment_matches = segment_matches.withColumn(
        "hit_words",
        F.transform("hit_words", lambda position: position + F.col("offset")),
    )
    doc_matches = materialize(
        segment_matches.groupBy(key_col).agg(F.struct(*union_aggs).alias(matches_col))
    )

    docs_with_counts = annotate(
        docs, _NgramIndex([], width).search, _RESULT_SCHEMA
    ).withColumn(key_col, row_key())
    joined = salted_join(docs_with_counts, doc_matches, [key_col], like=doc_segments)
    return joined.withColumns(
        {
            name: F.coalesce(F.col(matches_col)[name], F.col(name))
            for name in _MATCH_COLUMNS
        }
    ).drop(key_col, matches_col)


class _NgramIndex:
    """Inverted index from each distinct n-gram to the benchmark items that contain it."""

    def __init__(self, items: Iterable[tuple[str | None, bytes]], width: int) -> None:
        ids_by_ngram = defaultdict(set)
        for item_id, text in items:
            words = bytes(text).translate(_NORMALISATION_TABLE).split()
            for start in range(max(len(words) - width + 1, 1) if words else 0):
                ids_by_ngram[b" ".join([b"", *words[start : start + width], b""])].add(
                    item_id
                )

        ids = sorted(set().union(*ids_by_ngram.values()) - {None})
        index_by_id = {item_id: index for index, item_id in enumerate(ids)}
        posting_lists = [
            [index_by_id[item_id] for item_id in item_ids - {None}]
            for item_ids in ids_by_ngram.values()
        ]
        self._patterns = PatternSet(list(ids_by_ngram))
        self._ids = pa.array(ids, pa.string())
        self._widths = np.array(
            [ngram.count(b" ") - 1 for ngram in ids_by_ngram], np.int64
        )
        self._items = np.array(
            [index for postings in posting_lists for index in postings], np.int64
        )
        self._item_offsets = group_offsets(item_lengths(posting_lists))

    def search(self, texts: list[bytes]) -> list:
        text, word_starts, word_counts = _normalise_texts(texts)
        match_starts, ngram_indices = self._patterns.find(text)
        first_words = np.searchsorted(word_starts, match_starts)
        offsets = group_offsets(word_counts)

        is_hit = np.zeros(len(word_starts), bool)
        is_hit[concat_ranges(first_words, self._widths[ngram_indices])] = True
        hit_counts = group_sums(is_hit, word_counts)
        hit_words = to_list_array(
            np.flatnonzero(is_hit) - np.repeat(offsets[:-1], hit_counts), hit_counts
        )

        doc_indices, ngram_indices = _distinct_pairs(
            np.searchsorted(offsets, first_words, "right") - 1, ngram_indices
        )
        item_counts = (
            self._item_offsets[ngram_indices + 1] - self._item_offsets[ngram_indices]
        )
        item_indices = self._items[
            concat_ranges(self._item_offsets[ngram_indices], item_counts)
        ]
        doc_indices, item_indices = _distinct_pairs(
            np.repeat(doc_indices, item_counts), item_indices
        )
        return [
            word_counts,
            hit_words,
            to_list_array(
                self._ids.take(item_indices),
                np.bincount(doc_indices, minlength=len(texts)),
            ),
        ]


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(value_counts(first << 32 | second)[0], 2**32)


def _normalise_texts(texts: list[bytes]) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Return the concatenated normalised texts, the offset of the space before each word, and per-text word counts.

    Texts are separated by at least two spaces. No n-gram contains a double space, so matches never span texts.
    """
    data = np.frombuffer(
        b"  ".join([b"", *texts, b""]).translate(_NORMALISATION_TABLE), np.uint8
    )
    in_word = data != _SPACE
    text_boundaries = group_offsets(item_lengths(texts) + 2) + 1
    keep_mask = in_word.copy()
    keep_mask[1:] |= in_word[:-1]
    keep_mask[text_boundaries] = True
    word_counts = np.diff(
        np.searchsorted(np.flatnonzero(in_word[1:] > in_word[:-1]), text_boundaries)
    )
    data = data[keep_mask]
    in_word = data != _SPACE
    return data.tobytes(), np.flatnonzero(in_word[1:] > in_word[:-1]), word_counts
