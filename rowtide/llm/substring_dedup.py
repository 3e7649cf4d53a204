"""Exact substring deduplication: remove passages that occur earlier in the corpus, using per-shard suffix arrays.

A window is a substring of `length` bytes. Its anchor (minimizer) is the substring, a third as long, with
the smallest hash, so identical windows have identical anchors. Adjacent windows usually share an anchor,
and together form a segment.

1. Count anchors across the corpus. A segment whose anchor occurs only once cannot contain a duplicate.
2. Partition the remaining segments by anchor, so a shard receives every occurrence of its windows.
   Identical segments are deduplicated map-side. To avoid skew, segments with a hot anchor are exploded
   into individual windows, which are spread across all shards by their own hashes.
3. In each shard, sort the suffixes at which its windows start (`suffix_array`). Identical windows are then
   adjacent, and all but the earliest are duplicates.
4. Shuffle the duplicate ranges back to their documents and remove them.

Hashes only determine where bytes are compared, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rowtide.llm.arrays import (
    GOLDEN_GAMMA,
    LEADING_BYTE_MASKS,
    to_list_array,
    uint64_windows,
    is_run_start,
    list_sizes,
    group_offsets,
    group_indices,
    concat_ranges,
    item_lengths,
)
from rowtide.llm.blocks import KeyLookupResult, DocumentBlocks, packed, assign_shards
from rowtide.llm.documents import arrow_schema, chunk_slices, record_batch
from rowtide.llm.suffix_array import SuffixSorter

BLOCK_BYTES = 2**22
# Maximum number of segments (about 30 MB) that a single task should sort.
HOT_ANCHOR_THRESHOLD = 200_000

_REPEATED, _HOT = 1, 2
_MAX_DOC_ID = 2**63 - 1
# Location of a byte range. `variant` distinguishes texts that share an ID. Sorting by these fields gives corpus order.
_LOCATION_FIELDS = {
    "doc": "bigint",
    "variant": "bigint",
    "start": "int",
    "end": "int",
    "home": "int",
}
_CORPUS_ORDER = [(name, "ascending") for name in _LOCATION_FIELDS]
_LOCATION_ARRAYS_SCHEMA = ", ".join(
    f"{name} array<{kind}>" for name, kind in _LOCATION_FIELDS.items()
)
# A segment with null `bytes` is already known to duplicate an earlier one.
_SEGMENTS_SCHEMA = f"shard int, {_LOCATION_ARRAYS_SCHEMA}, bytes array<binary>"
_DUPLICATES_SCHEMA = f"block int, {_LOCATION_ARRAYS_SCHEMA}"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start: int, end: int>>, kept binary"


def remove_duplicate_substrings(
    docs: DataFrame,
    length: int = 100,
    *,
    block_bytes: int = BLOCK_BYTES,
    hot_anchor: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every byte covered by a substring of `length` UTF-8 bytes that also occurs earlier in the corpus.

    An earlier occurrence starts in a document with a smaller ID, or at a smaller offset in the same document.
    Returns one row per input row, with only `doc_id`, `n_bytes`, the maximal `removed` byte ranges and the `kept`
    bytes. `kept` may be invalid UTF-8 if a removed range splits a character.

    Nothing is removed from null, empty or short texts. Null IDs sort last, and different texts that share an ID
    are ordered by hash. Rows with the same ID and text count as one document, and each gets that document's result.
    `block_bytes` and `hot_anchor` (the occurrence count at which an anchor is hot) only affect partitioning.
    """
    if length < 1:
        raise ValueError(f"length must be positive, not {length}")
    blocks = DocumentBlocks.deal(docs, block_bytes)
    anchor_states = blocks.count_together(
        lambda texts: _split_into_segments(texts, length)[0],
        lambda counts: (counts > 1) * np.where(counts >= hot_anchor, _HOT, _REPEATED),
    )
    segments = blocks.finish(
        anchor_states,
        partial(_route_candidate_segments, length=length, shards=blocks.count),
        _SEGMENTS_SCHEMA,
    )
    output_schema = arrow_schema(_DUPLICATES_SCHEMA)

    def find_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for locations in _find_shard_duplicates(batches, length, 4 * block_bytes):
            yield record_batch(
                _pack_table(
                    locations["home"].to_numpy(),
                    locations.select(list(_LOCATION_FIELDS)),
                ),
                output_schema,
            )

    return blocks.finish_documents(
        segments.groupBy("shard").applyInArrow(find_duplicates, _DUPLICATES_SCHEMA),
        _remove_duplicate_ranges,
        _RESULT_SCHEMA,
    )


def _split_into_segments(
    texts: list[bytes], length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the anchor hash, text index, start and end of each segment. Every window belongs to exactly one segment."""
    sizes = item_lengths(texts)
    anchor_length = max(1, length // 3)
    offsets = group_offsets(sizes)
    uint64_values = uint64_windows(b"".join([*texts, bytes(length)])).copy()
    hashes = np.zeros(offsets[-1] + length - anchor_length, np.uint64)
    for byte_offset in range(0, anchor_length, 8):
        hashes += (
            uint64_values[byte_offset : byte_offset + len(hashes)]
            & LEADING_BYTE_MASKS[min(8, anchor_length - byte_offset)]
        )
        hashes ^= hashes >> 29
        hashes *= GOLDEN_GAMMA

    # Pack the position into the low bits so that the sliding minimum breaks ties in favour of the leftmost hash.
    minimizers = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    candidates_per_window = length - anchor_length + 1
    while covered < candidates_per_window:
        step = min(covered, candidates_per_window - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered = covered + step

    is_segment_start = is_run_start(minimizers)
    is_segment_start[offsets[:-1][sizes > 0]] = True
    starts = np.flatnonzero(is_segment_start)
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(
        np.append(starts, offsets[-1])[1:] + length - 1, offsets[text_indices + 1]
    )
    has_full_window = ends - starts >= length
    starts = starts[has_full_window]
    ends = ends[has_full_window]
    text_indices = text_indices[has_full_window]
    anchors = hashes[minimizers[starts] & 0xFFFFFFFF].view(np.int64)
    return (
        anchors,
        text_indices,
        starts - offsets[text_indices],
        ends - offsets[text_indices],
    )


def _route_candidate_segments(
    block: pa.Table, told: pa.Table, length: int, shards: int
) -> list:
    """Return the block's segments whose anchors occur more than once, grouped by destination shard."""
    doc_keys = (
        _get_document_keys(block)
        .group_by(["doc", "variant"], use_threads=False)
        .aggregate([("row", "min")])
    )
    documents = block["text"].take(doc_keys["row_min"])
    anchor_states = KeyLookupResult.of(told)
    segment_tables = []
    for chunk in chunk_slices(documents):
        texts = documents[chunk].to_pylist()
        segments = _split_into_segments(texts, length)
        states = anchor_states[segments[0]]
        anchors, text_indices, starts, ends = (
            values[states > 0] for values in segments
        )
        segment_bytes = [
            texts[text_index][start:end]
            for text_index, start, end in zip(
                text_indices.tolist(), starts.tolist(), ends.tolist()
            )
        ]
        columns = {
            name: doc_keys[name][chunk].take(text_indices)
            for name in ("doc", "variant")
        }
        columns |= {
            "start": starts,
            "end": ends,
            "home": np.full(len(text_indices), block["block"][0].as_py()),
        }
        columns |= {
            "bytes": pa.array(segment_bytes, pa.binary()),
            "route": anchors,
            "hot": states[states > 0] == _HOT,
        }
        segment_tables.append(pa.table(columns))

    distinct, duplicates = _deduplicate_segments(pa.concat_tables(segment_tables))
    windows, duplicate_windows = _deduplicate_segments(
        _explode_windows(distinct.filter(pc.field("hot")), length)
    )
    known_duplicates = _merge_ranges(
        pa.concat_tables([duplicates, duplicate_windows]).select(list(_LOCATION_FIELDS))
    )
    known_duplicates = known_duplicates.append_column(
        "bytes", pa.nulls(len(known_duplicates), pa.binary())
    ).append_column("route", known_duplicates["home"])
    output = [
        table.select(known_duplicates.column_names)
        for table in (distinct.filter(~pc.field("hot")), windows, known_duplicates)
    ]
    output = pa.concat_tables(output)
    return _pack_table(
        assign_shards(output["route"].to_numpy(), shards), output.drop_columns("route")
    )


def _explode_windows(segments: pa.Table, length: int) -> pa.Table:
    """Explode segments into one segment per window, using each window's hash as its partition key."""
    segment_bytes = segments["bytes"].to_pylist()
    windows = [
        segment[start : start + length]
        for segment in segment_bytes
        for start in range(len(segment) - length + 1)
    ]
    window_counts = item_lengths(segment_bytes) - length + 1
    starts = concat_ranges(segments["start"].to_numpy(), window_counts)
    partition_keys = np.fromiter(map(crc32, windows), np.int64)
    locations = _replace_ranges(
        segments.select(list(_LOCATION_FIELDS)).take(group_indices(window_counts)),
        starts,
        starts + length,
    )
    columns = {
        "bytes": pa.array(windows, pa.binary()),
        "route": partition_keys,
        "hot": np.ones(len(windows), bool),
    }
    return pa.table(dict(zip(locations.column_names, locations.columns)) | columns)


def _deduplicate_segments(segments: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split segments into first occurrences and duplicates by their bytes, both in corpus order."""
    segments = segments.sort_by(_CORPUS_ORDER)
    codes = (
        segments["bytes"]
        .combine_chunks()
        .dictionary_encode()
        .indices.fill_null(-1)
        .to_numpy()
    )
    is_earliest = is_run_start(np.maximum.accumulate(codes)) & (codes >= 0)
    return segments.filter(is_earliest), segments.filter(~is_earliest)


def _find_shard_duplicates(
    batches: Iterator[pa.RecordBatch], length: int, buffer_bytes: int
) -> Iterator[pa.Table]:
    """Yield a shard's duplicate ranges, deduplicating incrementally so memory scales with its distinct segments."""
    buffered_tables, pending_bytes = [], 0
    for batch in batches:
        buffered_tables.append(_unpack_table(batch, [*_LOCATION_FIELDS, "bytes"]))
        pending_bytes += buffered_tables[-1].nbytes
        if pending_bytes > buffer_bytes:
            distinct, duplicates = _deduplicate_segments(
                pa.concat_tables(buffered_tables)
            )
            buffered_tables, pending_bytes = [distinct], 0
            yield duplicates
    distinct, duplicates = _deduplicate_segments(pa.concat_tables(buffered_tables))
    yield pa.concat_tables(
        [
            duplicates.select(list(_LOCATION_FIELDS)),
            _find_duplicate_windows(distinct, length),
        ]
    )


def _find_duplicate_windows(segments: pa.Table, length: int) -> pa.Table:
    """Return the locations of windows that duplicate an earlier window. `segments` must be in corpus order."""
    segment_bytes = segments["bytes"].to_pylist()
    sizes = item_lengths(segment_bytes)
    offsets = group_offsets(sizes)
    sorter = SuffixSorter(b"".join(segment_bytes))
    is_duplicate = np.zeros(offsets[-1], bool)
    earliest = np.empty(0, np.int64)
    for bucket in sorter.buckets(concat_ranges(offsets[:-1], sizes - length + 1)):
        # A run of identical windows may continue from the previous bucket.
        suffixes = np.concatenate([earliest[-1:], bucket])
        run_starts = np.flatnonzero(
            np.append(True, ~sorter.agree(suffixes[:-1], suffixes[1:], length))
        )
        earliest = np.minimum.reduceat(suffixes, run_starts)
        is_duplicate[suffixes], is_duplicate[earliest] = True, False

    duplicate_offsets = np.flatnonzero(is_duplicate)
    segment_indices = np.searchsorted(offsets, duplicate_offsets, "right") - 1
    first_indices = np.flatnonzero(
        is_run_start(duplicate_offsets - np.arange(len(duplicate_offsets)))
        | is_run_start(segment_indices)
    )
    starts = (
        segments["start"].to_numpy()[segment_indices[first_indices]]
        + duplicate_offsets[first_indices]
        - offsets[segment_indices[first_indices]]
    )
    ends = starts + np.diff(first_indices, append=len(duplicate_offsets)) + length - 1
    return _replace_ranges(
        segments.select(list(_LOCATION_FIELDS)).take(segment_indices[first_indices]),
        starts,
        ends,
    )


def _remove_duplicate_ranges(block: pa.Table, repeats: pa.Table) -> list:
    texts = block["text"].to_pylist()
    spans = _merge_ranges(_unpack_table(repeats, list(_LOCATION_FIELDS)))
    spans = spans.join(
        _get_document_keys(block),
        ["doc", "variant"],
        join_type="inner",
        use_threads=False,
    )
    spans = spans.sort_by([("row", "ascending"), ("start", "ascending")])
    bounds = pa.StructArray.from_arrays(
        [spans[name].combine_chunks() for name in ("start", "end")], ["start", "end"]
    )
    removed_ranges = to_list_array(
        bounds, np.bincount(spans["row"].to_numpy(), minlength=len(texts))
    )

    deduplicated_texts = []
    starts = spans["start"].to_pylist()
    ends = spans["end"].to_pylist()
    offsets = group_offsets(list_sizes(removed_ranges)).tolist()
    for text, lo, hi in zip(texts, offsets, offsets[1:]):
        retained_ranges = zip([0, *ends[lo:hi]], [*starts[lo:hi], len(text)])
        deduplicated_texts.append(
            b"".join(text[start:end] for start, end in retained_ranges)
        )
    return [
        block["doc_id"].combine_chunks(),
        item_lengths(texts),
        removed_ranges,
        deduplicated_texts,
    ]


def _get_document_keys(block: pa.Table) -> pa.Table:
    doc_ids = block["doc_id"].fill_null(_MAX_DOC_ID)
    return pa.table(
        {"doc": doc_ids, "variant": block["text_hash"], "row": np.arange(len(block))}
    )


def _merge_ranges(locations: pa.Table) -> pa.Table:
    """Merge overlapping or adjacent ranges within each document."""
    locations = locations.sort_by(_CORPUS_ORDER)
    doc_ids, variants, starts, ends = (
        locations[name].to_numpy() for name in ("doc", "variant", "start", "end")
    )
    doc_offsets = np.cumsum(is_run_start(doc_ids) | is_run_start(variants)) << 32
    first_indices = np.flatnonzero(
        doc_offsets + starts
        > np.append(0, np.maximum.accumulate(doc_offsets + ends))[:-1]
    )
    return _replace_ranges(
        locations.take(first_indices),
        starts[first_indices],
        np.maximum.reduceat(ends, first_indices),
    )


def _replace_ranges(
    locations: pa.Table, starts: np.ndarray, ends: np.ndarray
) -> pa.Table:
    return pa.table(
        dict(zip(locations.column_names, locations.columns))
        | {"start": starts, "end": ends},
        locations.schema,
    )


def _pack_table(group_ids: np.ndarray, table: pa.Table) -> list:
    return packed(group_ids, *(column.combine_chunks() for column in table.columns))


def _unpack_table(
    table: pa.Table | pa.RecordBatch, column_names: list[str]
) -> pa.Table:
    return pa.table({name: pc.list_flatten(table[name]) for name in column_names})
