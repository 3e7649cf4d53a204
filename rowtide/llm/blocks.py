"""Distributed lookup of corpus-wide statistics for each document's words, n-grams or fingerprints.

The statistics table grows with the corpus, so it cannot be broadcast, and joining it to individual occurrences
would shuffle one row per word, with the most frequent words as hot keys. Instead, documents are hash-partitioned
into blocks of a few megabytes. Each block sends one request per distinct key, the requests are aggregated in
shards, and the responses are shuffled back to the block. However frequent a key is, its shard receives it at most
once per block. Keys are packed into one row per (block, shard) pair.

With very many blocks, each packed row would hold a single key, and frequent keys would still cause skew. In that
case aggregation has two levels: each group of blocks sends its requests through relays, which pre-aggregate the
group's counts and fan the responses back out. This limits fan-in and fan-out to about the square root of the
number of blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from rowtide.llm.arrays import (
    LEADING_BYTE_MASKS,
    to_binary_array,
    to_list_array,
    uint64_windows,
    factorise,
    flatten_lists,
    group_sums,
    list_sizes,
    mix64,
    index_in,
    run_length_encode,
    stable_argsort,
    sum_by_key,
)
from rowtide.llm.documents import (
    KeyExtractor,
    arrow_schema,
    count_keys_locally,
    identity_columns,
    record_batch,
    text_bytes,
)
from rowtide.llm.repeated_rows import collapse_duplicates, expand_duplicates
from rowtide.plans.skew import get_shuffle_partitions

# A small corpus is still split across the cores, as long as its blocks are at least this large.
_MIN_BLOCK_BYTES = 2**17
# Duplicates of a row are collapsed if they would take up more than this fraction of a block.
_MAX_DUPLICATE_RATIO = 0.25
_TABLE_ROWS_PER_SHARD = 500_000
# Up to this many blocks, requests go directly to the shards, which halves the number of shuffles.
MAX_DIRECT_BLOCKS = 8_192
# Target bytes of text per task, and the cap on tasks. A higher shuffle partition count overrides the cap.
_TASK_BYTES, _MAX_TASKS = 2**23, 2**15
# Sentinel block id for counts that come from a table and need no response.
_NO_BLOCK = -1
_COUNTS_SCHEMA = "block int, shard int, keys binary, counts array<bigint>"

# Maps keys to shard keys. Keys with the same shard key are co-located in one shard.
ShardKeyFunction = Callable[[np.ndarray], np.ndarray]
# Encodes total counts as response values.
CountEncoder = Callable[[np.ndarray], np.ndarray]
# Takes a block's documents and lookup responses, and returns the values of each result column.
BlockKernel = Callable[[pa.Table, pa.Table], Sequence[Any]]


@dataclass(frozen=True)
class KeyLookupResult:
    """The looked-up values for one block's keys."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, responses: pa.Table) -> KeyLookupResult:
        values = flatten_lists(responses["answers"])
        return cls(_decode_keys(responses["keys"], len(values)), np.append(values, 0))

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        """Returns the value for each key. Responses omit zeros, so missing keys default to zero."""
        return self.values[index_in(keys, self.keys)]


@dataclass(frozen=True)
class DocumentBlocks:
    """Documents partitioned into `count` blocks, totalling `size` bytes.

    `rows` has the columns `block`, `doc_id`, `text_hash` and binary `text`. If the input has heavily duplicated
    rows, they are collapsed, and a `copies` column holds the number of input rows that each row represents.
    """

    rows: DataFrame
    count: int
    size: int

    @classmethod
    def deal(cls, docs: DataFrame, block_bytes: int) -> DocumentBlocks:
        """Hash-partitions documents by id and text, which spreads duplicate texts and is stable across task retries."""
        rows = docs.select(*identity_columns(), text_bytes().alias("text"))
        aggregates = F.count("*").alias("copies"), F.sum(
            F.octet_length("text") + 16
        ).alias("bytes")
        doc_stats = rows.groupBy("doc_id", "text_hash").agg(*aggregates)
        is_hot = (F.col("copies") > 2) & (
            F.col("bytes") > _MAX_DUPLICATE_RATIO * block_bytes
        )
        total_bytes, has_hot_row = doc_stats.agg(
            F.coalesce(F.sum("bytes"), F.lit(1)), F.bool_or(is_hot)
        ).first()
        if has_hot_row:
            rows = collapse_duplicates(rows, doc_stats.where(is_hot))
        num_cores = docs.sparkSession.sparkContext.defaultParallelism
        num_blocks = max(
            math.ceil(total_bytes / block_bytes),
            min(4 * num_cores, total_bytes // _MIN_BLOCK_BYTES),
        )
        block_id = F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(num_blocks)).cast(
            "int"
        )
        return cls(rows.withColumn("block", block_id), num_blocks, total_bytes)

    @property
    def short_key_bytes(self) -> int:
        """Hash width in bytes that keeps collisions rare even with one key per byte of the corpus."""
        return max(5, math.ceil((self.size.bit_length() + 2) / 8))

    def count_together(
        self,
        extract_keys: KeyExtractor,
        encode_counts: CountEncoder,
        key_bytes: int = 8,
    ) -> DataFrame:
        """Returns each key's corpus-wide count, as a smallint from `encode_counts`. Keys must fit in `key_bytes`."""
        return self._ask(
            extract_keys,
            None,
            _KeyPartitioner(self.count, key_bytes),
            encode_counts,
            "smallint",
        )

    def look_up(
        self, table: DataFrame, extract_keys: KeyExtractor, key_bytes: int = 8
    ) -> DataFrame:
        """Looks up each key in a saved table with two integer columns: key and value."""
        partitioner = _KeyPartitioner(
            self.count + table.count() // _TABLE_ROWS_PER_SHARD, key_bytes
        )
        return self._ask(
            extract_keys, table, partitioner, lambda values: values, "bigint"
        )

    def finish(
        self, responses: DataFrame, kernel: BlockKernel, schema: str
    ) -> DataFrame:
        """Cogroups each block's documents with its responses and applies `kernel`. Spark shuffles the texts once."""
        output_schema = arrow_schema(schema)

        def apply_kernel(block: pa.Table, block_responses: pa.Table) -> pa.Table:
            return pa.table(record_batch(kernel(block, block_responses), output_schema))

        grouped_docs, grouped_responses = (
            self._grouped(df, "block") for df in (self.rows, responses)
        )
        return grouped_docs.cogroup(grouped_responses).applyInArrow(
            apply_kernel, schema
        )

    def finish_documents(
        self, responses: DataFrame, kernel: BlockKernel, schema: str
    ) -> DataFrame:
        """Returns one row per input row. `kernel` must emit one row per document in the block, in order."""
        if "copies" not in self.rows.columns:
            return self.finish(responses, kernel, schema)

        def kernel_with_copies(block: pa.Table, block_responses: pa.Table) -> list:
            return [*kernel(block, block_responses), block["copies"].combine_chunks()]

        return expand_duplicates(
            self.finish(responses, kernel_with_copies, f"{schema}, copies bigint")
        )

    def _ask(
        self,
        extract_keys: KeyExtractor,
        table: DataFrame | None,
        partitioner: _KeyPartitioner,
        encode_counts: CountEncoder,
        value_type: str,
    ) -> DataFrame:
        """Returns `value_type` responses from `table`, or from the summed request counts if `table` is None."""
        schema = f"block int, keys binary, answers array<{value_type}>"
        weight = int(table is None)
        request_schema = arrow_schema(_COUNTS_SCHEMA)
        response_schema = arrow_schema(schema)

        def aggregate_shard(shard: pa.Table) -> pa.Table:
            keys, counts = _unpack_key_counts(shard)
            _, codes = factorise(keys)
            values = encode_counts(np.bincount(codes, counts).astype(np.int64))[codes]
            return partitioner.replies(shard, keys, values, response_schema)

        def resolve_requests(requests: DataFrame) -> DataFrame:
            shard_input = (
                requests
                if table is None
                else requests.unionByName(_shard_counts(table, partitioner))
            )
            return self._grouped(shard_input, "shard").applyInArrow(
                aggregate_shard, schema
            )

        def combine_requests(relay_requests: pa.Table) -> pa.Table:
            combined = partitioner.rows(
                relay_requests["shard"][0].as_py(),
                *sum_by_key(*_unpack_key_counts(relay_requests)),
            )
            return pa.table(record_batch(combined, request_schema))

        def fan_out_responses(
            relay_requests: pa.Table, relay_responses: pa.Table
        ) -> pa.Table:
            keys, _ = _unpack_key_counts(relay_requests)
            return partitioner.replies(
                relay_requests,
                keys,
                KeyLookupResult.of(relay_responses)[keys],
                response_schema,
            )

        if self.count <= MAX_DIRECT_BLOCKS:
            return resolve_requests(self._questions(extract_keys, partitioner, weight))
        # Relays and shards range-partition the same hash, so each relay's keys map to only a few adjacent shards.
        group_size = math.isqrt(self.count - 1) + 1
        requests = self._questions(
            extract_keys, partitioner._replace(shards=group_size), weight
        )
        relay_id = F.col("block") - F.col("block") % group_size + F.col("shard")
        grouped_requests = self._grouped(
            requests.withColumn("shard", relay_id), "shard"
        )
        grouped_responses = self._grouped(
            resolve_requests(
                grouped_requests.applyInArrow(combine_requests, _COUNTS_SCHEMA)
            ),
            "block",
        )
        return grouped_requests.cogroup(grouped_responses).applyInArrow(
            fan_out_responses, schema
        )

    def _questions(
        self, extract_keys: KeyExtractor, partitioner: _KeyPartitioner, weight: int
    ) -> DataFrame:
        request_schema = arrow_schema(_COUNTS_SCHEMA)

        def build_requests(block: pa.Table) -> pa.Table:
            keys, counts = count_keys_locally(block["text"], extract_keys)
            return pa.table(
                record_batch(
                    partitioner.rows(block["block"][0].as_py(), keys, weight * counts),
                    request_schema,
                )
            )

        return self._grouped(self.rows, "block").applyInArrow(
            build_requests, _COUNTS_SCHEMA
        )

    def _grouped(self, df: DataFrame, id_column: str) -> GroupedData:
        """Groups by `id_column`, assigning groups to partitions round-robin because hashing would cause skew.

        The number of partitions scales with the corpus size.
        """
        num_tasks = max(
            min(math.ceil(self.size / _TASK_BYTES), _MAX_TASKS),
            get_shuffle_partitions(df.sparkSession),
        )
        return df.repartitionById(min(num_tasks, self.count), id_column).groupBy(
            id_column
        )


def aggregate_shards(
    counts: DataFrame,
    shards: int,
    shard_key_fn: ShardKeyFunction,
    kernel: Callable[[np.ndarray, np.ndarray], list],
    schema: str,
) -> DataFrame:
    """Shards a table of `key` and `count`, and applies `kernel` to the keys and counts of each shard."""
    output_schema = arrow_schema(schema)

    def apply_kernel(shard: pa.Table) -> pa.Table:
        return pa.table(record_batch(kernel(*_unpack_key_counts(shard)), output_schema))

    return (
        _shard_counts(counts, _KeyPartitioner(shards, 8, shard_key_fn))
        .groupBy("shard")
        .applyInArrow(apply_kernel, schema)
    )


def assign_shards(keys: np.ndarray, shards: int) -> np.ndarray:
    return ((mix64(keys.astype(np.uint64)) >> 32) * np.uint64(shards) >> 32).astype(
        np.int32
    )


def packed(shards: np.ndarray, *columns: np.ndarray | pa.Array) -> list[Any]:
    """Groups values into one row per shard: the shard id, followed by a list of its values from each column."""
    order = stable_argsort(shards)
    shard_ids, sizes = run_length_encode(shards[order])
    return [
        shard_ids,
        *(to_list_array(column.take(order), sizes) for column in columns),
    ]


def truncate_keys(keys: np.ndarray, key_bytes: int) -> np.ndarray:
    return (keys.view(np.uint64) >> 64 - 8 * key_bytes).view(np.int64)


class _KeyPartitioner(NamedTuple):
    """Assigns keys to shards and serialises each key to `key_bytes` bytes for the shuffle."""

    shards: int
    key_bytes: int
    affinity: ShardKeyFunction | None = None

    def rows(self, block_id: int, keys: np.ndarray, counts: np.ndarray) -> list[Any]:
        shards = assign_shards(
            self.affinity(keys) if self.affinity else keys, self.shards
        )
        shard_ids, keys, counts = packed(shards, keys, counts)
        encoded_keys = _encode_keys(
            flatten_lists(keys), list_sizes(keys), self.key_bytes
        )
        return [np.full(len(shard_ids), block_id), shard_ids, encoded_keys, counts]

    def replies(
        self,
        requests: pa.Table,
        keys: np.ndarray,
        values: np.ndarray,
        schema: pa.Schema,
    ) -> pa.Table:
        """Builds a response row for each request from a block, omitting zero values and empty responses."""
        block_ids = requests["block"].to_numpy()
        sizes = list_sizes(requests["counts"])
        should_send = (values != 0) & np.repeat(block_ids != _NO_BLOCK, sizes)
        sizes = group_sums(should_send, sizes)
        columns = [
            block_ids,
            _encode_keys(keys[should_send], sizes, self.key_bytes),
            to_list_array(values[should_send], sizes),
        ]
        return pa.table(record_batch(columns, schema).filter(sizes > 0))


def _shard_counts(table: DataFrame, partitioner: _KeyPartitioner) -> DataFrame:
    output_schema = arrow_schema(_COUNTS_SCHEMA)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield record_batch(
                partitioner.rows(
                    _NO_BLOCK, *(column.to_numpy() for column in batch.columns)
                ),
                output_schema,
            )

    return table.mapInArrow(pack_batches, _COUNTS_SCHEMA)


def _unpack_key_counts(packed_rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Flattens packed rows into parallel arrays of keys and counts."""
    counts = flatten_lists(packed_rows["counts"])
    return _decode_keys(packed_rows["keys"], len(counts)), counts


def _encode_keys(keys: np.ndarray, sizes: np.ndarray, key_bytes: int) -> pa.Array:
    return to_binary_array(
        keys.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :key_bytes].ravel(),
        sizes * key_bytes,
    )


def _decode_keys(column: pa.ChunkedArray, num_keys: int) -> np.ndarray:
    data = b"".join(column.to_pylist())
    key_bytes = len(data) // num_keys if num_keys else 8
    return (
        uint64_windows(data)[: len(data) : key_bytes] & LEADING_BYTE_MASKS[key_bytes]
    ).view(np.int64)
