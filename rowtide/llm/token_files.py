"""Store a corpus as a single compressed stream of token ids, in files that can be read in parallel.

The output directory contains two Parquet tables. `blocks` has one row per block of whole documents: its range-coded
`ids` (see `range_coder`), its document ids and lengths, and its `offset` within its `part`. `parts` holds the start
offset of each partition in the stream. It is written last, so a directory without it is an incomplete write.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtide.llm.arrays import to_binary_array, group_offsets
from rowtide.llm.documents import (
    arrow_schema,
    chunk_slices,
    identity_columns,
    record_batch,
    text_bytes,
)
from rowtide.llm.range_coder import compress, decompress
from rowtide.plans.joins import join_lookup

TOKENS_PER_BLOCK = 2**21

# Maps UTF-8 texts to their concatenated token ids and the token count of each text.
Encoder = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]

_BLOCKS_SCHEMA = "part int, offset bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, ids binary"
_PARTS_SCHEMA = "part int, part_start bigint"
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
# Blocks are large and already compressed, so Parquet should neither buffer many of them nor recompress them.
_UNCOMPRESSED_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
    "parquet.column.statistics.enabled#ids": "false",
}


def write_tokens(
    docs: DataFrame,
    path: str,
    encoder: Encoder,
    end_id: int,
    *,
    block_ids: int = TOKENS_PER_BLOCK,
) -> None:
    """Write each document's token ids followed by `end_id`, in ascending `doc_id` order.

    `path` must not already contain a token stream. Rows are not deduplicated, and a null or empty text is written
    as just `end_id`. Null document ids sort last, and rows with the same id are ordered by text hash. Other columns
    are not stored. Empty input produces an empty stream. A block is flushed after the first document that brings
    it to at least `block_ids` tokens.
    """
    output_schema = arrow_schema(_BLOCKS_SCHEMA)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for doc_ids, documents in _group_into_blocks(
            _encode_documents(batches, encoder, end_id), block_ids
        ):
            token_ids = np.concatenate(documents)
            row = [
                TaskContext.get().partitionId(),
                offset,
                len(token_ids),
                doc_ids,
                list(map(len, documents)),
                compress(token_ids),
            ]
            yield record_batch([[value] for value in row], output_schema)
            offset += len(token_ids)

    # The input partition id only breaks ties between duplicate rows, which lets a range boundary fall between them.
    sort_keys = (F.col("doc_id").asc_nulls_last(), "text_hash", "origin")
    df = docs.select(
        *identity_columns(),
        text_bytes().alias("text"),
        F.spark_partition_id().alias("origin"),
    )
    df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    df.mapInArrow(encode_partition, _BLOCKS_SCHEMA).write.options(
        **_UNCOMPRESSED_PARQUET_OPTIONS
    ).parquet(f"{path}/blocks")

    # This has only one row per task that wrote blocks, so the unpartitioned window is cheap.
    part_sizes_df = (
        _read_table(docs.sparkSession, path, "blocks", _BLOCKS_SCHEMA)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("size"))
    )
    part_start = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    part_sizes_df.select("part", part_start.alias("part_start")).write.parquet(
        f"{path}/parts"
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read the token files as one row per document: `doc_id`, its `start` offset in the stream, `n_tokens` and `ids`.

    `ids` holds little-endian unsigned 32-bit integers, including the end id. A corrupt block fails the job.
    """
    output_schema = arrow_schema(_DOCUMENTS_SCHEMA)

    def decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_struct_array():
                block = row.as_py()
                token_ids = decompress(block["ids"])
                offsets = group_offsets(np.array(block["lengths"]))
                if offsets[-1] != len(token_ids):
                    raise ValueError(
                        "a token block does not hold the documents that are listed for it"
                    )
                documents = to_binary_array(
                    token_ids, token_ids.itemsize * np.diff(offsets)
                )
                starts = block["part_start"] + block["offset"] + offsets[:-1]
                yield record_batch(
                    [block["doc_ids"], starts, block["lengths"], documents],
                    output_schema,
                )

    blocks_df = _read_table(spark, path, "blocks", _BLOCKS_SCHEMA)
    parts_df = _read_table(spark, path, "parts", _PARTS_SCHEMA)
    return join_lookup(blocks_df, parts_df, ["part"]).mapInArrow(
        decode_blocks, _DOCUMENTS_SCHEMA
    )


def _read_table(spark: SparkSession, path: str, table: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{path}/{table}")


def _encode_documents(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, end_id: int
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for chunk in chunk_slices(batch["text"]):
            token_ids, counts = encoder(batch["text"][chunk].to_pylist())
            token_ids = np.insert(token_ids, np.cumsum(counts), end_id)
            offsets = group_offsets(counts + 1).tolist()
            for doc_id, start, end in zip(
                batch["doc_id"][chunk].to_pylist(), offsets, offsets[1:]
            ):
                yield doc_id, token_ids[start:end]


def _group_into_blocks(
    documents: Iterator[tuple[int, np.ndarray]], block_ids: int
) -> Iterator[tuple[list, list]]:
    doc_ids, block, num_tokens = [], [], 0
    for doc_id, token_ids in documents:
        doc_ids.append(doc_id)
        block.append(token_ids)
        num_tokens += len(token_ids)
        if num_tokens >= block_ids:
            yield doc_ids, block
            doc_ids, block, num_tokens = [], [], 0
    if block:
        yield doc_ids, block
