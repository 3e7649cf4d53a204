"""Helpers for applying vectorised kernels to a DataFrame's text column in bounded-size chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowtide.llm.arrays import bounded_slices, list_sizes, sum_by_key, value_counts

# Bytes of text per kernel call, sized so that intermediate arrays stay in the CPU cache.
CHUNK_BYTES = 2**20

# Takes UTF-8 texts, plus any extra columns as Arrow arrays, and returns the values of each output column.
Kernel = Callable[..., Sequence[Any]]
# Takes UTF-8 texts and returns integer keys, one per occurrence to count.
KeyExtractor = Callable[[list[bytes]], np.ndarray]


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def identity_columns() -> list[Column]:
    """Return `doc_id` and `text_hash`, which together identify a document even if ids are null or duplicated."""
    return [
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64(text_bytes()).alias("text_hash"),
    ]


def row_key() -> Column:
    """Return the identity columns as a struct, for use as a null-safe join key."""
    return F.struct(*identity_columns())


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with any input column."""
    return f"_{uuid4().hex}"


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def record_batch(columns: Sequence[Any], schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from lists, NumPy arrays or Arrow arrays, casting each to its type in `schema`."""
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def chunk_slices(
    values: pa.Array | pa.ChunkedArray, limit: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Split a text or list column into slices of about `limit` bytes or elements."""
    sizes = (
        list_sizes(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values).to_numpy()
    )
    return bounded_slices(sizes + 1, limit)


def annotate(
    docs: DataFrame,
    kernel: Kernel,
    schema: str,
    *extra_cols: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in `schema`, computed by `kernel` from each row's text and `extra_cols`, without a shuffle."""
    output_schema = arrow_schema(schema)

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from (
                output.to_struct_array()
                for output in _apply_kernel(
                    kernel, batch.flatten(), output_schema, chunk_bytes
                )
            )

    # Mark the UDF as nondeterministic so Spark does not evaluate it again for a filter on its result.
    kernel_udf = F.arrow_udf(compute, StructType.fromDDL(schema)).asNondeterministic()
    result_col = temp_column_name()
    annotated = docs.withColumn(
        result_col, kernel_udf(F.struct(_kernel_input_columns(extra_cols)))
    )
    return annotated.withColumns(
        {name: F.col(result_col)[name] for name in output_schema.names}
    ).drop(result_col)


def flat_map_texts(
    docs: DataFrame,
    kernel: Kernel,
    schema: str,
    *extra_cols: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `kernel` to the texts and `extra_cols`, producing any number of output rows."""
    output_schema = arrow_schema(schema)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _apply_kernel(kernel, batch.columns, output_schema, chunk_bytes)

    return docs.select(_kernel_input_columns(extra_cols)).mapInArrow(compute, schema)


def count_keys_locally(
    texts: pa.Array | pa.ChunkedArray, extract_keys: KeyExtractor
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys extracted from `texts` and the total count of each."""
    keys, counts = zip(
        *(
            value_counts(extract_keys(texts[chunk].to_pylist()))
            for chunk in chunk_slices(texts)
        )
    )
    return sum_by_key(np.concatenate(keys), np.concatenate(counts))


def count_keys(docs: DataFrame, extract_keys: KeyExtractor) -> DataFrame:
    """Return the total `count` of each `key` across all texts, pre-aggregating in each task to avoid hot keys."""
    schema = "key bigint, count bigint"
    output_schema = arrow_schema(schema)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield record_batch(
                count_keys_locally(batch["text"], extract_keys), output_schema
            )

    partial_counts = docs.select(text_bytes().alias("text")).mapInArrow(compute, schema)
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def collect_as_arrays(df: DataFrame) -> list[np.ndarray]:
    """Collect a numeric DataFrame as one NumPy array per column. The caller must bound the row count."""
    return [column.to_numpy() for column in df.toArrow().columns]


def _kernel_input_columns(extra_cols: Sequence[Column]) -> list[Column]:
    return [
        column.alias(f"input_{index}")
        for index, column in enumerate([text_bytes(), *extra_cols])
    ]


def _apply_kernel(
    kernel: Kernel, inputs: list[pa.Array], output_schema: pa.Schema, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    texts, *extra_arrays = inputs
    for chunk in chunk_slices(texts, chunk_bytes):
        yield record_batch(
            kernel(texts[chunk].to_pylist(), *(array[chunk] for array in extra_arrays)),
            output_schema,
        )
