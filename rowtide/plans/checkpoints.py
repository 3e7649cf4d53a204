"""Truncate lineage by checkpointing DataFrames to shared storage, where they survive executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import NamedTuple
from uuid import uuid4

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from rowtide.errors import RowtideError
from rowtide.files import HadoopDirectory
from rowtide.parts import SavedPart

CHECKPOINT_DIR = "spark.checkpoint.dir"

_scoped_checkpoint_dir: ContextVar[str | None] = ContextVar(
    "scope_folder", default=None
)


class CountedDataFrame(NamedTuple):
    rows: DataFrame
    row_count: int


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A path that nothing uses yet, in the folder that `spark.checkpoint.dir` names."""
    return f"{_get_checkpoint_dir(spark)}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to Parquet and read them back, so they are computed only once.

    Unlike caching, this allows column pruning in later reads and gives Spark accurate size statistics.
    """
    scoped_dir = _scoped_checkpoint_dir.get()
    path = (
        f"{scoped_dir}/rows-{uuid4().hex}"
        if scoped_dir
        else new_scratch_path(rows.sparkSession, "rows")
    )
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_count(rows: DataFrame) -> CountedDataFrame:
    """Like `materialize`, but also return the row count, which comes from the Parquet footers without a scan."""
    materialized = materialize(rows)
    return CountedDataFrame(materialized, materialized.count())


def materialize_by(rows: DataFrame, column: str) -> SavedPart:
    """Like `materialize`, but partition by `column` so that each partition can be read on its own."""
    spark = rows.sparkSession
    path = f"{_scoped_checkpoint_dir.get() or _get_checkpoint_dir(spark)}/rows-{uuid4().hex}"
    rows.write.parquet(path, partitionBy=column)
    partitions, _ = SavedPart(
        spark, rows.schema.toNullable(), (path,), (column,)
    ).split(lambda _: True)
    return partitions


@contextmanager
def checkpoint_scope(spark: SparkSession) -> Iterator[None]:
    """Write the checkpoints created inside the block to a temporary directory that is deleted on exit."""
    with HadoopDirectory(
        spark, _get_checkpoint_dir(spark)
    ).temporary_subfolder() as temp_dir:
        token = _scoped_checkpoint_dir.set(temp_dir)
        try:
            yield
        finally:
            _scoped_checkpoint_dir.reset(token)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local mode falls back to Spark's temp directory, deleted on shutdown."""
    context = spark.sparkContext
    base_dir = spark.conf.get(CHECKPOINT_DIR, None) or context.getCheckpointDir()
    if not base_dir:
        if context.master.split("[")[0] != "local":
            raise RowtideError(
                f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
            )
        base_dir = SparkFiles.getRootDirectory()
    return f"{base_dir.rstrip('/')}/rowtide"
