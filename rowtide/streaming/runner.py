"""Write a stream to a store, with one commit per micro-batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rowtide.plans.checkpoints import checkpoint_scope
from rowtide.sources.ingest import stretches
from rowtide.sources.store import Store
from rowtide.sources.tables import CREATED

BatchFunction = Callable[[Store, DataFrame], Store]


def read_inbox(
    spark: SparkSession, inbox_dir: str, schema: StructType | str
) -> DataFrame:
    """Read the Parquet files that arrive in `inbox_dir` as a stream."""
    return spark.readStream.schema(schema).parquet(inbox_dir)


def start(
    stream: DataFrame,
    path: str,
    batch_fn: BatchFunction,
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that applies each micro-batch to the store at `path`, which also holds the stream's checkpoint.

    With a trigger `interval`, such as "1 minute", the query runs until it is stopped. Without one it processes
    the available data and terminates. A recreated table reads the stream from the beginning.
    """

    def commit_batch(batch: DataFrame, _batch_id: int) -> None:
        with checkpoint_scope(batch.sparkSession):
            batch_fn(Store.open(batch.sparkSession, path), batch)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(commit_batch)
        .trigger(**trigger)
    )
    created = Store.open(stream.sparkSession, path).properties.get(CREATED, 0)
    return writer.start(checkpointLocation=f"{path}/_offsets/{created}")


def replay_log(
    log: DataFrame, position_col: str, inbox_dir: str, num_batches: int
) -> Iterator[DataFrame]:
    """Replay a stored log into `inbox_dir` in batches of roughly equal size, to backfill a streaming job.

    Batches are written in `position_col` order. Yields a stream over the directory after each write.
    """
    for batch in stretches(log, position_col, num_batches):
        batch.write.mode("append").parquet(inbox_dir)
        yield read_inbox(log.sparkSession, inbox_dir, log.schema)
