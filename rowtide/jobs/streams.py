"""Streaming jobs. Each processes all available input, and a rerun with the same `output` resumes where it stopped.

A job reads the Parquet files that have arrived in `inbox`. Without an inbox, it backfills by replaying the log
in the data directory in `batches` chunks, stopping and restarting the query after each one.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.jobs.datasets import (
    CUSTOMER_FEED,
    LOCK_SESSION,
    PENDING,
    SCHEMAS,
    STATUS_COLUMN,
    STEP_FEED,
    customers,
    production,
    read_input,
)
from rowtide.jobs.results import (
    list_stored_rows,
    resolve_output_path,
    open_or_create_store,
    format_timestamp_columns,
)
from rowtide.operators import scans
from rowtide.operators.constraints import LATE, NOT_LIVE, NULL_KEY, REASON
from rowtide.operators.feeds import BOUNDARY, CHANGE_TIME, REJECTS
from rowtide.plans.checkpoints import materialize
from rowtide.sources.ingest import applied_through
from rowtide.sources.store import Store
from rowtide.sources.tables import open_table, read_table
from rowtide.streaming.dispatch import Dispatcher, with_call_ids
from rowtide.streaming.lock_events import LockEventCollector
from rowtide.streaming.maintain import start_merge_stream
from rowtide.streaming.monitors import RunSessionizer, ThroughputMonitor
from rowtide.streaming.runner import read_inbox, replay_log, start
from rowtide.table import VersionedTable, union_all

REPLAY_BATCHES = 3
POLL_SECONDS = 0.05
LOG_POSITION_COLUMNS = {
    "customer_feed": "change_id",
    "production_steps": "step_id",
    "event_captures": "capture_id",
}


def stream_maintain_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox: str | None = None,
    batches: int = REPLAY_BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Merges the customer change feed into the live and history tables. Skipped changes go to 'rejects'."""
    path = open_or_create_store(spark, output, lambda: customers(spark, data_dir)).path
    for stream in _iter_input_streams(
        spark, data_dir, "customer_feed", inbox, batches, path
    ):
        start_merge_stream(stream, path, CUSTOMER_FEED).awaitTermination()
    return list_stored_rows(open_table(spark, path))


def stream_closed_versions(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox: str | None = None,
    batches: int = REPLAY_BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Tracks each item's open version and emits it as a history row as soon as the next step closes it."""
    path = open_or_create_store(
        spark, output, lambda: _without_history(production(spark, data_dir))
    ).path
    for stream in _iter_input_streams(
        spark, data_dir, "production_steps", inbox, batches, path
    ):
        start_merge_stream(stream, path, STEP_FEED).awaitTermination()
    return format_timestamp_columns(open_table(spark, path).history)


def stream_late_rejects(
    spark: SparkSession,
    data_dir: str,
    *,
    strict: bool = False,
    inbox: str | None = None,
    batches: int = REPLAY_BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Routes steps that are invalid or out of order for their item to 'rejects'. With `strict`, they fail the batch."""
    path = open_or_create_store(
        spark, output, lambda: _without_history(production(spark, data_dir).selecting())
    ).path
    for stream in _iter_input_streams(
        spark, data_dir, "production_steps", inbox, batches, path
    ):
        start_merge_stream(
            stream,
            path,
            STEP_FEED,
            fail_on=(NULL_KEY, NOT_LIVE, LATE) if strict else (),
        ).awaitTermination()
    rejects = (
        Store.open(spark, path)
        .read(REJECTS)
        .withColumnRenamed(CHANGE_TIME, "step_time")
    )
    return format_timestamp_columns(
        rejects.select("step_id", "production_id", "step_time", REASON, BOUNDARY)
    )


def production_line_dispatch(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox: str | None = None,
    batches: int = REPLAY_BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Runs the production line as a work queue: each worker call claims a distinct pending item and advances it.

    Steps are grouped into calls by worker and `production_id`, which is only a label here. Returns the live rows
    and the versions closed by the steps. Each row's `call_id` is the first step of the call that claimed its item.
    """
    path = open_or_create_store(
        spark, output, lambda: _without_history(production(spark, data_dir))
    ).path
    dispatcher = Dispatcher(
        STEP_FEED, ("production_id", "worker"), F.col(STATUS_COLUMN) == PENDING
    )
    for stream in _iter_input_streams(
        spark, data_dir, "production_steps", inbox, batches, path
    ):
        start(stream, path, dispatcher).awaitTermination()
    store = Store.open(spark, path)
    return with_call_ids(list_stored_rows(read_table(store)), store)


def stream_lock_event_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    session: str = LOCK_SESSION,
    inbox: str | None = None,
    batches: int = REPLAY_BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Ingests and deduplicates lock events from overlapping buffer captures."""
    collector = LockEventCollector(session)
    path = resolve_output_path(spark, output)
    for stream in _iter_input_streams(
        spark, data_dir, "event_captures", inbox, batches, path
    ):
        start(stream, path, collector).awaitTermination()
    return collector.read(Store.open(spark, path))


def stream_step_throughput(
    spark: SparkSession,
    data_dir: str,
    *,
    slot_minutes: int = 5,
    inbox: str | None = None,
    batches: int = REPLAY_BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Counts steps per worker in tumbling event-time windows. Late steps always update their window."""
    monitor = ThroughputMonitor("step_id", "stepped_at", "worker", slot_minutes)
    path = resolve_output_path(spark, output)
    for stream in _iter_input_streams(
        spark, data_dir, "production_steps", inbox, batches, path
    ):
        start(stream, path, monitor).awaitTermination()
    return monitor.read(Store.open(spark, path)).selectExpr(
        "slot_start",
        "worker",
        "row_count AS step_count",
        "first_time AS first_step",
        "last_time AS last_step",
    )


def stream_production_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    max_pause_seconds: int = 300,
    inbox: str | None = None,
    batches: int = REPLAY_BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Sessionizes each item's steps into uninterrupted runs to show where processing paused."""
    sessionizer = RunSessionizer(
        "step_id", "stepped_at", "production_id", max_pause_seconds
    )
    path = resolve_output_path(spark, output)
    for stream in _iter_input_streams(
        spark, data_dir, "production_steps", inbox, batches, path
    ):
        start(stream, path, sessionizer).awaitTermination()
    return sessionizer.read(Store.open(spark, path)).selectExpr(
        "production_id",
        "first_time AS run_start",
        "last_time AS run_end",
        "row_count AS step_count",
    )


def reads_during_updates(
    spark: SparkSession,
    data_dir: str,
    *,
    first: str = "2026-11-02 00:00:00",
    last: str = "2026-11-05 00:00:00",
    inbox: str | None = None,
    batches: int = REPLAY_BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Runs temporal queries on the production table while the step stream is updating it.

    A reader polls the store concurrently with the writer and runs the temporal scans on each new commit it
    finds. Every result row is tagged with its `commit` and the feed position applied as of that commit. Reads
    are snapshot-isolated: each reflects exactly that prefix of the feed and never includes a partial batch.
    """
    path = open_or_create_store(spark, output, lambda: production(spark, data_dir)).path
    results_by_version = {}
    for stream in _iter_input_streams(
        spark, data_dir, "production_steps", inbox, batches, path
    ):
        query = start_merge_stream(stream, path, STEP_FEED)
        finished = False
        try:
            while not finished:
                finished = query.awaitTermination(POLL_SECONDS)
                store = Store.open(spark, path)
                if store.version not in results_by_version:
                    results_by_version[store.version] = materialize(
                        _run_time_scans(store, first, last)
                    )
        finally:
            query.stop()
    return format_timestamp_columns(union_all(results_by_version.values()))


def _iter_input_streams(
    spark: SparkSession,
    data_dir: str,
    log: str,
    inbox: str | None,
    batches: int,
    path: str,
) -> Iterator[DataFrame]:
    """Yields the log's streaming DataFrame: once for an inbox, or once per replayed chunk for a backfill."""
    if inbox is not None:
        yield read_inbox(spark, inbox, SCHEMAS[log])
    else:
        yield from replay_log(
            read_input(spark, data_dir, log),
            LOG_POSITION_COLUMNS[log],
            f"{path}/inbox",
            batches,
        )


def _without_history(table: VersionedTable) -> VersionedTable:
    return VersionedTable.of(table.spec, table.live)


def _run_time_scans(store: Store, first: str, last: str) -> DataFrame:
    versions_df = scans.label_versions_by_scan(
        read_table(store), first, last, ("as_of", "from_to", "contained_in")
    )
    feed_position = F.lit(applied_through(store, STEP_FEED)).cast("bigint")
    return versions_df.select(
        F.lit(store.version).alias("commit"),
        feed_position.alias("applied_through"),
        "*",
    )
