"""Jobs for history maintenance and for exports to downstream systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.instants import months_before
from rowtide.functions.numbers import bytes_to_int, int_to_bytes
from rowtide.jobs.datasets import (
    EXPORT_TIME,
    STATUS_COLUMN,
    WRITE_TIME,
    customers,
    production,
)
from rowtide.jobs.results import (
    list_stored_rows,
    resolve_output_path,
    publish,
    open_or_create_store,
    format_timestamp_columns,
)
from rowtide.operators import maintenance, timelines
from rowtide.sources.exports import export
from rowtide.sources.tables import read_table, save_table
from rowtide.table import HISTORY, union_with_label

ARCHIVE = "archive"


def compact_unchanged_versions(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Compacts customer history by dropping zero-duration versions and merging adjacent versions with equal values."""
    return list_stored_rows(
        publish(maintenance.compact(customers(spark, data_dir)), output)
    )


def restore_to_instant(
    spark: SparkSession,
    data_dir: str,
    *,
    instant: str = "2026-07-01 00:00:00",
    at: str = WRITE_TIME,
    output: str | None = None,
) -> DataFrame:
    """Restores the customer table to a point in time using versioned inserts, updates and deletes.

    If versions overlap at `instant`, the latest is restored and the others go to 'passed_over'.
    """
    table, skipped_df = maintenance.restore(customers(spark, data_dir), instant, at=at)
    return list_stored_rows(publish(table, output, passed_over=skipped_df))


def history_retention_purge(
    spark: SparkSession,
    data_dir: str,
    *,
    now: str = EXPORT_TIME,
    keep_months: int = 6,
    output: str | None = None,
) -> DataFrame:
    """Moves production history older than the retention period to 'archive'.

    History and archive are updated in one commit, and a rerun with the same `output` resumes from that
    commit, so no row is lost or archived twice.
    """
    store = open_or_create_store(
        spark, output, lambda: production(spark, data_dir), link_live=True
    )
    table, expired_df = maintenance.purge(
        read_table(store), months_before(now, keep_months)
    )
    store = save_table(table, store, append={ARCHIVE: expired_df}, link_live=True)
    dfs_by_store = {
        ARCHIVE: store.read(ARCHIVE).select(table.columns),
        HISTORY: read_table(store).history,
    }
    return format_timestamp_columns(union_with_label("store", dfs_by_store))


def change_feed_from_history(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Exports customer history as a change feed of inserts, updates and deletes for downstream CDC consumers."""
    return format_timestamp_columns(
        export(
            timelines.build_change_feed(customers(spark, data_dir)),
            resolve_output_path(spark, output),
        )
    )


def binary_status_export(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Exports the production table with the status encoded as the line's native 4-byte counter, and reads it back."""
    production_df = production(spark, data_dir).current
    exported_df = export(
        production_df.withColumn(STATUS_COLUMN, int_to_bytes(STATUS_COLUMN)),
        resolve_output_path(spark, output),
    )
    return exported_df.select(
        "production_id",
        F.hex(STATUS_COLUMN).alias("status_hex"),
        bytes_to_int(STATUS_COLUMN).alias(STATUS_COLUMN),
    )
