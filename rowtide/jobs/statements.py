"""Batch DML jobs on versioned tables. Each job commits the live and history tables atomically."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.instants import to_datetime
from rowtide.jobs.datasets import (
    ACTOR_COLUMN,
    CLERK,
    FEED_END,
    FINISHED,
    PENDING,
    STATUS_COLUMN,
    WRITE_TIME,
    advance_item,
    customers,
    is_in_progress,
    is_overdrawn,
    production,
    read_input,
)
from rowtide.jobs.results import (
    list_stored_rows,
    open_output_store,
    publish,
    format_timestamp_columns,
)
from rowtide.operators import profile, scans, stamps, writes
from rowtide.plans.checkpoints import materialize
from rowtide.sources.tables import save_table, stage_table
from rowtide.table import VersionedTable


def insert_new_keys(
    spark: SparkSession, data_dir: str, *, at: str = FEED_END, output: str | None = None
) -> DataFrame:
    """Inserts the feed's new customers in one batch. Invalid, duplicate and already live keys go to 'refused'."""
    table = customers(spark, data_dir)
    inserts = read_input(spark, data_dir, "customer_feed").where(
        F.col("op") == "insert"
    )
    batch = inserts.select("change_id", *table.data_columns).distinct()
    updated_table, rejected_df = writes.insert(
        table, batch, at=at, priority="change_id"
    )
    return format_timestamp_columns(
        publish(updated_table, output, refused=rejected_df).current
    )


def update_where(
    spark: SparkSession,
    data_dir: str,
    *,
    ordered_before: str = "2025-07-01",
    at: str = WRITE_TIME,
    output: str | None = None,
) -> DataFrame:
    """Advances every in-progress item ordered before the given date by one step."""
    is_overdue = is_in_progress() & (
        F.col("production_date") < F.lit(ordered_before).cast("date")
    )
    return list_stored_rows(
        publish(
            writes.update(
                production(spark, data_dir), advance_item(1), is_overdue, at=at
            ),
            output,
        )
    )


def update_from_source(
    spark: SparkSession, data_dir: str, *, at: str = FEED_END, output: str | None = None
) -> DataFrame:
    """Updates each live customer's address, phone and email from its latest update in the change feed."""
    columns = ("c_address", "c_phone", "c_email")
    updates = read_input(spark, data_dir, "customer_feed").where(
        F.col("op") == "update"
    )
    latest = updates.groupBy("c_custkey").agg(
        F.max_by(F.struct(*columns), "change_id").alias("latest")
    )
    assignments = {name: writes.source_column(name) for name in columns}
    table = writes.update_from(
        customers(spark, data_dir),
        latest.select("c_custkey", "latest.*"),
        assignments,
        at=at,
    )
    return list_stored_rows(publish(table, output))


def update_random_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    sample_size: int = 10,
    seed: int = 42,
    comment: str = "picked for audit",
    at: str = WRITE_TIME,
    output: str | None = None,
) -> DataFrame:
    """Sets the comment on a reproducible random sample of exactly `sample_size` customers."""
    table = customers(spark, data_dir)
    sample = profile.sample_keys(table.current, table.spec.keys, sample_size, seed)
    return list_stored_rows(
        publish(
            writes.update_from(table, sample, {"c_comment": comment}, at=at), output
        )
    )


def delete_where(
    spark: SparkSession,
    data_dir: str,
    *,
    at: str = WRITE_TIME,
    output: str | None = None,
) -> DataFrame:
    """Deletes finished items from the production table. They remain queryable in history."""
    return list_stored_rows(
        publish(
            writes.delete(
                production(spark, data_dir), F.col(STATUS_COLUMN) >= FINISHED, at=at
            ),
            output,
        )
    )


def claim_pending_items(
    spark: SparkSession,
    data_dir: str,
    *,
    workers: int = 50,
    at: str = WRITE_TIME,
    output: str | None = None,
) -> DataFrame:
    """Assigns each worker a distinct pending item and starts it. Returns the live rows and the superseded versions."""
    store = open_output_store(spark, output)
    claimed = writes.claim_pending_rows(
        production(spark, data_dir),
        F.col(STATUS_COLUMN) == PENDING,
        workers,
        advance_item(1),
        at=at,
    )
    table = stage_table(claimed, store, link_history=True)
    save_table(table, store, link_history=True)
    return list_stored_rows(VersionedTable.of(table.spec, table.live, table.past[-1]))


def transaction_update_then_delete(
    spark: SparkSession,
    data_dir: str,
    *,
    at: str = WRITE_TIME,
    output: str | None = None,
) -> DataFrame:
    """Flags low-balance customers as closing and deletes overdrawn ones, in one transaction with one timestamp."""
    statements = [
        partial(
            writes.update,
            assignments={"c_comment": "closing"},
            where=F.col("c_acctbal") < 1000,
        ),
        partial(writes.delete, where=is_overdrawn()),
    ]
    table = publish(
        writes.transaction(customers(spark, data_dir), statements, at=at), output
    )
    return format_timestamp_columns(
        scans.get_stored_rows(table).withColumn("visible", scans.is_visible(table.spec))
    )


def key_change_round_trip(
    spark: SparkSession,
    data_dir: str,
    *,
    segment: str = "HOUSEHOLD",
    offset: int = 100_000,
    at: str = WRITE_TIME,
    output: str | None = None,
) -> DataFrame:
    """Rekeys a segment's customers, reverts the keys, then deletes and reinserts the rows, at one-hour intervals.

    Customers whose new key is already in use are left unchanged and written to 'blocked'.
    """
    key = F.col("c_custkey")
    should_rekey = F.col("moves")
    in_segment = F.col("c_mktsegment") == segment
    rekeyed_at, reverted_at, deleted_at, reinserted_at = (
        to_datetime(at) + timedelta(hours=hours) for hours in range(4)
    )

    table = writes.flag_available_keys(
        customers(spark, data_dir), "free", {"c_custkey": key + offset}
    )
    table = writes.flag_rows(table, "moves", in_segment & F.col("free"))
    snapshot_df = materialize(table.live.rows)

    table = writes.change_key(
        table.advanced(snapshot_df),
        {"c_custkey": key + offset},
        should_rekey,
        at=rekeyed_at,
    )
    table = writes.change_key(
        table, {"c_custkey": key - offset}, should_rekey, at=reverted_at
    )
    table = writes.delete(table, should_rekey, at=deleted_at)
    table, _ = writes.insert(
        table, snapshot_df.where(should_rekey).drop("c_email"), at=reinserted_at
    )
    return list_stored_rows(
        publish(
            table,
            output,
            blocked=snapshot_df.where(in_segment & ~should_rekey).select(table.columns),
        )
    )


def audit_stamp_after_update(
    spark: SparkSession,
    data_dir: str,
    *,
    login: str = CLERK,
    at: str = WRITE_TIME,
    output: str | None = None,
) -> DataFrame:
    """Flags overdrawn customers, then records the login in a follow-up update, as an audit trigger would."""
    table = stamps.add_actor_column(customers(spark, data_dir), ACTOR_COLUMN)
    assignments = {"c_comment": "overdrawn"}
    table = stamps.update_then_stamp(
        table, assignments, is_overdrawn(), at=at, actor=login, column=ACTOR_COLUMN
    )
    return list_stored_rows(publish(table, output))


def audit_stamp_through_view(
    spark: SparkSession,
    data_dir: str,
    *,
    login: str = CLERK,
    at: str = WRITE_TIME,
    output: str | None = None,
) -> DataFrame:
    """Flags overdrawn customers through the `live_customers` view, which writes the values and login in one update."""
    table = stamps.add_actor_column(customers(spark, data_dir), ACTOR_COLUMN)
    view = stamps.AuditedView(table, "live_customers", ACTOR_COLUMN)
    view.update({"c_comment": "overdrawn"}, is_overdrawn(), at=at, actor=login)
    return list_stored_rows(publish(view.table, output))
