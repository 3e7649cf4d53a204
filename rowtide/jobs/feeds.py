"""Change data capture (CDC) jobs that apply change feeds to versioned tables."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.instants import seconds_between, to_datetime
from rowtide.functions.numbers import MONEY, to_money
from rowtide.jobs.datasets import (
    ACTOR_COLUMN,
    CUSTOMER_DDL,
    CUSTOMER_FEED,
    CUSTOMERS,
    STEP_FEED,
    customers,
    production,
    read_input,
)
from rowtide.jobs.results import (
    list_stored_rows,
    open_output_store,
    open_or_create_store,
    format_timestamp_columns,
)
from rowtide.operators import (
    adoption,
    corrections,
    lineage,
    scans,
    stamps,
    transactions,
)
from rowtide.operators.constraints import LATE, REASON
from rowtide.operators.feeds import (
    BOUNDARY,
    CHANGE_TIME,
    ChangeFeed,
    require_no_rejects,
)
from rowtide.sources.ingest import ingest, ingest_in_batches, rebuild
from rowtide.sources.store import Store
from rowtide.sources.tables import CREATED, read_table, save_table
from rowtide.table import TableSpec


def segment_balances_as_of(
    spark: SparkSession, data_dir: str, *, instant: str = "2026-11-04 00:00:00"
) -> DataFrame:
    """Merge the raw feed and return the account count and total balance per market segment as of `instant`."""
    table = customers(spark, data_dir).selecting(
        "c_nationkey", "c_mktsegment", "c_acctbal"
    )
    changes_df = read_input(spark, data_dir, "customer_feed").select(
        "change_id", "txn_begin", "op", *table.data_columns
    )
    snapshot_df = CUSTOMER_FEED.merge(table, changes_df).read(
        partial(scans.as_of, instant=instant)
    )
    by_segment = snapshot_df.groupBy("c_mktsegment")
    return by_segment.agg(
        F.count("*").alias("accounts"), F.sum("c_acctbal").alias("total_balance")
    )


def customer_feed_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    feed: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Merge inserts, updates and deletes into the customer table, writing invalid and late changes to 'rejects'.

    Rerunning with the same `output` resumes where the previous run stopped.
    """
    store = open_or_create_store(spark, output, lambda: customers(spark, data_dir))
    return list_stored_rows(
        read_table(
            ingest(
                store, read_input(spark, data_dir, "customer_feed", feed), CUSTOMER_FEED
            )
        )
    )


def small_batch_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = 50,
    feed: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Merge the customer feed in micro-batches, committing each separately and recording it in 'batch_report'.

    Rerunning with the same `output` resumes where the previous run stopped.
    """
    store = open_or_create_store(spark, output, lambda: customers(spark, data_dir))
    changes_df = read_input(spark, data_dir, "customer_feed", feed)
    return list_stored_rows(
        read_table(
            ingest_in_batches(store, changes_df, CUSTOMER_FEED, batches, report=True)
        )
    )


def feed_merge_with_actor(
    spark: SparkSession,
    data_dir: str,
    *,
    feed: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Add an audit column to the customer table and merge the feed, recording the login that made each update."""
    store = open_or_create_store(spark, output, lambda: customers(spark, data_dir))
    if not (table := read_table(store)).find_column(ACTOR_COLUMN):
        store = save_table(stamps.add_actor_column(table, ACTOR_COLUMN), store)
    actor = F.coalesce(
        F.when(F.col("op") == "update", F.col("login_name")),
        F.lit(stamps.UNKNOWN_ACTOR),
    )
    changes_df = read_input(spark, data_dir, "customer_feed", feed).withColumn(
        ACTOR_COLUMN, actor
    )
    return list_stored_rows(read_table(ingest(store, changes_df, CUSTOMER_FEED)))


def production_steps_apply(
    spark: SparkSession,
    data_dir: str,
    *,
    feed: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Apply the full step feed to the production table, writing invalid and late steps to 'rejects'.

    Rerunning with the same `output` resumes where the previous run stopped.
    """
    store = open_or_create_store(spark, output, lambda: production(spark, data_dir))
    return list_stored_rows(
        read_table(
            ingest(
                store, read_input(spark, data_dir, "production_steps", feed), STEP_FEED
            )
        )
    )


def history_rebuild_from_feed(
    spark: SparkSession,
    data_dir: str,
    *,
    precision: str = "day",
    feed: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Rebuild the versioned customer table from the feed alone, applying late changes in event-time order."""
    empty_table = adoption.create(
        spark, CUSTOMER_DDL, replace(CUSTOMERS, precision=precision)
    )
    changes_df = read_input(spark, data_dir, "customer_feed", feed)
    return list_stored_rows(
        read_table(
            rebuild(
                open_output_store(spark, output), empty_table, changes_df, CUSTOMER_FEED
            )
        )
    )


def account_values_from_events(
    spark: SparkSession, data_dir: str, *, instant: str = "2024-01-15 00:00:00"
) -> DataFrame:
    """Replay user events as a change feed and return the account count and total value per segment as of `instant`.

    Events without a timestamp are ignored. An 'error' event deletes the account, and any other event upserts
    its value. Event IDs are not unique, so the whole event struct is used as the sequence key.
    """
    events_df = read_input(spark, data_dir, "events").where(F.col("ts").isNotNull())
    changes_df = events_df.select(
        F.struct("event_id", "ts", "event_type", "value").alias("event"),
        "ts",
        F.when(F.col("event_type") == "error", "delete")
        .otherwise("upsert")
        .alias("op"),
        F.col("user_id").alias("c_custkey"),
        to_money("value").alias("value"),
    )
    empty_table = adoption.create(
        spark, f"c_custkey bigint, value {MONEY}", TableSpec(keys=("c_custkey",))
    )
    accounts_df = (
        ChangeFeed("event", "ts")
        .rebuild(empty_table, changes_df)
        .read(partial(scans.as_of, instant=instant))
    )
    by_segment = accounts_df.join(
        read_input(spark, data_dir, "customer"), "c_custkey"
    ).groupBy("c_mktsegment")
    return by_segment.agg(
        F.count("*").alias("accounts"), F.sum("value").alias("total_value")
    )


def late_writer_rejects(
    spark: SparkSession,
    data_dir: str,
    *,
    strict: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Find changes from long-running transactions that arrive after a newer transaction modified the same customer.

    Late changes are written to 'late_rejects'. In `strict` mode, any late change fails the job instead.
    """
    rejects_df = CUSTOMER_FEED.rejects(
        customers(spark, data_dir), read_input(spark, data_dir, "customer_feed")
    )
    if strict:
        require_no_rejects(rejects_df, [LATE])
    store = open_output_store(spark, output).commit(
        overwrite={"late_rejects": rejects_df.where(F.col(REASON) == LATE)}
    )
    late_df = store.read("late_rejects")
    seconds_late = seconds_between(CHANGE_TIME, BOUNDARY).alias("seconds_late")
    return format_timestamp_columns(
        late_df.select(
            "change_id", "txn_id", "c_custkey", CHANGE_TIME, BOUNDARY, seconds_late
        )
    )


def transaction_rollback_replay(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Determine which transactions commit when a single late write rolls back its entire transaction.

    All changes from rolled-back transactions are written to 'rollback_rejects'.
    """
    changes_df = read_input(spark, data_dir, "customer_feed")
    outcomes = transactions.resolve_transactions(
        customers(spark, data_dir), changes_df, CUSTOMER_FEED, "txn_id"
    )
    open_output_store(spark, output).commit(
        overwrite={"rollback_rejects": outcomes.rejects}
    )
    return format_timestamp_columns(outcomes.transactions)


def snapshot_restatements(
    spark: SparkSession, data_dir: str, *, first_day: str = "2026-11-01", days: int = 7
) -> DataFrame:
    """Find customers whose daily snapshot was changed by a long-running transaction after it was published.

    Each snapshot is as of midnight UTC and is published just before the first accepted change with a later timestamp.
    """
    snapshot_times = [
        to_datetime(first_day, "day") + timedelta(days=day) for day in range(days)
    ]
    changes_df = read_input(spark, data_dir, "customer_feed")
    return corrections.find_restatements(
        customers(spark, data_dir), changes_df, CUSTOMER_FEED, snapshot_times
    ).select(
        F.col("instant").cast("date").alias("snapshot_date"),
        "c_custkey",
        "kind",
        "change.txn_id",
        F.col("published.c_acctbal").alias("published_balance"),
        F.col("final.c_acctbal").alias("final_balance"),
    )


def undo_login_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    login: str = "svc_billing",
    at: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Merge the customer feed and revert the changes made by `login`, except where another login made later changes.

    The undo is timestamped `at`, which defaults to one second after the feed's last change. Return each customer
    changed by `login` with its outcome (also written to 'undo_outcomes') and its current row after the undo. If the
    table at `output` has already ingested some or all of the feed, the job resumes from there.
    """
    changes_df = read_input(spark, data_dir, "customer_feed")
    store = ingest(
        open_or_create_store(spark, output, lambda: customers(spark, data_dir)),
        changes_df,
        CUSTOMER_FEED,
    )
    initial_table = read_table(Store.open(spark, store.path, store.properties[CREATED]))
    should_undo = F.col("login_name") == login
    table, outcomes_df = corrections.undo_changes(
        read_table(store), initial_table, changes_df, CUSTOMER_FEED, should_undo, at=at
    )
    table = read_table(
        save_table(table, store, overwrite={"undo_outcomes": outcomes_df})
    )
    current_df = scans.filter_by_keys(table, outcomes_df).current.drop(table.spec.end)
    return format_timestamp_columns(outcomes_df.join(current_df, "c_custkey", "left"))


def long_running_transactions(
    spark: SparkSession, data_dir: str, *, min_seconds: int = 60
) -> DataFrame:
    """Find transactions that stayed open while much newer ones committed, which is the cause of late writes."""
    changes_df = read_input(spark, data_dir, "customer_feed")
    durations_df = transactions.estimate_open_durations(
        changes_df, CUSTOMER_FEED, "txn_id"
    )
    return format_timestamp_columns(
        durations_df.where(F.col("open_seconds") >= min_seconds)
    )


def key_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every key each customer has had by following chains of key changes."""
    changes_df = read_input(spark, data_dir, "customer_feed")
    lineages_df = lineage.compute_key_lineages(
        changes_df, "prev_custkey", "c_custkey", "change_id"
    )
    return lineages_df.withColumnRenamed("latest_key", "latest_custkey")


def lineage_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed and add a lineage ID to every customer version, so timelines can be traced across key changes."""
    changes_df = read_input(spark, data_dir, "customer_feed")
    table = customers(spark, data_dir)
    merged_df = CUSTOMER_FEED.merge(table, changes_df).read(
        lambda merged: scans.all_versions(merged, *merged.columns)
    )
    versions_df = lineage.add_lineage_id(
        merged_df, changes_df, "prev_custkey", "c_custkey"
    )
    return format_timestamp_columns(
        versions_df.select(
            "lineage_id", "c_custkey", "c_name", "c_acctbal", *table.spec.period
        )
    )
