"""Reports built on the customer history and change feed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rowtide.jobs.datasets import CUSTOMER_FEED, customers, read_input, role_policy
from rowtide.jobs.results import format_timestamp_columns
from rowtide.operators import activity, aggregates, timelines


def timeline_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in each customer's history between a delete and a later reinsert."""
    return format_timestamp_columns(timelines.find_gaps(customers(spark, data_dir)))


def snapshot_difference(
    spark: SparkSession,
    data_dir: str,
    *,
    before: str = "2026-01-01 00:00:00",
    after: str = "2026-07-01 00:00:00",
) -> DataFrame:
    """Compare customer snapshots at two timestamps and return the rows that appear in only one of them."""
    return timelines.diff_snapshots(customers(spark, data_dir), before, after)


def column_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a column-level change log from customer versions, with change times and old and new values."""
    return format_timestamp_columns(
        timelines.find_column_changes(customers(spark, data_dir))
    )


def month_start_balances(
    spark: SparkSession,
    data_dir: str,
    *,
    first: str = "2024-01-01",
    last: str = "2026-11-01",
) -> DataFrame:
    """Compute the account count and total balance per market segment as of the start of each month."""
    date_range = date.fromisoformat(first), date.fromisoformat(last)
    totals_df = aggregates.compute_month_start_totals(
        customers(spark, data_dir), *date_range, ["c_mktsegment"], "c_acctbal"
    )
    return totals_df.withColumnsRenamed(
        {"row_count": "accounts", "total": "total_balance"}
    )


def time_weighted_balance(
    spark: SparkSession,
    data_dir: str,
    *,
    first: str = "2025-01-01 00:00:00",
    last: str = "2026-01-01 00:00:00",
) -> DataFrame:
    """Compute each customer's average balance over a time range, weighted by how long each version was valid."""
    balances_df = aggregates.compute_time_weighted_average(
        customers(spark, data_dir), "c_acctbal", first, last
    )
    return balances_df.withColumnsRenamed(
        {"average": "avg_balance", "minimum": "min_balance", "maximum": "max_balance"}
    )


def changes_by_login(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes per login and day, including how often a login wrote a role that it is not a member of."""
    return activity.summarize_daily_activity(
        _load_audited_feed(spark, data_dir)
    ).withColumnRenamed("keys", "customers")


def unusual_login_activity(
    spark: SparkSession, data_dir: str, *, max_probability: float = 1e-4
) -> DataFrame:
    """Model each login's baseline activity and flag anomalous transactions for audit."""
    return format_timestamp_columns(
        activity.find_anomalous_transactions(
            _load_audited_feed(spark, data_dir), max_probability
        )
    )


def _load_audited_feed(spark: SparkSession, data_dir: str) -> activity.AuditedLog:
    changes_df = read_input(spark, data_dir, "customer_feed")
    policy = role_policy(spark, data_dir)
    return activity.AuditedLog(
        changes_df,
        CUSTOMER_FEED,
        policy,
        key="c_custkey",
        transaction="txn_id",
        login="login_name",
    )
