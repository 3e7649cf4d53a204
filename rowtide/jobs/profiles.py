"""Jobs that profile history tables: their size, their location, and the keys that drive their growth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.text import quote_name
from rowtide.jobs.datasets import (
    CURRENT_TABLE_TYPE,
    PENDING,
    STATUS_COLUMN,
    customers,
    legacy,
    production,
    read_input,
)
from rowtide.jobs.results import format_timestamp_columns
from rowtide.operators import profile, sketches
from rowtide.plans.graphs import traverse_links
from rowtide.table import union_with_label

LIFETIME_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def change_counts(
    spark: SparkSession, data_dir: str, *, min_rows: int = 2
) -> DataFrame:
    """Rank production items with at least `min_rows` history rows by row count, including their last change."""
    return format_timestamp_columns(
        profile.rank_keys_by_change_count(production(spark, data_dir), min_rows)
    )


def table_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the current and history sizes of each versioned table, and its monthly history growth."""
    tables = {
        "customer": customers(spark, data_dir),
        "production": production(spark, data_dir),
    }
    return union_with_label(
        "pair",
        {name: profile.profile_table_size(table) for name, table in tables.items()},
    )


def history_table_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traverse the catalog links from each versioned table to all of its direct and indirect history tables."""
    catalog_df = read_input(spark, data_dir, "db_objects")
    reachable_df = traverse_links(
        catalog_df,
        F.col("temporal_type") == CURRENT_TABLE_TYPE,
        "object_id",
        "history_table_id",
    )
    table_name = F.concat_ws(".", quote_name("schema_name"), quote_name("object_name"))
    return reachable_df.select(
        "root_id", "object_id", "depth", table_name.alias("table_name"), "temporal_type"
    )


def approx_changed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct customers that changed per month, per year and overall."""
    return sketches.estimate_changed_keys(customers(spark, data_dir)).withColumnRenamed(
        "approx_keys", "approx_customers"
    )


def approx_version_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly quantiles of how long a started item's version is valid before the next step supersedes it."""
    return sketches.estimate_version_lifetimes(
        production(spark, data_dir), F.col(STATUS_COLUMN) > PENDING, LIFETIME_QUANTILES
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.015
) -> DataFrame:
    """Find the hot keys (heavy hitters) in each history table without computing an exact count for every key."""
    tables = {
        "production_history": production(spark, data_dir),
        "customer_history": customers(spark, data_dir),
        "legacy_history": legacy(spark, data_dir),
    }
    hot_keys = {
        name: sketches.find_hot_keys(table.history, *table.spec.keys, min_share)
        for name, table in tables.items()
    }
    return union_with_label("table_name", hot_keys)
