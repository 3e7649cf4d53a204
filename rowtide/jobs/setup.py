"""Jobs that create versioned tables and enable or disable versioning on existing data."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.errors import RowtideError
from rowtide.functions.numbers import to_money
from rowtide.jobs.datasets import (
    CUSTOMERS,
    ENTRY_STATIONS,
    EXPORT_TIME,
    NEW_CUSTOMER_DDL,
    NEW_CUSTOMERS,
    PENDING,
    PRODUCTION,
    STATUS_COLUMN,
    SUPPLIERS,
    WRITE_TIME,
    customers,
    input_part,
    read_input,
)
from rowtide.jobs.results import (
    list_stored_rows,
    resolve_output_path,
    open_output_store,
    publish,
    format_timestamp_columns,
)
from rowtide.operators import adoption, scans, writes
from rowtide.sources.exports import export_all
from rowtide.sources.tables import drop_table, read_table, save_table
from rowtide.table import HISTORY, SIDE, VersionedTable, union_with_label

log = logging.getLogger(__name__)


def workbench_customer_load(
    spark: SparkSession,
    data_dir: str,
    *,
    create: bool = True,
    fill: bool = True,
    remove: bool = False,
    at: str = EXPORT_TIME,
    output: str | None = None,
) -> DataFrame:
    """Create or replace the versioned customer table and bulk-load it from a source with fewer columns.

    Rows that violate the declared schema are written to 'quarantine'. With `remove`, the table is dropped instead.
    """
    if create and remove:
        raise RowtideError("a table cannot be both created and removed")
    store = open_output_store(spark, output)
    empty_table = adoption.create(spark, NEW_CUSTOMER_DDL, NEW_CUSTOMERS)
    if remove:
        drop_table(store)
        return format_timestamp_columns(empty_table.current)

    table = empty_table if create else read_table(store)
    if not fill:
        return format_timestamp_columns(read_table(save_table(table, store)).current)
    loaded_table, rejected_df = writes.insert(
        table, read_input(spark, data_dir, "customer"), at=at
    )
    saved_table = read_table(
        save_table(loaded_table, store, overwrite={"quarantine": rejected_df})
    )
    log.info(
        "loaded %d customers",
        saved_table.current.count() - (0 if create else table.current.count()),
    )
    return format_timestamp_columns(saved_table.current)


def production_line_setup(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str = "2025-10-05 00:00:00",
    output: str | None = None,
) -> DataFrame:
    """Create the versioned production table with one pending item per order."""
    items_df = read_input(spark, data_dir, "orders").select(
        F.col("o_orderkey").alias("production_id"),
        F.col("o_orderdate").cast("date").alias("production_date"),
        (F.col("o_custkey") % ENTRY_STATIONS).alias("production_station_id"),
        F.col("o_custkey").alias("production_employee_id"),
        F.lit(PENDING).alias(STATUS_COLUMN),
    )
    return format_timestamp_columns(
        publish(
            adoption.convert_to_versioned(items_df, PRODUCTION, start), output
        ).current
    )


def supplier_versioning_adoption(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str = "2024-01-01 00:00:00",
    credit_at: str = WRITE_TIME,
    delete_at: str = "2026-11-01 07:00:00",
    output: str | None = None,
) -> DataFrame:
    """Enable versioning on the supplier table, credit low balances, delete the lowest, and return all stored rows."""
    balance = F.col("s_acctbal")
    suppliers_df = read_input(spark, data_dir, "supplier").withColumn(
        "s_acctbal", to_money(balance)
    )
    table = adoption.convert_to_versioned(suppliers_df, SUPPLIERS, start)
    table = writes.update(
        table, {"s_acctbal": balance + 100}, balance < 5000, at=credit_at
    )
    return list_stored_rows(
        publish(writes.delete(table, balance < 2000, at=delete_at), output)
    )


def attach_history_hidden_period(
    spark: SparkSession,
    data_dir: str,
    *,
    history_name: str = HISTORY,
    existing_history: bool = True,
    check_data: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Link the customer table to its history and hide the period columns, so existing readers see the same schema.

    The exported files are linked in place. Their schemas are always compared; `check_data` also validates
    keys and periods, which is unnecessary for data exported from a versioned table.
    """
    history_df = (
        input_part(spark, data_dir, "customer_history") if existing_history else None
    )
    spec = replace(CUSTOMERS, versioning=False, history_name=history_name)
    pair = VersionedTable.of(
        spec, input_part(spark, data_dir, "customer_current"), history_df
    )
    versioned_table = (
        adoption.enable(pair) if check_data else adoption.enable(pair, rules=())
    )
    return scans.all_versions(publish(adoption.hide_period(versioned_table), output))


def replace_key_column(
    spark: SparkSession,
    data_dir: str,
    *,
    key: str = "customer_id",
    discard_history: bool = True,
    output: str | None = None,
) -> DataFrame:
    """Move the customer primary key to a new column, and truncate the history if `discard_history` is set."""
    table = adoption.replace_key(
        customers(spark, data_dir),
        key,
        F.col("c_custkey"),
        discard_history=discard_history,
    )
    return list_stored_rows(publish(table, output))


def detach_versioning(
    spark: SparkSession,
    data_dir: str,
    *,
    keep_period: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Export the customer table as two independent, unversioned tables: `current` and `history`."""
    detached_tables = adoption.detach_history(
        customers(spark, data_dir), keep_period=keep_period
    )
    return format_timestamp_columns(
        union_with_label(
            SIDE,
            export_all(detached_tables._asdict(), resolve_output_path(spark, output)),
        )
    )
