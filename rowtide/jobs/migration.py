"""Jobs that validate and repair tables before versioning is enabled."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.jobs.datasets import (
    EXPORT_TIME,
    WRITE_TIME,
    customers,
    input_part,
    legacy,
    is_overdrawn,
    production,
)
from rowtide.jobs.results import (
    try_steps,
    list_stored_rows,
    resolve_output_path,
    open_output_store,
    publish,
    format_timestamp_columns,
)
from rowtide.operators import adoption, consistency, repair, writes
from rowtide.plans.parallel import run_concurrently
from rowtide.sources.tables import read_table, save_table, stage_table
from rowtide.table import union_with_label

log = logging.getLogger(__name__)

IMPORT_ROW_COLUMN = "import_row"
REPORTED_RULES = ("columns", "key", "period", "overlap")


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null and duplicate IDs that prevent adding a primary key to the legacy customer table."""
    table = legacy(spark, data_dir)
    return consistency.find_key_violations(table.current, table.spec.keys)


def versioning_preconditions(
    spark: SparkSession,
    data_dir: str,
    *,
    now: str = EXPORT_TIME,
    output: str | None = None,
) -> DataFrame:
    """Validate each current/history table pair, and publish those that pass as versioned tables in subdirectories."""
    pairs = {
        "customer": customers(spark, data_dir),
        "production": production(spark, data_dir),
        "legacy": legacy(spark, data_dir),
    }
    checks = {
        name: partial(consistency.link_report, pair, now, REPORTED_RULES)
        for name, pair in pairs.items()
    }
    results_df = union_with_label("pair", run_concurrently(spark, checks))
    output_path = resolve_output_path(spark, output)
    report_df = (
        open_output_store(spark, output_path)
        .commit(overwrite={"report": results_df.hint("rebalance")})
        .read("report")
    )

    failed_pairs = {row.pair for row in report_df.where(~F.col("passed")).collect()}
    for name, pair in pairs.items():
        if name not in failed_pairs:
            publish(adoption.enable(pair, rules=()), f"{output_path}/{name}")
        elif mismatched_columns := consistency.find_mismatched_columns(pair):
            log.warning(
                "the sides of pair %s differ in columns: %s",
                name,
                ", ".join(mismatched_columns),
            )
    return report_df


def history_consistency_check(
    spark: SparkSession, data_dir: str, *, now: str = EXPORT_TIME
) -> DataFrame:
    """Return every legacy history row that would prevent enabling versioning, with the reason."""
    return consistency.find_history_violations(
        legacy(spark, data_dir), now, IMPORT_ROW_COLUMN
    )


def history_stitch_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the effect on each legacy history row of dropping inconsistent periods and making the rest contiguous."""
    table = legacy(spark, data_dir)
    periods_df = table.history.select(
        IMPORT_ROW_COLUMN, *table.spec.keys, *table.spec.period
    )
    preview_df = repair.preview_stitch(periods_df, table.spec, IMPORT_ROW_COLUMN)
    return format_timestamp_columns(
        preview_df.withColumnRenamed(repair.NEW_END, "new_valid_to")
    )


def live_start_alignment(
    spark: SparkSession, data_dir: str, *, now: str = EXPORT_TIME
) -> DataFrame:
    """Preview the start time of each current legacy row after aligning it with the end of its repaired history."""
    table = legacy(spark, data_dir)
    current_df = table.current.select(
        *table.spec.keys,
        F.col("valid_from").alias("old_valid_from"),
        *table.spec.period,
    )
    repaired_table = table.refilled(
        current_df,
        repair.repair_history(table.history, table.spec, now, IMPORT_ROW_COLUMN),
    )
    return format_timestamp_columns(
        repair.align_current(repaired_table).current.drop("valid_to")
    )


def link_mismatched_history(
    spark: SparkSession,
    data_dir: str,
    *,
    history: str | None = None,
    at: str = WRITE_TIME,
    output: str | None = None,
) -> DataFrame:
    """Align the Parquet table `history` with the customer schema, enable versioning, and zero overdrawn balances.

    Periods are not validated or repaired. 'attempts' records why the tables could not be linked before alignment,
    and 'column_difference' holds the schema diff before and after.
    """
    history_df = (
        spark.read.parquet(history)
        if history
        else input_part(spark, data_dir, "customer_history")
    )
    table = adoption.disable_versioning(customers(spark, data_dir))
    pair = table.refilled(table.live, history_df)
    aligned_pair = adoption.align_history_schema(pair)
    schema_diffs = {
        "before": consistency.column_difference(pair),
        "after": consistency.column_difference(aligned_pair),
    }
    attempts_df = try_steps(
        spark, {"link before aligning": partial(adoption.enable, pair, rules=())}
    )
    table = writes.update(
        adoption.enable(aligned_pair, rules=()), {"c_acctbal": 0}, is_overdrawn(), at=at
    )
    return list_stored_rows(
        publish(
            table,
            output,
            attempts=attempts_df,
            column_difference=union_with_label("stage", schema_diffs),
        )
    )


def legacy_history_migration(
    spark: SparkSession,
    data_dir: str,
    *,
    now: str = EXPORT_TIME,
    mend: bool = True,
    output: str | None = None,
) -> DataFrame:
    """Repair the legacy history, align the current rows with it, and enable versioning.

    Rows that cannot be repaired are written to 'quarantine'. If `mend` is False, the repair is skipped and the
    job fails if the tables violate a consistency rule.
    """
    table = legacy(spark, data_dir)
    store = open_output_store(spark, output)
    reports = {}
    if mend:
        table, reports["quarantine"] = repair.repair(table, now, IMPORT_ROW_COLUMN)
    versioned_table = adoption.enable(stage_table(table, store), now=now)
    return list_stored_rows(
        read_table(
            save_table(versioned_table, store, overwrite=reports, link_history=True)
        )
    )
