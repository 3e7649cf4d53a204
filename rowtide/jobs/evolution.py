"""Schema evolution jobs that apply column changes to both the current and history rows of a versioned table."""

from __future__ import annotations

from dataclasses import replace
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.numbers import parse_integer
from rowtide.jobs.datasets import (
    CUSTOMER_TEXT_LENGTHS,
    CUSTOMERS,
    WRITE_TIME,
    customers,
    legacy,
    is_overdrawn,
    read_input,
)
from rowtide.jobs.results import (
    try_steps,
    list_stored_rows,
    publish,
    format_timestamp_columns,
)
from rowtide.operators import adoption, scans, schema, writes
from rowtide.operators.schema import ColumnChange
from rowtide.table import SIDE

PROPOSED_COLUMN_CHANGES = {
    "name_20": ColumnChange("c_name", max_length=20),
    "name_25": ColumnChange("c_name", max_length=25),
    "address_40": ColumnChange("c_address", max_length=40),
    "name_not_null": ColumnChange("c_name", nullable=False),
    "nation_smallint": ColumnChange("c_nationkey", "smallint"),
    "balance_7_2": ColumnChange("c_acctbal", "decimal(7,2)"),
}


def add_columns_with_history(
    spark: SparkSession,
    data_dir: str,
    *,
    fax: str = "0800-900800",
    fax_at: str = WRITE_TIME,
    mobile: str = "0170-12312390",
    mobile_at: str = "2026-11-01 07:00:00",
    without_default: str = "c_pager",
    output: str | None = None,
) -> DataFrame:
    """Add a nullable fax column and a mobile column with a default, then set both on all current customer rows.

    Also try to add the non-nullable column `without_default`, which is rejected unless the table is empty.
    The outcome is written to 'attempts'.
    """
    table = schema.add_column(customers(spark, data_dir), "c_fax", "string")
    table = writes.update(table, {"c_fax": fax}, at=fax_at)
    table = schema.add_column(
        table, "c_mobile", "string", nullable=False, default="not given"
    )
    table = writes.update(table, {"c_mobile": mobile}, at=mobile_at)
    add_required_column = partial(
        schema.add_column, table, without_default, "string", nullable=False
    )
    return list_stored_rows(
        publish(
            table,
            output,
            attempts=try_steps(spark, {f"add {without_default}": add_required_column}),
        )
    )


def drop_column_with_history(
    spark: SparkSession,
    data_dir: str,
    *,
    column: str = "c_email",
    output: str | None = None,
) -> DataFrame:
    """Drop a customer column from both the current and history tables."""
    return list_stored_rows(
        publish(schema.drop_column(customers(spark, data_dir), column), output)
    )


def rename_column_with_history(
    spark: SparkSession,
    data_dir: str,
    *,
    old: str = "c_name",
    new: str = "c_company_name",
    output: str | None = None,
) -> DataFrame:
    """Rename a customer column and return all versions with the new column name."""
    table = publish(schema.rename_column(customers(spark, data_dir), old, new), output)
    return format_timestamp_columns(scans.all_versions(table))


def narrow_column_with_history(
    spark: SparkSession,
    data_dir: str,
    *,
    column: str = "c_name",
    max_length: int = 20,
    force: bool = True,
    output: str | None = None,
) -> DataFrame:
    """Narrow a customer string column. Longer values are truncated with `force`; otherwise they fail the job."""
    table = customers(spark, data_dir)
    if force:
        table = adoption.with_versioning_off(
            table, partial(schema.truncate_column, name=column, max_length=max_length)
        )
    else:
        table = schema.alter_columns(table, ColumnChange(column, max_length=max_length))
    return list_stored_rows(publish(table, output))


def widen_columns_with_history(
    spark: SparkSession,
    data_dir: str,
    *,
    interest_factor: str = "1.01",
    at: str = WRITE_TIME,
    output: str | None = None,
) -> DataFrame:
    """Widen the customer nation key and balance types, then apply overdraft interest that needs the larger scale."""
    table = schema.alter_columns(
        customers(spark, data_dir),
        ColumnChange("c_nationkey", "bigint", nullable=False),
        ColumnChange("c_acctbal", "decimal(28,6)"),
    )
    assignments = {"c_acctbal": F.col("c_acctbal") * Decimal(interest_factor)}
    return list_stored_rows(
        publish(writes.update(table, assignments, is_overdrawn(), at=at), output)
    )


def widen_text_round_trip(
    spark: SparkSession,
    data_dir: str,
    *,
    narrow: int = 20,
    wide: int = 100,
    long_name: str = "A" * 60,
    long_at: str = WRITE_TIME,
    short_name: str = "B" * 20,
    short_at: str = "2026-11-01 07:00:00",
    loaded_at: str = "2026-11-01 00:00:00",
    output: str | None = None,
) -> DataFrame:
    """Widen `c_name`, update overdrawn customers to a long and then a short name, and try to narrow it again.

    Narrowing is blocked only by the long names that remain in history. Rows that fail to load are written to
    'quarantine', and 'attempts' records which steps were rejected and why.
    """
    spec = replace(CUSTOMERS, required=("c_name",), max_lengths={"c_name": narrow})
    empty_table = adoption.create(
        spark, "c_custkey bigint, c_name string, c_acctbal double", spec
    )
    loaded_table, rejected_df = writes.insert(
        empty_table, read_input(spark, data_dir, "customer"), at=loaded_at
    )
    table = schema.alter_columns(
        loaded_table, ColumnChange("c_name", max_length=wide, nullable=False)
    )
    for name, at in ((long_name, long_at), (short_name, short_at)):
        table = writes.update(table, {"c_name": name}, is_overdrawn(), at=at)

    def narrow_name_column() -> None:
        nonlocal table
        table = schema.alter_columns(
            table, ColumnChange("c_name", max_length=narrow, nullable=False)
        )

    validate_before_widening = partial(
        writes.require_fitting, loaded_table, {"c_name": long_name}, is_overdrawn()
    )
    attempts_df = try_steps(
        spark,
        {
            "long name before widening": validate_before_widening,
            "narrowing": narrow_name_column,
        },
    )
    table = publish(table, output, quarantine=rejected_df, attempts=attempts_df)
    blocks_narrowing = (F.length("c_name") > narrow).alias("blocks_narrowing")
    declared_length = F.lit(table.spec.max_lengths["c_name"]).alias("declared_length")
    return list_stored_rows(table).select(
        SIDE, "c_custkey", "c_name", blocks_narrowing, declared_length, *spec.period
    )


def retype_column_with_history(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Cast the legacy zip code to an integer in current and history rows. Write unparseable values to 'lost_values'."""
    table, report_df = schema.convert_column(
        legacy(spark, data_dir), "zip", parse_integer("zip")
    )
    publish(table, output, lost_values=report_df.where("lost"))
    return report_df.withColumnsRenamed({"old_value": "zip_text", "new_value": "zip"})


def column_change_misfits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each proposed customer column change is allowed, with a count of incompatible values."""
    return schema.count_incompatible_rows(
        customers(spark, data_dir), PROPOSED_COLUMN_CHANGES
    )


def column_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the longest current and history values of each customer string column with its declared length."""
    return schema.measure_column_widths(
        customers(spark, data_dir), CUSTOMER_TEXT_LENGTHS
    )
