"""Creating versioned tables, and enabling or disabling versioning on existing data."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from rowtide.errors import ConstraintError, SchemaError
from rowtide.functions.instants import EPOCH, Instant, literal, open_end
from rowtide.operators.consistency import (
    DATA_RULES,
    find_mismatched_columns,
    link_report,
    require_valid_key,
)
from rowtide.table import HISTORY, TableSpec, VersionedTable


class PlainTables(NamedTuple):
    current: DataFrame
    history: DataFrame


def create(spark: SparkSession, columns: str, spec: TableSpec) -> VersionedTable:
    """Create an empty versioned table from the DDL string `columns`, with the period columns appended."""
    table = VersionedTable.of(
        spec, add_period(spark.createDataFrame([], columns), spec, EPOCH).limit(0)
    )
    _require_matching_schemas(table)
    return table


def add_period(df: DataFrame, spec: TableSpec, start: Instant) -> DataFrame:
    """Add an open-ended validity period beginning at `start` to unversioned rows."""
    if conflicting_columns := {name.lower() for name in df.columns} & {
        name.lower() for name in spec.period
    }:
        raise SchemaError(f"the rows already have a column {min(conflicting_columns)}")
    return df.withColumns(
        {spec.start: literal(start, spec.precision), spec.end: open_end()}
    )


def convert_to_versioned(
    df: DataFrame, spec: TableSpec, start: Instant
) -> VersionedTable:
    """Convert a DataFrame to a versioned table with rows valid from `start` and empty history. Validates the key."""
    return enable(VersionedTable.of(spec, add_period(df, spec, start)), rules=("key",))


def enable(
    table: VersionedTable,
    *,
    now: Instant | None = None,
    rules: Sequence[str] = DATA_RULES,
) -> VersionedTable:
    """Validate the current and history tables, then enable versioning.

    Both must have matching schemas that include the key and period columns. The data is validated
    against `rules` (see `consistency.link_report`); pass an empty sequence for data known to be valid.
    """
    table.require_writable()
    _require_matching_schemas(table)
    if rules and (
        failed_rules := link_report(table, now, rules).where(~F.col("passed")).collect()
    ):
        summary = ", ".join(f"{row.rule} ({row.violations})" for row in failed_rules)
        raise ConstraintError(
            f"versioning cannot be switched on; violated rules: {summary}"
        )
    return table.with_spec(versioning=True)


def disable_versioning(table: VersionedTable) -> VersionedTable:
    """Disable versioning, so stored rows can be edited directly and versioned writes are rejected."""
    return table.with_spec(versioning=False)


def with_versioning_off(
    table: VersionedTable, transform: Callable[[VersionedTable], VersionedTable]
) -> VersionedTable:
    """Apply `transform` with versioning disabled, then restore the setting. It must not modify keys or periods."""
    transformed = transform(disable_versioning(table))
    return enable(transformed, rules=()) if table.spec.versioning else transformed


def align_history_schema(table: VersionedTable) -> VersionedTable:
    """Add missing columns to history as nulls and match the current column order. Versioning must be disabled.

    Key, period and non-null columns can only be added to an empty history. Extra columns and type mismatches
    are left for `enable` to reject, because fixing them would lose data.
    """
    table.require_versioning(False, "alter history alone")
    spec, history_df = table.spec, table.history
    history_columns = set(map(str.lower, history_df.columns))
    missing_columns = {
        field.name: field.dataType
        for field in table.current.schema
        if field.name.lower() not in history_columns
    }
    missing_required = [
        name
        for name in missing_columns
        if name in (*spec.keys, *spec.period, *spec.required)
    ]
    if missing_required and not history_df.isEmpty():
        raise ConstraintError(
            f"history has rows, so non-null column {missing_required[0]} cannot be added to it"
        )
    if history_df.columns == table.columns:
        return table

    def align_columns(df: DataFrame) -> DataFrame:
        filled_df = df.withColumns(
            {
                name: F.lit(None).cast(data_type)
                for name, data_type in missing_columns.items()
            }
        )
        return filled_df.select(*table.columns, *filled_df.drop(*table.columns).columns)

    return table.rewritten(align_columns, HISTORY)


def detach_history(table: VersionedTable, *, keep_period: bool = False) -> PlainTables:
    """Return current and history as independent, unversioned DataFrames."""
    columns_to_drop = () if keep_period else table.spec.period
    return PlainTables(
        table.current.drop(*columns_to_drop), table.history.drop(*columns_to_drop)
    )


def hide_period(table: VersionedTable, hidden: bool = True) -> VersionedTable:
    """Hide the period columns from reads unless explicitly selected, so existing readers see no new columns."""
    return table.with_spec(period_hidden=hidden)


def replace_key(
    table: VersionedTable, name: str, value: Column, *, discard_history: bool = False
) -> VersionedTable:
    """Rekey the table on a new column `name` and drop the old key columns, without creating new versions.

    Unless `discard_history` is set, history is rekeyed the same way and must remain consistent.
    """
    table.require_writable()
    if table.find_column(name):
        raise SchemaError(f"the table already has a column {name}")
    spec = replace(table.spec, keys=(name,))
    for old_key in table.spec.keys:
        spec = spec.without(old_key)
    columns = [
        value.alias(name),
        *(column for column in table.columns if column not in table.spec.keys),
    ]
    current_df = table.current.select(columns)
    if not discard_history:
        rekeyed = table.with_spec(spec).refilled(
            current_df, table.history.select(columns)
        )
        return enable(rekeyed, rules=("key", "history_key", "overlap"))
    require_valid_key(current_df, spec.keys, "the new key")
    return table.with_spec(spec).refilled(current_df)


def _require_matching_schemas(table: VersionedTable) -> None:
    spec = table.spec
    if not spec.keys:
        raise SchemaError("a versioned table needs a key")
    for role, names in (("period", spec.period), ("key", spec.keys)):
        if missing_columns := [name for name in names if name not in table.columns]:
            raise SchemaError(
                f"the table lacks its {role} columns: {', '.join(missing_columns)}"
            )
    if any(
        table.current.schema[name].dataType != TimestampNTZType()
        for name in spec.period
    ):
        raise SchemaError("period columns must be of type timestamp_ntz")
    if mismatched_columns := find_mismatched_columns(table):
        raise SchemaError(
            f"current and history differ in columns: {', '.join(mismatched_columns)}"
        )
