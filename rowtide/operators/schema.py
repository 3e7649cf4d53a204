"""Schema evolution for current and history rows. These operations do not create new row versions.

Schemas are not versioned: history is always read with the current schema. Adding and renaming a column are
metadata-only: the commit records the column mapping and default values for existing files. Dropping, narrowing and
converting a column change stored values, so they rewrite both current and history data.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from rowtide.errors import ConstraintError, SchemaError
from rowtide.functions.columns import as_predicate, to_constant_json
from rowtide.functions.text import unpadded_length
from rowtide.operators.constraints import enforce_constraints
from rowtide.operators.scans import get_stored_rows
from rowtide.parts import PendingPart
from rowtide.table import BOTH, CURRENT, HISTORY, SIDE, Sides, VersionedTable, union_all


@dataclass(frozen=True)
class ColumnChange:
    """A new column definition. Omit `data_type` to keep the type; `max_length` and `nullable` are always replaced."""

    column: str
    data_type: str | None = None
    max_length: int | None = None
    nullable: bool = True


class ConversionResult(NamedTuple):
    """The converted table and a report of each stored row's key, `old_value`, `new_value` and `lost` flag."""

    table: VersionedTable
    report: DataFrame


def add_column(
    table: VersionedTable,
    name: str,
    data_type: str,
    *,
    nullable: bool = True,
    default: Any = None,
    max_length: int | None = None,
) -> VersionedTable:
    """Add a column set to `default` in existing rows. A non-null column needs a default unless the table is empty."""
    table.require_writable()
    if table.find_column(name):
        raise SchemaError(f"the table already has a column {name}")
    if not nullable and default is None and not get_stored_rows(table).isEmpty():
        raise ConstraintError(
            f"non-null column {name} needs a default because the table has rows"
        )
    if (
        max_length is not None
        and isinstance(default, str)
        and len(default) > max_length
    ):
        raise ConstraintError(
            f"the default of column {name} is longer than {max_length}"
        )
    default_df = table.spark.sql("VALUES (0)").select(
        F.lit(default).cast(data_type).alias("value")
    )
    new_field = StructField(name, default_df.schema.toNullable()[0].dataType)
    (default_json,) = default_df.select(to_constant_json(F.col("value"))).first()
    evolved_table = table.reread(
        lambda part: part.with_column(new_field, default_json, before=table.spec.period)
    )
    return evolved_table.with_spec(
        table.spec.constraining(name, nullable=nullable, max_length=max_length)
    )


def drop_column(table: VersionedTable, name: str) -> VersionedTable:
    """Drop a column from current and history rows. This is a no-op if the column does not exist."""
    table.require_writable()
    column = table.find_column(name)
    if column is None:
        return table
    if column not in table.value_columns:
        raise SchemaError(f"{column} is a key or period column and cannot be dropped")
    return table.rewritten(lambda df: df.drop(column)).with_spec(
        table.spec.without(column)
    )


def rename_column(
    table: VersionedTable, old_name: str, new_name: str, sides: Sides = BOTH
) -> VersionedTable:
    """Rename any column. Renaming in only current or history, to align their schemas, requires versioning to be off."""
    table.require_writable()
    if sides != BOTH:
        table.require_versioning(False, f"rename a column in {sides} alone")
    renamed_table = table.reread(lambda part: part.renamed(old_name, new_name), sides)
    if sides == HISTORY:
        return renamed_table
    if table.find_column(new_name) not in (None, table.column(old_name)):
        raise SchemaError(f"the table already has a column {new_name}")
    spec = table.spec.renaming(table.column(old_name), new_name)
    live = renamed_table.live
    if live.is_bucketed:
        live = replace(live, buckets=replace(live.buckets, keys=spec.keys))
    origin = table.origin and table.origin._replace(
        renames=(*table.origin.renames, (table.column(old_name), new_name))
    )
    return replace(renamed_table, spec=spec, live=live, origin=origin)


def alter_columns(table: VersionedTable, *changes: ColumnChange) -> VersionedTable:
    """Widen, narrow or cast columns. Raise `ConstraintError` unless all current and history values fit losslessly.

    Trailing spaces beyond the new length are truncated and do not count as data loss.
    """
    _require_alterable(table, *(change.column for change in changes))
    report_df = count_incompatible_rows(
        table, {change.column: change for change in changes}
    )
    if violations := report_df.where(~F.col("allowed")).collect():
        details = (
            f"{row.proposal} ({row.current_misfits} live, {row.history_misfits} past)"
            for row in violations
        )
        raise ConstraintError(
            f"values do not fit the new declaration of {', '.join(details)}"
        )
    for change in changes:
        table = _apply_column_change(table, change)
    return table


def truncate_column(
    table: VersionedTable, name: str, max_length: int
) -> VersionedTable:
    """Narrow a string column, truncating longer current and history values. Requires versioning to be off."""
    table.require_versioning(False, "cut stored values")
    _require_alterable(table, name)
    if table.column(name) in table.spec.keys:
        raise SchemaError(f"cutting key column {name} could merge timelines")
    nullable = table.column(name) not in table.spec.required
    return _apply_column_change(
        table, ColumnChange(name, max_length=max_length, nullable=nullable)
    )


def convert_column(
    table: VersionedTable, name: str, conversion_expr: Column
) -> ConversionResult:
    """Convert a value column with an expression that returns null on failure. Requires versioning to be off."""
    table.require_versioning(False, "convert stored values")
    name = table.column(name)
    if name not in table.value_columns:
        raise SchemaError(f"{name} is a key or period column and must not lose values")
    report_df = get_stored_rows(table).select(
        SIDE,
        *table.spec.keys,
        F.col(name).alias("old_value"),
        conversion_expr.alias("new_value"),
        (F.col(name).isNotNull() & conversion_expr.isNull()).alias("lost"),
    )
    converted_table = table.rewritten(lambda df: df.withColumn(name, conversion_expr))
    return ConversionResult(
        converted_table.with_spec(table.spec.constraining(name)), report_df
    )


def backfill(
    table: VersionedTable,
    assignments: Mapping[str, Any],
    where: Column | None = None,
    sides: Sides = CURRENT,
) -> VersionedTable:
    """Update stored values in place. This overwrites existing versions, so it requires versioning to be off.

    The new values must satisfy the table's constraints, as in a regular update.
    """
    table.require_versioning(False, "change stored rows in place")
    values = {table.column(name): F.lit(value) for name, value in assignments.items()}

    def apply_assignments(df: DataFrame) -> DataFrame:
        validated = {
            name: enforce_constraints(
                table.spec, name, values[name].cast(df.schema[name].dataType)
            )
            for name in values
        }
        return df.withColumns(
            {
                name: F.when(as_predicate(where), validated[name]).otherwise(
                    F.col(name)
                )
                for name in values
            }
        )

    if sides != CURRENT and not values.keys().isdisjoint(table.spec.period):
        # Changing period columns invalidates history's time partitioning: rows could be left in the wrong partition.
        table = replace(table, past=(PendingPart(table.history),))
    return table.rewritten(apply_assignments, sides)


def count_incompatible_rows(
    table: VersionedTable, proposals: Mapping[str, ColumnChange]
) -> DataFrame:
    """Count the current and history rows that are incompatible with each proposed change, in a single scan."""
    conditions = {
        name: _is_incompatible(table, change) for name, change in proposals.items()
    }
    count_exprs = [
        F.struct(
            F.lit(name).alias("proposal"),
            F.count_if(is_incompatible & (F.col(SIDE) == CURRENT)).alias(
                "current_misfits"
            ),
            F.count_if(is_incompatible & (F.col(SIDE) == HISTORY)).alias(
                "history_misfits"
            ),
        )
        for name, is_incompatible in conditions.items()
    ]
    report_df = (
        get_stored_rows(table)
        .agg(F.array(*count_exprs).alias("proposals"))
        .select(F.inline("proposals"))
    )
    return report_df.withColumn(
        "allowed", F.col("current_misfits") + F.col("history_misfits") == 0
    )


def measure_column_widths(
    table: VersionedTable, declared_lengths: Mapping[str, int]
) -> DataFrame:
    """Return each string column's maximum length per side, in UTF-8 bytes and in characters without trailing spaces."""
    widths = F.array(
        *(
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(length).alias("declared_length"),
                F.max(F.octet_length(name)).alias("max_bytes"),
                F.max(unpadded_length(name)).alias("max_chars"),
            )
            for name, length in declared_lengths.items()
        )
    )
    return union_all(
        df.agg(widths.alias("widths")).select(
            F.lit(side).alias(SIDE), F.inline("widths")
        )
        for side, df in ((CURRENT, table.current), (HISTORY, table.history))
    )


def _is_incompatible(table: VersionedTable, change: ColumnChange) -> Column:
    name = table.column(change.column)
    value, is_incompatible = F.col(name), F.lit(False)
    if change.data_type is not None:
        value = value.try_cast(change.data_type)
        is_incompatible |= ~value.try_cast(
            table.current.schema[name].dataType
        ).eqNullSafe(F.col(name))
    if change.max_length is not None:
        is_incompatible |= unpadded_length(value) > change.max_length
    if not change.nullable:
        is_incompatible |= value.isNull()
    return is_incompatible


def _apply_column_change(table: VersionedTable, change: ColumnChange) -> VersionedTable:
    name = table.column(change.column)
    value = (
        F.col(name) if change.data_type is None else F.col(name).cast(change.data_type)
    )
    if change.max_length is not None:
        value = F.substring(value, 1, change.max_length)
    spec = table.spec.constraining(
        name, nullable=change.nullable, max_length=change.max_length
    )
    return table.rewritten(lambda df: df.withColumn(name, value)).with_spec(spec)


def _require_alterable(table: VersionedTable, *names: str) -> None:
    table.require_writable()
    if period_columns := [
        name for name in map(table.column, names) if name in table.spec.period
    ]:
        raise SchemaError(f"period column {period_columns[0]} cannot be altered")
