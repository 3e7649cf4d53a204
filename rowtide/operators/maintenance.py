"""Table maintenance: compact, archive and erase history, and restore an earlier snapshot."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.errors import SchemaError
from rowtide.functions.instants import Instant, open_end, to_datetime
from rowtide.operators.constraints import REASON, any_null
from rowtide.operators.scans import all_versions, as_of
from rowtide.operators.writes import WriteResult, replace_all
from rowtide.parts import AnyPart
from rowtide.plans.checkpoints import materialize
from rowtide.plans.intervals import Timed, merged_periods
from rowtide.plans.joins import join_lookup
from rowtide.plans.layout import apply_history_layout, split_by_end_time
from rowtide.table import HISTORY, VersionedTable

SUPERSEDED = "passed_over"


class PurgeResult(NamedTuple):
    """The purged table and its expired history parts, ready to be appended to a dataset in a store."""

    table: VersionedTable
    expired: tuple[AnyPart, ...]


def compact(table: VersionedTable) -> VersionedTable:
    """Drop zero-length rows and merge adjacent versions with equal values. All snapshots are preserved."""
    table.require_writable()
    spec = table.spec
    merged = merged_periods(
        Timed(all_versions(table, *table.columns), table.data_columns, *spec.period)
    )
    merged = merged.select(table.columns)
    is_current = F.col(spec.end) == open_end()
    return table.refilled(merged.where(is_current), merged.where(~is_current))


def restore(table: VersionedTable, instant: Instant, *, at: Instant) -> WriteResult:
    """Restore the current rows to the snapshot at `instant`. The reverted versions remain readable in history.

    If a key has overlapping versions at that instant, the one with the latest start is restored, with ties broken
    by latest end and then greatest values. The others are reported as 'passed_over'.
    """
    keys = table.spec.keys
    snapshot = as_of(table, instant, *table.columns)
    version = F.struct(*table.spec.period, *table.value_columns)
    latest = snapshot.groupBy(*keys).agg(
        F.max(version).alias("_version"), (F.count("*") > 1).alias("_contested")
    )
    latest = materialize(latest)
    superseded = join_lookup(snapshot, latest.where("_contested"), keys, "inner").where(
        version != F.col("_version")
    )
    restored = replace_all(table, latest.select(*keys, "_version.*"), at=at)
    return WriteResult(
        restored, superseded.select(*table.columns, F.lit(SUPERSEDED).alias(REASON))
    )


def purge(table: VersionedTable, cutoff: Instant) -> PurgeResult:
    """Remove history rows that ended at or before `cutoff`. Snapshots from `cutoff` onward are preserved."""
    table.require_writable()
    expired, retained = zip(
        *(
            split_by_end_time(part, table.spec, to_datetime(cutoff))
            for part in table.past
        ),
        strict=True,
    )
    return PurgeResult(
        replace(table, past=tuple(chain(*retained))),
        apply_history_layout(chain(*expired), table.spec),
    )


def erase_deleted(table: VersionedTable, columns: Sequence[str]) -> VersionedTable:
    """Set the given columns to null in all history rows of keys that have no current row."""
    table.require_versioning(False, "erase past values")
    return table.rewritten(make_column_eraser(table, columns), HISTORY)


def make_column_eraser(
    table: VersionedTable, columns: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that nulls the given columns for deleted keys in any DataFrame with the table's key columns."""
    columns, keys = [table.column(name) for name in columns], list(table.spec.keys)
    if protected := [
        name
        for name in columns
        if name not in table.value_columns or name in table.spec.required
    ]:
        raise SchemaError(f"column {protected[0]} cannot be null")
    deleted_keys = (
        table.history.select(keys).distinct().join(table.current, keys, "left_anti")
    )
    deleted_lookup = materialize(deleted_keys.withColumn("_deleted", F.lit(True)))
    is_retained = F.col("_deleted").isNull() & ~any_null(*keys)

    def erase(rows: DataFrame) -> DataFrame:
        masked_columns = {
            name: F.when(is_retained, F.col(name))
            for name in columns
            if name in rows.columns
        }
        return (
            join_lookup(rows, deleted_lookup, keys)
            .withColumns(masked_columns)
            .select(rows.columns)
        )

    return erase
