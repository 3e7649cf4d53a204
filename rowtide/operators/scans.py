"""Query a versioned table for its current state, a point in time, a time range, or all versions.

Time scans are filters over the current and history rows and need no shuffle. They exclude zero-length versions,
which were never visible, and never clip a period. Each takes the columns to return, defaulting to all
non-hidden columns. The `is_` functions expose the scans' predicates for use on their own.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.columns import all_matching_labels
from rowtide.functions.instants import OPEN_END, Instant, literal, to_datetime
from rowtide.plans.checkpoints import materialize_with_count
from rowtide.plans.layout import prune_history
from rowtide.plans.semi_joins import make_semi_join_filter
from rowtide.table import (
    CURRENT,
    HISTORY,
    SIDE,
    TableSpec,
    VersionedTable,
    union_with_label,
)

SCAN_TYPES = ("all", "as_of", "from_to", "contained_in")


def is_visible(spec: TableSpec) -> Column:
    """Return a predicate that matches versions whose validity period is non-empty."""
    return F.col(spec.start) < F.col(spec.end)


def is_between(spec: TableSpec, start: Instant, end: Instant) -> Column:
    return (F.col(spec.start) <= literal(end)) & (F.col(spec.end) > literal(start))


def is_valid_at(spec: TableSpec, instant: Instant) -> Column:
    return is_between(spec, instant, instant)


def is_from_to(spec: TableSpec, start: Instant, end: Instant) -> Column:
    return (F.col(spec.start) < literal(end)) & (F.col(spec.end) > literal(start))


def is_contained_in(spec: TableSpec, start: Instant, end: Instant) -> Column:
    return (F.col(spec.start) >= literal(start)) & (F.col(spec.end) <= literal(end))


def current(table: VersionedTable, *columns: str) -> DataFrame:
    """Return the current rows without reading history."""
    return _select_visible_columns(table, table.current, columns)


def history(table: VersionedTable, *columns: str) -> DataFrame:
    """Return the stored history rows, including zero-length ones."""
    return _select_visible_columns(table, table.history, columns)


def get_stored_rows(table: VersionedTable) -> DataFrame:
    """Return all current and history rows with their periods and a leading `side` column of 'current' or 'history'."""
    return union_with_label(
        SIDE, {CURRENT: table.current, HISTORY: table.history.select(table.columns)}
    )


def all_versions(table: VersionedTable, *columns: str) -> DataFrame:
    """Return every version that was ever visible."""
    return _select_visible_columns(table, _versions(table), columns)


def as_of(table: VersionedTable, instant: Instant, *columns: str) -> DataFrame:
    """Return the snapshot at `instant`, including versions that start at it and excluding those that end at it."""
    return between(table, instant, instant, *columns)


def from_to(
    table: VersionedTable, start: Instant, end: Instant, *columns: str
) -> DataFrame:
    """Return the versions valid at any time from `start` (inclusive) to `end` (exclusive)."""
    versions = _versions(table, to_datetime(start), to_datetime(end))
    return _select_visible_columns(
        table, versions.where(is_from_to(table.spec, start, end)), columns
    )


def between(
    table: VersionedTable, start: Instant, end: Instant, *columns: str
) -> DataFrame:
    """Return the versions valid at any time from `start` to `end`, both inclusive."""
    versions = _versions(table, to_datetime(start), to_datetime(end))
    return _select_visible_columns(
        table, versions.where(is_between(table.spec, start, end)), columns
    )


def contained_in(
    table: VersionedTable, start: Instant, end: Instant, *columns: str
) -> DataFrame:
    """Return the versions whose entire period lies between `start` and `end`, both inclusive."""
    versions = _versions(
        table, to_datetime(start), to_datetime(end), live=to_datetime(end) >= OPEN_END
    )
    return _select_visible_columns(
        table, versions.where(is_contained_in(table.spec, start, end)), columns
    )


def lookup(table: VersionedTable, instant: Instant, key: Any = None) -> DataFrame:
    """Return the snapshot for one key, or all keys, without the period columns. Pass a composite key as a tuple."""
    rows = as_of(table, instant, *table.data_columns)
    if key is not None:
        for name, value in zip(
            table.spec.keys, key if isinstance(key, tuple) else (key,), strict=True
        ):
            rows = rows.where(F.col(name) == value)
    return rows


def label_versions_by_scan(
    table: VersionedTable,
    start: Instant,
    end: Instant,
    scans: Sequence[str] = SCAN_TYPES,
) -> DataFrame:
    """Return one row per version and matching scan type, labelled in `scan`, in one pass. 'as_of' is evaluated at `start`."""
    spec = table.spec
    conditions = {
        "all": F.lit(True),
        "as_of": is_valid_at(spec, start),
        "from_to": is_from_to(spec, start, end),
        "contained_in": is_contained_in(spec, start, end),
    }
    if not scans or not conditions.keys() >= set(scans):
        raise ValueError(
            f"scans must be among {', '.join(SCAN_TYPES)}, not {', '.join(scans)}"
        )
    versions = (
        _versions(table)
        if "all" in scans
        else _versions(table, *sorted(map(to_datetime, (start, end))))
    )
    return versions.select(
        F.explode(
            all_matching_labels((conditions[name], name) for name in scans)
        ).alias("scan"),
        "*",
    )


def filter_by_keys(table: VersionedTable, keys: DataFrame) -> VersionedTable:
    """Return a read-only view, usable with any time scan, filtered to `keys`. Duplicates in `keys` are ignored.

    A small key set reads only the matching buckets and pages. With a large one, other keys' rows are read but not shuffled.
    """
    distinct_keys = materialize_with_count(table.keys_of(keys).distinct())
    pruned = table.advanced(
        table.live.rows.where(table.live.may_have(distinct_keys.rows))
    )
    return replace(
        pruned.rewritten(make_semi_join_filter(distinct_keys)), read_only=True
    )


def _versions(
    table: VersionedTable,
    start: datetime | None = None,
    end: datetime | None = None,
    *,
    live: bool = True,
) -> DataFrame:
    history_rows = prune_history(table, start, end).select(table.columns)
    return (table.current.unionByName(history_rows) if live else history_rows).where(
        is_visible(table.spec)
    )


def _select_visible_columns(
    table: VersionedTable, rows: DataFrame, columns: Sequence[str]
) -> DataFrame:
    if columns:
        return rows.select(*columns)
    return rows.drop(*table.spec.period) if table.spec.period_hidden else rows
