"""Import and repair history from external systems that did not enforce key or period constraints."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.columns import first_matching_label
from rowtide.functions.instants import Instant, literal, open_end
from rowtide.operators.consistency import find_invalid_keys
from rowtide.operators.constraints import (
    NULL_KEY,
    REASON,
    DUPLICATE_KEY,
    any_null,
    violation_reason,
)
from rowtide.operators.profile import LAST_CHANGE, get_last_change
from rowtide.operators.writes import WriteResult
from rowtide.parts import PendingPart
from rowtide.plans.checkpoints import materialize
from rowtide.plans.joins import join_aggregate
from rowtide.plans.ordered import OrderedGroups, first_following
from rowtide.plans.parallel import run_concurrently
from rowtide.table import CURRENT, HISTORY, SIDE, TableSpec, VersionedTable

NEW_END = "new_end"
ACTION = "action"

NULL_BOUND = "null_bound"
EMPTY_PERIOD = "empty_period"
FUTURE_END = "future_end"
TIED_START = "tied_start"


def import_history(
    table: VersionedTable, rows: DataFrame, flaw: Column | None = None
) -> WriteResult:
    """Append history rows with explicit periods, rejecting those with a null bound or a constraint violation.

    Period consistency is not validated, so versioning must be disabled; re-enabling it runs the validation.
    `flaw` optionally supplies a source-specific rejection reason.
    """
    table.require_versioning(False, "import history")
    validated = rows.withColumn(
        REASON,
        F.coalesce(
            F.lit(flaw),
            _null_violation_reason(table.spec),
            violation_reason(table.spec),
        ),
    )
    accepted = validated.where(F.col(REASON).isNull()).select(table.history.columns)
    return WriteResult(
        replace(table, past=(*table.past, PendingPart(accepted))),
        validated.where(F.col(REASON).isNotNull()),
    )


def drop_invalid(history: DataFrame, spec: TableSpec) -> DataFrame:
    """Drop history rows that have a null key or period bound, or that do not end after they start."""
    return history.where(_invalid_row_reason(spec).isNull())


def preview_stitch(history: DataFrame, spec: TableSpec, tiebreak: str) -> DataFrame:
    """Return every row with the `new_end` and `action` that `stitch` would apply to it.

    The action is 'drop' for an invalid row, 'empty' if the next row starts at the same instant,
    and otherwise 'shorten', 'keep' or 'extend'.
    """
    start = F.col(spec.start)
    end = F.col(spec.end)
    new_end = F.col(NEW_END)
    action = first_matching_label(
        [
            (new_end.isNull(), "drop"),
            (new_end == start, "empty"),
            (new_end < end, "shorten"),
            (new_end == end, "keep"),
            (new_end > end, "extend"),
        ]
    )
    return _add_new_ends(
        history, spec, tiebreak, _invalid_row_reason(spec).isNull()
    ).withColumn(ACTION, action)


def stitch(history: DataFrame, spec: TableSpec, tiebreak: str) -> DataFrame:
    """End each valid row at the start of its key's next row. For equal starts, keep the row with the highest `tiebreak`.

    This removes overlaps but also fills gaps, so running it on consistent history would resurrect deleted rows.
    """
    with_new_ends = _add_new_ends(
        drop_invalid(history, spec), spec, tiebreak, F.lit(True)
    )
    return (
        with_new_ends.where(F.col(NEW_END) > F.col(spec.start))
        .withColumn(spec.end, F.col(NEW_END))
        .drop(NEW_END)
    )


def repair_history(
    history: DataFrame, spec: TableSpec, now: Instant, tiebreak: str
) -> DataFrame:
    """Return the history that `repair` retains: stitched, excluding invalid rows and rows that end after `now`."""
    return _apply_new_ends(_judged(history, spec, now, tiebreak), spec).select(
        history.columns
    )


def align_current(table: VersionedTable) -> VersionedTable:
    """Start each current row at its key's latest history end time, if any, and make its period open-ended."""
    table.require_versioning(False, "move the start of live rows")
    spec = table.spec
    period = {spec.start: F.coalesce(LAST_CHANGE, spec.start), spec.end: open_end()}
    aligned = join_aggregate(
        table.live.rows, get_last_change(table), spec.keys
    ).withColumns(period)
    return table.advanced(aligned.select(table.live.rows.columns))


def repair(table: VersionedTable, now: Instant, tiebreak: str) -> WriteResult:
    """Repair manually maintained current and history tables so that versioning can be enabled. Idempotent.

    History rows that are invalid or end after `now` are rejected, and the rest are stitched. Current rows are
    deduplicated, those that still have a null or duplicate key are rejected, and the rest are aligned with
    history. History-only columns are dropped. Rejected rows are returned with `side` and `reason` columns.
    """
    table.require_versioning(False, "repair history")
    spec = table.spec
    is_valid = F.col(REASON).isNull()

    sides = {
        HISTORY: _judged(table.history, spec, now, tiebreak),
        CURRENT: table.current.distinct(),
    }
    history, current = run_concurrently(
        table.spark, {side: partial(materialize, rows) for side, rows in sides.items()}
    ).values()
    key_violation = first_matching_label(
        [(any_null(*spec.keys), NULL_KEY), (F.col("row_count") > 1, DUPLICATE_KEY)]
    )
    current = join_aggregate(
        current, find_invalid_keys(current, spec.keys), spec.keys
    ).withColumn(REASON, key_violation)

    stitched_history = _apply_new_ends(history, spec).select(table.columns)
    repaired = align_current(
        table.refilled(current.where(is_valid).select(table.columns), stitched_history)
    )
    rejected = (
        history.where(~is_valid)
        .select(F.lit(HISTORY).alias(SIDE), *table.history.columns, REASON)
        .unionByName(
            current.where(~is_valid).withColumn(SIDE, F.lit(CURRENT)),
            allowMissingColumns=True,
        )
    )
    return WriteResult(repaired, rejected)


def _judged(
    history: DataFrame, spec: TableSpec, now: Instant, tiebreak: str
) -> DataFrame:
    """Annotate each row with its `new_end`, or with a `reason` if it is rejected."""
    reason = F.coalesce(
        _invalid_row_reason(spec), F.when(F.col(spec.end) > literal(now), FUTURE_END)
    )
    with_new_ends = _add_new_ends(
        history.withColumn(REASON, reason), spec, tiebreak, F.col(REASON).isNull()
    )
    return with_new_ends.withColumn(
        REASON,
        F.coalesce(REASON, F.when(F.col(NEW_END) == F.col(spec.start), TIED_START)),
    )


def _apply_new_ends(validated: DataFrame, spec: TableSpec) -> DataFrame:
    return validated.where(F.col(REASON).isNull()).withColumn(spec.end, F.col(NEW_END))


def _null_violation_reason(spec: TableSpec) -> Column:
    return first_matching_label(
        [(any_null(*spec.keys), NULL_KEY), (any_null(*spec.period), NULL_BOUND)]
    )


def _invalid_row_reason(spec: TableSpec) -> Column:
    return F.coalesce(
        _null_violation_reason(spec),
        F.when(F.col(spec.end) <= F.col(spec.start), EMPTY_PERIOD),
    )


def _add_new_ends(
    history: DataFrame, spec: TableSpec, tiebreak: str, is_valid: Column
) -> DataFrame:
    """Set `new_end` on each valid row to the start of its key's next valid row, or to its own end if there is none."""
    groups = OrderedGroups.of(history, spec.keys, [spec.start, tiebreak])
    rows = groups.scan(
        **{NEW_END: first_following(F.when(is_valid, F.col(spec.start)))}
    ).rows
    return rows.withColumn(NEW_END, F.when(is_valid, F.coalesce(NEW_END, spec.end)))
