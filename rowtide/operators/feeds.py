"""Merge a change log into a versioned table in one pass.

The result is equivalent to applying the changes one at a time in log order. Current rows and changes are
sorted together by key and log position, and each row ends where its key's next accepted change starts.
No join is needed, hot keys are split across tasks, and only recent end times are needed from history.

Lateness is evaluated per key: a change is late if its time is before the key's boundary, the latest
time at which the key is known to have changed. Equal times are accepted and produce zero-length rows.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from datetime import datetime
from typing import ClassVar, NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from rowtide.errors import ConstraintError, RejectedChangesError, SchemaError
from rowtide.functions.columns import first_matching_label, as_predicate
from rowtide.functions.instants import (
    OPEN_END,
    literal,
    open_end,
    to_datetime,
    truncate,
)
from rowtide.operators.constraints import (
    LATE,
    NOT_LIVE,
    NULL_KEY,
    REASON,
    any_null,
    violation_reason,
)
from rowtide.operators.profile import LAST_CHANGE, get_last_change
from rowtide.plans.ordered import (
    OrderedGroups,
    Scan,
    first_following,
    last_preceding,
    max_preceding,
    running_sum,
)
from rowtide.table import CURRENT, HISTORY, TableSpec, VersionedTable

CHANGE_TIME = "change_time"
BOUNDARY = "boundary"
STATE = "_state"

DESTINATION = "destination"
REJECTS = "rejects"
DELETIONS = "deletions"

_NEXT_TIME = "_next_time"


class ChangeBatch(NamedTuple):
    """A batch of feed rows with its row count, earliest change time, and min and max log position."""

    rows: DataFrame
    row_count: int
    earliest: datetime
    first_position: int | None
    last_position: int | None


@dataclass(frozen=True)
class MergeResult:
    """The output of merging a batch, as one DataFrame whose rows are tagged with a `destination`.

    The destinations are the new current rows, the rows to append to history, the rejected changes,
    and tombstones for keys whose last change is a delete. Deleting a missing key leaves no row but still
    advances its boundary, so later batches need the tombstones to detect late changes as a single batch would.
    """

    before: VersionedTable
    rows: DataFrame
    feed_columns: tuple[str, ...]

    @property
    def columns(self) -> dict[str, list[str]]:
        """The output columns for each destination."""
        return {
            CURRENT: self.before.columns,
            HISTORY: self.before.columns,
            REJECTS: [*self.feed_columns, CHANGE_TIME, BOUNDARY, REASON],
            DELETIONS: [*self.before.spec.keys, CHANGE_TIME],
        }

    @property
    def table(self) -> VersionedTable:
        return self.before.advanced(self._versions(CURRENT), self._versions(HISTORY))

    @property
    def rejects(self) -> DataFrame:
        return self.rows.where(F.col(REASON).isNotNull()).select(self.columns[REJECTS])

    def read(self, time_scan: Callable[[VersionedTable], DataFrame]) -> DataFrame:
        """Run a time scan on `table`, computing the merge only once since the scan need not separate current from history."""
        return time_scan(
            self.before.advanced(
                self.before.current.limit(0), self._versions(CURRENT, HISTORY)
            )
        )

    def _versions(self, *sides: str) -> DataFrame:
        return self.rows.where(F.col(DESTINATION).isin(*sides)).select(
            self.before.columns
        )


@dataclass(frozen=True)
class Feed(ABC):
    """Base class for a change log that identifies rows by the table's key columns.

    Attributes:
        position: Non-null column that orders the log. Rows with the same position are duplicates.
        time: Non-null column with the change timestamp, before truncation to the table's precision.
    """

    position: str
    time: str

    # Whether a change can apply to a key with no current row, whose boundary must then be read from history.
    reaches_deleted_keys: ClassVar[bool]

    @property
    def measures(self) -> list[Column]:
        """The aggregate expressions that compute batch statistics."""
        return [
            F.count("*").alias("row_count"),
            F.count_if(any_null(self.position, self.time)).alias("unplaced"),
            F.min(self.time).alias("earliest"),
            F.min(self.position).alias("first_position"),
            F.max(self.position).alias("last_position"),
        ]

    def batch(
        self, rows: DataFrame | ChangeBatch, precomputed_stats: Row | None = None
    ) -> ChangeBatch:
        """Return the rows as a `ChangeBatch`, computing `measures` unless they are already available."""
        if isinstance(rows, ChangeBatch):
            return rows
        stats = precomputed_stats or rows.agg(*self.measures).first()
        if stats.unplaced:
            raise ConstraintError(
                f"{stats.unplaced} rows of the feed have no {self.position} or no {self.time}"
            )
        return ChangeBatch(
            rows,
            stats.row_count,
            stats.earliest or OPEN_END,
            stats.first_position,
            stats.last_position,
        )

    def merge(
        self,
        table: VersionedTable,
        rows: DataFrame | ChangeBatch,
        deletions: DataFrame | None = None,
    ) -> MergeResult:
        """Apply feed rows to the table. `deletions` holds the tombstones from earlier merges."""
        batch = self._batch_for(table, rows)
        return MergeResult(
            table, self._resolve(table, batch, deletions), tuple(batch.rows.columns)
        )

    def rejects(
        self,
        table: VersionedTable,
        rows: DataFrame | ChangeBatch,
        deletions: DataFrame | None = None,
    ) -> DataFrame:
        """Return only the changes that `merge` would reject, without shuffling the current rows' value columns."""
        key_periods = table.current.select(*table.spec.keys, *table.spec.period)
        null_padded = table.current.limit(0).unionByName(
            key_periods, allowMissingColumns=True
        )
        return self.merge(table.advanced(null_padded), rows, deletions).rejects

    @abstractmethod
    def _resolve(
        self, table: VersionedTable, batch: ChangeBatch, deletions: DataFrame | None
    ) -> DataFrame:
        """Compute the rows of the `MergeResult`."""

    @property
    def _is_change(self) -> Column:
        return F.col(self.position).isNotNull()

    def _batch_for(
        self, table: VersionedTable, rows: DataFrame | ChangeBatch
    ) -> ChangeBatch:
        """Build the batch and check for column name collisions, since current rows and changes are unioned."""
        table.require_versioning(True, "merge a feed")
        batch = self.batch(rows)
        reserved = {CHANGE_TIME, BOUNDARY, REASON, DESTINATION, LAST_CHANGE}
        collisions = set(filter(table.find_column, {*reserved, self.position}))
        collisions |= {name.lower() for name in batch.rows.columns} & {
            *reserved,
            *map(str.lower, table.spec.period),
        }
        if collisions:
            raise SchemaError(
                f"a merge needs these column names for itself: {', '.join(sorted(collisions))}"
            )
        return batch

    def _timed(self, rows: DataFrame, spec: TableSpec) -> DataFrame:
        return rows.withColumn(CHANGE_TIME, truncate(self.time, spec.precision))

    def _timeline(
        self, table: VersionedTable, batch: ChangeBatch, changes: DataFrame
    ) -> OrderedGroups:
        """Group rows by key in log order. Stored rows have a null position and sort before the changes."""
        rows = table.current.unionByName(changes, allowMissingColumns=True)
        return OrderedGroups.of(
            rows,
            table.spec.keys,
            [self.position],
            like=batch.rows,
            row_count=batch.row_count,
        )

    def _once_each(self, groups: OrderedGroups, **scans: Scan) -> OrderedGroups:
        """Deduplicate redelivered changes. `scans` run in the same pass, so they must be unaffected by duplicates."""
        scanned = groups.thinned().scan(
            _previous=last_preceding(self.position), **scans
        )
        return scanned.where(~as_predicate(F.col("_previous") == F.col(self.position)))

    def _routed(self, rows: DataFrame, spec: TableSpec, is_delete: Column) -> DataFrame:
        is_last = F.col(_NEXT_TIME).isNull()
        destination = first_matching_label(
            [
                (F.col(REASON).isNotNull(), REJECTS),
                (is_delete & is_last, DELETIONS),
                (~is_delete & is_last, CURRENT),
                (~is_delete, HISTORY),
            ]
        )
        return rows.withColumns(
            {
                DESTINATION: destination,
                spec.start: F.coalesce(CHANGE_TIME, spec.start),
                spec.end: F.coalesce(_NEXT_TIME, open_end()),
                BOUNDARY: F.when(F.col(REASON) == LATE, F.col(BOUNDARY)),
            }
        ).dropna(subset=DESTINATION)


@dataclass(frozen=True)
class ChangeFeed(Feed):
    """A CDC log of full rows. A row whose `op` column is 'delete' deletes its key; any other row is an upsert.

    An upsert opens a new version even if no value changed. Columns missing from the feed are set to null.
    """

    op: str = "op"

    reaches_deleted_keys = True

    def rebuild(
        self, empty_table: VersionedTable, rows: DataFrame | ChangeBatch
    ) -> MergeResult:
        """Backfill an empty table from the log, ordering changes by change time so that none is late."""
        spec = empty_table.spec
        batch = self._batch_for(empty_table, rows)
        changes = empty_table.current.limit(0).unionByName(
            self._checked(empty_table, batch.rows), allowMissingColumns=True
        )
        groups = OrderedGroups.of(
            changes, spec.keys, [CHANGE_TIME, self.position], row_count=batch.row_count
        )
        with_next_time = (
            self._once_each(groups)
            .scan(**{_NEXT_TIME: first_following(_accepted_change_time())})
            .rows
        )
        routed = self._routed(
            with_next_time.withColumn(BOUNDARY, F.lit(None).cast("timestamp_ntz")),
            spec,
            self._is_delete,
        )
        return MergeResult(empty_table, routed, tuple(batch.rows.columns))

    def accepted(
        self, table: VersionedTable, rows: DataFrame | ChangeBatch
    ) -> OrderedGroups:
        """Return each key's current row, which has a null position, followed by the changes a merge would accept.

        `STATE` holds the key's values after each row, and is null after a delete.
        """
        valid_rows = self._judged(table, self._batch_for(table, rows), None).where(
            F.col(REASON).isNull()
        )
        return valid_rows.with_columns(
            **{STATE: F.when(~self._is_delete, F.struct(*table.value_columns))}
        )

    def _resolve(
        self, table: VersionedTable, batch: ChangeBatch, deletions: DataFrame | None
    ) -> DataFrame:
        with_next_time = self._judged(table, batch, deletions).scan(
            **{_NEXT_TIME: first_following(_accepted_change_time())}
        )
        return self._routed(with_next_time.rows, table.spec, self._is_delete)

    def _judged(
        self, table: VersionedTable, batch: ChangeBatch, deletions: DataFrame | None
    ) -> OrderedGroups:
        """Return the current rows and deduplicated changes, each with its key's boundary and any rejection reason."""
        spec = table.spec
        cutoff = to_datetime(batch.earliest, spec.precision)
        last_changes = get_last_change(table, after=cutoff)
        if deletions is not None:
            recent_deletes = deletions.where(F.col(CHANGE_TIME) > literal(cutoff))
            last_changes = last_changes.unionByName(
                recent_deletes.select(*spec.keys, F.col(CHANGE_TIME).alias(LAST_CHANGE))
            )
        changes = self._checked(table, batch.rows).unionByName(
            last_changes, allowMissingColumns=True
        )
        boundary = F.greatest(F.coalesce("_live_since", "_gone_since"), "_changed_at")
        timeline = self._once_each(
            self._timeline(table, batch, changes),
            _live_since=max_preceding(spec.start),
            _gone_since=max_preceding(LAST_CHANGE),
            _changed_at=max_preceding(_accepted_change_time()),
        )
        reason = F.coalesce(REASON, F.when(F.col(CHANGE_TIME) < boundary, LATE))
        return timeline.where(F.col(LAST_CHANGE).isNull()).with_columns(
            **{BOUNDARY: boundary, REASON: reason}
        )

    @property
    def _is_delete(self) -> Column:
        return self._is_change & as_predicate(F.col(self.op) == "delete")

    def _checked(self, table: VersionedTable, rows: DataFrame) -> DataFrame:
        """Cast changes to the table's schema, adding the change time and a rejection reason for invalid rows."""
        spec = table.spec
        schema = table.current.schema
        input_columns = {name.lower() for name in rows.columns}
        values = {
            name: F.col(name) if name.lower() in input_columns else F.lit(None)
            for name in table.data_columns
        }
        typed = rows.withColumns(
            {name: value.cast(schema[name].dataType) for name, value in values.items()}
        )
        reason = F.when(
            self._is_delete, F.when(any_null(*spec.keys), NULL_KEY)
        ).otherwise(violation_reason(spec))
        return self._timed(typed, spec).withColumn(REASON, reason)


@dataclass(frozen=True)
class StepFeed(Feed):
    """A log of steps that each apply the same update to a current row. Steps for keys without one are rejected.

    Attributes:
        advance: Maps a step count to the column assignments that advance a row by that many steps.
    """

    advance: Callable[[Column], Mapping[str, Column]]

    reaches_deleted_keys = False

    def _resolve(
        self, table: VersionedTable, batch: ChangeBatch, deletions: DataFrame | None
    ) -> DataFrame:
        spec = table.spec
        value_columns = table.value_columns
        schema = table.current.schema
        current_row = F.when(~self._is_change, F.struct(spec.start, *value_columns))
        reason = first_matching_label(
            [
                (any_null(*spec.keys), NULL_KEY),
                (F.col("_live").isNull(), NOT_LIVE),
                (F.col(CHANGE_TIME) < F.col(BOUNDARY), LATE),
            ]
        )
        timeline = self._once_each(
            self._timeline(table, batch, self._timed(batch.rows, spec)),
            **{
                "_live": last_preceding(current_row),
                BOUNDARY: max_preceding(F.coalesce(CHANGE_TIME, spec.start)),
            },
        )
        accepted_steps = running_sum(_accepted_change_time().isNotNull().cast("int"))
        rows = (
            timeline.with_columns(**{REASON: F.when(self._is_change, reason)})
            .scan(
                **{
                    "_steps": accepted_steps,
                    _NEXT_TIME: first_following(_accepted_change_time()),
                }
            )
            .rows.withColumns(
                {name: F.coalesce("_live", current_row)[name] for name in value_columns}
            )
        )
        assignments = self.advance(F.col("_steps"))
        updates = {
            name: assignments[name].cast(schema[name].dataType)
            for name in value_columns
            if name in assignments
        }
        return self._routed(rows.withColumns(updates), spec, F.lit(False))


def require_no_rejects(rejects: DataFrame, reasons: Collection[str]) -> None:
    """Raise `RejectedChangesError` if any change was rejected for one of the given reasons."""
    if (
        counts := rejects.where(F.col(REASON).isin(list(reasons)))
        .groupBy(REASON)
        .count()
        .collect()
    ):
        summary = ", ".join(f"{count} {reason}" for reason, count in sorted(counts))
        raise RejectedChangesError(
            f"the batch was not applied; rejected changes: {summary}"
        )


def _accepted_change_time() -> Column:
    return F.when(F.col(REASON).isNull(), F.col(CHANGE_TIME))
