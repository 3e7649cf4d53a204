"""Audit columns that record which actor wrote each row version."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowtide.functions.instants import Instant
from rowtide.operators.schema import add_column
from rowtide.operators.views import register_live_view
from rowtide.operators.writes import Assignments, flag_rows, drop_flag, update
from rowtide.table import VersionedTable

UNKNOWN_ACTOR = "unknown"

_CHANGED = "_changed"


def add_actor_column(table: VersionedTable, column: str) -> VersionedTable:
    """Add a non-null audit column, set to 'unknown' in all existing current and history rows."""
    return add_column(table, column, "string", nullable=False, default=UNKNOWN_ACTOR)


def update_then_stamp(
    table: VersionedTable,
    assignments: Assignments,
    where: Column | None = None,
    *,
    at: Instant,
    actor: str,
    column: str,
) -> VersionedTable:
    """Update rows, then set their actor in a second update, like an AFTER UPDATE trigger.

    Each change produces two history rows. The second has the new values, the old actor, and a zero-length period.
    """
    updated_table = update(
        flag_rows(table, _CHANGED, where), assignments, F.col(_CHANGED), at=at
    )
    return drop_flag(
        update(updated_table, {column: actor}, F.col(_CHANGED), at=at), _CHANGED
    )


def update_with_actor(
    table: VersionedTable,
    assignments: Assignments,
    where: Column | None = None,
    *,
    at: Instant,
    actor: str,
    column: str,
) -> VersionedTable:
    """Update the values and actor together, producing one history row. `assignments` cannot override the actor."""
    values = {table.column(name): value for name, value in assignments.items()}
    return update(table, {**values, table.column(column): actor}, where, at=at)


class AuditedView:
    """A named SQL view of the current rows. Updates made through it record the actor and are visible immediately."""

    def __init__(self, table: VersionedTable, name: str, column: str) -> None:
        self.table = table
        self._name = name
        self._column = column
        register_live_view(table, name)

    def update(
        self,
        assignments: Assignments,
        where: Column | None = None,
        *,
        at: Instant,
        actor: str,
    ) -> None:
        self.table = update_with_actor(
            self.table, assignments, where, at=at, actor=actor, column=self._column
        )
        register_live_view(self.table, self._name)
