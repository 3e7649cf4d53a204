"""A system-versioned table: current rows, history rows, and the metadata that links them."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from typing import Any, Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.buckets import KEY_BUCKET, LiveRows
from rowtide.errors import SchemaError, VersioningError
from rowtide.parts import AnyPart, PendingPart, SavedPart, as_part

SIDE = "side"
CURRENT = "current"
HISTORY = "history"
BOTH = "both"

Sides = Literal["current", "history", "both"]

BY_TIME = "time"
BY_KEY = "key"

# Saved history duplicates its period in these columns to enable Parquet data skipping; see `plans.layout`.
START_MINUTE = "period_start_minute"
END_MINUTE = "period_end_minute"
MINUTE_COLUMNS = (START_MINUTE, END_MINUTE)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames, prepending a `label_col` column with the name of each row's source DataFrame."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


@dataclass(frozen=True)
class Mask:
    """A partial mask that exposes a string's first `prefix` and last `suffix` characters, with `padding` between."""

    prefix: int
    padding: str
    suffix: int


@dataclass(frozen=True)
class TableSpec:
    """Metadata of a versioned table, saved and loaded together with its data.

    Attributes:
        keys: Primary key columns, which identify a current row.
        start, end: Columns holding a version's half-open validity period, as UTC `timestamp_ntz` values.
        precision: Unit to which change timestamps are truncated, from "microsecond" to "day".
        versioning: While enabled, writes retain the rows they replace and history cannot be edited.
        period_hidden: Whether reads omit the period columns unless they are selected by name.
        required: Non-key columns with a NOT NULL constraint, enforced on write.
        max_lengths: Maximum string length per column, in code points, enforced on write.
        masks: Column masks applied for restricted readers.
        history_name: Name under which history is stored.
        cluster_by: Whether saved history is sorted first by "time" or by "key"; see `plans.layout`.
    """

    keys: tuple[str, ...]
    start: str = "valid_from"
    end: str = "valid_to"
    precision: str = "second"
    versioning: bool = True
    period_hidden: bool = False
    required: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    masks: Mapping[str, Mask] = field(default_factory=dict)
    history_name: str = HISTORY
    cluster_by: str = BY_TIME

    @property
    def period(self) -> tuple[str, str]:
        return self.start, self.end

    def renaming(self, old_name: str, new_name: str) -> TableSpec:
        """Return a copy with every reference to column `old_name` changed to `new_name`."""

        def rename(column: str) -> str:
            return new_name if column == old_name else column

        return replace(
            self,
            keys=tuple(map(rename, self.keys)),
            start=rename(self.start),
            end=rename(self.end),
            required=tuple(map(rename, self.required)),
            max_lengths={
                rename(column): length for column, length in self.max_lengths.items()
            },
            masks={rename(column): mask for column, mask in self.masks.items()},
        )

    def constraining(
        self, column: str, *, nullable: bool = True, max_length: int | None = None
    ) -> TableSpec:
        """Return a copy with the constraints on `column` replaced."""
        other_required = tuple(name for name in self.required if name != column)
        other_lengths = {
            name: length for name, length in self.max_lengths.items() if name != column
        }
        return replace(
            self,
            required=other_required if nullable else (*other_required, column),
            max_lengths=(
                other_lengths
                if max_length is None
                else {**other_lengths, column: max_length}
            ),
        )

    def masking(self, column: str, mask: Mask | None) -> TableSpec:
        """Return a copy with the mask on `column` replaced, or removed if `mask` is `None`."""
        other_masks = {
            name: other_mask
            for name, other_mask in self.masks.items()
            if name != column
        }
        return replace(
            self, masks=other_masks if mask is None else {**other_masks, column: mask}
        )

    def without(self, column: str) -> TableSpec:
        """Return a copy without the constraints and mask of a dropped column."""
        return self.constraining(column).masking(column, None)

    def to_dict(self) -> dict[str, Any]:
        return asdict(self)

    @classmethod
    def from_dict(cls, data: Mapping[str, Any]) -> TableSpec:
        masks = {column: Mask(**mask) for column, mask in data["masks"].items()}
        return cls(
            **{
                **data,
                "keys": tuple(data["keys"]),
                "required": tuple(data["required"]),
                "masks": masks,
            }
        )


class TableLineage(NamedTuple):
    """A store commit and the column renames applied since, as ordered (old name, new name) pairs."""

    path: str
    version: int
    renames: tuple[tuple[str, str], ...] = ()


@dataclass(frozen=True)
class VersionedTable:
    """An immutable pair of lazy datasets, current and history. Every operator returns a new table.

    Attributes:
        marks: Temporary columns on the current rows for use in statement predicates. They are never stored.
        read_only: Set on masked or filtered views, which must not be written back.
        origin: The commit the table was read from. Saving to that store fails if it is no longer the latest commit.
    """

    spec: TableSpec
    live: LiveRows
    past: tuple[AnyPart, ...]
    marks: tuple[str, ...] = ()
    read_only: bool = False
    origin: TableLineage | None = None

    def __post_init__(self) -> None:
        # Bucketing on columns other than the table's keys cannot be used to locate a key.
        if self.live.is_bucketed and self.live.buckets.keys != self.spec.keys:
            object.__setattr__(self, "live", self.live.replaced(self.live.rows))

    @classmethod
    def of(
        cls,
        spec: TableSpec,
        current: DataFrame | SavedPart | LiveRows,
        history: DataFrame | AnyPart | None = None,
    ) -> VersionedTable:
        """Build a table from two datasets without validation; use `operators.adoption.enable` to validate them."""
        live = LiveRows.of(current)
        return cls(
            spec,
            live,
            (
                as_part(
                    live.rows.drop(KEY_BUCKET).limit(0) if history is None else history
                ),
            ),
        )

    @property
    def spark(self) -> SparkSession:
        return self.live.spark

    @property
    def current(self) -> DataFrame:
        return self.live.rows.drop(KEY_BUCKET, *self.marks)

    @property
    def history(self) -> DataFrame:
        return union_all(
            part.rows.drop(*part.partition_by, *MINUTE_COLUMNS) for part in self.past
        )

    @property
    def columns(self) -> list[str]:
        return [
            name
            for name in self.live.schema.names
            if name not in (KEY_BUCKET, *self.marks)
        ]

    @property
    def data_columns(self) -> list[str]:
        """All columns except the period columns."""
        return [name for name in self.columns if name not in self.spec.period]

    @property
    def value_columns(self) -> list[str]:
        """All columns except the key and period columns."""
        return [name for name in self.data_columns if name not in self.spec.keys]

    def find_column(self, name: str) -> str | None:
        """Resolve a column name case-insensitively to its name in the schema, or `None` if there is no match."""
        return next(
            (column for column in self.columns if column.lower() == name.lower()), None
        )

    def column(self, name: str) -> str:
        """Like `find_column`, but raise `SchemaError` if the column does not exist."""
        resolved = self.find_column(name)
        if resolved is None:
            raise SchemaError(f"the table has no column {name}")
        return resolved

    def keys_of(self, df: DataFrame) -> DataFrame:
        """Return the keys of `df` cast to the table's key types, dropping null keys and failed or lossy casts."""
        cast_keys = {
            key: F.col(key).try_cast(self.live.schema[key].dataType)
            for key in self.spec.keys
        }
        lossless_keys = (
            F.when(value == F.col(key), value).alias(key)
            for key, value in cast_keys.items()
        )
        return df.select(*lossless_keys).dropna()

    def with_spec(
        self, spec: TableSpec | None = None, **changes: Any
    ) -> VersionedTable:
        return replace(self, spec=replace(spec or self.spec, **changes))

    def refilled(
        self,
        current: DataFrame | SavedPart | LiveRows,
        history: DataFrame | AnyPart | None = None,
    ) -> VersionedTable:
        """Return a copy with both the current and the history rows replaced."""
        live = (
            self.live.replaced(current) if isinstance(current, DataFrame) else current
        )
        return replace(
            self.of(self.spec, live, history),
            read_only=self.read_only,
            origin=self.origin,
        )

    def advanced(
        self, live: DataFrame | LiveRows, closed: DataFrame | None = None
    ) -> VersionedTable:
        """Return the table after a write, with `live` as its current rows and `closed` appended to history."""
        history_parts = (
            self.past
            if closed is None
            else (*self.past, PendingPart(closed.select(self.columns)))
        )
        return replace(
            self,
            live=live if isinstance(live, LiveRows) else self.live.replaced(live),
            past=history_parts,
        )

    def rewritten(
        self, transform: Callable[[DataFrame], DataFrame], sides: Sides = BOTH
    ) -> VersionedTable:
        """Return a copy with `transform` applied to the stored rows of the given sides. No row version is created.

        History keeps its partitioning, so `transform` must be row-wise and pass unknown columns through.
        """

        def transform_part(part: AnyPart) -> PendingPart:
            return PendingPart(transform(part.rows), part.partition_by)

        return self._on_sides(
            sides, lambda live: live.replaced(transform(live.rows)), transform_part
        )

    def reread(
        self, transform: Callable[[AnyPart], AnyPart], sides: Sides = BOTH
    ) -> VersionedTable:
        """Return a copy that applies `transform` on read to each part of the given sides, without rewriting files."""

        def transform_live(live: LiveRows) -> LiveRows:
            unsaved = (
                None
                if live.unsaved is None
                else transform(PendingPart(live.unsaved)).rows
            )
            return replace(
                live, saved=tuple(map(transform, live.saved)), unsaved=unsaved
            )

        return self._on_sides(sides, transform_live, transform)

    def selecting(self, *value_cols: str) -> VersionedTable:
        """Project the table to its keys, its period and the given value columns, for reports that need only those."""
        dropped_cols = set(self.value_columns) - set(map(self.column, value_cols))
        spec = reduce(TableSpec.without, dropped_cols, self.spec)
        return self.rewritten(lambda df: df.drop(*dropped_cols)).with_spec(spec)

    def require_writable(self) -> None:
        if self.read_only:
            raise VersioningError(
                "a masked or filtered view cannot be changed or saved; use the table behind it"
            )

    def require_versioning(self, enabled: bool, action: str) -> None:
        self.require_writable()
        if self.spec.versioning != enabled:
            raise VersioningError(
                f"versioning must be {'on' if enabled else 'off'} to {action}"
            )

    def _on_sides(
        self,
        sides: Sides,
        transform_live: Callable[[LiveRows], LiveRows],
        transform_history: Callable[[AnyPart], AnyPart],
    ) -> VersionedTable:
        if sides not in (CURRENT, HISTORY, BOTH):
            raise ValueError(
                f"sides must be '{CURRENT}', '{HISTORY}' or '{BOTH}', not {sides!r}"
            )
        return replace(
            self,
            live=self.live if sides == HISTORY else transform_live(self.live),
            past=(
                self.past
                if sides == CURRENT
                else tuple(map(transform_history, self.past))
            ),
        )
