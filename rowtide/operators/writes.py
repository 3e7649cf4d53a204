"""Versioned INSERT, UPDATE and DELETE.

Each statement takes an explicit timestamp `at`, truncated to the table's precision. It closes the live
rows it replaces at that timestamp and appends them to history; existing history is never rewritten.
If `at` precedes the start of a row to be closed, the job fails at execution time. Statements track the
keys they change, so saving the table rewrites only the affected buckets, regardless of how many have run.

Conditions are evaluated separately for the live rows and for history, so they must be deterministic.
Use `profile.sample_keys` for deterministic random sampling.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import replace
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.buckets import KEY_BUCKET, ShuffleRequirement
from rowtide.errors import ConstraintError, SchemaError
from rowtide.functions.columns import first_matching_label, as_predicate
from rowtide.functions.instants import Instant, literal, open_end, to_datetime
from rowtide.operators.consistency import require_valid_key
from rowtide.operators.constraints import (
    BAD_VALUE,
    KEY_IS_LIVE,
    LATE,
    REASON,
    DUPLICATE_KEY,
    violation_reason,
    enforce_constraints,
)
from rowtide.operators.profile import get_last_change
from rowtide.plans.checkpoints import materialize
from rowtide.plans.joins import broadcast_if_small, join_aggregate
from rowtide.table import VersionedTable

# Maps a column name to a Column or a literal. Strings are treated as literals, not column names.
Assignments = Mapping[str, Any]

_MATCHED = "_matched"
_SOURCE = "_source"
# Number of progressively wider key ranges to probe before falling back to a full scan of the live rows.
_RANGE_PROBES = 4


class WriteResult(NamedTuple):
    """The table after a write, and the rejected rows with a `reason` column."""

    table: VersionedTable
    rejects: DataFrame


def insert(
    table: VersionedTable, rows: DataFrame, *, at: Instant, priority: str | None = None
) -> WriteResult:
    """Insert each valid row as a live row. Missing columns are set to null and extra columns are ignored.

    A row is rejected if a value is invalid for its column, its key is already live, or its key's history
    extends past `at`. Duplicate keys are resolved by keeping the row with the lowest value in the `priority`
    column, whose values must be unique. Without `priority`, all rows with a duplicate key are rejected.

    Conflict detection shuffles only keys, and reads live keys only from the buckets of the incoming keys.
    """
    table.require_versioning(True, "insert rows")
    spec = table.spec
    types = {field.name: field.dataType for field in table.live.schema}
    input_columns = {name.lower() for name in rows.columns}
    provided_columns = [
        name for name in table.data_columns if name.lower() in input_columns
    ]
    values = {
        name: (F.col(name) if name in provided_columns else F.lit(None)).try_cast(
            types[name]
        )
        for name in types
    }

    cast_error = first_matching_label(
        (F.col(name).isNotNull() & values[name].isNull(), BAD_VALUE)
        for name in provided_columns
    )
    key_aliases = [f"_key_{name}" for name in spec.keys]
    candidates = rows.withColumns(
        {
            "_reason": F.coalesce(
                cast_error, violation_reason(spec, values.__getitem__)
            ),
            "_priority": F.col(priority) if priority else F.lit(None).cast("int"),
            **{
                alias: values[name]
                for alias, name in zip(key_aliases, spec.keys, strict=True)
            },
        }
    )
    conflicts = _find_key_conflicts(
        table, candidates.where(F.col("_reason").isNull()), key_aliases, at
    )
    is_duplicate = F.col("_contested") & ~as_predicate(
        F.col("_priority") == F.col("_best_priority")
    )
    validated = join_aggregate(candidates, conflicts, key_aliases).withColumn(
        "_reason",
        F.coalesce("_reason", "_conflict", F.when(is_duplicate, DUPLICATE_KEY)),
    )

    values.update({spec.start: literal(at, spec.precision), spec.end: open_end()})
    new_versions = validated.where(F.col("_reason").isNull()).select(
        *(value.alias(name) for name, value in values.items())
    )
    rejects = validated.where(F.col("_reason").isNotNull()).select(
        *rows.columns, F.col("_reason").alias(REASON)
    )
    live = table.live.changed(
        table.live.rows.unionByName(new_versions),
        new_versions,
        disorder=ShuffleRequirement.GROWN,
    )
    return WriteResult(table.advanced(live), rejects)


def update(
    table: VersionedTable,
    assignments: Assignments,
    where: Column | None = None,
    *,
    at: Instant,
) -> VersionedTable:
    """Create a new version of each matching live row, even if no value changes. Assignments read pre-update values."""
    assignments = {table.column(name): value for name, value in assignments.items()}
    if assigned_keys := [name for name in assignments if name in table.spec.keys]:
        raise SchemaError(f"use change_key to assign to key column {assigned_keys[0]}")
    return _update_versioned_rows(table, assignments, where, at)


def require_fitting(
    table: VersionedTable, assignments: Assignments, where: Column | None = None
) -> None:
    """Raise eagerly if an update would violate a constraint. `update` itself only checks at execution time."""
    values = {table.column(name): F.lit(value) for name, value in assignments.items()}
    reason = violation_reason(table.spec, lambda name: values.get(name, F.col(name)))
    violation_count, example = (
        table.live.rows.where(as_predicate(where))
        .agg(F.count(reason), F.min(reason))
        .first()
    )
    if violation_count:
        raise ConstraintError(
            f"the update does not fit {violation_count} rows: {example}"
        )


def update_from(
    table: VersionedTable, source: DataFrame, assignments: Assignments, *, at: Instant
) -> VersionedTable:
    """Update the live rows whose key is in `source`. Assignments reference source values with `source_column`.

    Source keys that are not live are ignored, and duplicate source keys raise an error. Only the buckets of the
    source keys are read.
    """
    keys = list(table.spec.keys)
    source = materialize(source.dropna(subset=keys))
    require_valid_key(source, keys, "the source")
    joined = table.live.rows.join(
        source.select(*keys, F.struct("*").alias(_SOURCE)), keys, "left"
    )
    is_matched = table.live.may_have(source) & F.col(_SOURCE).isNotNull()
    return drop_flag(
        update(_register_flag(table, joined, _SOURCE), assignments, is_matched, at=at),
        _SOURCE,
    )


def source_column(name: str) -> Column:
    """Reference a column of the matching source row in an `update_from` assignment."""
    return F.col(_SOURCE)[name]


def delete(
    table: VersionedTable, where: Column | None = None, *, at: Instant
) -> VersionedTable:
    """Move the matching live rows to history without writing a tombstone."""
    table.require_versioning(True, "delete rows")
    closed_versions = _close_versions(table, where, at)
    return table.advanced(
        table.live.changed(
            table.live.rows.where(~as_predicate(where)), closed_versions
        ),
        closed_versions,
    )


def upsert(
    table: VersionedTable,
    source: DataFrame,
    *,
    at: Instant,
    deletes: Column | None = None,
) -> VersionedTable:
    """Close the live row of each key in `source`, and insert the source row unless it matches `deletes`.

    Columns missing from the source are set to null. Raises if the source has a null or duplicate key, or a key whose
    history extends past `at`. Only the buckets of the source keys are read.
    """
    table.require_versioning(True, "upsert rows")
    spec = table.spec
    keys = list(table.spec.keys)
    schema = table.live.schema
    provided_columns = {table.find_column(name) for name in source.columns} - set(
        spec.period
    )
    values = [
        (F.col(name) if name in provided_columns else F.lit(None)).cast(
            schema[name].dataType
        )
        for name in schema.names
    ]
    is_delete = F.lit(False) if deletes is None else as_predicate(deletes)
    source = materialize(
        source.select(*values, is_delete).toDF(*schema.names, "_deletes")
    )
    require_valid_key(source, keys, "the source")
    if (
        not get_last_change(table, after=to_datetime(at, spec.precision))
        .join(source, keys, "left_semi")
        .isEmpty()
    ):
        raise ConstraintError(
            f"a write stamped {at} is late: a key that it changes has been changed since"
        )

    is_matched = table.live.may_have(source) & F.col(_MATCHED)
    table = drop_flag(
        delete(flag_keys(table, _MATCHED, source), is_matched, at=at), _MATCHED
    )
    validated_values = {
        name: enforce_constraints(spec, name, F.col(name))
        for name in table.value_columns
    }
    new_versions = source.where("NOT _deletes").drop("_deletes")
    new_versions = new_versions.withColumns(
        {
            **validated_values,
            spec.start: literal(at, spec.precision),
            spec.end: open_end(),
        }
    )
    live_rows = table.live.rows.unionByName(
        new_versions.select(table.live.schema.names)
    )
    return table.advanced(
        table.live.changed(live_rows, new_versions, disorder=ShuffleRequirement.GROWN)
    )


def change_key(
    table: VersionedTable,
    assignments: Assignments,
    where: Column | None = None,
    *,
    at: Instant,
) -> VersionedTable:
    """Update rows, including key columns. The old key's timeline ends, and the new key's starts or resumes.

    Raises if the update would create duplicate live keys, or if a new key's history extends past `at`.
    Use `flag_available_keys` to find the rows whose new key is not already live.
    """
    updated_table = _update_versioned_rows(
        table,
        {table.column(name): value for name, value in assignments.items()},
        where,
        at,
    )
    keys = list(table.spec.keys)
    closed_later = get_last_change(
        table, after=to_datetime(at, table.spec.precision)
    ).join(table.current, keys, "left_anti")
    require_valid_key(
        updated_table.current.select(keys).union(closed_later.select(keys)),
        keys,
        "the table after the change",
    )
    return updated_table


def replace_all(
    table: VersionedTable, target: DataFrame, *, at: Instant
) -> VersionedTable:
    """Sync the live rows to `target`, changing only rows that differ. `target` must have one distinct row per key."""
    table.require_versioning(True, "replace rows")
    spec = table.spec
    target_rows = target.select(*table.data_columns, F.lit(True).alias(_MATCHED))
    combined = table.live.rows.unionByName(target_rows, allowMissingColumns=True)
    merged = combined.groupBy(table.data_columns).agg(
        *(F.max(name).alias(name) for name in (spec.start, _MATCHED, *table.marks))
    )
    is_stale = F.col(_MATCHED).isNull()
    period = {
        spec.start: F.coalesce(spec.start, literal(at, spec.precision)),
        spec.end: open_end(),
    }
    live_rows = (
        merged.where(~is_stale).withColumns(period).select(*table.columns, *table.marks)
    )
    return table.advanced(
        live_rows,
        merged.where(is_stale).withColumn(
            spec.end, _validated_change_time(table, is_stale, at)
        ),
    )


def claim_pending_rows(
    table: VersionedTable,
    pending: Column,
    count: int,
    assignments: Assignments,
    *,
    at: Instant,
) -> VersionedTable:
    """Update the `count` pending rows with the lowest keys, as if `count` queue workers each claimed one."""
    keys = table.spec.keys
    candidates = get_lowest_key_candidates(
        table, lambda rows: rows.where(pending), count
    )
    claimed_keys = materialize(candidates.select(*keys).orderBy(*keys).limit(count))
    is_matched = table.live.may_have(claimed_keys) & F.col(_MATCHED)
    flagged_table = flag_keys(table, _MATCHED, broadcast_if_small(claimed_keys, count))
    return drop_flag(update(flagged_table, assignments, is_matched, at=at), _MATCHED)


def get_lowest_key_candidates(
    table: VersionedTable,
    filter_rows: Callable[[DataFrame], DataFrame],
    count: int,
    after: int | None = None,
) -> DataFrame:
    """Return live rows that pass `filter_rows`, including at least the `count` with the lowest keys.

    For a saved table with a single integer key, this probes widening key ranges and returns the first with enough
    rows, skipping most of the table. If all matching keys are greater than `after`, passing it also prunes buckets.
    """
    live = table.live
    start = 0 if after is None else after + 1
    range_size = 2 * count
    if live.is_bucketed and live.buckets.types == ("bigint",):
        (key,) = live.buckets.keys
        for _ in range(_RANGE_PROBES):
            end = min(start + range_size, 2**63 - 1)
            in_range = F.col(key) < end
            if (
                after is not None
                and range_size < live.buckets.count * live.buckets.run_length
            ):
                in_range &= live.may_have(
                    table.spark.range(min(start, end), end).toDF(key)
                )
            candidates = filter_rows(live.rows.where(in_range))
            if (match_count := candidates.count()) >= count:
                return candidates
            range_size *= min(2 * count // (match_count + 1) + 1, 64)
    return filter_rows(live.rows)


def transaction(
    table: VersionedTable,
    statements: Iterable[Callable[..., VersionedTable]],
    *,
    at: Instant,
) -> VersionedTable:
    """Run statements, such as `partial(delete, where=...)`, in order and with the same timestamp.

    Each statement sees the effects of earlier ones. A version opened and replaced in one transaction has zero duration.
    """
    for statement in statements:
        table = statement(table, at=at)
    return table


def flag_rows(table: VersionedTable, name: str, where: Column | None) -> VersionedTable:
    """Add a flag column `name` for the live rows that match now, so later statements can target the same rows."""
    return _register_flag(
        table,
        table.live.rows.withColumn(name, as_predicate(where)),
        name,
        ShuffleRequirement.NONE,
    )


def flag_keys(table: VersionedTable, name: str, keys: DataFrame) -> VersionedTable:
    """Like `flag_rows`, but flag the live rows whose key is in `keys`, which must not contain duplicates."""
    flagged_keys = keys.select(*table.spec.keys, F.lit(True).alias(name))
    joined = table.live.rows.join(flagged_keys, list(table.spec.keys), "left")
    return _register_flag(
        table, joined.withColumn(name, as_predicate(F.col(name))), name
    )


def flag_available_keys(
    table: VersionedTable, name: str, new_key: Assignments
) -> VersionedTable:
    """Like `flag_rows`, but flag the live rows whose key, after applying `new_key`, matches no current live key."""
    existing_keys = table.current.select(
        *(F.col(key).alias(f"_taken_{key}") for key in table.spec.keys)
    )
    join_condition = [
        F.lit(new_key.get(key, F.col(key))) == F.col(f"_taken_{key}")
        for key in table.spec.keys
    ]
    joined = table.live.rows.join(existing_keys, join_condition, "left")
    return _register_flag(
        table, joined.withColumn(name, F.col(existing_keys.columns[0]).isNull()), name
    )


def drop_flag(table: VersionedTable, name: str) -> VersionedTable:
    remaining_flags = tuple(flag for flag in table.marks if flag != name)
    return replace(
        table,
        live=table.live.changed(table.live.rows.drop(name)),
        marks=remaining_flags,
    )


def _register_flag(
    table: VersionedTable,
    rows: DataFrame,
    name: str,
    shuffle: ShuffleRequirement = ShuffleRequirement.SHUFFLED,
) -> VersionedTable:
    if name in table.marks or table.find_column(name):
        raise SchemaError(f"the name {name} is taken")
    live = table.live.changed(
        rows.select(*table.live.rows.columns, name), disorder=shuffle
    )
    return replace(table, live=live, marks=(*table.marks, name))


def _update_versioned_rows(
    table: VersionedTable, assignments: Assignments, where: Column | None, at: Instant
) -> VersionedTable:
    table.require_versioning(True, "update rows")
    spec = table.spec
    live_rows = table.live.rows
    is_matched = as_predicate(where)
    if assigned_period_columns := [name for name in assignments if name in spec.period]:
        raise SchemaError(
            f"period column {assigned_period_columns[0]} cannot be assigned"
        )
    new_values = {
        name: enforce_constraints(
            spec, name, F.lit(value).cast(live_rows.schema[name].dataType)
        )
        for name, value in assignments.items()
    }
    new_values[spec.start] = _validated_change_time(table, where, at)
    closed_versions = _close_versions(table, where, at)
    changes = [closed_versions]
    shuffle = ShuffleRequirement.NONE
    if table.live.is_bucketed and not assignments.keys().isdisjoint(spec.keys):
        changes = [closed_versions, live_rows.where(is_matched).withColumns(new_values)]
        shuffle = ShuffleRequirement.SHUFFLED
        new_values[KEY_BUCKET] = F.lit(None)
    updates = {
        name: F.when(is_matched, value).otherwise(F.col(name))
        for name, value in new_values.items()
    }
    return table.advanced(
        table.live.changed(live_rows.withColumns(updates), *changes, disorder=shuffle),
        closed_versions,
    )


def _close_versions(
    table: VersionedTable, where: Column | None, at: Instant
) -> DataFrame:
    matching_rows = table.live.rows if where is None else table.live.rows.where(where)
    return matching_rows.withColumn(
        table.spec.end, _validated_change_time(table, where, at)
    )


def _validated_change_time(
    table: VersionedTable, where: Column | None, at: Instant
) -> Column:
    change_time = literal(at, table.spec.precision)
    late_write_error = F.raise_error(
        f"a write stamped {at} is late: a row that it changes has been changed since"
    )
    return F.when(
        as_predicate(where) & (F.col(table.spec.start) > change_time), late_write_error
    ).otherwise(change_time)


def _find_key_conflicts(
    table: VersionedTable, candidates: DataFrame, key: list[str], at: Instant
) -> DataFrame:
    """Return the candidate keys that are already live, have history past `at`, or are duplicated in `candidates`."""
    spec = table.spec
    aliased_keys = [
        F.col(name).alias(alias) for name, alias in zip(spec.keys, key, strict=True)
    ]
    pruned_live_rows = table.live.rows.where(
        table.live.may_have(candidates.select(*key).toDF(*spec.keys))
    )
    live_keys = pruned_live_rows.select(*aliased_keys, F.lit(True).alias("live"))
    later_changes = get_last_change(table, after=to_datetime(at, spec.precision))
    closed_later = later_changes.select(*aliased_keys, F.lit(False).alias("live"))
    candidate_keys = candidates.select(*key, "_priority", F.lit(True).alias("offered"))
    key_stats = (
        candidate_keys.unionByName(
            live_keys.unionByName(closed_later), allowMissingColumns=True
        )
        .groupBy(*key)
        .agg(
            F.count("offered").alias("offers"),
            F.min("_priority").alias("_best_priority"),
            F.max("live").alias("live"),
        )
    )
    conflict_reason = F.when(F.col("live"), KEY_IS_LIVE).when(~F.col("live"), LATE)
    return key_stats.where(
        (F.col("offers") > 1) | ((F.col("offers") == 1) & conflict_reason.isNotNull())
    ).select(
        *key,
        "_best_priority",
        conflict_reason.alias("_conflict"),
        (F.col("offers") > 1).alias("_contested"),
    )
