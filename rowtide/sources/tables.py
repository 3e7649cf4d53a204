"""Reading and writing versioned tables in a store."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import asdict, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from rowtide.buckets import (
    ShuffleRequirement,
    KeyBuckets,
    LiveRows,
    distinct_buckets,
    bucket_filter,
)
from rowtide.errors import CommitConflictError, RowtideError
from rowtide.functions.columns import get_hash_types
from rowtide.operators.feeds import DELETIONS
from rowtide.parts import split_by_partition_values
from rowtide.plans.layout import (
    apply_history_layout,
    sort_into_buckets,
    cluster_imported_history,
)
from rowtide.plans.parallel import run_concurrently
from rowtide.sources.store import Rows, Store
from rowtide.table import (
    CURRENT,
    HISTORY,
    TableLineage,
    TableSpec,
    VersionedTable,
    union_all,
)

# Store property: the timestamp after which the deletions dataset is complete. Writes other than feed merges unset it.
DELETIONS_HORIZON = "deletions_horizon"
# Store property: the version of the commit that created the table.
CREATED = "created"

_SPEC_KEY = "table"
_BUCKETS_KEY = "key_buckets"


def has_table(store: Store) -> bool:
    return store.properties.get(_SPEC_KEY) is not None


def open_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the latest committed version of the table at `path`."""
    return read_table(Store.open(spark, path))


def read_table(store: Store) -> VersionedTable:
    """Read the stored table lazily. Live and history directories are not listed until their rows are used."""
    if not has_table(store):
        raise RowtideError(f"{store.path} holds no versioned table")
    spec = TableSpec.from_dict(store.properties[_SPEC_KEY])
    buckets = store.properties.get(_BUCKETS_KEY)
    live = LiveRows(store.parts(CURRENT), buckets and KeyBuckets.from_dict(buckets))
    return VersionedTable(
        spec,
        live,
        store.parts(spec.history_name),
        origin=TableLineage(store.path, store.version),
    )


def is_from_store(table: VersionedTable, store: Store) -> bool:
    """Return whether the table was read from any version of this store."""
    return table.origin is not None and table.origin.path == store.path


def save_table(
    table: VersionedTable,
    store: Store,
    *,
    overwrite: Mapping[str, Rows] | None = None,
    append: Mapping[str, Rows] | None = None,
    properties: Mapping[str, Any] | None = None,
    link_live: bool = False,
    link_history: bool = False,
) -> Store:
    """Atomically commit the table's live rows, history and spec, along with any other datasets.

    A table read from this store raises `CommitConflictError` if the store has changed since. Any other
    table replaces the stored one and all its associated state, such as its rejects and feed positions.

    History that is already in a store is linked rather than copied, as is every unmodified bucket of live rows.
    Unbucketed live rows are copied into buckets; with `link_live`, this is deferred until they change. The first save
    of a versioned table also rewrites its history files in the `cluster_by` layout, so that reads can skip most of
    them; with `link_history` they stay in place until `plans.layout.cluster_history` is called.
    """
    if is_from_store(table, store):
        if table.origin.version != store.version:
            raise CommitConflictError(
                f"{store.path} has moved on from version {table.origin.version}; read it again"
            )
    elif has_table(store):
        store = store.cleared()
    table = stage_table(table, store, link_live=link_live, link_history=link_history)
    table_properties = {
        _SPEC_KEY: table.spec.to_dict(),
        _BUCKETS_KEY: table.live.buckets and asdict(table.live.buckets),
        CREATED: store.properties.get(CREATED, store.version + 1),
        DELETIONS_HORIZON: None,
    }
    table_datasets = {CURRENT: table.live.saved, table.spec.history_name: table.past}
    return store.commit(
        overwrite={
            **table_datasets,
            **_rename_deletion_keys(store, table),
            **(overwrite or {}),
        },
        append=append,
        drop=_get_superseded_datasets(store, table.spec),
        properties={**table_properties, **(properties or {})},
    )


def stage_table(
    table: VersionedTable,
    store: Store,
    *,
    link_live: bool = False,
    link_history: bool = False,
) -> VersionedTable:
    """Write the table to the store without committing, so checks can read the exact files a commit would publish."""
    table.require_writable()
    is_first_save = table.origin is None or table.origin.version == 0
    if is_first_save and table.spec.versioning and not link_history:
        table = cluster_imported_history(table)
    writes = {
        CURRENT: partial(_stage_live_rows, table, store, link_live),
        HISTORY: partial(
            store.stage,
            table.spec.history_name,
            apply_history_layout(table.past, table.spec),
        ),
    }
    staged = run_concurrently(store.spark, writes)
    return VersionedTable(
        table.spec, staged[CURRENT], staged[HISTORY], origin=table.origin
    )


def replace_buckets(
    store: Store,
    live: LiveRows,
    bucket_ids: Collection[int],
    df: DataFrame,
    shuffle: ShuffleRequirement,
) -> LiveRows:
    """Replace the given buckets with `df`, written as the last saved part. Other buckets stay in place.

    If the buckets exceed their target size, all live rows are rewritten into a larger number of buckets.
    """
    live = _write_buckets(store, live, bucket_ids, df, shuffle)
    buckets = live.buckets
    fit_buckets = partial(
        KeyBuckets.fitting, store.spark, live.buckets.keys, live.buckets.types
    )
    # Use the written buckets as a sample, and measure all buckets only if it suggests that more are needed.
    if fit_buckets(buckets.size * buckets.count).count > buckets.count:
        if (
            resized := fit_buckets(sum(part.size() for part in live.saved))
        ).count > buckets.count:
            return _write_buckets(
                store,
                LiveRows((), resized),
                range(resized.count),
                live.rows,
                ShuffleRequirement.SHUFFLED,
            )
    return live


def drop_table(store: Store) -> Store:
    """Commit a version with no datasets. Data files are not deleted; see `Store.unused_paths`."""
    return store.cleared().commit()


def _stage_live_rows(table: VersionedTable, store: Store, link: bool) -> LiveRows:
    live, keys = table.live, table.spec.keys
    if link and live.unsaved is None:
        return live
    if live.is_bucketed:
        touched_buckets = (
            distinct_buckets(union_all(live.touched)) if live.touched else []
        )
        if not touched_buckets:
            return LiveRows(live.saved, live.buckets)
        touched_df = live.rows.where(bucket_filter(touched_buckets)).drop(*table.marks)
        return replace_buckets(store, live, touched_buckets, touched_df, live.disorder)
    hash_types = get_hash_types(live.schema, keys)
    if live.buckets:
        buckets = replace(live.buckets, keys=keys, types=hash_types)
    else:
        buckets = KeyBuckets.fitting(
            store.spark, keys, hash_types, sum(part.size() for part in live.saved)
        )
    shuffle = max(live.disorder, ShuffleRequirement.SHUFFLED)
    return replace_buckets(
        store, LiveRows((), buckets), range(buckets.count), table.current, shuffle
    )


def _write_buckets(
    store: Store,
    live: LiveRows,
    bucket_ids: Collection[int],
    df: DataFrame,
    shuffle: ShuffleRequirement,
) -> LiveRows:
    unchanged_parts = (
        split_by_partition_values(live.saved, bucket_ids)[1] if live.saved else []
    )
    staged = store.stage_one(CURRENT, sort_into_buckets(df, live.buckets, shuffle))
    avg_bucket_size = (
        staged.size() // len(bucket_ids) if bucket_ids else live.buckets.size
    )
    return LiveRows(
        (*unchanged_parts, staged), replace(live.buckets, size=avg_bucket_size)
    )


def _rename_deletion_keys(store: Store, table: VersionedTable) -> dict[str, Rows]:
    """Apply key column renames to the deletions dataset, so that late-arriving changes are still detected."""
    if not (is_from_store(table, store) and DELETIONS in store):
        return {}
    stored_spec = spec = TableSpec.from_dict(store.properties[_SPEC_KEY])
    parts = store.parts(DELETIONS)
    for old_name, new_name in table.origin.renames:
        if old_name in spec.keys:
            spec, parts = spec.renaming(old_name, new_name), [
                part.renamed(old_name, new_name) for part in parts
            ]
    return (
        {DELETIONS: parts} if stored_spec.keys != spec.keys == table.spec.keys else {}
    )


def _get_superseded_datasets(store: Store, spec: TableSpec) -> list[str]:
    if not has_table(store):
        return []
    stored_spec = TableSpec.from_dict(store.properties[_SPEC_KEY])
    return (
        [stored_spec.history_name]
        if stored_spec.keys == spec.keys
        else [stored_spec.history_name, DELETIONS]
    )
