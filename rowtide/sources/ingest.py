"""Exactly-once ingestion of feeds into a stored table."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial, reduce
from itertools import batched
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from rowtide.buckets import KEY_BUCKET, ShuffleRequirement, LiveRows
from rowtide.functions.instants import OPEN_END, to_datetime
from rowtide.operators.feeds import (
    DELETIONS,
    DESTINATION,
    REJECTS,
    ChangeBatch,
    ChangeFeed,
    Feed,
    MergeResult,
    require_no_rejects,
)
from rowtide.operators.profile import get_last_change
from rowtide.parts import PendingPart, SavedPart, split_by_partition_values
from rowtide.plans.checkpoints import (
    materialize,
    materialize_by,
    materialize_with_count,
)
from rowtide.plans.layout import history_write_options, sort_for_append
from rowtide.plans.parallel import run_concurrently
from rowtide.plans.semi_joins import KeyFilter
from rowtide.sources.ledger import PositionLedger
from rowtide.sources.look_ahead import BATCH, LookAhead
from rowtide.sources.store import Rows, Store
from rowtide.sources.tables import (
    DELETIONS_HORIZON,
    read_table,
    replace_buckets,
    save_table,
    stage_table,
)
from rowtide.table import (
    CURRENT,
    HISTORY,
    MINUTE_COLUMNS,
    VersionedTable,
    union_all,
    union_with_label,
)

BATCH_REPORT = "batch_report"

_MAX_SINGLE_TASK_ROWS = 1_000_000
# Maximum batches per look-ahead. Bounds the number of directories that a batch writes and a commit lists.
_BATCHES_AHEAD = 64
# Approximate cost of a look-ahead, measured in full rewrites of the live rows.
_LOOK_AHEAD_REWRITE_THRESHOLD = 3


@dataclass(frozen=True)
class LogSegments:
    """Consecutive segments of a log, each defined by a filter condition. Iterating yields one DataFrame per segment."""

    log: DataFrame
    conditions: Sequence[Column]

    def __iter__(self) -> Iterator[DataFrame]:
        return map(self.log.where, self.conditions)


def ingest(
    store: Store,
    rows: DataFrame | ChangeBatch,
    feed: Feed,
    *,
    fail_on: Collection[str] = (),
    report: bool = False,
    append: Mapping[str, Rows] | None = None,
    properties: Mapping[str, Any] | None = None,
    ahead: LookAhead | None = None,
) -> Store:
    """Merge a batch of feed rows into the stored table and append rejected rows to 'rejects'.

    History is append-only. Only the live buckets containing the batch's keys are listed, read and rewritten, and
    only rows with those keys take part in the merge. Log positions, `append` and `properties` are committed
    atomically with the data, so reruns and redeliveries are idempotent. If batches arrive in log order, the result
    does not depend on the batch boundaries. If a change is rejected for one of the reasons in `fail_on`, nothing
    is written to the store. With `report`, a row of batch metrics is appended to 'batch_report'.
    `ingest_in_batches` passes `ahead` while the live rows are partitioned by batch instead of by key bucket.
    """
    ledger = PositionLedger(store, feed.position)
    batch = feed.batch(rows)
    if ledger.may_have_seen(batch.first_position):
        batch = feed.batch(
            materialize(
                ledger.unseen(batch.rows, batch.first_position, batch.last_position)
            )
        )
    if batch.row_count == 0 and REJECTS in store:
        return store

    table = stage_table(read_table(store), store, link_live=bool(ahead))
    if ahead:
        batch_parts, _ = ahead.split(table.live)
        touched, affected_df = [
            path for part in batch_parts for path in part.paths
        ], union_all(part.rows for part in batch_parts)
    else:
        keys_df = batch.rows.select(_cast_key_columns(table)).dropna()
        touched, key_filter = table.live.buckets.holding(keys_df), KeyFilter.of(
            keys_df, batch.row_count
        )
        buckets_df = union_all(
            part.rows
            for part in split_by_partition_values(table.live.saved, touched)[0]
        ).drop(KEY_BUCKET)
        affected_df = key_filter.passing(buckets_df)

    target = table.refilled(affected_df)
    horizon = store.properties[DELETIONS_HORIZON]
    deletions = None
    if feed.reaches_deleted_keys:
        horizon = _get_deletions_horizon(store)
        deletions = store.read(DELETIONS) if DELETIONS in store else None
        if _needs_history(to_datetime(batch.earliest, table.spec.precision), horizon):
            if ahead:
                deletions = ahead.with_history_ends(deletions)
            else:
                target = replace(target, past=table.past)
    if fail_on:
        require_no_rejects(feed.rejects(target, batch, deletions), fail_on)

    entries = (
        ahead.entries.of_value(ahead.number) if ahead else ledger.entries(batch.rows)
    )
    staged = _written(feed.merge(target, batch, deletions), entries, ledger)
    merged_part = staged.pop(CURRENT)
    shuffle = (
        ShuffleRequirement.SHUFFLED
        if batch.row_count <= _MAX_SINGLE_TASK_ROWS
        else ShuffleRequirement.GROWN
    )
    if ahead:
        live = ahead.passed_on(store, table.live, merged_part.rows, shuffle)
    else:
        live = replace_buckets(
            store,
            table.live,
            touched,
            key_filter.failing(buckets_df).unionByName(merged_part.rows),
            shuffle,
        )
    if report:
        # With look-ahead, count rows in the single merge output directory, not the many partitions they moved to.
        staged[BATCH_REPORT] = _build_batch_report(
            {**staged, CURRENT: merged_part if ahead else live.saved[-1]},
            len(touched),
            ledger,
        )
    table = replace(table, live=live, past=(*table.past, staged.pop(HISTORY)))
    commit_properties = {
        **ledger.properties(batch.last_position),
        DELETIONS_HORIZON: horizon,
        **(properties or {}),
    }
    return save_table(
        table,
        store,
        append={**staged, **(append or {})},
        properties=commit_properties,
        link_live=True,
    )


def ingest_in_batches(
    store: Store, log: DataFrame, feed: Feed, num_batches: int, *, report: bool = False
) -> Store:
    """Merge a log in at most `num_batches` consecutive batches, each committed separately by `ingest`.

    If the batches would rewrite the key buckets many times, an initial commit repartitions the live rows by the
    first batch that references their key, and a final commit restores the buckets. Neither changes any data. Each
    batch in between reads and writes only the live rows for its own keys, and reads its changes and the history
    information it needs from its own partitions. A rerun resumes where the previous run stopped.
    """
    for conditions in batched(
        stretches(log, feed.position, num_batches).conditions, _BATCHES_AHEAD
    ):
        table = read_table(store)
        batches, ahead = _prepare_batches(store, log, conditions, feed)
        if ahead:
            store = _commit_live_layout(store, ahead.dealt(store, table.current))
        for batch_id, rows in enumerate(batches):
            store = ingest(
                store,
                rows,
                feed,
                report=report,
                ahead=ahead and replace(ahead, number=batch_id),
            )
        if ahead:
            live = replace(read_table(store).live, buckets=table.live.buckets)
            store = _commit_live_layout(store, live.replaced(live.rows))
    return store


def rebuild(
    store: Store, empty_table: VersionedTable, rows: DataFrame, feed: ChangeFeed
) -> Store:
    """Replace the stored table with a full rebuild from the log. `ingest` can then continue incrementally."""
    ledger = PositionLedger(store.cleared(), feed.position)
    batch = feed.batch(rows)
    staged = _written(
        feed.rebuild(empty_table, batch), ledger.entries(batch.rows), ledger
    )
    table = VersionedTable.of(
        empty_table.spec, staged.pop(CURRENT), staged.pop(HISTORY)
    )
    return save_table(
        table,
        store,
        overwrite=staged,
        properties=ledger.properties(batch.last_position),
    )


def stretches(log: DataFrame, position_col: str, num_segments: int) -> LogSegments:
    """Split a log into at most `num_segments` consecutive segments of similar size, keeping duplicates together."""
    quantiles = [i / num_segments for i in range(1, num_segments)]
    bounds = (
        log.agg(F.percentile_approx(position_col, quantiles, 1_000)).first()[0]
        if quantiles
        else None
    )
    conditions, is_remaining = [], F.lit(True)
    for bound in sorted(set(bounds or [])):
        conditions.append(is_remaining & (F.col(position_col) <= bound))
        is_remaining = F.col(position_col) > bound
    return LogSegments(log, [*conditions, is_remaining])


def applied_through(store: Store, feed: Feed) -> int | None:
    """Return the feed's high-water mark: the highest log position ingested into the stored table."""
    return PositionLedger(store, feed.position).highest


def _cast_key_columns(table: VersionedTable) -> list[Column]:
    return [F.col(key).cast(table.live.schema[key].dataType) for key in table.spec.keys]


def _prepare_batches(
    store: Store, log: DataFrame, conditions: Sequence[Column], feed: Feed
) -> tuple[Iterator[DataFrame | ChangeBatch], LookAhead | None]:
    """Return one batch per condition and an optional look-ahead. Splits the log in one pass unless batches are few."""
    if len(conditions) <= _LOOK_AHEAD_REWRITE_THRESHOLD:
        return map(log.where, conditions), None
    batch_id_col = F.coalesce(
        *(F.when(condition, batch_id) for batch_id, condition in enumerate(conditions))
    )
    batched_df = log.where(reduce(or_, conditions)).withColumn(BATCH, batch_id_col)
    changes = materialize_by(batched_df.hint("rebalance", BATCH), BATCH)
    batch_stats = {
        row[BATCH]: row
        for row in changes.rows.groupBy(BATCH).agg(*feed.measures).collect()
    }
    # Validate lazily, so that the batches before an invalid one are still committed.
    batches = (
        feed.batch(changes.of_value(batch_id).rows, batch_stats.get(batch_id))
        for batch_id in range(len(conditions))
    )
    return batches, _plan_look_ahead(store, changes.rows, feed, batch_stats.values())


def _plan_look_ahead(
    store: Store, changes: DataFrame, feed: Feed, batch_stats: Collection[Row]
) -> LookAhead | None:
    """Plan a look-ahead for the new changes, or return None if key buckets are cheaper. Takes one stats row per batch."""
    table = read_table(store)
    ledger = PositionLedger(store, feed.position)
    keys = table.spec.keys
    buckets = table.live.buckets
    position_range = min(stats.first_position for stats in batch_stats), max(
        stats.last_position for stats in batch_stats
    )
    new_changes = ledger.unseen(
        changes.select(*_cast_key_columns(table), feed.position, BATCH), *position_range
    )
    batch_keys, batch_key_count = materialize_with_count(
        new_changes.select(*keys, BATCH).dropna().distinct()
    )
    if batch_key_count <= _LOOK_AHEAD_REWRITE_THRESHOLD * (
        buckets.count if buckets else 0
    ):
        return None

    earliest = min(
        to_datetime(stats.earliest or OPEN_END, table.spec.precision)
        for stats in batch_stats
    )
    needs_history = feed.reaches_deleted_keys and _needs_history(
        earliest, store.properties[DELETIONS_HORIZON]
    )
    last_changes = get_last_change(
        table if needs_history else table.refilled(table.live), after=earliest
    )
    entries, _ = store.stage_one(
        ledger.dataset, PendingPart(ledger.entries(new_changes, BATCH), (BATCH,))
    ).split(lambda _: True)
    return LookAhead.of(batch_keys, last_changes, entries, keys)


def _needs_history(earliest: datetime, horizon: str | None) -> bool:
    """Return whether changes at or after `earliest` can precede a delete that is recorded only in history."""
    return horizon is None or earliest < to_datetime(horizon)


def _commit_live_layout(store: Store, live: LiveRows) -> Store:
    """Commit a new physical layout of the live rows without changing the data."""
    preserved_properties = {DELETIONS_HORIZON: store.properties[DELETIONS_HORIZON]}
    return save_table(
        read_table(store).advanced(live),
        store,
        properties=preserved_properties,
        link_live=True,
    )


def _get_deletions_horizon(store: Store) -> str | None:
    """Return the timestamp after which merges have recorded every delete, so later changes need no history lookup.

    Computing it takes one scan, which pays off only from the second batch onward.
    """
    stored_horizon = store.properties[DELETIONS_HORIZON]
    if stored_horizon is not None or DELETIONS not in store:
        return stored_horizon
    table = read_table(store)
    return (
        table.history.agg(F.max(table.spec.end)).first()[0] or datetime.min
    ).isoformat()


def _written(
    merge: MergeResult, entries: DataFrame | SavedPart, ledger: PositionLedger
) -> dict[str, SavedPart]:
    """Stage all merge outputs and the batch's ledger entries concurrently. Saved entries are not rewritten."""
    store, spec = ledger.store, merge.before.spec
    rows = sort_for_append(merge.rows, spec, DESTINATION)
    columns = {**merge.columns, HISTORY: [*merge.columns[HISTORY], *MINUTE_COLUMNS]}
    staged = run_concurrently(
        store.spark,
        {
            "merge": partial(
                store.stage_split,
                rows,
                DESTINATION,
                columns,
                history_write_options(spec),
            ),
            "positions": partial(store.stage, ledger.dataset, entries),
        },
    )
    return {**staged["merge"], ledger.dataset: staged["positions"][0]}


def _build_batch_report(
    staged: Mapping[str, SavedPart], num_buckets: int, ledger: PositionLedger
) -> DataFrame:
    count_dfs = {
        name: staged[name].rows.select(F.lit(1).alias("rows"))
        for name in (CURRENT, HISTORY, REJECTS)
    }
    count_dfs["changes"] = staged[ledger.dataset].rows.selectExpr(
        "last - first + 1 AS rows"
    )
    totals = {
        name: F.coalesce(F.sum(F.when(F.col("kind") == name, F.col("rows"))), F.lit(0))
        for name in count_dfs
    }
    return union_with_label("kind", count_dfs).agg(
        F.lit(ledger.store.version + 1).alias("commit"),
        (totals["changes"] - totals[REJECTS]).alias("changes_applied"),
        totals[REJECTS].alias("changes_skipped"),
        totals[CURRENT].alias("live_rows_written"),
        totals[HISTORY].alias("history_rows_written"),
        F.lit(num_buckets).alias("buckets_touched"),
    )
