"""Change feed corrections: detecting snapshots restated by late-arriving changes, and reverting faulty changes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.columns import first_matching_label, as_predicate
from rowtide.functions.instants import Instant, literal
from rowtide.operators.feeds import CHANGE_TIME, STATE, ChangeFeed
from rowtide.operators.scans import filter_by_keys
from rowtide.operators.writes import upsert
from rowtide.plans.checkpoints import materialize
from rowtide.plans.ordered import first_following, last_preceding
from rowtide.table import VersionedTable

APPEARED = "appeared"
VANISHED = "vanished"
CHANGED = "changed"
CONFLICT = "conflict"
UNCHANGED = "unchanged"
UNDONE = "undone"


class UndoResult(NamedTuple):
    """The table after an undo, and the `outcome` for each key that had a faulty change."""

    table: VersionedTable
    outcomes: DataFrame


def find_restatements(
    table: VersionedTable,
    changes_df: DataFrame,
    feed: ChangeFeed,
    instants: Sequence[Instant],
) -> DataFrame:
    """Find snapshot rows that late-arriving changes modified after the snapshot was published.

    The snapshot for an instant is published just before the first accepted change with a later timestamp. A
    long-running transaction can commit after that point with changes timestamped at or before the instant.

    Returns `instant`, the keys, the `kind` of difference, the `published` and `final` values (null where the key
    is absent), and a `change` struct with the feed metadata of the change that produced the final value.
    """
    keys = table.spec.keys
    position = F.col(feed.position)
    change_time = F.col(CHANGE_TIME)
    position_and_time = F.struct(position.alias("position"), change_time.alias("time"))
    change_metadata = F.struct(*changes_df.drop(*table.data_columns).columns)
    timeline_df = (
        feed.accepted(table, changes_df)
        .scan(_next=first_following(position_and_time))
        .rows
    )
    timeline_df = materialize(
        timeline_df.select(
            *keys,
            position,
            change_time,
            STATE,
            "_next",
            change_metadata.alias("change"),
        )
    )

    # Accepted timestamps never decrease within a key, so the next change determines which snapshots a state applies to.
    def is_superseded(snapshot: Column) -> Column:
        next_is_late = (F.col("_next.position") > snapshot.position) & (
            F.col("_next.time") <= snapshot.instant
        )
        return next_is_late & ~as_predicate(position > snapshot.position)

    def is_final(snapshot: Column) -> Column:
        is_late = (position > snapshot.position) & (change_time <= snapshot.instant)
        return is_late & ~as_predicate(F.col("_next.time") <= snapshot.instant)

    publish_positions = timeline_df.agg(
        *(
            F.min(F.when(change_time > literal(instant), position))
            for instant in instants
        )
    ).first()
    snapshots = F.arrays_zip(
        F.array(*map(literal, instants)).alias("instant"),
        F.lit(list(publish_positions)).cast("array<bigint>").alias("position"),
    )
    affected_snapshots = F.filter(
        snapshots, lambda snapshot: is_superseded(snapshot) | is_final(snapshot)
    )
    states_df = timeline_df.withColumn("_snapshot", F.explode(affected_snapshots))
    snapshot = F.col("_snapshot")

    def first_value_where(condition: Column, name: str) -> Column:
        return F.first(F.when(condition, F.col(name)), ignorenulls=True)

    comparison_df = states_df.groupBy(snapshot.instant.alias("instant"), *keys).agg(
        first_value_where(is_superseded(snapshot), STATE).alias("published"),
        first_value_where(is_final(snapshot), STATE).alias("final"),
        first_value_where(is_final(snapshot), "change").alias("change"),
    )
    kind = first_matching_label(
        [
            (F.isnull("published"), APPEARED),
            (F.isnull("final"), VANISHED),
            (F.lit(True), CHANGED),
        ]
    )
    restated_df = comparison_df.where(~F.col("published").eqNullSafe(F.col("final")))
    return restated_df.select(
        "instant", *keys, kind.alias("kind"), "published", "final", "change"
    )


def undo_changes(
    table: VersionedTable,
    pre_merge_table: VersionedTable,
    changes_df: DataFrame,
    feed: ChangeFeed,
    is_faulty: Column,
    *,
    at: Instant | None = None,
) -> UndoResult:
    """Revert the changes matching `is_faulty` in a merged feed. `pre_merge_table` is the table before that merge.

    Each key is restored to its state just before its first accepted faulty change, using a versioned write at `at`
    (default: one second after the last accepted change). A key is skipped as a 'conflict' if it has a later
    non-faulty change or has since been modified outside the feed, and as 'unchanged' if it is already in the target
    state. This makes the operation idempotent.
    """
    keys = list(table.spec.keys)
    position = F.col(feed.position)
    faulty_position, valid_position = (
        F.when(condition, position)
        for condition in (as_predicate(is_faulty), ~as_predicate(is_faulty))
    )
    timeline_df = (
        feed.accepted(pre_merge_table, changes_df)
        .scan(_earlier=last_preceding(F.struct(STATE)))
        .rows
    )
    changes_by_key = timeline_df.dropna(subset=feed.position).groupBy(keys)
    changes_by_key = materialize(
        changes_by_key.agg(
            F.min(faulty_position).alias("_first_faulty"),
            F.max(valid_position).alias("_last_sound"),
            F.min_by(F.col("_earlier")[STATE], faulty_position).alias("_target"),
            F.max_by(STATE, position).alias("_merged"),
            F.max(CHANGE_TIME).alias(CHANGE_TIME),
        )
    )
    affected_df = changes_by_key.dropna(subset="_first_faulty")
    current_df = filter_by_keys(table, affected_df).current.select(
        *keys, F.struct(*pre_merge_table.value_columns).alias("_live")
    )
    outcome = first_matching_label(
        [
            (F.col("_last_sound") > F.col("_first_faulty"), CONFLICT),
            (F.col("_live").eqNullSafe(F.col("_target")), UNCHANGED),
            (F.col("_live").eqNullSafe(F.col("_merged")), UNDONE),
            (F.lit(True), CONFLICT),
        ]
    )
    outcomes_df = materialize(
        affected_df.join(current_df, keys, "left").select(
            *keys, outcome.alias("outcome"), "_target"
        )
    )

    (last_change_time,) = changes_by_key.agg(F.max(CHANGE_TIME)).first()
    if last_change_time is not None:
        reverts_df = outcomes_df.where(F.col("outcome") == UNDONE).select(
            *keys, "_target", "_target.*"
        )
        table = upsert(
            table,
            reverts_df,
            at=at or last_change_time + timedelta(seconds=1),
            deletes=F.isnull("_target"),
        )
    return UndoResult(table, outcomes_df.drop("_target"))
