"""Partitioning of live rows by the next batch that references their key, for a series of batches known in advance.

A batch with scattered keys touches every key bucket. With this layout, it reads only its own rows from the partition
with its batch number, and writes the merged rows to the partitions of later batches. Every live row is always in
exactly one directory, so the layout is transparent to readers, and any other write restores the key buckets.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.buckets import ShuffleRequirement, LiveRows
from rowtide.operators.feeds import CHANGE_TIME
from rowtide.operators.profile import LAST_CHANGE
from rowtide.parts import PendingPart, SavedPart, split_by_partition_values
from rowtide.plans.checkpoints import materialize_by
from rowtide.sources.store import Store
from rowtide.table import CURRENT

BATCH = "rowtide_batch"
# Partition column for the live rows. Rows that no later batch references go to the `_NO_NEXT_BATCH` partition.
NEXT_BATCH = "live_next_batch"
_NO_NEXT_BATCH = -1
# Number of tasks that write a small batch's partitions.
_NUM_WRITERS = 8


@dataclass(frozen=True)
class LookAhead:
    """Precomputed information about a series of batches, for the batch with the zero-based index `number`.

    Attributes:
        visits: One row per key and `BATCH` that references it, partitioned by `BATCH`. Each row has the
            `NEXT_BATCH` that references the key, and the key's `LAST_CHANGE` in history before the series.
        entries: The staged ledger entries, partitioned by `BATCH`.
    """

    visits: SavedPart
    entries: SavedPart
    keys: tuple[str, ...]
    number: int = 0

    @classmethod
    def of(
        cls,
        batch_keys: DataFrame,
        last_changes: DataFrame,
        entries: SavedPart,
        keys: tuple[str, ...],
    ) -> LookAhead:
        """Build from the distinct keys of each `BATCH`, cast to the table's types, and each key's `LAST_CHANGE`."""
        # A key's last-change row has a null batch, so it sorts before the key's batch rows.
        key_window = Window.partitionBy(*keys).orderBy(BATCH)
        schedule_df = (
            batch_keys.unionByName(last_changes, allowMissingColumns=True)
            .withColumns(
                {
                    NEXT_BATCH: F.lead(BATCH).over(key_window),
                    LAST_CHANGE: F.max(LAST_CHANGE).over(key_window),
                }
            )
            .dropna(subset=BATCH)
        )
        return cls(
            materialize_by(schedule_df.hint("rebalance", BATCH), BATCH), entries, keys
        )

    def with_history_ends(self, deletions: DataFrame | None) -> DataFrame:
        """Union `deletions` with the history end times of this batch's keys, so the merge need not read history.

        End times added by the series itself can be ignored: each is at or before a live row's start or a recorded delete.
        """
        history_ends = self._own_visits.select(
            *self.keys, F.col(LAST_CHANGE).alias(CHANGE_TIME)
        )
        return (
            history_ends if deletions is None else deletions.unionByName(history_ends)
        )

    def dealt(self, store: Store, df: DataFrame) -> LiveRows:
        """Write all live rows, partitioned by the first batch that references their key."""
        first_batches = self.visits.rows.groupBy(*self.keys).agg(
            F.min(BATCH).alias(NEXT_BATCH)
        )
        return LiveRows(
            (self._written(store, df, first_batches, ShuffleRequirement.GROWN),)
        )

    def split(self, live: LiveRows) -> tuple[list[SavedPart], list[SavedPart]]:
        """Split the live rows into this batch's partitions and all others."""
        batch_parts, other_parts = split_by_partition_values(
            (replace(part, partition_by=(NEXT_BATCH,)) for part in live.saved),
            [self.number],
        )
        return [replace(part, partition_by=()) for part in batch_parts], [
            replace(part, partition_by=()) for part in other_parts
        ]

    def passed_on(
        self, store: Store, live: LiveRows, df: DataFrame, shuffle: ShuffleRequirement
    ) -> LiveRows:
        """Replace this batch's partitions with `df`, partitioned by next batch and written as the last saved part."""
        next_batches = self._own_visits.select(*self.keys, NEXT_BATCH)
        return LiveRows(
            (*self.split(live)[1], self._written(store, df, next_batches, shuffle))
        )

    @cached_property
    def _own_visits(self) -> DataFrame:
        return self.visits.of_value(self.number).rows

    def _written(
        self,
        store: Store,
        df: DataFrame,
        next_batches: DataFrame,
        shuffle: ShuffleRequirement,
    ) -> SavedPart:
        assigned_df = df.join(next_batches, list(self.keys), "left").fillna(
            _NO_NEXT_BATCH, NEXT_BATCH
        )
        is_large = shuffle == ShuffleRequirement.GROWN
        assigned_df = (
            assigned_df.hint("rebalance", NEXT_BATCH)
            if is_large
            else assigned_df.repartition(_NUM_WRITERS, NEXT_BATCH)
        )
        staged, _ = store.stage_one(
            CURRENT, PendingPart(assigned_df, (NEXT_BATCH,))
        ).split(lambda _: True)
        return replace(staged, schema=df.schema.toNullable(), partition_by=())
