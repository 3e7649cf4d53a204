"""Streaming throughput and session aggregations over a log with late, out-of-order and duplicate rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.columns import ColumnOrName, as_predicate
from rowtide.functions.instants import truncate
from rowtide.parts import PendingPart, split_by_partition_values
from rowtide.plans.checkpoints import materialize
from rowtide.plans.ordered import OrderedGroups, max_preceding, running_sum
from rowtide.sources.ledger import PositionLedger
from rowtide.sources.store import Rows, Store
from rowtide.table import union_all

THROUGHPUT = "throughput"
SLOT_DATE = "slot_date"
FRAGMENTS = "run_fragments"


@dataclass(frozen=True)
class ThroughputMonitor:
    """Maintains `row_count`, `first_time` and `last_time` per `group` and tumbling event-time window.

    A late row updates the window it belongs to. The output is partitioned by date, and each batch
    overwrites only the partitions it affects.
    """

    position: str
    time: str
    group: str
    slot_minutes: int

    def __call__(self, store: Store, batch: DataFrame) -> Store:
        def update_throughput(new_rows: DataFrame) -> dict[str, Rows]:
            window_start = truncate(self.time, "minute", self.slot_minutes).alias(
                "slot_start"
            )
            partials = _to_partial_aggregates(
                new_rows, self.time, window_start, self.group
            )
            window_date = F.col("slot_start").cast("date")
            unaffected_parts = []
            if THROUGHPUT in store:
                (batch_dates,) = partials.agg(
                    F.collect_set(window_date.cast("string"))
                ).first()
                affected_parts, unaffected_parts = split_by_partition_values(
                    store.parts(THROUGHPUT), batch_dates
                )
                partials = union_all(
                    [partials, *(part.rows.drop(SLOT_DATE) for part in affected_parts)]
                )
            totals = _merge_partial_aggregates(
                partials, "slot_start", self.group
            ).withColumn(SLOT_DATE, window_date)
            return {
                THROUGHPUT: [
                    *unaffected_parts,
                    PendingPart(totals.hint("rebalance", SLOT_DATE), (SLOT_DATE,)),
                ]
            }

        return _commit_new_rows(
            store,
            batch.select(self.position, self.time, self.group),
            self.position,
            update_throughput,
        )

    def read(self, store: Store) -> DataFrame:
        return store.read(THROUGHPUT).drop(SLOT_DATE)


@dataclass(frozen=True)
class RunSessionizer:
    """Groups each `key`'s rows into sessions (runs), split at gaps longer than `max_pause_seconds`.

    Rows in one tumbling window of that length always share a session, so a batch appends just one fragment
    per key and window. Fragments are merged on read, which lets a late row bridge two sessions.
    """

    position: str
    time: str
    key: str
    max_pause_seconds: int

    def __call__(self, store: Store, batch: DataFrame) -> Store:
        def append_fragments(new_rows: DataFrame) -> dict[str, Rows]:
            window_start = truncate(self.time, "second", self.max_pause_seconds).alias(
                "slot_start"
            )
            fragments = _merge_partial_aggregates(
                _to_partial_aggregates(new_rows, self.time, self.key, window_start),
                self.key,
                "slot_start",
            )
            existing_parts = store.parts(FRAGMENTS) if FRAGMENTS in store else ()
            return {
                FRAGMENTS: [
                    *existing_parts,
                    PendingPart(fragments.withColumn("commit", F.lit(store.version))),
                ]
            }

        keyed_rows = batch.select(self.position, self.time, self.key).dropna(
            subset=self.key
        )
        return _commit_new_rows(store, keyed_rows, self.position, append_fragments)

    def read(self, store: Store) -> DataFrame:
        """Return one row per session, with its key, `first_time`, `last_time` and `row_count`."""
        continues_session = F.col("first_time") <= F.timestamp_add(
            "SECOND", F.lit(self.max_pause_seconds), "_reach"
        )
        fragments = (
            OrderedGroups.of(
                store.read(FRAGMENTS), [self.key], ["first_time", "commit"]
            )
            .scan(_reach=max_preceding("last_time"))
            .scan(_run=running_sum((~as_predicate(continues_session)).cast("int")))
        )
        return _merge_partial_aggregates(fragments.rows, self.key, "_run").drop("_run")


def _commit_new_rows(
    store: Store,
    batch: DataFrame,
    position_col: str,
    build_datasets: Callable[[DataFrame], Mapping[str, Rows]],
) -> Store:
    """Commit the output of `build_datasets` for the batch's unprocessed rows, and record those rows in the ledger."""
    ledger = PositionLedger(store, position_col)
    min_position, max_position = batch.agg(
        F.min(position_col), F.max(position_col)
    ).first()
    new_rows = materialize(ledger.unseen(batch.distinct(), min_position, max_position))
    return store.commit(
        overwrite=build_datasets(new_rows),
        append={ledger.dataset: ledger.entries(new_rows)},
        properties=ledger.properties(max_position),
    )


def _to_partial_aggregates(
    df: DataFrame, time_col: str, *group_cols: ColumnOrName
) -> DataFrame:
    return df.select(
        *group_cols,
        F.col(time_col).alias("first_time"),
        F.col(time_col).alias("last_time"),
        F.lit(1).alias("row_count"),
    )


def _merge_partial_aggregates(
    partials: DataFrame, *group_cols: ColumnOrName
) -> DataFrame:
    return partials.groupBy(*group_cols).agg(
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("row_count").alias("row_count"),
    )
