"""Conflict resolution for a transaction log in which a single late write rolls back its entire transaction.

Transactions are ordered by their last log position. A transaction rolls back if any key it modifies has a
version boundary later than the transaction's start time; otherwise it commits and advances the boundary of all its
keys. A rolled-back transaction advances no boundaries, so each outcome can depend on earlier ones.

Most writes are in order with all other writes to their key and cannot conflict. The rest are resolved in parallel
passes, each of which rolls back the transactions that are late relative to one that is guaranteed to commit.

A transaction that conflicts with exactly one predecessor commits if and only if that predecessor rolls back. Each
pass contracts these dependency chains by pointer doubling, so a chain of length n takes about log n rounds. A
transaction with multiple unresolved conflicts ends a chain. If these are so common that a pass fails to halve the
conflicting writes, the next pass also replays blocks of consecutive transactions in parallel, each as far as the
preceding blocks allow. This resolves at least the entire first block and any conflicts contained in a single block.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.functions.columns import as_predicate
from rowtide.functions.instants import (
    EPOCH,
    literal,
    micros_between,
    seconds_between,
    to_datetime,
    truncate,
)
from rowtide.operators.constraints import REASON
from rowtide.operators.feeds import ChangeBatch, Feed
from rowtide.operators.profile import LAST_CHANGE, get_last_change
from rowtide.plans.checkpoints import (
    CountedDataFrame,
    materialize,
    materialize_with_count,
)
from rowtide.plans.graphs import chain_ends
from rowtide.plans.joins import join_lookup, join_aggregate
from rowtide.plans.ordered import OrderedGroups, max_preceding, running_sum
from rowtide.table import VersionedTable, union_all

ROLLED_BACK = "rolled_back"

# A block holds the transactions that start within a range of this many conflicting writes, so its size is under twice this.
BLOCK_WRITES = 50_000
_NO_BOUNDARY = -(2**63)


class TransactionOutcomes(NamedTuple):
    """Each transaction's `txn_time`, `change_count` and `committed` flag, plus the changes that were rolled back."""

    transactions: DataFrame
    rejects: DataFrame


def resolve_transactions(
    table: VersionedTable, rows: DataFrame, feed: Feed, transaction_column: str
) -> TransactionOutcomes:
    """Determine which transactions commit, by integer ID in `transaction_column`. Null-key changes do not affect outcomes."""
    keys = list(table.spec.keys)
    txn_column = transaction_column
    batch = feed.batch(
        rows.select(*keys, txn_column, feed.position, feed.time).dropna(subset=keys)
    )
    transactions_df = materialize(
        _summarize_transactions(batch.rows, feed, txn_column, table.spec.precision)
    )
    writes_df = join_lookup(
        batch.rows.select(*keys, txn_column), transactions_df, [txn_column]
    ).select(*keys, "_turn", "txn_time")
    writes_df = writes_df.unionByName(
        _get_stored_boundaries(table, batch), allowMissingColumns=True
    )
    writes_df = writes_df.select(
        *keys, "_turn", micros_between(literal(EPOCH), "txn_time").alias("_time")
    )

    sample_df = batch.rows.withColumnRenamed(feed.position, "_turn")
    conflicts = _contested(
        OrderedGroups.of(
            writes_df, keys, ["_turn"], like=sample_df, row_count=batch.row_count
        ).thinned()
    )
    failed_df = _find_failed_transactions(conflicts, keys).withColumn(
        "committed", F.lit(False)
    )

    outcomes_df = (
        transactions_df.join(failed_df, "_turn", "left")
        .fillna({"committed": True})
        .drop("_turn")
    )
    rolled_back_df = outcomes_df.where(~F.col("committed")).select(txn_column)
    rejects_df = (
        join_aggregate(rows, rolled_back_df, [txn_column], "inner")
        .select(rows.columns)
        .distinct()
    )
    return TransactionOutcomes(
        outcomes_df, rejects_df.withColumn(REASON, F.lit(ROLLED_BACK))
    )


def estimate_open_durations(
    rows: DataFrame, feed: Feed, transaction_column: str
) -> DataFrame:
    """Return each transaction's `txn_time`, `change_count` and `open_seconds`, a lower bound on its duration.

    The log has no commit timestamps, but a transaction cannot end before any preceding transaction has started.
    """
    transactions_df, row_count = materialize_with_count(
        _summarize_transactions(rows, feed, transaction_column, "second")
    )
    ordered = OrderedGroups.of(
        transactions_df, [], ["_turn"], row_count=row_count
    ).scan(_latest=max_preceding("txn_time"))
    min_duration = seconds_between("txn_time", F.greatest("txn_time", "_latest"))
    return ordered.rows.withColumn("open_seconds", min_duration).drop(
        "_turn", "_latest"
    )


def _summarize_transactions(
    rows: DataFrame, feed: Feed, transaction_column: str, precision: str
) -> DataFrame:
    return rows.groupBy(transaction_column).agg(
        truncate(F.min(feed.time), precision).alias("txn_time"),
        F.count_distinct(feed.position).alias("change_count"),
        F.max(feed.position).alias("_turn"),
    )


def _get_stored_boundaries(table: VersionedTable, batch: ChangeBatch) -> DataFrame:
    """Return each key's current start, or else its last history end, as a write with no `_turn` so it sorts first."""
    spec = table.spec
    cutoff = to_datetime(batch.earliest, spec.precision)
    current_starts_df = table.current.select(*spec.keys, spec.start)
    candidates_df = current_starts_df.unionByName(
        get_last_change(table, cutoff), allowMissingColumns=True
    )
    boundaries_df = candidates_df.groupBy(*spec.keys).agg(
        F.coalesce(F.max(spec.start), F.max(LAST_CHANGE)).alias("txn_time")
    )
    return boundaries_df.where(F.col("txn_time") > literal(cutoff))


def _contested(writes: OrderedGroups) -> CountedDataFrame:
    """Return writes that are out of order with another write to the same key. `_doubtful` flags the late arrivals."""
    scanned_df = (
        writes.scan(_latest=max_preceding("_time"))
        .max_after("_negated_earliest", -F.col("_time"))
        .rows
    )
    is_late = F.col("_time") < F.col("_latest")
    has_late_successor = F.col("_time") > -F.col("_negated_earliest")
    conflicts_df = scanned_df.where(is_late | has_late_successor)
    return materialize_with_count(
        conflicts_df.select(
            *writes.keys, "_turn", "_time", as_predicate(is_late).alias("_doubtful")
        )
    )


def _find_failed_transactions(
    conflicts: CountedDataFrame, keys: Sequence[str]
) -> DataFrame:
    failed_dfs = [conflicts.rows.select("_turn").limit(0)]
    needs_block_replay = False
    while conflicts.row_count:
        writes_df, row_count = conflicts
        unresolved_df = _in_doubt(conflicts, keys).withColumn("_in_doubt", F.lit(True))
        flagged_writes = OrderedGroups.of(
            join_aggregate(writes_df, unresolved_df, ["_turn"]),
            keys,
            ["_turn"],
            like=writes_df,
            row_count=row_count,
        )
        committed_time = F.when(F.col("_in_doubt").isNull(), F.col("_time"))
        bounded_df = flagged_writes.scan(
            _settled=max_preceding(committed_time), _latest=max_preceding("_time")
        ).rows
        late_df = bounded_df.where(F.col("_time") < F.col("_settled")).select("_turn")
        if needs_block_replay:
            late_df = late_df.union(
                _find_failures_by_block(materialize(bounded_df), keys)
            )
        failed_dfs.append(materialize(late_df.distinct()))
        remaining_df = join_lookup(writes_df, failed_dfs[-1], ["_turn"], "left_anti")
        conflicts = _contested(
            OrderedGroups.of(
                remaining_df, keys, ["_turn"], like=writes_df, row_count=row_count
            )
        )
        needs_block_replay = 2 * conflicts.row_count > row_count
    return union_all(failed_dfs)


def _in_doubt(conflicts: CountedDataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the `_turn` of each late transaction, unless an even-length single-conflict chain links it to an on-time one."""
    write = F.struct("_time", "_turn")
    latest = F.col("_latest")
    # The earlier of a write and the latest preceding write is a candidate for the second-latest timestamp.
    second_latest_candidate = F.when(write != latest, F.least("_time", latest["_time"]))
    writes = OrderedGroups.of(
        conflicts.rows, keys, ["_turn"], row_count=conflicts.row_count
    )
    late_df = (
        writes.scan(_latest=max_preceding(write))
        .scan(_second_latest=max_preceding(second_latest_candidate))
        .rows.where("_doubtful")
    )

    conflicting_txn = F.when(
        ~as_predicate(F.col("_time") < F.col("_second_latest")), latest["_turn"]
    )
    has_single_conflict = (F.count(conflicting_txn) == F.count("*")) & (
        F.min(conflicting_txn) == F.max(conflicting_txn)
    )
    dependencies_df = late_df.groupBy(F.col("_turn").alias("id")).agg(
        F.when(has_single_conflict, F.min(conflicting_txn)).alias("link")
    )
    dependencies_df = materialize(dependencies_df)
    even_chains_df = chain_ends(dependencies_df).where(F.col("distance") % 2 == 0)
    committed_df = join_lookup(
        even_chains_df, dependencies_df.selectExpr("id AS end"), ["end"], "left_anti"
    )
    return dependencies_df.join(committed_df, "id", "left_anti").selectExpr(
        "id AS _turn"
    )


def _find_failures_by_block(writes_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the `_turn` of each transaction that fails regardless of unresolved transactions before its block.

    The key boundary seen by a write lies between its `_settled` and `_latest` values. Replay tightens both bounds:
    a transaction guaranteed to commit raises the lower bound, and only one that may commit raises the upper bound.
    """

    def replay_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([("_place", "ascending"), ("_latest", "ascending")])
        lower_bounds = {}
        upper_bounds = {}
        failed_mask = []
        rows = zip(
            *(
                block[name].to_pylist()
                for name in ("_place", "_time", "_key", "_settled", "_latest")
            )
        )
        for (_, txn_time), txn_writes in groupby(rows, itemgetter(0, 1)):
            txn_keys = []
            for *_, key, settled, latest in txn_writes:
                lower_bounds[key] = max(lower_bounds.get(key, settled), settled)
                upper_bounds.setdefault(key, latest)
                txn_keys.append(key)
            will_fail, will_commit = any(
                txn_time < lower_bounds[key] for key in txn_keys
            ), all(txn_time >= upper_bounds[key] for key in txn_keys)
            failed_mask += [will_fail] * len(txn_keys)
            lower_bounds.update((key, txn_time) for key in txn_keys if will_commit)
            upper_bounds.update(
                (key, max(upper_bounds[key], txn_time))
                for key in txn_keys
                if not will_fail
            )
        return block.select(["_turn"]).filter(failed_mask)

    txn_sizes_df, txn_count = materialize_with_count(
        writes_df.dropna(subset="_turn").groupBy("_turn").count()
    )
    offsets_df = (
        OrderedGroups.of(txn_sizes_df, [], ["_turn"], row_count=txn_count)
        .scan(_place=running_sum(F.col("count")))
        .rows
    )
    # An oversized transaction is always last in its block, so excluding it does not affect the others in that block.
    offsets_df = offsets_df.where(F.col("count") <= BLOCK_WRITES)
    blocks_df = offsets_df.selectExpr(
        "_turn", "_place", f"(_place - count) DIV {BLOCK_WRITES} AS _block"
    )
    block_writes_df = join_aggregate(writes_df, blocks_df, ["_turn"], "inner").select(
        *blocks_df.columns,
        "_time",
        F.dense_rank().over(Window.partitionBy("_block").orderBy(*keys)).alias("_key"),
        *(
            F.coalesce(bound, F.lit(_NO_BOUNDARY)).alias(bound)
            for bound in ("_settled", "_latest")
        ),
    )
    return block_writes_df.groupBy("_block").applyInArrow(
        replay_block, writes_df.select("_turn").schema
    )
