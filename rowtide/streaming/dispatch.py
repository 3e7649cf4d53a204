"""A work queue backed by a stored table and driven by a stream of worker steps."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.errors import SchemaError
from rowtide.functions.columns import get_hash_types
from rowtide.operators.feeds import StepFeed
from rowtide.operators.writes import get_lowest_key_candidates
from rowtide.plans.checkpoints import (
    CountedDataFrame,
    materialize,
    materialize_with_count,
)
from rowtide.plans.joins import join_lookup
from rowtide.plans.ordered import OrderedGroups, running_sum
from rowtide.plans.semi_joins import make_semi_join_filter
from rowtide.sources.ingest import ingest
from rowtide.sources.store import Store
from rowtide.sources.tables import read_table

CLAIMS = "claims"
CALL_ID = "call_id"
CLAIMED_KEY = "claimed_key"

# Store property: the highest claimed key and the commit that recorded it. Any other commit invalidates it,
# because that commit may have made a row with a lower key pending.
_QUEUE_HEAD_KEY = "queue_head"


@dataclass(frozen=True)
class Dispatcher:
    """Assigns each call its own pending row and applies the call's steps to that row.

    On its first step, a call permanently claims the unclaimed pending row with the lowest key. If there is none, all
    its steps are rejected. 'claims' has one row per call, with the position of that step as `call_id` and its
    `claimed_key`. Claims are committed atomically with the steps, so no row is claimed twice, even across restarts.

    The search resumes from the last claimed key. It reads little more than the rows it assigns, and those span
    few buckets, so the cost of a batch does not grow with the size of the table.

    Attributes:
        call: The columns that identify a call. Steps with a null in any of them are ignored.
        pending: A predicate that is true for live rows waiting for a worker.
    """

    feed: StepFeed
    call: tuple[str, ...]
    pending: Column

    def __call__(self, store: Store, batch: DataFrame) -> Store:
        key = _get_single_key(store)
        steps = batch.dropna(subset=self.call)
        calls = materialize_with_count(
            steps.groupBy(*self.call).agg(F.min(self.feed.position).alias(CALL_ID))
        )
        existing_claims = None
        if CLAIMS in store:
            existing_claims = materialize(
                make_semi_join_filter(calls._replace(rows=calls.rows.drop(CALL_ID)))(
                    store.read(CLAIMS)
                )
            )
            calls = materialize_with_count(
                calls.rows.join(existing_claims, list(self.call), "left_anti")
            )

        queue_head = store.properties.get(_QUEUE_HEAD_KEY, {})
        after_key = (
            queue_head["key"] if queue_head.get("commit") == store.version else None
        )
        unclaimed_keys = _with_row_numbers(
            self._free_keys(store, key, calls.row_count, after_key), CLAIMED_KEY
        )
        new_claims = store.stage_one(
            CLAIMS,
            _with_row_numbers(calls, CALL_ID)
            .join(unclaimed_keys, "_turn", "left")
            .drop("_turn"),
        )
        (max_claimed_key,) = new_claims.rows.agg(
            F.greatest(F.max(CLAIMED_KEY), F.lit(after_key))
        ).first()

        claims = (
            new_claims.rows
            if existing_claims is None
            else new_claims.rows.unionByName(existing_claims)
        )
        assigned_steps = (
            join_lookup(steps, claims, self.call)
            .withColumn(key, F.col(CLAIMED_KEY))
            .drop(CLAIMED_KEY)
        )
        head_update = {
            _QUEUE_HEAD_KEY: {"key": max_claimed_key, "commit": store.version + 1}
        }
        return ingest(
            store,
            materialize(assigned_steps),
            self.feed,
            append={CLAIMS: new_claims},
            properties=head_update,
        )

    def _free_keys(
        self, store: Store, key: str, count: int, after_key: int | None
    ) -> CountedDataFrame:
        """Return candidate keys of unclaimed pending rows, including at least the lowest `count` available."""
        is_after_head = (
            F.lit(True) if after_key is None else F.col(CLAIMED_KEY) > after_key
        )

        def select_unclaimed_keys(live_df: DataFrame) -> DataFrame:
            keys_df = (
                live_df.where(self.pending)
                .select(F.col(key).alias(CLAIMED_KEY))
                .where(is_after_head)
            )
            return (
                keys_df.join(
                    store.read(CLAIMS).where(is_after_head), CLAIMED_KEY, "left_anti"
                )
                if CLAIMS in store
                else keys_df
            )

        return materialize_with_count(
            get_lowest_key_candidates(
                read_table(store), select_unclaimed_keys, count, after_key
            )
        )


def with_call_ids(df: DataFrame, store: Store) -> DataFrame:
    """Add the `call_id` that claimed each table row's key, or null if the key is unclaimed."""
    key = _get_single_key(store)
    claims = (
        store.read(CLAIMS)
        .dropna(subset=CLAIMED_KEY)
        .select(F.col(CLAIMED_KEY).alias(key), CALL_ID)
    )
    return join_lookup(df, claims, [key]).select(*df.columns, CALL_ID)


def _get_single_key(store: Store) -> str:
    table = read_table(store)
    if get_hash_types(table.live.schema, table.spec.keys) != ("bigint",):
        raise SchemaError("a queue needs a table with one integer key")
    return table.spec.keys[0]


def _with_row_numbers(counted: CountedDataFrame, order_col: str) -> DataFrame:
    ordered = OrderedGroups.of(
        counted.rows, [], [order_col], row_count=counted.row_count
    )
    return ordered.scan(_turn=running_sum(F.lit(1))).rows
