import pytest
from pyspark.sql import functions as F

from rowtide import StepFeed, Store, TableSpec, read_table, save_table
from rowtide.errors import SchemaError
from rowtide.operators import writes
from rowtide.streaming.dispatch import CLAIMS, Dispatcher, with_call_ids
from tests.support import (
    END,
    to_multiset,
    frame,
    collect_in_ticks,
    tick,
    make_versioned_table,
)

ITEM_COLUMNS = "id bigint, status int"
# The second item is already in progress. The third was modified after its steps' timestamps, so they are late.
QUEUE_ROWS = [(-4, 0, 0, END), (2, 5, 0, END), (3, 0, 50, END), (10**15, 0, 0, END)]


@pytest.fixture
def dispatch(spark):
    feed = StepFeed("position", "at", lambda steps: {"status": F.col("status") + steps})
    dispatcher = Dispatcher(feed, ("worker",), F.col("status") == 0)

    def dispatch_batch(store, *steps):
        rows = [(position, tick(position), worker) for position, worker in steps]
        batch_df = frame(spark, rows, "position int, at timestamp_ntz, worker string")
        return dispatcher(Store.open(spark, store.path), batch_df)

    return dispatch_batch


@pytest.fixture
def store(spark, tmp_path):
    return save_table(
        make_versioned_table(spark, QUEUE_ROWS, ITEM_COLUMNS),
        Store.open(spark, str(tmp_path)),
    )


def collect_queue_state(store):
    return collect_in_ticks(
        with_call_ids(read_table(store).current, store).select(
            "id", "status", "call_id"
        )
    )


def test_claims_persist_across_batches_and_redeliveries(store, dispatch):
    first_batch = [(1, "b"), (2, None), (3, "a"), (4, "b"), (4, "b")]
    store = dispatch(store, *first_batch)
    assert dispatch(store, *first_batch).version == store.version
    store = dispatch(store, (4, "b"), (5, "c"), (6, "b"), (7, "d"))
    assert collect_queue_state(store) == to_multiset(
        [(-4, 3, 1), (2, 5, None), (3, 0, 3), (10**15, 1, 5)]
    )
    assert to_multiset(store.read(CLAIMS)) == to_multiset(
        [("b", 1, -4), ("a", 3, 3), ("c", 5, 10**15), ("d", 7, None)]
    )
    assert to_multiset(
        store.read("rejects").select("position", "reason")
    ) == to_multiset([(3, "late"), (7, "null_key")])


def test_lower_key_inserted_by_another_writer_is_claimed_next(spark, store, dispatch):
    store = dispatch(store, (1, "a"), (2, "b"))
    store = save_table(
        writes.insert(
            read_table(store), frame(spark, [(-9, 0)], ITEM_COLUMNS), at=tick(2)
        ).table,
        store,
    )
    store = dispatch(dispatch(store, (3, "c")), (4, "d"))
    assert collect_queue_state(store) == to_multiset(
        [(-9, 1, 3), (-4, 1, 1), (2, 5, None), (3, 0, 2), (10**15, 1, 4)]
    )


def test_queue_requires_single_integer_key(spark, tmp_path, dispatch):
    table = make_versioned_table(spark, [], "id string, status int", TableSpec(("id",)))
    with pytest.raises(SchemaError, match="integer key"):
        dispatch(save_table(table, Store.open(spark, str(tmp_path))), (1, "a"))
