"""Merging a change log must match applying its changes sequentially, regardless of how it is batched."""

import random
from dataclasses import replace
from unittest.mock import Mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rowtide import (
    ChangeFeed,
    StepFeed,
    Store,
    TableSpec,
    ingest,
    read_table,
    save_table,
)
from rowtide.errors import ConstraintError, RejectedChangesError, SchemaError
from rowtide.jobs import feeds
from rowtide.jobs.datasets import customers
from rowtide.operators import adoption, scans, schema, timelines, transactions, writes
from rowtide.plans import graphs
from rowtide.plans.checkpoints import materialize
from rowtide.sources.ingest import applied_through, rebuild
from rowtide.sources.ledger import PositionLedger
from tests.support import (
    ACCOUNT_COLUMNS,
    ACCOUNTS,
    END,
    to_multiset,
    connect_duckdb,
    frame,
    collect_in_ticks,
    collect_versions,
    tick,
    make_versioned_table,
)

FEED = ChangeFeed("position", "at")
ROWS = [(0, "old", 0, 1), (0, "live", 2, END), (1, "deleted", 0, 3)]


def log(spark, changes, first_position=0):
    """Build a change feed from (key, tick, op) tuples. Each upsert sets the name to its log position."""
    rows = [
        (position, tick(hour), op, key, str(position))
        for position, (key, hour, op) in enumerate(changes, first_position)
    ]
    return frame(
        spark, rows, f"position bigint, at timestamp_ntz, op string, {ACCOUNT_COLUMNS}"
    )


def reference_merge(rows, changes):
    current = {row[0]: row for row in rows if row[-1] is END}
    history = [row for row in rows if row[-1] is not END]
    boundary = {row[0]: row[-1] for row in history} | {
        key: row[-2] for key, row in current.items()
    }
    rejects = []
    for position, (key, hour, op) in enumerate(changes):
        if key is None or hour < boundary.get(key, hour):
            rejects.append((position, "null_key" if key is None else "late"))
            continue
        boundary[key] = hour
        if key in current:
            history.append((*current.pop(key)[:-1], hour))
        if op != "delete":
            current[key] = (key, str(position), hour, END)
    return to_multiset([*history, *current.values()]), to_multiset(rejects)


def generate_changes(seed, count, keys):
    rng = random.Random(seed)
    return [
        (
            rng.choice(keys),
            i // 4 + rng.randint(-3, 1),
            rng.choice(["put", "put", "delete"]),
        )
        for i in range(count)
    ]


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([0, 1, 2, None]),
            st.integers(0, 6),
            st.sampled_from(["put", "delete"]),
        ),
        max_size=25,
    )
)
def test_merge_matches_sequential_reference(spark, changes):
    changes_df = log(spark, changes)
    result = FEED.merge(make_versioned_table(spark, ROWS), changes_df.union(changes_df))
    assert (
        collect_versions(result.table),
        to_multiset(result.rejects.select("position", "reason")),
    ) == reference_merge(ROWS, changes)


@pytest.mark.usefixtures("split_groups")
def test_merge_handles_hot_key_and_heavily_duplicated_change(spark):
    changes = generate_changes(1, 300, [0, 0, 0, 1, 2, None])
    changes_df = log(spark, changes)
    duplicates_df = (
        changes_df.where("position = 7")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(200))))
        .drop("copy")
    )
    result = FEED.merge(
        make_versioned_table(spark, ROWS), materialize(changes_df.union(duplicates_df))
    )
    assert (
        collect_versions(result.table),
        to_multiset(result.rejects.select("position", "reason")),
    ) == reference_merge(ROWS, changes)


def test_incremental_ingest_matches_reference_and_preserves_unaffected_files(
    spark, tmp_path
):
    rows = [*ROWS, *((key, "idle", 0, END) for key in range(2, 5_000, 3))]
    changes = generate_changes(2, 50, [0, 1, 2, 3, 4, 5, 500, None])
    store = save_table(
        make_versioned_table(spark, rows), Store.open(spark, str(tmp_path))
    )
    initial_files = set(store.read("current").inputFiles())
    for batch_end in (3, 10, 50):
        history_files = set(store.read("history").inputFiles())
        store = ingest(store, log(spark, changes[:batch_end]), FEED)
        versions, rejects = reference_merge(rows, changes[:batch_end])
        assert collect_versions(read_table(store)) == versions
        assert collect_in_ticks(store.read("current")) == to_multiset(
            row for row in versions if row[-1] is END
        )
        assert (
            to_multiset(store.read("rejects").select("position", "reason")) == rejects
        )
        assert (
            len(initial_files) == 16
            and len(initial_files - set(store.read("current").inputFiles())) <= 2
        )
        assert history_files <= set(store.read("history").inputFiles())


def test_ledger_collapses_positions_into_ranges(spark, tmp_path):
    positions_df = frame(
        spark, [(position,) for position in (5, 1, 2, 2, 3, 7, 8, -1)], "position int"
    )
    entries_df = PositionLedger(Store.open(spark, str(tmp_path)), "position").entries(
        positions_df
    )
    assert to_multiset(entries_df) == to_multiset([(-1, -1), (1, 3), (5, 5), (7, 8)])


def test_delete_of_missing_key_marks_older_change_in_next_batch_as_late(
    spark, tmp_path
):
    store = save_table(
        make_versioned_table(spark, ROWS), Store.open(spark, str(tmp_path))
    )
    store = ingest(store, log(spark, [(9, 8, "delete")]), FEED)
    store = ingest(store, log(spark, [(9, 7, "put")], first_position=1), FEED)
    assert collect_in_ticks(
        store.read("rejects").select("position", "boundary", "reason")
    ) == to_multiset([(1, 8, "late")])


def test_out_of_order_change_is_not_treated_as_duplicate(spark, tmp_path):
    changes_df = log(spark, [(7, 5, "put"), (0, 5, "put"), (0, 6, "put")])
    store = save_table(
        make_versioned_table(spark, ROWS), Store.open(spark, str(tmp_path))
    )
    store = ingest(
        ingest(store, changes_df.where("position = 2"), FEED), changes_df, FEED
    )
    assert collect_in_ticks(read_table(store).current) == to_multiset(
        [(0, "2", 6, END), (7, "0", 5, END)]
    )
    assert to_multiset(
        store.read("rejects").select("position", "reason")
    ) == to_multiset([(1, "late")])


def test_steady_state_ingest_skips_history_scan_until_external_write(
    spark, tmp_path, monkeypatch
):
    history_scanned = []
    original_merge = ChangeFeed.merge

    def spy_merge(feed, table, *args):
        history_scanned.append(not table.history.isEmpty())
        return original_merge(feed, table, *args)

    monkeypatch.setattr(ChangeFeed, "merge", spy_merge)
    store = save_table(
        make_versioned_table(spark, ROWS), Store.open(spark, str(tmp_path))
    )
    for position, change in enumerate(
        [(7, 4, "put"), (0, 9, "delete"), (0, 8, "put"), (1, 2, "put")]
    ):
        store = ingest(store, log(spark, [change], position), FEED)
    store = save_table(writes.delete(read_table(store), at=tick(20)), store)
    store = ingest(store, log(spark, [(7, 15, "put")], 4), FEED)

    assert history_scanned == [True, False, False, True, True]
    assert collect_in_ticks(
        store.read("rejects").select("position", "boundary")
    ) == to_multiset([(2, 9), (3, 3), (4, 20)])


def test_rerun_is_idempotent(spark, odd_data_dir, tmp_path):
    first_result = to_multiset(
        feeds.production_steps_apply(spark, odd_data_dir, output=str(tmp_path))
    )
    version = Store.open(spark, str(tmp_path)).version
    assert (
        to_multiset(
            feeds.production_steps_apply(spark, odd_data_dir, output=str(tmp_path))
        )
        == first_result
    )
    assert Store.open(spark, str(tmp_path)).version == version


def test_strict_mode_writes_nothing(spark, odd_data_dir, tmp_path):
    with pytest.raises(RejectedChangesError, match="late"):
        feeds.late_writer_rejects(
            spark, odd_data_dir, strict=True, output=str(tmp_path)
        )
    assert not list(tmp_path.iterdir())


def test_invalid_change_does_not_advance_boundary(spark):
    table = make_versioned_table(
        spark, [], spec=replace(ACCOUNTS, max_lengths={"name": 1})
    )
    result = FEED.merge(
        table, log(spark, [(1, 9, "put"), (1, 5, "put")], first_position=-1)
    )
    assert collect_versions(result.table) == to_multiset([(1, "0", 5, END)])
    assert to_multiset(result.rejects.select("name", "reason")) == to_multiset(
        [("-1", "too_long")]
    )


def test_merge_raises_on_null_position_or_column_name_collision(spark):
    table = make_versioned_table(spark, ROWS)
    changes_df = log(spark, [(0, 5, "put")])
    with pytest.raises(ConstraintError, match="no position"):
        FEED.merge(table, changes_df.withColumn("position", F.lit(None).cast("bigint")))
    with pytest.raises(SchemaError, match="reason"):
        FEED.merge(schema.add_column(table, "Reason", "string"), changes_df)
    with pytest.raises(SchemaError, match="valid_from"):
        FEED.merge(table, changes_df.withColumn("valid_from", F.col("at")))


def test_step_feed_supports_composite_key_and_custom_update_rule(spark):
    table = make_versioned_table(
        spark,
        [(1, "x", 3, 0, END), (1, "y", None, 0, END)],
        "a int, b string, size int",
        TableSpec(("a", "b")),
    )
    doubling_feed = StepFeed(
        "position",
        "at",
        lambda step_count: {"size": F.col("size") * F.pow(F.lit(2), step_count)},
    )
    steps_df = frame(
        spark,
        [(1, tick(1), 1, "x"), (2, tick(1), 1, "x"), (3, tick(1), 1, "z")],
        "position int, at timestamp_ntz, a int, b string",
    )
    result = doubling_feed.merge(table, steps_df)
    assert collect_versions(result.table) == to_multiset(
        [
            (1, "x", 3, 0, 1),
            (1, "x", 6, 1, 1),
            (1, "x", 12, 1, END),
            (1, "y", None, 0, END),
        ]
    )
    assert to_multiset(result.rejects.select("position", "reason")) == to_multiset(
        [(3, "not_live")]
    )


def test_rebuild_applies_late_changes_and_ingest_can_resume(spark, tmp_path):
    empty_table = adoption.create(spark, ACCOUNT_COLUMNS, ACCOUNTS)
    changes = [(1, 5, "put"), (1, 2, "put"), (1, 3, "delete"), (1, 6, "put")]
    store = rebuild(
        Store.open(spark, str(tmp_path)), empty_table, log(spark, changes[:3]), FEED
    )
    assert applied_through(store, FEED) == 2
    assert collect_versions(
        read_table(ingest(store, log(spark, changes), FEED))
    ) == to_multiset([(1, "1", 2, 3), (1, "0", 5, 6), (1, "3", 6, END)])


def test_replaying_change_feed_reproduces_table_versions(spark, data_dir):
    table = customers(spark, data_dir)
    changes_df = timelines.build_change_feed(table).withColumn(
        "position", F.xxhash64("c_custkey", "changed_at")
    )
    replayed = (
        ChangeFeed("position", "changed_at")
        .rebuild(table.rewritten(lambda df: df.limit(0)), changes_df)
        .table
    )
    assert to_multiset(scans.all_versions(replayed)) == to_multiset(
        scans.all_versions(table)
    )


def reference_commit_outcomes(input_dir: str) -> list[tuple]:
    conn = connect_duckdb(input_dir)
    boundary = dict(
        conn.execute(
            "SELECT c_custkey, max(c_valid_to) FROM customer_history GROUP BY 1"
        ).fetchall()
    )
    boundary |= dict(
        conn.execute("SELECT c_custkey, c_valid_from FROM customer_current").fetchall()
    )
    txns_in_commit_order = conn.execute(
        """SELECT txn_id, date_trunc('second', min(txn_begin)), count(DISTINCT change_id), list(c_custkey)
        FROM customer_feed WHERE c_custkey IS NOT NULL GROUP BY 1 ORDER BY max(change_id)"""
    )
    outcomes = []
    for txn, time, count, keys in txns_in_commit_order.fetchall():
        committed = all(boundary.get(key, time) <= time for key in keys)
        if committed:
            boundary |= dict.fromkeys(keys, time)
        outcomes.append((txn, time, count, committed))
    return outcomes


@pytest.mark.parametrize("folder", ["large_data_dir", "odd_data_dir"])
def test_rollbacks_match_serial_execution(spark, request, tmp_path, folder):
    folder = request.getfixturevalue(folder)
    expected = reference_commit_outcomes(folder)
    outcomes_df = feeds.transaction_rollback_replay(spark, folder, output=str(tmp_path))
    assert to_multiset(outcomes_df) == to_multiset(
        (txn, str(time), *rest) for txn, time, *rest in expected
    )

    rolled_back = {txn for txn, *_, committed in expected if not committed}
    changes = (
        connect_duckdb(folder)
        .execute("SELECT DISTINCT change_id, txn_id FROM customer_feed")
        .fetchall()
    )
    rejects_df = (
        Store.open(spark, str(tmp_path))
        .read("rollback_rejects")
        .select("change_id", "txn_id")
    )
    assert rolled_back and to_multiset(rejects_df) == to_multiset(
        change for change in changes if change[1] in rolled_back
    )


def get_commit_outcomes(spark, txns, rows=()):
    """Return whether each transaction commits. Transactions are given as (tick, keys) tuples."""
    change_rows = [
        (txn, tick(hour), key) for txn, (hour, keys) in enumerate(txns) for key in keys
    ]
    numbered_rows = [(position, *change) for position, change in enumerate(change_rows)]
    changes_df = frame(
        spark, numbered_rows, "position int, txn int, at timestamp_ntz, id bigint"
    )
    outcomes_df = transactions.resolve_transactions(
        make_versioned_table(spark, rows), changes_df, FEED, "txn"
    ).transactions
    return [row.committed for row in outcomes_df.orderBy("txn").collect()]


def test_long_conflict_chain_resolves_in_one_pass_of_ten_pointer_jumping_rounds(
    spark, monkeypatch
):
    chain_ends_spy = Mock(wraps=graphs.chain_ends)
    materialize_spy = Mock(wraps=materialize)
    monkeypatch.setattr(transactions, "chain_ends", chain_ends_spy)
    monkeypatch.setattr(graphs, "materialize", materialize_spy)
    assert (
        get_commit_outcomes(
            spark, [(2000 - txn, (txn, txn + 1)) for txn in range(1000)]
        )
        == [True, False] * 500
    )
    assert (chain_ends_spy.call_count, materialize_spy.call_count) == (1, 10)


def test_random_conflicts_match_serial_execution(spark):
    rng, boundary, expected = random.Random(8), {key: 110 for key in range(4)}, []
    txns = [
        (100 - txn + rng.randint(0, 20), rng.choices(range(90), k=rng.randint(1, 3)))
        for txn in range(100)
    ]
    rows = [(key, "live", hour, END) for key, hour in boundary.items()]
    for hour, keys in txns:
        expected.append(all(boundary.get(key, hour) <= hour for key in keys))
        boundary |= dict.fromkeys(keys if expected[-1] else (), hour)
    assert get_commit_outcomes(spark, txns, rows) == expected


def make_conflict_chain(length):
    """Build transactions that each conflict with the next two."""
    return [(2000 - txn, (txn, txn + 1, txn + 2)) for txn in range(length)]


def test_long_chain_of_overlapping_conflicts_resolves_in_two_passes(spark, monkeypatch):
    chain_ends_spy = Mock(wraps=graphs.chain_ends)
    monkeypatch.setattr(transactions, "chain_ends", chain_ends_spy)
    assert (
        get_commit_outcomes(spark, make_conflict_chain(1002))
        == [True, False, False] * 334
    )
    assert chain_ends_spy.call_count == 2


def test_conflicts_resolve_across_blocks_with_oversized_transaction(spark, monkeypatch):
    monkeypatch.setattr(transactions, "BLOCK_WRITES", 70)
    rng, boundary, expected = random.Random(2), {}, []
    txns = [
        (hour + rng.randint(0, 1), (*keys, keys[0] + rng.randint(0, 3)))
        for hour, keys in make_conflict_chain(50)
    ]
    txns.insert(25, (1976, [26, 27, 28] * 30))
    for hour, keys in txns:
        expected.append(all(boundary.get(key, hour) <= hour for key in keys))
        boundary |= dict.fromkeys(keys if expected[-1] else (), hour)
    assert get_commit_outcomes(spark, txns) == expected
