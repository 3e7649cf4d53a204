from datetime import timedelta
from itertools import product

import pytest
from pyspark.errors import StreamingQueryException

from rowtide import ChangeFeed, Store, ingest, open_table, save_table
from rowtide.files import HadoopDirectory
from rowtide.jobs import streams
from rowtide.jobs.datasets import read_input
from rowtide.jobs.results import equivalent_sql
from rowtide.streaming.lock_events import LockEventCollector
from rowtide.streaming.maintain import start_merge_stream
from rowtide.streaming.monitors import RunSessionizer, ThroughputMonitor
from rowtide.streaming.runner import read_inbox, start
from tests.support import (
    ACCOUNT_COLUMNS,
    END,
    to_multiset,
    connect_duckdb,
    frame,
    collect_versions,
    tick,
    make_versioned_table,
)

FEED = ChangeFeed("position", "at")
CHANGE_COLUMNS = f"position bigint, at timestamp_ntz, op string, {ACCOUNT_COLUMNS}"


@pytest.fixture
def path(spark, tmp_path):
    return save_table(
        make_versioned_table(spark, [(1, "a", 0, END)]),
        Store.open(spark, f"{tmp_path}/table"),
    ).path


@pytest.fixture
def deliver(spark, tmp_path):
    def append_changes(*changes):
        rows = [
            (position, tick(hour), "update", 1, name)
            for position, hour, name in changes
        ]
        frame(spark, rows, CHANGE_COLUMNS).coalesce(1).write.mode("append").parquet(
            f"{tmp_path}/inbox"
        )
        return read_inbox(spark, f"{tmp_path}/inbox", CHANGE_COLUMNS)

    return append_changes


@pytest.mark.parametrize("committed_first", [False, True])
def test_restart_after_batch_failure_applies_changes_exactly_once(
    spark, path, deliver, committed_first
):
    def fail_batch(store, batch_df):
        if committed_first:
            ingest(store, batch_df, FEED)
        raise OSError("the machine went away")

    with pytest.raises(StreamingQueryException):
        start(deliver((1, 1, "b")), path, fail_batch).awaitTermination()
    start_merge_stream(deliver((1, 1, "b"), (2, 2, "c")), path, FEED).awaitTermination()
    assert collect_versions(open_table(spark, path)) == to_multiset(
        [(1, "a", 0, 1), (1, "b", 1, 2), (1, "c", 2, END)]
    )


def test_running_stream_commits_after_each_micro_batch(spark, path, deliver):
    query = start_merge_stream(
        deliver((1, 1, "b")), path, FEED, interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert open_table(spark, path).history.count() == 1
        deliver((2, 2, "c"))
        query.processAllAvailable()
        assert open_table(spark, path).history.count() == 2
    finally:
        query.stop()


def test_strict_stream_aborts_invalid_batch_and_can_resume_in_lenient_mode(
    spark, path, deliver
):
    stream_df = deliver((1, 5, "b"), (2, 4, "late"))
    with pytest.raises(StreamingQueryException, match="1 late"):
        start_merge_stream(stream_df, path, FEED, fail_on=["late"]).awaitTermination()
    store = Store.open(spark, path)
    assert store.version == 1 and not store.unused_paths()
    start_merge_stream(stream_df, path, FEED).awaitTermination()
    assert to_multiset(
        Store.open(spark, path).read("rejects").select("name")
    ) == to_multiset([("late",)])


def time_at(seconds: float):
    return tick(2) + timedelta(seconds=seconds)


def make_step_events(spark, *rows):
    return frame(
        spark,
        [(position, time_at(seconds), 1) for position, seconds in rows],
        "position int, at timestamp_ntz, item int",
    )


def test_sessionizer_merges_runs_on_late_event_and_ignores_duplicates(spark, tmp_path):
    sessionizer = RunSessionizer("position", "at", "item", max_pause_seconds=300)
    store = sessionizer(
        Store.open(spark, str(tmp_path)),
        make_step_events(spark, (5, 0), (6, 600), (7, 900.000001)),
    )
    assert sessionizer.read(store).count() == 3
    store = sessionizer(
        sessionizer(store, make_step_events(spark, (1, 300), (5, 0))),
        make_step_events(spark),
    )
    assert to_multiset(sessionizer.read(store)) == to_multiset(
        [
            (1, time_at(0), time_at(600), 3),
            (1, time_at(900.000001), time_at(900.000001), 1),
        ]
    )


def test_late_event_updates_its_throughput_window(spark, tmp_path):
    monitor = ThroughputMonitor("position", "at", "item", slot_minutes=5)
    store = monitor(
        Store.open(spark, str(tmp_path)), make_step_events(spark, (5, 10), (6, 300))
    )
    store = monitor(store, make_step_events(spark, (1, 299.5), (6, 300)))
    assert to_multiset(monitor.read(store)) == to_multiset(
        [
            (time_at(0), 1, time_at(10), time_at(299.5), 2),
            (time_at(300), 1, time_at(300), time_at(300), 1),
        ]
    )


def test_late_event_rewrites_only_its_date_partition(spark, tmp_path):
    monitor = ThroughputMonitor("position", "at", "item", slot_minutes=5)
    day_seconds = 86_400
    initial_store = monitor(
        Store.open(spark, str(tmp_path)),
        make_step_events(spark, (1, 0), (2, 400 * day_seconds), (3, 800 * day_seconds)),
    )
    updated_df = monitor.read(monitor(initial_store, make_step_events(spark, (4, 1))))
    assert (
        len(
            set(monitor.read(initial_store).inputFiles()) & set(updated_df.inputFiles())
        )
        == 2
    )
    assert to_multiset(updated_df.select("slot_start", "row_count")) == to_multiset(
        [
            (time_at(0), 2),
            (time_at(400 * day_seconds), 1),
            (time_at(800 * day_seconds), 1),
        ]
    )


def test_lock_event_collector_is_idempotent(spark, odd_data_dir, tmp_path):
    collector = LockEventCollector("monitor_locks")
    captures_df = read_input(spark, odd_data_dir, "event_captures")
    initial_store = collector(Store.open(spark, str(tmp_path)), captures_df)
    replayed_store = collector(initial_store, captures_df)
    for dataset in ("events", "quarantine"):
        assert (
            to_multiset(replayed_store.read(dataset))
            == to_multiset(initial_store.read(dataset))
            != to_multiset([])
        )


def test_reads_during_updates_see_consistent_prefix_of_feed(spark, odd_data_dir):
    predicates = {
        "as_of": "valid_from <= '2026-11-02 00:00:00' AND valid_to > '2026-11-02 00:00:00'",
        "from_to": "valid_from < '2026-11-05 00:00:00' AND valid_to > '2026-11-02 00:00:00'",
        "contained_in": "valid_from >= '2026-11-02 00:00:00' AND valid_to <= '2026-11-05 00:00:00'",
    }
    rows = streams.reads_during_updates(spark, odd_data_dir).collect()
    conn = connect_duckdb(odd_data_dir)
    positions = {row.applied_through for row in rows}
    assert len(positions) == 4
    for position, (scan_type, predicate) in product(positions, predicates.items()):
        prefix_sql = f"FROM '{odd_data_dir}/production_steps.parquet' WHERE step_id <= {position or -1}"
        conn.execute(f"CREATE OR REPLACE VIEW production_steps AS {prefix_sql}")
        versions_sql = f"FROM ({equivalent_sql('production_steps_apply')}) WHERE valid_from < valid_to AND {predicate}"
        expected = conn.execute(f"SELECT * EXCLUDE side {versions_sql}").fetchall()
        assert to_multiset(
            row[3:] for row in rows if row[1:3] == (position, scan_type)
        ) == to_multiset(expected)


def test_reader_sees_previous_snapshot_during_commit(spark, path, deliver, monkeypatch):
    snapshots = []
    original_publish_text = HadoopDirectory.publish_text

    def read_then_publish(directory, name, text):
        snapshots.append(collect_versions(open_table(spark, path)))
        return original_publish_text(directory, name, text)

    monkeypatch.setattr(HadoopDirectory, "publish_text", read_then_publish)
    start_merge_stream(deliver((1, 1, "b")), path, FEED).awaitTermination()
    assert snapshots == [to_multiset([(1, "a", 0, END)])]


def test_recreated_table_replays_stream_from_beginning(spark, path, deliver):
    stream_df = deliver((1, 1, "b"))
    start_merge_stream(stream_df, path, FEED).awaitTermination()
    save_table(
        make_versioned_table(spark, [(1, "again", 0, END)]), Store.open(spark, path)
    )
    start_merge_stream(stream_df, path, FEED).awaitTermination()
    assert collect_versions(open_table(spark, path)) == to_multiset(
        [(1, "again", 0, 1), (1, "b", 1, END)]
    )
