"""Writes to a saved table must touch only the affected keys' buckets and match the results on an unsaved table."""

from datetime import date
from functools import partial

import pytest
from pyspark.sql import functions as F

from rowtide import Store, TableSpec, ingest, open_table, read_table, save_table
from rowtide.buckets import BUCKET_BYTES, KEY_BUCKET, MIN_BUCKETS
from rowtide.errors import ConstraintError
from rowtide.jobs import feeds
from rowtide.jobs.datasets import (
    CUSTOMER_FEED,
    PENDING,
    STATUS_COLUMN,
    customers,
    production,
    read_input,
)
from rowtide.operators import scans, schema, stamps, writes
from rowtide.sources.ingest import (
    BATCH_REPORT,
    applied_through,
    ingest_in_batches,
    stretches,
)
from tests.support import (
    END,
    to_multiset,
    frame,
    collect_in_ticks,
    local,
    count_scanned_rows,
    settings,
    collect_versions,
    tick,
    make_versioned_table,
)
from tests.test_feeds import FEED, log, reference_merge, generate_changes

ROWS = [
    (7, "old", 0, 1),
    (-5, "gone", 0, 9),
    *((key, f"name {key}", 1, END) for key in range(0, 9_000, 7)),
]
AT = tick(5)


def get_bucket_folders(store: Store) -> dict[int, str]:
    """Map each bucket ID of the current rows to its directory."""
    folders = {path.rpartition("/")[0] for path in store.read("current").inputFiles()}
    folders_by_bucket = {int(folder.rpartition("=")[2]): folder for folder in folders}
    assert len(folders_by_bucket) == len(folders)
    return folders_by_bucket


def rewritten(before: Store, after: Store) -> set[int]:
    return {
        bucket
        for bucket, _ in get_bucket_folders(before).items()
        ^ get_bucket_folders(after).items()
    }


def assert_rows_in_correct_buckets(table):
    assert table.live.rows.where(
        F.col(KEY_BUCKET) != table.live.buckets.number()
    ).isEmpty()


def make_account_rows(table, rows):
    return frame(table.spark, rows, "id bigint, name string")


def insert(table, key, *, at):
    return writes.insert(table, make_account_rows(table, [(key, "new")]), at=at).table


def update_from(table, key, *, at):
    return writes.update_from(
        table,
        make_account_rows(table, [(key, "sent")]),
        {"name": writes.source_column("name")},
        at=at,
    )


def move_then_update(table, *, at):
    return update_from(
        writes.change_key(table, {"id": 50_000}, F.col("id") == 7, at=at), 50_000, at=at
    )


def insert_then_change(table, *, at):
    return writes.delete(
        update_from(insert(table, 8, at=at), 8, at=at), F.col("id") == 4_900, at=at
    )


def upsert(table, *, at):
    return writes.upsert(
        table,
        make_account_rows(table, [(7, "b"), (701, "c"), (4_900, None)]),
        at=at,
        deletes=F.isnull("name"),
    )


def where(condition, statement, **kwargs):
    return lambda table, at: statement(table, where=F.expr(condition), at=at, **kwargs)


STATEMENTS = {
    "update": (
        where("name = 'name 700'", writes.update, assignments={"name": "b"}),
        [700],
    ),
    "no match": (where("id = 1", writes.update, assignments={"name": "b"}), []),
    "delete": (where("id IN (7, 4900)", writes.delete), [7, 4_900]),
    "insert": (partial(insert, key=-200), [-200]),
    "insert of a live key": (partial(insert, key=700), []),
    "update from": (partial(update_from, key=700), [700]),
    "claim": (
        lambda table, at: writes.claim_pending_rows(
            table, F.col("id") > 10, 3, {"name": "taken"}, at=at
        ),
        [14, 21, 28],
    ),
    "stamp": (
        where(
            "id = 7",
            stamps.update_then_stamp,
            assignments={},
            actor="me",
            column="name",
        ),
        [7],
    ),
    "key change": (move_then_update, [7, 50_000]),
    "several": (insert_then_change, [8, 4_900]),
    "upsert": (upsert, [7, 701, 4_900]),
}


@pytest.fixture
def store(spark, tmp_path):
    return save_table(
        make_versioned_table(spark, ROWS),
        Store.open(spark, str(tmp_path / "destination=a b%20+é")),
    )


@pytest.fixture(scope="module")
def shared_store(spark, tmp_path_factory):
    return save_table(
        make_versioned_table(spark, ROWS),
        Store.open(spark, str(tmp_path_factory.mktemp("buckets"))),
    )


def get_buckets_for_keys(store, keys):
    return set(
        read_table(store).live.buckets.holding(frame(store.spark, zip(keys), "id int"))
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_statement_rewrites_only_affected_buckets(spark, shared_store, tmp_path, name):
    statement, keys = STATEMENTS[name]
    after = save_table(
        statement(read_table(shared_store), at=AT), Store.open(spark, str(tmp_path))
    )
    assert collect_versions(open_table(spark, after.path)) == collect_versions(
        statement(make_versioned_table(spark, ROWS), at=AT)
    )
    assert rewritten(shared_store, after) == get_buckets_for_keys(after, keys)
    assert_rows_in_correct_buckets(read_table(after))


def test_upsert_closes_and_opens_versions_and_rejects_invalid_rows(spark):
    table = make_versioned_table(
        spark, [(7, "a", 1, END), (4_900, "a", 1, END), (-5, "gone", 0, 9)]
    )
    expected = [
        (7, "a", 1, 5),
        (7, "b", 5, END),
        (701, "c", 5, END),
        (4_900, "a", 1, 5),
        (-5, "gone", 0, 9),
    ]
    assert collect_versions(upsert(table, at=AT)) == to_multiset(expected)
    for invalid_rows in (
        [(-5, "late")],
        [(1, "twice"), (1, "twice")],
        [(None, "no key")],
    ):
        with pytest.raises(ConstraintError):
            writes.upsert(table, make_account_rows(table, invalid_rows), at=AT)


def test_reads_and_writes_by_key_prune_other_buckets(spark, store):
    target_buckets = get_buckets_for_keys(store, [7, 700])
    # Corrupt the other buckets so that any attempt to read them fails.
    for bucket in get_bucket_folders(store).keys() - target_buckets:
        for file in local(get_bucket_folders(store)[bucket]).glob("*.parquet"):
            file.write_bytes(b"unreadable")
    store = ingest(store, log(spark, [(7, 2, "put"), (700, 3, "delete")]), FEED)
    store = save_table(
        update_from(insert(read_table(store), 8, at=AT), 7, at=AT), store
    )
    filtered = scans.filter_by_keys(
        read_table(store), frame(spark, zip([7, 8, 700]), "id int")
    )
    assert collect_in_ticks(filtered.current) == to_multiset(
        [(7, "sent", 5, END), (8, "new", 5, END)]
    )


def test_bucket_and_table_can_be_emptied_and_repopulated(spark, store):
    (bucket,) = get_buckets_for_keys(store, [7])
    table = read_table(store)
    store = save_table(
        writes.delete(table, table.live.buckets.number() == bucket, at=AT), store
    )
    assert bucket not in get_bucket_folders(store)
    store = save_table(writes.delete(read_table(store), at=AT), store)
    assert read_table(store).current.isEmpty()
    assert collect_in_ticks(
        read_table(ingest(store, log(spark, [(7, 6, "put")]), FEED)).current
    ) == to_multiset([(7, "0", 6, END)])


def test_bucket_count_doubles_when_size_limit_is_exceeded(spark, store):
    changes = [(7, 2, "put"), (9_001, 2, "put")]
    with settings(
        spark, {BUCKET_BYTES: str(read_table(store).live.saved[0].size() // 50)}
    ):
        table = read_table(ingest(store, log(spark, changes), FEED))
    assert (
        table.live.buckets.count == 32
        and collect_versions(table) == reference_merge(ROWS, changes)[0]
    )
    assert_rows_in_correct_buckets(table)


def test_bucketing_survives_key_rename_and_copy_but_is_rebuilt_for_new_key(
    spark, store, tmp_path
):
    renamed = save_table(
        schema.rename_column(read_table(store), "id", "account"), store
    ).copy_to(f"{tmp_path}/copy")
    after = save_table(
        writes.delete(read_table(renamed), F.col("account") == 7, at=AT), renamed
    )
    assert rewritten(renamed, after) == get_buckets_for_keys(store, [7])

    keyed_by_name = read_table(after).with_spec(keys=("name",))
    keyed_by_name = writes.update_from(
        keyed_by_name,
        frame(spark, [("name 700",)], "name string"),
        {"account": 1},
        at=AT,
    )
    table = read_table(save_table(keyed_by_name, after))
    assert collect_in_ticks(table.current.where("account = 1")) == to_multiset(
        [(1, "name 700", 5, END)]
    )
    assert_rows_in_correct_buckets(table)


def test_change_older_than_delete_of_absent_key_is_still_late_after_key_rename(
    spark, store
):
    store = ingest(store, log(spark, [(8, 6, "delete")]), FEED)
    store = save_table(
        schema.rename_column(
            schema.rename_column(read_table(store), "ID", "a"), "a", "account"
        ),
        store,
    )
    store = ingest(
        store,
        log(spark, [(8, 4, "put"), (9, 4, "put")], 1).withColumnRenamed(
            "id", "account"
        ),
        FEED,
    )
    assert to_multiset(
        store.read("rejects").select("account", "reason")
    ) == to_multiset([(8, "late")])
    assert collect_in_ticks(
        read_table(store).current.where("account IN (8, 9)")
    ) == to_multiset([(9, "2", 4, END)])


@pytest.mark.parametrize(
    ("columns", "rows", "source"),
    [
        (
            "a string, b date",
            [("x", date(2026, 1, day)) for day in range(1, 30)],
            "'x' AS a, DATE '2026-01-01' AS b",
        ),
        (
            "a int, b string",
            [(1, f"0{number}") for number in range(30)],
            "1L AS a, 0 AS b",
        ),
    ],
    ids=["text and date", "compared in another type"],
)
def test_update_from_matches_composite_keys(spark, tmp_path, columns, rows, source):
    table = make_versioned_table(
        spark,
        [(*key, 0, 1, END) for key in rows],
        f"{columns}, size int",
        TableSpec(("a", "b")),
    )
    store = save_table(table, Store.open(spark, str(tmp_path)))
    after = save_table(
        writes.update_from(
            read_table(store), spark.sql(f"SELECT {source}"), {"size": 1}, at=AT
        ),
        store,
    )
    assert to_multiset(
        after.read("current").where("size = 1").select("a", "b")
    ) == to_multiset(rows[:1])
    assert len(rewritten(store, after)) == 1


def test_sparse_batches_rewrite_at_most_one_bucket_per_key(spark, data_dir, tmp_path):
    changes = (
        read_input(spark, data_dir, "customer_feed").orderBy("change_id").limit(12)
    )
    changes.write.parquet(f"{tmp_path}/feed")
    with settings(spark, {MIN_BUCKETS: "32"}):
        feeds.small_batch_merge(
            spark,
            data_dir,
            batches=4,
            feed=f"{tmp_path}/feed",
            output=f"{tmp_path}/table",
        )

    commits = [Store.open(spark, f"{tmp_path}/table", version) for version in range(6)]
    reports = commits[-1].read(BATCH_REPORT).collect()
    table = read_table(commits[-1])
    assert sorted(report.commit for report in reports) == [2, 3, 4, 5]
    for report in reports:
        rewritten_buckets = rewritten(
            commits[report.commit - 1], commits[report.commit]
        )
        assert (
            len(rewritten_buckets)
            <= report.buckets_touched
            <= report.changes_applied + report.changes_skipped
        )
        assert report.live_rows_written < table.current.count() / 3
    assert collect_versions(table) == collect_versions(
        CUSTOMER_FEED.merge(customers(spark, data_dir), changes).table
    )


def test_batches_touching_all_buckets_write_only_current_rows_of_changed_keys(
    spark, data_dir, tmp_path
):
    feeds.small_batch_merge(spark, data_dir, batches=4, output=str(tmp_path))
    store = Store.open(spark, str(tmp_path))
    reports = store.read(BATCH_REPORT).collect()
    assert len(reports) == 4
    for report in reports:
        assert (
            0
            < report.live_rows_written
            <= report.changes_applied + report.changes_skipped
        )
    assert_rows_in_correct_buckets(read_table(store))


def test_batched_ingest_is_correct_at_each_commit_and_resumes_after_interruption(
    spark, store, monkeypatch
):
    changes = generate_changes(
        4, 120, [-5, None, *range(0, 9_000, 350), *range(1, 9_000, 700)]
    )
    commits = []

    def verify_and_interrupt_ingest(*args, **kwargs):
        after = ingest(*args, **kwargs)
        if after.version > args[0].version:
            assert (
                collect_versions(read_table(after))
                == reference_merge(ROWS, changes[: applied_through(after, FEED) + 1])[0]
            )
            commits.append(after.version)
            if len(commits) == 2:
                raise InterruptedError
        return after

    monkeypatch.setattr("rowtide.sources.ingest.ingest", verify_and_interrupt_ingest)
    with pytest.raises(InterruptedError):
        ingest_in_batches(store, log(spark, changes), FEED, 4)
    store = ingest_in_batches(
        Store.open(spark, store.path), log(spark, changes), FEED, 4
    )

    versions, rejects = reference_merge(ROWS, changes)
    assert len(commits) == 4 and collect_versions(read_table(store)) == versions
    assert to_multiset(store.read("rejects").select("position", "reason")) == rejects
    assert_rows_in_correct_buckets(read_table(store))
    assert (
        ingest_in_batches(store, log(spark, changes), FEED, 4).version == store.version
    )


def test_batches_with_late_changes_do_not_scan_full_log_or_history(
    spark, store, tmp_path, monkeypatch
):
    changes = [
        (key, 2 + batch_index, "put")
        for batch_index in range(4)
        for key in (-5, *range(0, 9_000, 350))
    ]
    log(spark, changes).write.parquet(f"{tmp_path}/log")
    log_df = spark.read.parquet(f"{tmp_path}/log")
    scanned_files = set()
    stage_split = Store.stage_split

    def spy_stage_split(self, merged, *args):
        scanned_files.update(merged.inputFiles())
        return stage_split(self, merged, *args)

    monkeypatch.setattr(Store, "stage_split", spy_stage_split)
    store = ingest_in_batches(store, log_df, FEED, 4)
    versions, rejects = reference_merge(ROWS, changes)
    assert collect_versions(read_table(store)) == versions
    assert (
        rejects
        and to_multiset(store.read("rejects").select("position", "reason")) == rejects
    )
    assert scanned_files and scanned_files.isdisjoint(
        [*log_df.inputFiles(), *read_table(store).history.inputFiles()]
    )


def test_batched_ingest_matches_sequential_ingest_on_edge_cases(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("rowtide.sources.ingest._BATCHES_AHEAD", 4)
    edge_cases = [
        (None, "no key", 0, 30),
        (None, "no key", 1, END),
        (14, "outlasts", 0, 20),
        (21, "twice", 3, END),
    ]
    table = make_versioned_table(
        spark, [*ROWS[:40], *edge_cases, (-6, "gone for long", 0, 500)]
    )
    log_df = log(
        spark,
        [
            (14, 2, "delete"),
            *generate_changes(5, 240, [-6, -5, None, 1, 2, *range(0, 140, 7)]),
        ],
    )
    log_df = log_df.union(log_df.where("position % 5 = 0")).union(
        log_df.limit(1).withColumn("position", F.lit(None))
    )
    with settings(spark, {MIN_BUCKETS: "2"}):
        batched, sequential = (
            save_table(table, Store.open(spark, f"{tmp_path}/{name}"))
            for name in ("series", "singly")
        )
        batched = ingest_in_batches(batched, log_df, FEED, 9)
        for batch_df in stretches(log_df, "position", 9):
            sequential = ingest(sequential, batch_df, FEED)

    assert (
        batched.version == sequential.version + 4
        and batched.datasets.keys() == sequential.datasets.keys()
    )
    for name in sequential.datasets:
        assert to_multiset(batched.read(name)) == to_multiset(sequential.read(name))


def test_batched_ingest_skips_empty_log_and_fails_at_batch_with_null_timestamp(
    spark, store
):
    changes = [(key, 2, "put") for key in range(100)]
    store = ingest_in_batches(store, log(spark, changes).limit(0), FEED, 4)
    assert collect_versions(read_table(store)) == to_multiset(ROWS)

    log_df = log(spark, changes).withColumn(
        FEED.time, F.when(F.col("position") != 40, F.col(FEED.time))
    )
    with pytest.raises(ConstraintError, match="1 rows of the feed"):
        ingest_in_batches(store, log_df, FEED, 4)
    assert (
        collect_versions(open_table(spark, store.path))
        == reference_merge(ROWS, changes[:25])[0]
    )


def test_queue_head_lookup_skips_most_current_rows(spark, large_data_dir, tmp_path):
    queue = read_table(
        save_table(production(spark, large_data_dir), Store.open(spark, str(tmp_path)))
    )
    pending_ids = sorted(
        row.production_id
        for row in queue.current.where(F.col(STATUS_COLUMN) == PENDING).collect()
    )
    for offset in (0, len(pending_ids) // 2, len(pending_ids) - 20):
        last_claimed_id = pending_ids[offset - 1] if offset else None
        is_claimable = (F.col(STATUS_COLUMN) == PENDING) & (
            F.col("production_id") >= pending_ids[offset]
        )
        candidates_df = writes.get_lowest_key_candidates(
            queue,
            lambda df, is_claimable=is_claimable: df.where(is_claimable),
            50,
            last_claimed_id,
        )
        assert (
            sorted(row.production_id for row in candidates_df.collect())[:50]
            == pending_ids[offset : offset + 50]
        )
        assert count_scanned_rows(candidates_df) < len(pending_ids) / 5
