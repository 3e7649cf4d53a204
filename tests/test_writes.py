from dataclasses import replace
from datetime import timedelta
from functools import partial

import pytest
from pyspark.sql import functions as F

from rowtide import Store, TableSpec, read_table, save_table
from rowtide.errors import ConstraintError, SchemaError, VersioningError
from rowtide.jobs.statements import key_change_round_trip
from rowtide.operators import adoption, scans, stamps, timelines, writes
from tests.support import (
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

ID, NAME = "id", "name"


@pytest.fixture
def table(spark):
    return make_versioned_table(spark, [(1, "a", 0, END), (2, None, 0, END)])


def test_update_keeps_previous_version_and_skips_rows_with_null_condition(table):
    updated = writes.update(
        table,
        {"NAME": "b"},
        F.col(NAME) == "a",
        at=tick(2) + timedelta(milliseconds=900),
    )
    assert collect_versions(updated) == to_multiset(
        [(1, "a", 0, 2), (1, "b", 2, END), (2, None, 0, END)]
    )


def test_noop_update_creates_new_version(table):
    assert writes.update(table, {NAME: F.col(NAME)}, at=tick(1)).history.count() == 2


def test_assignments_use_pre_update_values(spark):
    table = make_versioned_table(
        spark, [(1, 10, 20, 0, END)], "id bigint, x int, y int"
    )
    swapped = writes.update(
        table, {"x": F.col("y"), "y": F.col("x")}, F.col("x") == 10, at=tick(1)
    )
    assert collect_versions(swapped) == to_multiset(
        [(1, 10, 20, 0, 1), (1, 20, 10, 1, END)]
    )


@pytest.mark.parametrize("column", ["valid_from", "VALID_TO", ID, "unknown"])
def test_period_key_and_unknown_columns_cannot_be_assigned(table, column):
    with pytest.raises(SchemaError):
        writes.update(table, {column: None}, at=tick(1))


def test_writes_require_versioning_enabled(table):
    with pytest.raises(VersioningError):
        writes.delete(adoption.disable_versioning(table), at=tick(1))


def test_late_statement_fails_only_if_it_matches_newer_row(spark):
    table = make_versioned_table(spark, [(1, "a", 5, END), (2, "b", 0, END)])
    assert (
        scans.all_versions(
            writes.update(table, {NAME: "x"}, F.col(ID) == 2, at=tick(3))
        ).count()
        == 3
    )
    with pytest.raises(Exception, match="is late"):
        collect_versions(writes.delete(table, at=tick(3)))


def test_delete_leaves_no_tombstone(table):
    assert collect_versions(
        writes.delete(table, F.col(NAME) == "a", at=tick(1))
    ) == to_multiset([(1, "a", 0, 1), (2, None, 0, END)])


def test_transaction_records_intermediate_versions_with_zero_duration(table):
    statements = [
        partial(writes.update, assignments={NAME: "b"}, where=F.col(ID) == 1),
        partial(writes.delete, where=F.col(NAME) == "b"),
    ]
    assert collect_versions(
        writes.transaction(table, statements, at=tick(1))
    ) == to_multiset([(1, "a", 0, 1), (1, "b", 1, 1), (2, None, 0, END)])


def test_insert_reports_reason_for_each_rejected_row(spark):
    spec = replace(ACCOUNTS, required=(NAME,), max_lengths={NAME: 3})
    table = make_versioned_table(
        spark, [(1, "a", 0, END), (2, "b", 0, 1), (3, "c", 0, 9)], spec=spec
    )
    reason_by_row = {
        ("1", "x"): "key_is_live",
        ("2", "new"): None,
        ("3", "x"): "late",
        ("4", "1st"): None,
        ("04", "2nd"): "repeated_key",
        (None, "x"): "null_key",
        ("five", "x"): "bad_value",
        ("6", None): "missing_value",
        ("7", "abc "): "too_long",
        ("7", "ok"): None,
    }
    source_df = frame(
        spark,
        [(*row, rank) for rank, row in enumerate(reason_by_row)],
        "id string, name string, rank int",
    )
    inserted, rejected_df = writes.insert(table, source_df, at=tick(5), priority="rank")
    assert collect_in_ticks(inserted.current) == to_multiset(
        [(1, "a", 0, END), (2, "new", 5, END), (4, "1st", 5, END), (7, "ok", 5, END)]
    )
    assert to_multiset(rejected_df.drop("rank")) == to_multiset(
        (*row, reason) for row, reason in reason_by_row.items() if reason
    )
    assert inserted.past == table.past


def test_insert_without_priority_rejects_all_rows_with_duplicate_key(spark, table):
    inserted, rejected_df = writes.insert(
        table, frame(spark, [(3,), (3,), (4,)], "id int"), at=tick(1)
    )
    assert (4, None, 1, END) in collect_versions(inserted)
    assert to_multiset(rejected_df) == to_multiset([(3, "repeated_key")] * 2)


def test_update_from_applies_nulls_and_ignores_unmatched_keys(spark, table):
    source_df = frame(
        spark, [(1, None), (9, "x"), (None, "y"), (None, "z")], "id bigint, name string"
    )
    updated = writes.update_from(
        table, source_df, {NAME: writes.source_column(NAME)}, at=tick(1)
    )
    assert collect_versions(updated) == to_multiset(
        [(1, "a", 0, 1), (1, None, 1, END), (2, None, 0, END)]
    )
    with pytest.raises(ConstraintError, match="the source"):
        writes.update_from(table, source_df.union(source_df), {NAME: "x"}, at=tick(1))


def test_composite_keys(spark):
    table = make_versioned_table(
        spark,
        [(1, 1, "a", 0, END), (1, 2, "b", 0, END)],
        "x int, y int, name string",
        TableSpec(("x", "y")),
    )
    source_df = frame(spark, [(1, 2), (2, 1)], "x int, y int")
    table, _ = writes.insert(
        writes.update_from(table, source_df, {NAME: "c"}, at=tick(1)),
        source_df,
        at=tick(2),
    )
    assert collect_versions(table) == to_multiset(
        [
            (1, 1, "a", 0, END),
            (1, 2, "b", 0, 1),
            (1, 2, "c", 1, END),
            (2, 1, None, 2, END),
        ]
    )


def test_change_key_keeps_separate_timeline_per_key(spark):
    table = make_versioned_table(spark, [(10, "a", 0, END)])
    table = writes.change_key(table, {ID: F.col(ID) + 100}, at=tick(3))
    table = writes.delete(writes.change_key(table, {ID: 10}, at=tick(4)), at=tick(5))
    table, _ = writes.insert(
        table, frame(spark, [(10, "b")], "id bigint, name string"), at=tick(6)
    )
    assert collect_versions(table) == to_multiset(
        [(10, "a", 0, 3), (110, "a", 3, 4), (10, "a", 4, 5), (10, "b", 6, END)]
    )
    assert collect_in_ticks(timelines.find_gaps(table)) == to_multiset(
        [(10, 3, 4, 3600), (10, 5, 6, 3600)]
    )


def test_change_key_rejects_conflict_with_current_row_or_overlapping_history(spark):
    table = make_versioned_table(
        spark, [(1, "a", 0, END), (2, "b", 0, END), (3, "c", 0, 5)]
    )
    for conflicting_key in (2, 3):
        with pytest.raises(ConstraintError):
            writes.change_key(table, {ID: conflicting_key}, F.col(ID) == 1, at=tick(1))


def test_blocked_key_change_is_reported(spark, data_dir, tmp_path):
    key_change_round_trip(spark, data_dir, output=str(tmp_path))
    expected = connect_duckdb(data_dir).execute(
        """SELECT c_custkey FROM customer_current
        WHERE c_mktsegment = 'HOUSEHOLD' AND c_custkey + 100000 IN (SELECT c_custkey FROM customer_current)"""
    )
    blocked_keys = to_multiset(
        Store.open(spark, str(tmp_path)).read("blocked").select("c_custkey")
    )
    assert blocked_keys and blocked_keys == to_multiset(expected.fetchall())


def test_claimed_rows_are_not_claimed_again(spark):
    table = make_versioned_table(spark, [(key, "pending", 0, END) for key in (3, 1, 2)])
    for hour in (1, 2):
        table = writes.claim_pending_rows(
            table, F.col(NAME) == "pending", 2, {NAME: "started"}, at=tick(hour)
        )
    assert collect_in_ticks(table.current) == to_multiset(
        [(1, "started", 1, END), (2, "started", 1, END), (3, "started", 2, END)]
    )


def test_flag_columns_are_not_persisted(spark, table, tmp_path):
    flagged = writes.update(
        writes.flag_rows(table, "chosen", F.col(ID) == 1),
        {NAME: "b"},
        F.col("chosen"),
        at=tick(1),
    )
    saved = read_table(save_table(flagged, Store.open(spark, str(tmp_path))))
    assert saved.current.columns == saved.history.columns == table.columns


def test_update_then_stamp_creates_two_history_rows(spark):
    table = stamps.add_actor_column(
        make_versioned_table(spark, [(1, "a", 0, END)]), "who"
    )
    updated = stamps.update_then_stamp(
        table, {NAME: "b"}, F.col(NAME) == "a", at=tick(1), actor="clerk", column="who"
    )
    assert collect_versions(updated) == to_multiset(
        [
            (1, "a", "unknown", 0, 1),
            (1, "b", "unknown", 1, 1),
            (1, "b", "clerk", 1, END),
        ]
    )


def test_audited_view_overrides_spoofed_actor_and_reflects_update(spark):
    view = stamps.AuditedView(
        stamps.add_actor_column(make_versioned_table(spark, [(1, "a", 0, END)]), "who"),
        "stamped",
        "who",
    )
    view.update({NAME: "b", "WHO": "somebody else"}, at=tick(1), actor="clerk")
    assert collect_versions(view.table) == to_multiset(
        [(1, "a", "unknown", 0, 1), (1, "b", "clerk", 1, END)]
    )
    assert to_multiset(spark.sql("SELECT name, who FROM stamped")) == to_multiset(
        [("b", "clerk")]
    )
