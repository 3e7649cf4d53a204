import logging

import pytest
from pyspark.sql import functions as F

from rowtide import Store, TableSpec, VersionedTable, open_table
from rowtide.errors import ConstraintError, RowtideError, SchemaError, VersioningError
from rowtide.jobs import migration, setup
from rowtide.operators import adoption, consistency, repair, scans, writes
from rowtide.sources.tables import has_table
from rowtide.table import MINUTE_COLUMNS
from tests.support import (
    ACCOUNT_COLUMNS,
    ACCOUNTS,
    END,
    PERIOD_COLUMNS,
    to_multiset,
    frame,
    collect_in_ticks,
    collect_versions,
    tick,
    make_versioned_table,
)

UNVERSIONED = TableSpec(keys=("id",), versioning=False)
NOW = tick(100)


def make_manually_versioned_pair(spark, rows):
    """Build a current/history table pair whose history has a row number in the `load` column."""
    table = make_versioned_table(
        spark,
        [
            (key, row_number, start, end)
            for row_number, (key, start, end) in enumerate(rows)
        ],
        "id bigint, load int",
        UNVERSIONED,
    )
    return table.advanced(table.current.drop("load"))


def test_versioning_requires_period_key_and_matching_schemas(spark):
    no_period_df = frame(spark, [(1, "a")], ACCOUNT_COLUMNS)
    with_period_df = adoption.add_period(no_period_df, ACCOUNTS, tick(0))
    with pytest.raises(SchemaError, match="period"):
        adoption.enable(VersionedTable.of(UNVERSIONED, no_period_df))
    with pytest.raises(SchemaError, match="needs a key"):
        adoption.enable(VersionedTable.of(TableSpec(keys=()), with_period_df))
    with pytest.raises(SchemaError, match="columns: extra, name"):
        adoption.enable(
            VersionedTable.of(
                UNVERSIONED,
                with_period_df,
                with_period_df.withColumns({"name": F.lit(1), "extra": F.lit(1)}),
            )
        )
    assert adoption.enable(
        VersionedTable.of(UNVERSIONED, with_period_df)
    ).spec.versioning


@pytest.mark.parametrize(
    ("rows", "rule"),
    [
        ([(1, "a", 0, END), (1, "b", 1, END)], r"key \(2\)"),
        ([(None, "a", 0, END)], r"key \(1\)"),
        ([(None, "a", 0, 1)], "history_key"),
        ([(1, "a", 2, 1)], "period"),
        ([(1, "a", 0, 101)], "period"),
        ([(1, "a", 0, 9), (1, "b", 1, 1), (1, "c", 3, 4)], "overlap"),
        ([(1, "a", 0, 2), (1, "b", 1, END)], "overlap"),
    ],
)
def test_enable_rejects_constraint_violations(spark, rows, rule):
    with pytest.raises(ConstraintError, match=rule):
        adoption.enable(make_versioned_table(spark, rows, spec=UNVERSIONED), now=NOW)


def test_current_rows_must_be_open_ended(spark):
    closed_df = frame(spark, [(1, tick(0), tick(1))], f"id bigint, {PERIOD_COLUMNS}")
    with pytest.raises(ConstraintError, match="live_period"):
        adoption.enable(VersionedTable.of(UNVERSIONED, closed_df), now=NOW)


def test_gaps_zero_length_periods_and_deleted_keys_are_valid(spark):
    table = make_versioned_table(
        spark,
        [
            (1, "a", 0, 1),
            (1, "b", 1, 1),
            (1, "b", 1, 1),
            (1, "c", 3, END),
            (2, "d", 0, 100),
        ],
    )
    assert all(row.passed for row in consistency.link_report(table, NOW).collect())


def test_replace_key_preserves_history_by_default(spark):
    table = make_versioned_table(
        spark, [(1, "a", 0, 1), (1, "b", 1, END), (2, "c", 0, END)]
    )
    assert collect_versions(
        adoption.replace_key(table, "number", F.col("id") * 10)
    ) == to_multiset([(10, "a", 0, 1), (10, "b", 1, END), (20, "c", 0, END)])
    assert (
        adoption.replace_key(
            table, "number", F.col("id"), discard_history=True
        ).history.count()
        == 0
    )
    with pytest.raises(ConstraintError):
        adoption.replace_key(table, "number", F.lit(1), discard_history=True)


def test_detects_overlap_with_non_adjacent_enclosing_period(spark):
    table = make_manually_versioned_pair(
        spark, [(1, 0, 9), (1, 1, 2), (1, 3, 4), (1, 9, 10), (1, 9, END)]
    )
    assert to_multiset(
        consistency.find_history_violations(table, NOW, "load")
    ) == to_multiset([(1, "overlap", 1), (2, "overlap", 1), (3, "overlaps_live", 1)])


def test_stitch_removes_overlaps_and_fills_gaps(spark):
    table = make_manually_versioned_pair(
        spark, [(1, 1, 9), (1, 3, 5), (1, 3, 4), (1, 6, 8), (1, 7, 5)]
    )
    assert collect_in_ticks(
        repair.stitch(table.history, table.spec, "load")
    ) == to_multiset([(1, 0, 1, 3), (1, 2, 3, 6), (1, 3, 6, 8)])


def test_repair_accounts_for_every_row_and_is_idempotent(spark):
    history_rows = [
        (1, 1, 9),
        (1, 3, 5),
        (1, 3, 4),
        (1, 6, 8),
        (1, 7, 5),
        (1, 8, 101),
        (None, 0, 1),
        (3, 0, 1),
    ]
    current_rows = [
        (1, 0, END),
        (1, 0, END),
        (2, 0, END),
        (2, 1, END),
        (None, 0, END),
        (4, 7, END),
    ]
    repaired, quarantined_df = repair.repair(
        make_manually_versioned_pair(spark, history_rows + current_rows), NOW, "load"
    )
    assert collect_versions(adoption.enable(repaired, now=NOW)) == to_multiset(
        [(1, 1, 3), (1, 3, 6), (1, 6, 8), (1, 8, END), (3, 0, 1), (4, 7, END)]
    )
    expected_reasons = [
        ("history", reason)
        for reason in ("tied_start", "empty_period", "future_end", "null_key")
    ]
    expected_reasons += [
        ("current", reason) for reason in ("repeated_key", "repeated_key", "null_key")
    ]
    assert to_multiset(quarantined_df.select("side", "reason")) == to_multiset(
        expected_reasons
    )

    rerun_input = repaired.rewritten(
        lambda history: history.withColumn("load", F.lit(0)), "history"
    )
    rerun_repaired, rerun_quarantined_df = repair.repair(rerun_input, NOW, "load")
    assert (
        collect_versions(rerun_repaired) == collect_versions(repaired)
        and rerun_quarantined_df.isEmpty()
    )


def test_import_history_requires_versioning_disabled(spark):
    table = make_versioned_table(spark, [(1, "a", 0, 1)])
    with pytest.raises(VersioningError):
        repair.import_history(table, table.history)


def test_migration_requires_repair_and_produces_writable_table(
    spark, odd_data_dir, tmp_path
):
    with pytest.raises(RowtideError):
        migration.legacy_history_migration(
            spark, odd_data_dir, mend=False, output=str(tmp_path)
        )
    assert not has_table(Store.open(spark, str(tmp_path)))

    migration.legacy_history_migration(spark, odd_data_dir, output=str(tmp_path))
    table = open_table(spark, str(tmp_path))
    quarantined_df = (
        Store.open(spark, str(tmp_path))
        .read("quarantine")
        .where(F.col("side") == "history")
    )
    assert table.history.count() + quarantined_df.count() == 150
    assert (
        writes.update(table, {"city": "x"}, at="2026-11-02").history.count()
        == scans.get_stored_rows(table).count()
    )


def test_links_only_table_pairs_that_pass_all_checks(spark, data_dir, tmp_path, caplog):
    migration.versioning_preconditions(spark, data_dir, output=str(tmp_path))
    linked_pairs = [
        pair
        for pair in ("customer", "production", "legacy")
        if has_table(Store.open(spark, f"{tmp_path}/{pair}"))
    ]
    assert linked_pairs == ["customer", "production"]
    assert "legacy differ in columns: import_row" in caplog.text


def test_workbench_is_created_loaded_replaced_and_removed(
    spark, odd_data_dir, tmp_path, caplog
):
    def run_job(**options):
        return to_multiset(
            setup.workbench_customer_load(
                spark, odd_data_dir, output=str(tmp_path), **options
            )
        )

    with pytest.raises(RowtideError, match="both created and removed"):
        run_job(remove=True)
    assert not run_job(fill=False)
    with caplog.at_level(logging.INFO, "rowtide"):
        loaded_rows = run_job(create=False)
    assert f"loaded {loaded_rows.total()} customers" in caplog.text
    assert run_job() == loaded_rows

    store = Store.open(spark, str(tmp_path))
    assert loaded_rows.total() + store.read("quarantine").count() == 80
    raw_history_df = spark.read.parquet(*store.read("history").inputFiles()).drop(
        *MINUTE_COLUMNS
    )
    assert (
        raw_history_df.schema
        == store.read("history").schema
        == store.read("current").schema
    )
    run_job(create=False, remove=True)
    assert not has_table(Store.open(spark, str(tmp_path)))


def test_detached_tables_are_plain_parquet(spark, odd_data_dir, tmp_path):
    setup.detach_versioning(spark, odd_data_dir, keep_period=True, output=str(tmp_path))
    assert sorted(path.name for path in tmp_path.iterdir()) == ["current", "history"]
    assert "c_valid_to" in spark.read.parquet(f"{tmp_path}/history").columns
