import random

import pytest
from pyspark.sql import functions as F

from rowtide import Store, TableSpec, read_table, save_table
from rowtide.errors import ConstraintError
from rowtide.functions.instants import literal
from rowtide.operators.extracts import EXTRACTED_AT, merge_extracts
from rowtide.plans.checkpoints import materialize, materialize_by
from rowtide.sources.extracts import QUARANTINE, load_extracts
from tests.support import (
    ACCOUNT_COLUMNS,
    END,
    to_multiset,
    frame,
    collect_in_ticks,
    count_scanned_rows,
    count_shuffled_rows,
    collect_versions,
    tick,
    make_versioned_table,
)

EXTRACTS = {
    24: [(1, None), (1, None), (2, "a"), (3, "x"), (None, "no key")],
    48: [(1, None), (2, "b"), (2, "c")],
    72: [(1, None), (2, "A"), (3, "x")],
    96: [],
    120: [(1, None)],
}


def test_load_extracts_builds_versions_regardless_of_batching(spark, tmp_path):
    def write_and_load(store, extracts):
        for hours, rows in extracts:
            frame(spark, rows, ACCOUNT_COLUMNS).write.parquet(
                f"{tmp_path}/in/extract_date={tick(hours).date()}"
            )
        return load_extracts(store, f"{tmp_path}/in")

    store = save_table(
        make_versioned_table(spark, []), Store.open(spark, f"{tmp_path}/table")
    )
    first, *remaining = EXTRACTS.items()
    store = write_and_load(write_and_load(store, [first]), remaining)
    assert collect_versions(read_table(store)) == to_multiset(
        [
            (1, None, 24, 96),
            (1, None, 120, END),
            (2, "a", 24, 72),
            (2, "A", 72, 96),
            (3, "x", 24, 48),
            (3, "x", 72, 96),
        ]
    )
    assert collect_in_ticks(store.read(QUARANTINE)) == to_multiset(
        [
            (24, None, "no key", "null_key"),
            (48, 2, "b", "repeated_key"),
            (48, 2, "c", "repeated_key"),
        ]
    )
    assert write_and_load(store, []).version == store.version
    with pytest.raises(ConstraintError, match="late"):
        write_and_load(store, [(0, [])])


def test_unchanged_rows_are_shuffled_once_and_not_written_per_extract(
    spark, monkeypatch
):
    shuffled_counts, written_counts = [], []

    def spy_materialize(df, by=None):
        shuffled_counts.append(count_shuffled_rows(df))
        written_counts.append(df.count())
        return materialize_by(df, by) if by else materialize(df)

    monkeypatch.setattr("rowtide.operators.extracts.materialize", spy_materialize)
    monkeypatch.setattr("rowtide.operators.extracts.materialize_by", spy_materialize)
    extracted_at = F.timestamp_add("HOUR", F.floor(F.col("id") / 100), literal(tick(0)))
    extracts_df = (
        spark.range(3_000)
        .select(F.col("id") % 100, F.lit("a"), extracted_at)
        .toDF("id", "name", EXTRACTED_AT)
    )
    table, _ = merge_extracts(
        make_versioned_table(spark, []), extracts_df, list(map(tick, range(30)))
    )
    assert collect_versions(table) == to_multiset(
        (key, "a", 0, END) for key in range(100)
    )
    assert sum(shuffled_counts) <= 3_500 and sum(written_counts) <= 200


def run_extract_merge(spark, table, extracts):
    rows = [
        (*row, tick(hours)) for hours, extract in extracts.items() for row in extract
    ]
    extracts_df = frame(spark, rows, f"{ACCOUNT_COLUMNS}, {EXTRACTED_AT} timestamp_ntz")
    return merge_extracts(table, extracts_df, list(map(tick, extracts)))


def test_current_history_and_quarantine_scan_only_their_own_rows(spark):
    extracts = {hour: [(key, f"name {hour}") for key in range(10)] for hour in range(4)}
    table, quarantine_df = run_extract_merge(
        spark, make_versioned_table(spark, []), extracts
    )
    assert [
        count_scanned_rows(df) for df in (table.current, table.history, quarantine_df)
    ] == [10, 30, 0]


def test_null_keys_are_quarantined_even_without_other_violations(spark):
    before = make_versioned_table(
        spark,
        [
            (1, None, 0, END),
            (1, None, 0, END),
            (2, "a", 0, END),
            (None, "no key", 0, END),
        ],
    )
    table, quarantine_df = run_extract_merge(
        spark,
        before,
        {1: [(1, None), (1, None), (None, "no key")], 2: [(1, None), (2, "a")]},
    )
    assert collect_versions(table) == to_multiset(
        [(1, None, 0, END), (2, "a", 0, 1), (2, "a", 2, END), (None, "no key", 0, 1)]
    )
    assert collect_in_ticks(quarantine_df) == to_multiset(
        [(1, None, "no key", "null_key")]
    )


def test_quarantined_key_is_closed_by_first_empty_extract(spark):
    table, quarantine_df = run_extract_merge(
        spark,
        make_versioned_table(spark, [(1, "a", 0, END)]),
        {1: [(1, "b"), (1, "c")], 2: [], 3: []},
    )
    assert (
        collect_versions(table) == to_multiset([(1, "a", 0, 2)])
        and quarantine_df.count() == 2
    )


def test_merging_many_extracts_with_invalid_rows_matches_sequential_merge(spark):
    rng = random.Random(1)
    rows = []
    expected_versions = []
    expected_quarantine = set()
    for key in [None, *range(12)]:
        names, open_version = ["a"], None
        for hour in range(140):
            if rng.random() < (key or 0) / 30:
                names = rng.choice(
                    [
                        [],
                        ["a"],
                        ["a"],
                        ["a", "a"],
                        ["A"],
                        ["a "],
                        ["a", "A"],
                        [None],
                        ["a", None],
                    ]
                )
            rows += [(key, name, tick(hour)) for name in names]
            if key is None or None in names or len(set(names)) > 1:
                reason = (
                    "null_key"
                    if key is None
                    else "missing_value" if None in names else "repeated_key"
                )
                expected_quarantine |= {(hour, key, name, reason) for name in names}
                continue
            if open_version and open_version[1] not in names:
                expected_versions.append((*open_version, hour))
                open_version = None
            if names and not open_version:
                open_version = (key, names[0], hour)
        if open_version:
            expected_versions.append((*open_version, END))

    empty_table = make_versioned_table(
        spark, [], spec=TableSpec(("id",), required=("name",))
    )
    extracts_df = frame(spark, rows, f"{ACCOUNT_COLUMNS}, {EXTRACTED_AT} timestamp_ntz")
    table, quarantine_df = merge_extracts(
        empty_table, extracts_df, list(map(tick, range(140)))
    )
    assert collect_versions(table) == to_multiset(
        expected_versions
    ) and collect_in_ticks(quarantine_df) == to_multiset(expected_quarantine)
