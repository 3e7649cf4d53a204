import re
from datetime import date
from statistics import median

import pytest
from pyspark.sql import functions as F

from rowtide import Store, open_table, save_table
from rowtide.jobs.datasets import production
from rowtide.jobs.upkeep import history_retention_purge
from rowtide.operators import aggregates, maintenance, scans, timelines
from rowtide.plans.layout import cluster_history
from tests.support import (
    END,
    to_multiset,
    frame,
    collect_in_ticks,
    collect_versions,
    tick,
    make_versioned_table,
)


def test_compaction_merges_only_adjacent_identical_versions(spark):
    rows = [
        (1, None, 0, 1),
        (1, "x", 1, 1),
        (1, None, 1, 2),
        (1, None, 3, 4),
        (1, "a", 4, 5),
        (1, None, 5, 6),
        (1, None, 6, END),
    ]
    compacted = maintenance.compact(make_versioned_table(spark, rows))
    assert collect_versions(compacted) == to_multiset(
        [(1, None, 0, 2), (1, None, 3, 4), (1, "a", 4, 5), (1, None, 5, END)]
    )
    assert collect_versions(maintenance.compact(compacted)) == collect_versions(
        compacted
    )


def test_restore_updates_only_changed_rows_and_is_idempotent(spark):
    history = [(1, None, 0, 2), (2, "old", 0, 2), (3, "deleted", 0, 2)]
    table = make_versioned_table(
        spark, [*history, (1, None, 2, END), (2, "new", 2, END), (4, "added", 2, END)]
    )
    restored = maintenance.restore(table, tick(1), at=tick(5)).table
    closed_versions = [(2, "new", 2, 5), (4, "added", 2, 5)]
    assert collect_versions(restored) == to_multiset(
        [
            *history,
            *closed_versions,
            (1, None, 2, END),
            (2, "old", 5, END),
            (3, "deleted", 5, END),
        ]
    )
    assert collect_versions(
        maintenance.restore(restored, tick(1), at=tick(6)).table
    ) == collect_versions(restored)
    assert timelines.diff_snapshots(restored, tick(5), tick(1)).isEmpty()


def test_restore_selects_one_overlapping_version_and_reports_the_rest(spark):
    history = [
        (1, "older", 0, 9),
        (1, "shorter", 1, 3),
        (1, None, 1, 4),
        (1, "chosen", 1, 4),
        (1, "chosen", 1, 4),
    ]
    restored, skipped_df = maintenance.restore(
        make_versioned_table(spark, history), tick(2), at=tick(10)
    )
    assert collect_versions(restored) == to_multiset([*history, (1, "chosen", 10, END)])
    assert collect_in_ticks(skipped_df.drop("reason")) == to_multiset(history[:3])


def test_repeated_purges_archive_each_row_once_and_keep_later_snapshots(
    spark, odd_data_dir, tmp_path
):
    original = production(spark, odd_data_dir)
    history_retention_purge(spark, odd_data_dir, keep_months=12, output=str(tmp_path))
    incremental_results = [
        to_multiset(history_retention_purge(spark, odd_data_dir, output=str(tmp_path)))
        for _ in range(2)
    ]
    assert (
        incremental_results
        == [to_multiset(history_retention_purge(spark, odd_data_dir))] * 2
    )

    purged = open_table(spark, str(tmp_path))
    assert purged.current.inputFiles() == original.current.inputFiles()
    assert to_multiset(scans.as_of(purged, "2026-05-01")) == to_multiset(
        scans.as_of(original, "2026-05-01")
    )


def test_purge_of_clustered_history_rewrites_only_cutoff_month_partition(
    spark, odd_data_dir, tmp_path
):
    store = save_table(
        cluster_history(production(spark, odd_data_dir)),
        Store.open(spark, str(tmp_path)),
    )
    original_files = set(store.read("history").inputFiles())
    history_retention_purge(spark, odd_data_dir, keep_months=10, output=str(tmp_path))
    result_df = history_retention_purge(spark, odd_data_dir, output=str(tmp_path))
    assert to_multiset(result_df) == to_multiset(
        history_retention_purge(spark, odd_data_dir)
    )

    rewritten_months = {
        re.search(r"period_end_month=(\d+)", path)[1]
        for path in set(result_df.inputFiles()) - original_files
    }
    assert rewritten_months == {"202601", "202605"}
    purged = open_table(spark, str(tmp_path))
    assert to_multiset(scans.as_of(purged, "2026-08-01")) == to_multiset(
        scans.as_of(production(spark, odd_data_dir), "2026-08-01")
    )


def test_count_over_time_does_not_split_interval_at_version_transition(spark):
    table = make_versioned_table(
        spark,
        [
            (1, "a", 0, 2),
            (1, "b", 2, 4),
            (2, "c", 1, 3),
            (2, "idle", 3, 6),
            (2, "d", 6, END),
        ],
    )
    counts_df = aggregates.count_over_time(table, F.col("name") != "idle")
    assert collect_in_ticks(counts_df) == to_multiset(
        [(0, 1, 1), (1, 3, 2), (3, 4, 1), (6, END, 1)]
    )


def test_month_start_totals_use_inclusive_start_and_exclusive_end(spark):
    april_start = 24 * 24
    table = make_versioned_table(
        spark,
        [
            (1, 5, 0, april_start),
            (1, 7, april_start, END),
            (2, None, april_start + 1, END),
        ],
        "id int, amount int",
    )
    totals_df = aggregates.compute_month_start_totals(
        table, date(2026, 3, 15), date(2026, 5, 15), [], "amount"
    )
    assert to_multiset(totals_df) == to_multiset(
        [(date(2026, 4, 1), 1, 7), (date(2026, 5, 1), 2, 7)]
    )


@pytest.mark.usefixtures("split_groups")
def test_median_is_exact_for_group_split_across_partitions(spark):
    groups = {
        "large": [i**2 % 997 for i in range(600)],
        None: [1, 1, 2, 9],
        "odd": [3, 5, 5],
        "one": [4],
    }
    df = frame(
        spark,
        [(name, value) for name, values in groups.items() for value in values],
        "name string, value int",
    )
    expected = [
        (name, len(values), sum(values), median(values), max(values))
        for name, values in groups.items()
    ]
    assert to_multiset(
        aggregates.summarize_distribution(df, ["name"], "value")
    ) == to_multiset(expected)
