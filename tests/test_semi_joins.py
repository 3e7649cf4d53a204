"""Key lookups must return exact results while scanning and shuffling few non-matching rows."""

import pytest
from pyspark.sql import functions as F

from rowtide import Store, open_table, read_table, save_table
from rowtide.jobs import reads
from rowtide.jobs.datasets import customers
from rowtide.operators import scans, writes
from rowtide.plans.checkpoints import materialize, materialize_with_count
from rowtide.plans.layout import cluster_history
from rowtide.plans.semi_joins import KeyFilter, make_semi_join_filter
from tests.support import (
    END,
    to_multiset,
    frame,
    collect_in_ticks,
    count_scanned_rows,
    count_shuffled_rows,
    settings,
    tick,
    make_versioned_table,
)


@pytest.fixture
def many_keys(spark, monkeypatch):
    """Disable IN-list pushdown and broadcast joins to simulate a large key set."""
    monkeypatch.setattr("rowtide.plans.joins.MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr("rowtide.plans.semi_joins.MAX_PUSHED_KEYS", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.mark.usefixtures("many_keys")
@pytest.mark.parametrize("count", [1_000, 20_000])
def test_shuffle_size_scales_with_lookup_key_count(spark, count):
    df = materialize(spark.range(400_000).selectExpr("id DIV 2 AS key", "id"))
    keys_with_count = materialize_with_count(
        spark.range(0, 200_000, 200_000 // count).toDF("key")
    )
    matched_df = make_semi_join_filter(keys_with_count)(df)
    assert to_multiset(matched_df) == to_multiset(
        df.where(F.col("key") % (200_000 // count) == 0)
    )
    assert 3 * count <= count_shuffled_rows(matched_df) < 3 * count + 400_000 / 200


@pytest.mark.usefixtures("many_keys", "split_groups")
@pytest.mark.parametrize("blocks", [1, 4, 1_000], ids=["useless", "crowded", "roomy"])
def test_bloom_filter_has_no_false_negatives_for_composite_or_hot_keys(
    spark, monkeypatch, blocks
):
    monkeypatch.setattr("rowtide.plans.semi_joins.MAX_BLOOM_BLOCKS", blocks)
    data = (
        [(f"é{key % 50}", key // 50) for key in range(2_000)]
        + [("é0", 0)] * 1_000
        + [(None, 0), ("é0", None)]
    )
    df = frame(spark, data, "a string, b int")
    lookup_keys = set(data[:2_000:4])
    keys_with_count = materialize_with_count(
        frame(spark, lookup_keys, "a string, b int")
    )
    assert to_multiset(make_semi_join_filter(keys_with_count)(df)) == to_multiset(
        row for row in data if row in lookup_keys
    )

    key_filter = KeyFilter.of(*keys_with_count)
    passing = to_multiset(key_filter.passing(df))
    failing = to_multiset(key_filter.failing(df))
    assert passing + failing == to_multiset(data) and lookup_keys.isdisjoint(failing)


def test_lookup_keys_of_different_type_match_only_equal_values(spark):
    table = make_versioned_table(spark, [(1, "a", 0, END), (2, "b", 0, END)])
    keys_df = frame(spark, zip([1.0, 2.5, 1e30, None]), "ID double")
    assert collect_in_ticks(
        scans.filter_by_keys(table, keys_df).current
    ) == to_multiset([(1, "a", 0, END)])
    assert scans.filter_by_keys(table, keys_df.limit(0)).current.isEmpty()


def test_key_lookup_scans_small_fraction_of_clustered_table(
    spark, large_data_dir, tmp_path
):
    reads.history_layout_rewrite(
        spark, large_data_dir, table="customers", output=f"{tmp_path}/customers"
    )
    original = customers(spark, large_data_dir)
    clustered = open_table(spark, f"{tmp_path}/customers")
    keys = sorted(
        {row.c_custkey for row in original.history.select("c_custkey").collect()}
    )
    frame(spark, zip(keys[100 :: len(keys) // 5]), "c_custkey bigint").write.parquet(
        f"{tmp_path}/keys"
    )

    expected_df, actual_df = (
        reads.chosen_key_timelines(spark, input_dir, keys=f"{tmp_path}/keys")
        for input_dir in (large_data_dir, str(tmp_path))
    )
    assert (
        to_multiset(actual_df) == to_multiset(expected_df)
        and len({row.c_custkey for row in actual_df.collect()}) == 5
    )
    filtered = scans.filter_by_keys(clustered, spark.read.parquet(f"{tmp_path}/keys"))
    assert (
        count_scanned_rows(scans.all_versions(filtered)) < original.history.count() / 5
    )


def test_first_save_clusters_history_and_later_saves_only_append(
    spark, large_data_dir, tmp_path
):
    original = customers(spark, large_data_dir)
    keys = sorted(
        {row.c_custkey for row in original.history.select("c_custkey").collect()}
    )
    keys_df = frame(spark, zip(keys[100 :: len(keys) // 5]), "c_custkey bigint")
    store = save_table(original, Store.open(spark, str(tmp_path)))
    matched_df = scans.filter_by_keys(read_table(store), keys_df).history
    assert (
        to_multiset(matched_df)
        == to_multiset(original.history.join(keys_df, "c_custkey"))
        and count_scanned_rows(matched_df) < original.history.count() / 5
    )

    updated_store = save_table(
        writes.delete(read_table(store), F.col("c_custkey") < 50, at="2026-12-01"),
        store,
    )
    assert set(store.read("history").inputFiles()) < set(
        updated_store.read("history").inputFiles()
    )


def test_linked_history_is_not_rewritten_on_later_save(spark, data_dir, tmp_path):
    original = customers(spark, data_dir)
    store = save_table(original, Store.open(spark, str(tmp_path)), link_history=True)
    assert (
        save_table(read_table(store), store).read("history").inputFiles()
        == original.history.inputFiles()
    )


def test_lookup_skips_appended_files_missing_the_key_despite_overlapping_range(
    spark, tmp_path
):
    table = make_versioned_table(spark, [(key, "a", 0, END) for key in range(3_000)])
    store = save_table(table, Store.open(spark, str(tmp_path)))
    for remainder in range(3):
        store = save_table(
            writes.update(
                read_table(store), {}, F.col("id") % 3 == remainder, at=tick(1)
            ),
            store,
        )
    matched_df = read_table(store).history.where("id = 1500")
    assert matched_df.count() == 1 and count_scanned_rows(matched_df) <= 1_000


def test_cluster_history_rejects_unknown_layout(spark):
    with pytest.raises(ValueError, match="clustered by"):
        cluster_history(make_versioned_table(spark, []), "name")
