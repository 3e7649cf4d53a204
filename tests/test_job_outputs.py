"""Tests for the outputs that jobs write in addition to their returned result."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from rowtide import Store, ingest, open_table, save_table
from rowtide.errors import CommitConflictError
from rowtide.jobs import (
    access,
    evolution,
    feeds,
    migration,
    setup,
    statements,
    streams,
    upkeep,
)
from rowtide.jobs.datasets import CUSTOMER_FEED, customers, read_input
from rowtide.jobs.results import equivalent_sql, publish
from rowtide.operators import scans
from tests.support import to_multiset, connect_duckdb


@pytest.fixture
def output(tmp_path):
    return f"{tmp_path}/output"


@pytest.fixture
def query(odd_data_dir):
    return lambda sql: to_multiset(connect_duckdb(odd_data_dir).execute(sql).fetchall())


def test_incremental_merge_matches_single_merge_and_records_reject_reasons(
    spark, odd_data_dir, output, query
):
    feed_df = read_input(spark, odd_data_dir, "customer_feed")
    feed_df.where(F.col("change_id") < 800).write.parquet(f"{output}-first-half")
    feeds.customer_feed_merge(
        spark, odd_data_dir, feed=f"{output}-first-half", output=output
    )
    assert to_multiset(
        feeds.customer_feed_merge(spark, odd_data_dir, output=output)
    ) == query(equivalent_sql("customer_feed_merge"))

    invalid_changes = query(
        """SELECT DISTINCT change_id, if(c_custkey IS NULL, 'null_key', 'missing_value') FROM customer_feed
        WHERE c_custkey IS NULL OR (op <> 'delete' AND c_nationkey IS NULL)"""
    )
    late_changes = query(
        f"SELECT change_id, 'late' FROM ({equivalent_sql('late_writer_rejects')})"
    )
    assert (
        to_multiset(
            Store.open(spark, output).read("rejects").select("change_id", "reason")
        )
        == invalid_changes + late_changes
    )


def test_every_insert_is_applied_or_rejected_with_reason(
    spark, odd_data_dir, output, query
):
    inserted_df = statements.insert_new_keys(spark, odd_data_dir, output=output).where(
        "c_valid_from = '2026-11-08 00:00:00'"
    )
    rejected_df = Store.open(spark, output).read("refused")
    assert (
        query(
            "SELECT DISTINCT change_id FROM customer_feed WHERE op = 'insert'"
        ).total()
        == inserted_df.count() + rejected_df.count()
    )
    assert rejected_df.where(F.col("reason").isNull()).isEmpty()


def test_type_change_casts_current_and_history_and_reports_lost_values(
    spark, odd_data_dir, output, query
):
    evolution.retype_column_with_history(spark, odd_data_dir, output=output)
    from_clause = f"FROM ({equivalent_sql('retype_column_with_history')})"
    stored_df = scans.get_stored_rows(open_table(spark, output))
    assert to_multiset(stored_df.select("side", "id", "zip")) == query(
        f"SELECT side, id, zip {from_clause}"
    )
    lost_values_df = Store.open(spark, output).read("lost_values")
    assert to_multiset(lost_values_df.select("side", "id", "old_value")) == query(
        f"SELECT side, id, zip_text {from_clause} WHERE lost"
    )


def test_attaches_new_history_table_with_custom_name(spark, odd_data_dir, output):
    setup.attach_history_hidden_period(
        spark,
        odd_data_dir,
        history_name="past",
        existing_history=False,
        check_data=True,
        output=output,
    )
    assert (
        Store.open(spark, output).read("past").isEmpty()
        and open_table(spark, output).spec.period_hidden
    )


def test_exported_status_is_binary(spark, odd_data_dir, output):
    upkeep.binary_status_export(spark, odd_data_dir, output=output)
    assert dict(spark.read.parquet(output).dtypes)["production_status_id"] == "binary"


def test_customer_lookup_filters_by_key(spark, odd_data_dir, query):
    row = min(query(equivalent_sql("customer_lookup")))
    assert set(
        to_multiset(access.customer_lookup(spark, odd_data_dir, key=str(row[0])))
    ) == {row}


def test_strict_step_stream_fails_before_writing_rejects(spark, odd_data_dir, output):
    with pytest.raises(StreamingQueryException, match="not applied"):
        streams.stream_late_rejects(spark, odd_data_dir, strict=True, output=output)
    assert "rejects" not in Store.open(spark, output)


def test_small_batches_match_single_merge_and_report_batch_metrics(
    spark, odd_data_dir, output, query
):
    merged_df = feeds.small_batch_merge(spark, odd_data_dir, batches=4, output=output)
    assert to_multiset(merged_df) == query(equivalent_sql("customer_feed_merge"))
    store = Store.open(spark, output)
    totals = (
        store.read("batch_report")
        .agg(F.count("*"), F.sum("changes_applied"), F.sum("changes_skipped"))
        .first()
    )
    skipped_count = store.read("rejects").count()
    assert totals == (
        4,
        query("SELECT DISTINCT change_id FROM customer_feed").total() - skipped_count,
        skipped_count,
    )


def test_recreated_table_reprocesses_feed_from_scratch(spark, odd_data_dir, output):
    results = []
    for _ in range(2):
        setup.workbench_customer_load(spark, odd_data_dir, output=output)
        merged_rows = to_multiset(
            feeds.customer_feed_merge(spark, odd_data_dir, output=output)
        )
        results.append(
            (merged_rows, to_multiset(Store.open(spark, output).read("rejects")))
        )
    assert results[0] == results[1]


def test_publishing_stale_read_raises_commit_conflict(spark, odd_data_dir, tmp_path):
    work_dir = str(shutil.copytree(odd_data_dir, tmp_path / "data"))
    stale_table = customers(spark, work_dir)
    feeds.customer_feed_merge(spark, work_dir, output=f"{work_dir}/customers")
    with pytest.raises(CommitConflictError):
        publish(stale_table, f"{work_dir}/customers")


def test_clean_copy_files_contain_no_erased_values(spark, odd_data_dir, tmp_path):
    work_dir = str(shutil.copytree(odd_data_dir, tmp_path / "data"))
    # A synthetic customer is inserted, receives a late-arriving update, and is then deleted.
    changes_df = spark.sql(
        """SELECT change_id, CAST(day AS TIMESTAMP_NTZ) AS txn_begin, op, 4242L AS c_custkey, 1 AS c_nationkey,
            'Forget Me' AS c_name
        FROM VALUES (1, '2027-01-02', 'insert'), (2, '2027-01-01', 'update'), (3, '2027-01-03', 'delete')
            AS changes (change_id, day, op)"""
    )
    ingest(
        save_table(
            customers(spark, work_dir), Store.open(spark, f"{work_dir}/customers")
        ),
        changes_df,
        CUSTOMER_FEED,
    )
    access.erase_deleted_customers(
        spark, work_dir, output=f"{work_dir}/customers", clean_copy=f"{work_dir}/clean"
    )

    def count_erased_name_rows(subdir):
        files = Path(work_dir, subdir).rglob("*.parquet")
        return sum(
            row.get("c_name") == "Forget Me"
            for file in files
            for row in pq.read_table(file).to_pylist()
        )

    assert (count_erased_name_rows("customers"), count_erased_name_rows("clean")) == (
        2,
        0,
    )
    assert Store.open(spark, f"{work_dir}/clean").read("rejects").count() == 1


def test_rejected_schema_changes_are_reported(spark, odd_data_dir, output):
    evolution.add_columns_with_history(spark, odd_data_dir, output=output)
    assert (
        "c_pager needs a default"
        in Store.open(spark, output).read("attempts").first().refusal
    )
    evolution.widen_text_round_trip(spark, odd_data_dir, output=output)
    errors = dict(Store.open(spark, output).read("attempts").collect())
    assert (
        "too_long" in errors["long name before widening"]
        and "(0 live, " in errors["narrowing"]
    )


def test_mask_removal_is_metadata_only(spark, odd_data_dir, output):
    access.mask_removal(spark, odd_data_dir, output=output)
    assert (
        Store.open(spark, output).datasets
        == Store.open(spark, output, version=1).datasets
    )
    assert not open_table(spark, output).spec.masks


def test_mismatched_history_is_linked_only_after_schema_alignment(
    spark, odd_data_dir, output
):
    read_input(spark, odd_data_dir, "customer_history").drop("c_role").write.parquet(
        f"{output}-history"
    )
    migration.link_mismatched_history(
        spark, odd_data_dir, history=f"{output}-history", output=output
    )
    store = Store.open(spark, output)
    assert "differ in columns: c_role" in store.read("attempts").first().refusal
    assert to_multiset(store.read("column_difference")) == to_multiset(
        [("before", "current", "c_role", "string")]
    )
