"""Work must stay distributed and bounded in the presence of hot keys, large ties and outlier rows."""

from types import SimpleNamespace

import pytest
from pyspark import SparkFiles
from pyspark.sql import functions as F

from rowtide import ChangeFeed, Store
from rowtide.functions.instants import literal
from rowtide.operators import timelines, transactions
from rowtide.plans import joins
from rowtide.plans.checkpoints import new_scratch_path
from rowtide.plans.graphs import connected_components
from rowtide.plans.skew import HotGroups
from rowtide.streaming.lock_events import LockEventCollector
from tests.support import (
    END,
    to_multiset,
    get_final_plan,
    frame,
    settings,
    tick,
    make_versioned_table,
)

pytestmark = pytest.mark.usefixtures("split_groups")


@pytest.fixture
def salted_on(monkeypatch):
    """Disable broadcast joins and record the join keys of each salted join."""
    join_keys, original_salted = [], joins.salted

    def salted_spy(df, other_df, hot_groups):
        join_keys.append(hot_groups.keys)
        return original_salted(df, other_df, hot_groups)

    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "salted", salted_spy)
    return join_keys


def test_low_frequency_key_is_hot_at_high_partition_count(spark):
    df = spark.range(2_000_000).select(
        F.when(F.col("id") < 400, 0).otherwise(F.col("id")).alias("key")
    )
    conf = {
        "spark.sql.shuffle.partitions": "10000",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8",
    }
    with settings(spark, conf):
        hot_groups = HotGroups.find(df, ["key"])
    assert df.where(hot_groups.is_member).count() == 400 and len(hot_groups.cuts) == 1


def test_audit_trail_salts_heavily_duplicated_rows(spark):
    audit_df = timelines.build_audit_trail(
        make_versioned_table(spark, [(1, "a", 0, 1)] * 300 + [(1, "b", 1, END)])
    )
    assert to_multiset(audit_df.select("name", "recency")) == to_multiset(
        [("a", 2)] * 300 + [("b", 1)]
    )
    assert "_salt" in get_final_plan(audit_df)


def test_connected_components_uses_salted_join_for_high_degree_vertex(spark, salted_on):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        components_df = connected_components(
            spark.range(1, 2_000).withColumn("hub", F.lit(5_000)), "id", "hub"
        )
    assert components_df.groupBy("component").count().collect() == [(1, 2_000)]
    assert ("component",) in salted_on


def test_bulk_transaction_rollback_uses_salted_join(spark, salted_on):
    is_bulk_txn = F.col("id") >= 300
    changes_df = spark.range(600).select(
        F.col("id").alias("position"),
        F.when(is_bulk_txn, 300).otherwise(F.col("id")).alias("txn"),
        F.when(is_bulk_txn, literal(tick(0))).otherwise(literal(tick(5))).alias("at"),
        (F.col("id") % 300).alias("id"),
    )
    outcomes_df = transactions.resolve_transactions(
        make_versioned_table(spark, []), changes_df, ChangeFeed("position", "at"), "txn"
    ).transactions
    assert to_multiset(
        outcomes_df.where("NOT committed").select("txn", "change_count")
    ) == to_multiset([(300, 300)])
    assert salted_on.count(("_turn",)) == 2


def test_outlier_timestamp_does_not_scan_intermediate_date_partitions(spark, tmp_path):
    def make_captures(*dates):
        events_xml = "".join(
            f'<event name="lock_acquired" timestamp="{date}T00:00:00Z"/>'
            for date in dates
        )
        row = (
            len(dates),
            "locks",
            "ring_buffer",
            f"<RingBufferTarget>{events_xml}</RingBufferTarget>",
        )
        return frame(
            spark,
            [row],
            "capture_id bigint, session_name string, target_name string, target_data string",
        )

    collector = LockEventCollector("locks")
    store = collector(Store.open(spark, str(tmp_path)), make_captures("2026-06-01"))
    # Corrupt the existing partition so that any attempt to read it fails.
    (partition_file,) = tmp_path.glob("data/events-*/event_date=2026-06-01/*.parquet")
    partition_file.write_bytes(b"unreadable")
    assert collector(store, make_captures("1999-01-01", "2026-11-01")).version == 2


def test_scratch_path_defaults_to_spark_temp_dir_in_local_mode(spark):
    session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None),
        conf={},
    )
    assert new_scratch_path(session, "rows").startswith(SparkFiles.getRootDirectory())
