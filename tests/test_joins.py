import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from rowtide.functions.instants import OPEN_END
from rowtide.plans.joins import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    join_lookup,
    null_safe_join,
)
from rowtide.plans.skew import WHOLE_GROUP_ROWS
from tests.support import to_multiset, get_final_plan, frame, settings, tick


def generate_bursty_periods(seed: int, count: int) -> list[tuple]:
    """Generate periods skewed toward one key and one ten-minute window of a year. They may be empty or overlap."""
    rng, rows = random.Random(seed), []
    for row_id in range(count):
        start = tick(0) + timedelta(
            seconds=rng.randrange(rng.choice([600, 600, 600, 30_000_000]))
        )
        end = (
            OPEN_END
            if rng.random() < 0.01
            else start + timedelta(seconds=rng.choice([0, 0.5, 1, 2, 5, 90_000]))
        )
        rows.append((rng.choice([1, 1, 1, 1, 2, None]), row_id, start, end))
    return rows


def test_null_safe_join_matches_nulls_without_duplicating_key_columns(spark):
    left_df = frame(spark, [(None, 1), (1, 2)], "k int, a int")
    right_df = frame(spark, [(None, 3), (2, 4)], "k int, b int")
    assert to_multiset(null_safe_join(left_df, right_df, ["k"], "left")) == to_multiset(
        [(None, 1, 3), (1, 2, None)]
    )


def test_broadcasts_only_up_to_row_threshold(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for row_count in (MAX_BROADCAST_ROWS, MAX_BROADCAST_ROWS + 1):
            df, lookup_df = spark.range(3), spark.range(row_count)
            for joined_df in (
                df.join(broadcast_if_small(lookup_df, row_count), "id"),
                join_lookup(df, lookup_df, ["id"], "inner"),
            ):
                assert ("Broadcast" in get_final_plan(joined_df)) == (
                    row_count == MAX_BROADCAST_ROWS
                )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_non_broadcast_lookup_join_spreads_hot_key_across_partitions(
    spark, monkeypatch, how
):
    monkeypatch.setattr("rowtide.plans.joins.MAX_BROADCAST_ROWS", 0)
    skewed_key = F.when(F.col("id") % 3 == 0, 0).when(
        F.col("id") % 7 > 0, F.col("id") % 1000
    )
    df = spark.range(30_000, numPartitions=16).select(skewed_key.alias("key"))
    lookup_df = spark.range(900).select(
        F.col("id").cast("int").alias("key"), (-F.col("id")).alias("value")
    )
    shuffle_join_conf = {
        WHOLE_GROUP_ROWS: "1",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, shuffle_join_conf):
        joined_df = join_lookup(df, lookup_df, ["key"], how)
        assert to_multiset(joined_df) == to_multiset(df.join(lookup_df, "key", how))
        assert (
            max(to_multiset(joined_df.select("value", F.spark_partition_id())).values())
            < 30_000 / 10
        )
