"""Window results over split (skewed) groups must match Spark's native window functions."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rowtide.plans import ordered
from rowtide.plans.checkpoints import materialize
from rowtide.plans.ordered import OrderedGroups
from tests.support import to_multiset, get_final_plan, frame, settings, tick

ORDER = ["time", "id"]


@pytest.fixture(scope="module")
def rows(spark):
    """Skewed data with two hot groups (one with null keys) and many small ones. Timestamps include ties and nulls."""
    rng = random.Random(1)
    keys = [
        ("hot", 1),
        ("hot", 1),
        (None, None),
        *((f"é{number}", number) for number in range(3)),
    ]
    timestamps = [
        None,
        *(tick(2) + timedelta(microseconds=number) for number in range(150)),
    ]
    data = [
        (
            *(rng.choice(keys) if number % 4 else ("small", number)),
            rng.choice(timestamps),
            number,
            rng.choice([None, None, rng.randint(-9, 99)]),
        )
        for number in range(1200)
    ]
    return materialize(
        frame(spark, data, "a string, b int, time timestamp_ntz, id int, value int")
    )


@pytest.mark.usefixtures("split_groups")
@pytest.mark.parametrize("keys", [["a", "b"], []])
def test_scans_match_native_window_functions(rows, keys):
    groups = OrderedGroups.of(rows, keys, ORDER)
    assert len(groups.hot.cuts) > 50
    result = groups.scan(
        reach=ordered.max_preceding("value"),
        highest=ordered.group_max("value"),
        total=ordered.group_sum("value"),
        running=ordered.running_sum("value"),
        previous=ordered.last_preceding("value"),
        upcoming=ordered.first_following("value"),
    ).max_after("ahead", "value")

    window = Window.partitionBy(*keys).orderBy(*ORDER)
    before = window.rowsBetween(Window.unboundedPreceding, -1)
    after = window.rowsBetween(1, Window.unboundedFollowing)
    expected_df = rows.select(
        "*",
        F.max("value").over(before),
        F.max("value").over(Window.partitionBy(*keys)),
        F.sum("value").over(Window.partitionBy(*keys)),
        F.sum(F.coalesce("value", F.lit(0))).over(window),
        F.last("value", ignorenulls=True).over(before),
        F.first("value", ignorenulls=True).over(after),
        F.max("value").over(after),
    )
    assert to_multiset(result.rows) == to_multiset(expected_df)


@pytest.mark.usefixtures("split_groups")
def test_scans_can_be_chained_after_filter(rows):
    result = (
        OrderedGroups.of(rows, ["a"], ORDER)
        .scan(best=ordered.max_preceding("value"))
        .where(F.col("value") > F.col("best"))
        .scan(beaten_by=ordered.first_following("id"))
    )
    window = Window.partitionBy("a").orderBy(*ORDER)
    prev_max = F.max("value").over(window.rowsBetween(Window.unboundedPreceding, -1))
    expected_df = (
        rows.withColumn("best", prev_max)
        .where("value > best")
        .select("*", F.lead("id").over(window))
    )
    assert to_multiset(result.rows) == to_multiset(expected_df)


@pytest.mark.usefixtures("split_groups")
@pytest.mark.parametrize("tied", [False, True])
@pytest.mark.parametrize("descending", [False, True])
def test_dense_rank_matches_native_with_and_without_large_ties(rows, tied, descending):
    if tied:
        rows = rows.withColumn("time", F.when(F.col("id") % 3 > 0, F.col("time")))
    groups = OrderedGroups.of(rows, ["a"], ["time"])
    assert groups.hot.has_large_tie == tied
    rank = F.dense_rank().over(
        Window.partitionBy("a").orderBy(F.desc("time") if descending else F.asc("time"))
    )
    assert to_multiset(groups.dense_rank("rank", descending=descending)) == to_multiset(
        rows.select("*", rank)
    )


def test_hot_key_is_distributed_across_partitions(spark):
    skewed_df = spark.range(900_000).select(
        F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 5000).alias("key"),
        "id",
    )
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        numbered_df = (
            OrderedGroups.of(skewed_df, ["key"], ["id"])
            .scan(number=ordered.running_sum(F.lit(1)))
            .rows
        )
        partition_stats = (
            numbered_df.groupBy(F.spark_partition_id())
            .agg(F.count("*").alias("rows"), F.max("number").alias("last"))
            .collect()
        )
    assert max(stats.last for stats in partition_stats) == 300_000
    assert max(stats.rows for stats in partition_stats) < 900_000 / 10


def test_duplicate_rows_are_aggregated_before_window(spark):
    input_df = spark.range(600_000).select(
        F.lit(1).alias("key"), F.greatest(F.col("id") - 200_000, F.lit(0)).alias("id")
    )
    deduplicated_df = (
        OrderedGroups.of(input_df, ["key"], ["id"]).thinned(count_as="copies").rows
    )
    assert tuple(deduplicated_df.agg(F.count("*"), F.sum("copies")).first()) == (
        400_000,
        600_000,
    )


def test_plan_without_skew_has_one_shuffle_and_no_join(rows):
    plan = get_final_plan(
        OrderedGroups.of(rows, ["a"], ORDER)
        .scan(upcoming=ordered.first_following("value"))
        .rows
    )
    assert plan.count("Exchange") == 1 and "Join" not in plan
