"""Merging periods must give the same result wherever a hot key is split, without repeatedly scanning the input."""

import random

import pytest
from pyspark.sql import functions as F
from rowtide.plans.skew import HotGroups, materialize_sample
from tests.support import to_multiset, frame


def reference_merged_periods(rows):
    merged = []
    for key, start, end in sorted(rows, key=lambda row: (str(row[0]), row[1])):
        if merged and merged[-1][0] == key and start <= merged[-1][2]:
            merged[-1][2] = max(merged[-1][2], end)
        else:
            merged.append([key, start, end])
    return to_multiset(merged)


def test_materialized_sample_is_small_and_detects_hot_key(spark):
    skewed_key = F.when(F.col("id") % 5 == 0, -1).otherwise(F.col("id") % 1_000)
    sample_df, whole_group_rows = materialize_sample(
        spark.range(2_000_000).select(skewed_key.alias("key"), "id")
    )
    hot_groups = HotGroups.find(
        sample_df, ["key"], ["id"], whole_group_rows=whole_group_rows
    )
    assert sample_df.count() < 1_000 and len(hot_groups.cuts) >= 4
    assert to_multiset(
        sample_df.where(hot_groups.is_member).select("key").distinct()
    ) == to_multiset([(-1,)])
