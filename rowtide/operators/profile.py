"""Profile the size of a table's history and its distribution across keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.instants import literal, month_number, format_month
from rowtide.operators.scans import all_versions, get_stored_rows
from rowtide.plans.checkpoints import materialize_with_count
from rowtide.plans.joins import broadcast_if_small
from rowtide.plans.layout import prune_history
from rowtide.plans.ordered import OrderedGroups, running_sum
from rowtide.table import SIDE, VersionedTable

HISTORY_ROWS = "history_rows"
LAST_CHANGE = "last_change"


def get_last_change(table: VersionedTable, after: datetime | None = None) -> DataFrame:
    """Return each key's latest history end time. Pass `after` to consider only later end times and reduce the shuffle."""
    history = prune_history(table, after)
    if after is not None:
        history = history.where(F.col(table.spec.end) > literal(after))
    return history.groupBy(*table.spec.keys).agg(
        F.max(table.spec.end).alias(LAST_CHANGE)
    )


def count_changes(table: VersionedTable, min_rows: int = 1) -> DataFrame:
    """Return the history row count and last change time for each key with at least `min_rows` history rows."""
    counts = table.history.groupBy(*table.spec.keys).agg(
        F.count("*").alias(HISTORY_ROWS), F.max(table.spec.end).alias(LAST_CHANGE)
    )
    return counts.where(F.col(HISTORY_ROWS) >= min_rows)


def rank_keys_by_change_count(table: VersionedTable, min_rows: int = 1) -> DataFrame:
    """Return `count_changes` with a 1-based `busy_rank`, ordered by descending count and then ascending key."""
    counts, key_count = materialize_with_count(count_changes(table, min_rows))
    with_sort_key = counts.withColumn("_quietness", -F.col(HISTORY_ROWS))
    ordered = OrderedGroups.of(
        with_sort_key, [], ["_quietness", *table.spec.keys], row_count=key_count
    )
    return ordered.scan(busy_rank=running_sum(F.lit(1))).rows.drop("_quietness")


def get_most_changed_versions(table: VersionedTable, count: int = 1) -> DataFrame:
    """Return all visible versions of the top `count` keys by history row count, with that row count as a column."""
    keys = list(table.spec.keys)
    top_keys = (
        count_changes(table)
        .select(*keys, HISTORY_ROWS)
        .orderBy(F.desc(HISTORY_ROWS), *keys)
        .limit(count)
    )
    return all_versions(table, *table.columns).join(
        broadcast_if_small(top_keys, count), keys
    )


def sample_keys(
    rows: DataFrame, keys: Sequence[str], count: int, seed: int
) -> DataFrame:
    """Return a hash-based sample of exactly `count` keys, or all if there are fewer. It is independent of row order."""
    digest = F.md5(
        F.concat_ws(":", F.lit(str(seed)), *(F.col(key).cast("string") for key in keys))
    )
    return (
        rows.select(*keys, digest.alias("_digest"))
        .orderBy("_digest", *keys)
        .limit(count)
        .drop("_digest")
    )


def sample_timelines(
    table: VersionedTable, where: Column, count: int, seed: int
) -> VersionedTable:
    """Return a read-only view, usable with any time scan, of a sample of the current keys that match `where`."""
    keys = list(table.spec.keys)
    sampled_keys = broadcast_if_small(
        sample_keys(table.current.where(where), keys, count, seed), count
    )
    sampled_table = table.rewritten(
        lambda rows: rows.join(sampled_keys, keys, "left_semi").select(rows.columns)
    )
    return replace(sampled_table, read_only=True)


def profile_table_size(table: VersionedTable) -> DataFrame:
    """Count stored rows, zero-length rows and distinct keys by side (current or history) and period end month."""
    spec = table.spec
    groups = get_stored_rows(table).groupBy(
        SIDE, month_number(spec.end).alias("end_month")
    )
    return groups.agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col(spec.start) == F.col(spec.end)).alias("zero_length_rows"),
        F.count_distinct(*spec.keys).alias("key_count"),
    ).withColumn("end_month", format_month("end_month"))
