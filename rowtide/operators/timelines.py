"""Per-key history analysis: audit trails, gap detection, snapshot diffs and change feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.columns import first_matching_label
from rowtide.functions.instants import Instant, open_end, seconds_between, to_datetime
from rowtide.operators.scans import all_versions, between, is_valid_at, get_stored_rows
from rowtide.plans.joins import join_many_to_many
from rowtide.plans.ordered import (
    OrderedGroups,
    first_following,
    max_preceding,
    group_max,
)
from rowtide.plans.skew import HotGroups
from rowtide.table import VersionedTable

CHANGED_AT = "changed_at"


def build_audit_trail(table: VersionedTable) -> DataFrame:
    """Return every stored row with its `side` and `recency`, the dense rank of its period per key, newest first."""
    groups = OrderedGroups.of(
        get_stored_rows(table), table.spec.keys, table.spec.period
    )
    return groups.dense_rank("recency", descending=True)


def find_gaps(table: VersionedTable) -> DataFrame:
    """Return the intervals between each key's first start and last end that are not covered by any of its versions."""
    spec = table.spec
    periods_df = all_versions(table, *spec.keys, *spec.period)
    coverage_df = (
        OrderedGroups.of(periods_df, spec.keys, spec.period)
        .thinned()
        .scan(gap_from=max_preceding(spec.end))
        .rows
    )
    return coverage_df.where(F.col("gap_from") < F.col(spec.start)).select(
        *spec.keys,
        "gap_from",
        F.col(spec.start).alias("gap_to"),
        seconds_between("gap_from", spec.start).alias("gap_seconds"),
    )


def diff_snapshots(table: VersionedTable, before: Instant, after: Instant) -> DataFrame:
    """Return the distinct rows, without period columns, found in only one snapshot, as indicated by `only_in`.

    This is equivalent to an EXCEPT in each direction, but needs only one scan and one shuffle.
    """
    in_before = is_valid_at(table.spec, before)
    in_after = is_valid_at(table.spec, after)
    versions_df = between(
        table, *sorted(map(to_datetime, (before, after))), *table.columns
    ).where(in_before | in_after)
    presence_df = versions_df.groupBy(table.data_columns).agg(
        F.max(in_before).alias("_before"), F.max(in_after).alias("_after")
    )
    only_in = F.when(F.col("_before"), "before").otherwise("after")
    return presence_df.where(F.col("_before") != F.col("_after")).select(
        only_in.alias("only_in"), *table.data_columns
    )


def find_column_changes(table: VersionedTable) -> DataFrame:
    """Return one row per changed column, with values as strings, between a version and the one starting at its end."""
    spec = table.spec
    value_columns = table.value_columns
    versions_df = all_versions(table, *table.columns).distinct()
    old_df, new_df = (
        versions_df.select(
            *spec.keys,
            F.col(bound).alias(CHANGED_AT),
            F.struct(*value_columns).alias(name),
        )
        for bound, name in ((spec.end, "_old"), (spec.start, "_new"))
    )
    change_exprs = [
        F.when(
            ~F.col("_old")[name].eqNullSafe(F.col("_new")[name]),
            F.struct(
                F.lit(name).alias("column_name"),
                F.col("_old")[name].cast("string").alias("old_value"),
                F.col("_new")[name].cast("string").alias("new_value"),
            ),
        )
        for name in value_columns
    ]
    join_keys = [*spec.keys, CHANGED_AT]
    row_count = get_stored_rows(table).count()
    hot_starts, hot_ends = (
        HotGroups.find(
            _select_period_bounds(table, bound), join_keys, row_count=row_count
        )
        for bound in spec.period
    )
    pairs_df = join_many_to_many(old_df, new_df, hot_ends, hot_starts)
    return pairs_df.select(
        *spec.keys, CHANGED_AT, F.inline(F.array(*change_exprs))
    ).dropna(subset="column_name")


def build_change_feed(table: VersionedTable) -> DataFrame:
    """Return the inserts, updates and deletes that reproduce the visible versions when replayed in time order."""
    spec = table.spec
    value_columns = table.value_columns
    bounds_df = (
        all_versions(table, *table.columns)
        .distinct()
        .withColumn("_draw", F.xxhash64(*table.columns))
        .select(
            *table.data_columns,
            "_draw",
            F.posexplode(F.array(*spec.period)).alias("_bound", CHANGED_AT),
        )
        .where(F.col(CHANGED_AT) < open_end())
    )
    is_start = F.col("_bound") == 0
    # Overlapping versions can skew a (key, timestamp) group, which is then split by the `_draw` row hash.
    timestamp_groups = OrderedGroups.of(
        bounds_df.withColumns(
            {name: F.when(is_start, F.col(name)) for name in value_columns}
        ),
        [*spec.keys, CHANGED_AT],
        ["_draw"],
        like=_select_period_bounds(table, *spec.period).withColumn(
            "_draw", F.xxhash64(F.monotonically_increasing_id())
        ),
        row_count=2 * get_stored_rows(table).count(),
    )
    bounds_df = timestamp_groups.scan(
        _any_opens=group_max(is_start), _any_ends=group_max(~is_start)
    ).rows
    op = first_matching_label(
        [
            (is_start & F.col("_any_ends"), "update"),
            (is_start, "insert"),
            (~F.col("_any_opens"), "delete"),
        ]
    )
    return bounds_df.select(
        *spec.keys, CHANGED_AT, op.alias("op"), *value_columns
    ).dropna(subset="op")


def find_counter_breaks(table: VersionedTable, counter_column: str) -> DataFrame:
    """Find consecutive stored rows of a key where the counter did not increase by exactly one.

    The `kind` of a break is 'same', 'reset' (to 0), 'back' or 'skip'.
    """
    spec = table.spec
    sort_columns = [*spec.period, counter_column]
    groups = OrderedGroups.of(
        get_stored_rows(table).select(*spec.keys, *sort_columns),
        spec.keys,
        sort_columns,
    ).thinned()
    transitions_df = groups.scan(_next=first_following(F.struct(*sort_columns))).rows
    old = F.col(counter_column)
    new = F.col("_next")[counter_column]
    kind = first_matching_label(
        [
            (new == old, "same"),
            (new == 0, "reset"),
            (new < old, "back"),
            (new > old, "skip"),
        ]
    )
    return transitions_df.where(
        (new != old.cast("bigint") + 1) & (F.col("_next") != F.struct(*sort_columns))
    ).select(
        *spec.keys,
        F.col("_next")[spec.start].alias(CHANGED_AT),
        old.alias("old_value"),
        new.alias("new_value"),
        kind.alias("kind"),
    )


def _select_period_bounds(table: VersionedTable, *bound_columns: str) -> DataFrame:
    """Return each version's key paired with each given period bound. This narrow projection is cheap to sample."""
    versions_df = all_versions(table, *table.spec.keys, *bound_columns)
    return versions_df.select(
        *table.spec.keys, F.explode(F.array(*bound_columns)).alias(CHANGED_AT)
    )
