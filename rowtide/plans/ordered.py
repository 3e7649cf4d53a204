"""Skew-resistant window functions.

A regular window processes each group in a single task. This module samples the input to detect hot
groups and uses the sampled rows as split points to range-partition those groups into slices. The
window is evaluated per slice and then merged with partial aggregates from the group's other slices,
so the result matches a regular window exactly, regardless of the split points. If there are no hot
groups, the plan is a regular window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rowtide.functions.columns import ColumnOrName, column
from rowtide.plans.joins import null_safe_join, salted
from rowtide.plans.skew import HotGroups

_SLICE = "_slice"


@dataclass(frozen=True)
class Scan:
    """A window function decomposed into four steps so that it can be evaluated per slice.

    Attributes:
        value: The input expression.
        inside: The window function applied within a slice, given the input column name.
        summary: The partial aggregate of a slice, given the input column name and the sort key.
        outside: The window function applied across the partial aggregates of the group's slices.
        merge: Combines the results of `inside` and `outside`.
    """

    value: Column
    inside: Callable[[str, WindowSpec], Column]
    summary: Callable[[str, Column], Column]
    outside: Callable[[str, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]


def max_preceding(value: ColumnOrName) -> Scan:
    """Return a scan for the maximum value over the preceding rows of the group."""
    preceding_max = _over_row_frame(F.max, Window.unboundedPreceding, -1)
    return Scan(
        column(value),
        preceding_max,
        lambda name, _: F.max(name),
        preceding_max,
        F.greatest,
    )


def group_max(value: ColumnOrName) -> Scan:
    """Return a scan for the maximum value in the group."""
    return _group_aggregate(F.max, value)


def group_sum(value: ColumnOrName) -> Scan:
    """Return a scan for the sum of the values in the group."""
    return _group_aggregate(F.sum, value)


def running_sum(value: ColumnOrName) -> Scan:
    """Return a scan for the cumulative sum up to and including the current row. Nulls count as 0."""
    return Scan(
        F.coalesce(value, F.lit(0)),
        _over_row_frame(F.sum, Window.unboundedPreceding, Window.currentRow),
        lambda name, _: F.sum(name),
        _over_row_frame(F.sum, Window.unboundedPreceding, -1),
        _add_offset,
    )


def last_preceding(value: ColumnOrName) -> Scan:
    """Return a scan for the last non-null value in the preceding rows of the group."""

    def summarize(name: str, sort_key: Column) -> Column:
        return F.max_by(name, F.when(F.col(name).isNotNull(), sort_key))

    last_non_null = _over_row_frame(
        partial(F.last, ignorenulls=True), Window.unboundedPreceding, -1
    )
    return Scan(column(value), last_non_null, summarize, last_non_null, F.coalesce)


def first_following(value: ColumnOrName) -> Scan:
    """Return a scan for the first non-null value in the following rows of the group."""

    def lead(name: str, window: WindowSpec) -> Column:
        return F.expr(f"lead(`{name}`) IGNORE NULLS").over(window)

    def summarize(name: str, sort_key: Column) -> Column:
        return F.min_by(name, F.when(F.col(name).isNotNull(), sort_key))

    return Scan(column(value), lead, summarize, lead, F.coalesce)


@dataclass(frozen=True)
class OrderedGroups:
    """A DataFrame grouped by `keys` and sorted by `order`. Chained scans and filters share one shuffle."""

    frame: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    hot: HotGroups

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        *,
        like: DataFrame | None = None,
        row_count: int | None = None,
        whole_group_rows: int | None = None,
    ) -> OrderedGroups:
        """Sample `df` and slice its hot groups. `df` must be deterministic. Nulls sort first.

        Args:
            keys: The grouping columns. If empty, all rows form one group.
            like: A cheaper DataFrame to sample instead, with a similar distribution of keys and sort values.
            row_count: The row count of the DataFrame to sample, if already known.
            whole_group_rows: Overrides the session's size threshold up to which a group is never split.
        """
        hot_groups = HotGroups.find(
            df if like is None else like, keys, order_by, row_count, whole_group_rows
        )
        return cls(
            hot_groups.sliced(df, _SLICE) if hot_groups else df,
            tuple(keys),
            tuple(order_by),
            hot_groups,
        )

    @property
    def rows(self) -> DataFrame:
        return self.frame.drop(_SLICE)

    def where(self, condition: Column) -> OrderedGroups:
        return replace(self, frame=self.frame.where(condition))

    def with_columns(self, **columns: Column) -> OrderedGroups:
        return replace(self, frame=self.frame.withColumns(columns))

    def thinned(self, count_as: str | None = None) -> OrderedGroups:
        """Deduplicate rows if the sample shows too many ties for one task, since split points cannot separate ties.

        Otherwise duplicates are kept to avoid a shuffle. `count_as` names a column for the number of input rows
        that each output row represents.
        """
        if count_as is None:
            return (
                replace(self, frame=self.frame.distinct())
                if self.hot.has_large_tie
                else self
            )
        if self.hot.has_large_tie:
            return replace(
                self,
                frame=self.frame.groupBy(self.frame.columns).agg(
                    F.count("*").alias(count_as)
                ),
            )
        return self.with_columns(**{count_as: F.lit(1)})

    def slices_apart(self) -> OrderedGroups:
        """Treat each slice as a separate group, so scans need no partial aggregates and read the input only once."""
        return replace(self, keys=self._partitioning, hot=HotGroups(self._partitioning))

    def scan(self, **scans: Scan) -> OrderedGroups:
        """Add one column per scan. Rows that tie on the sort key must be interchangeable."""
        return self._scan(scans, F.asc)

    def max_after(self, name: str, value: ColumnOrName) -> OrderedGroups:
        """Add the maximum value over the following rows of the group. Requires a second sort, but no shuffle."""
        return self._scan({name: max_preceding(value)}, F.desc)

    def dense_rank(self, name: str, *, descending: bool = False) -> DataFrame:
        """Return the rows with their 1-based dense rank within the group in column `name`."""
        direction = F.desc if descending else F.asc
        if self.hot.has_large_tie:
            distinct_sort_keys = replace(
                self, frame=self.frame.select(*self._partitioning, *self.order)
            ).thinned()
            ranks_df = distinct_sort_keys._scan(
                {name: running_sum(F.lit(1))}, direction
            ).rows
            salted_df, ranks_df, join_keys = salted(
                self.rows,
                ranks_df,
                HotGroups.find(self.rows, [*self.keys, *self.order]),
            )
            return null_safe_join(salted_df, ranks_df, join_keys, "left").select(
                *self.rows.columns, name
            )
        rank_scan = Scan(
            F.lit(None),
            lambda _, window: F.dense_rank().over(window).cast("bigint"),
            lambda _, sort_key: F.count_distinct(sort_key),
            _over_row_frame(F.sum, Window.unboundedPreceding, -1),
            _add_offset,
        )
        return self._scan({name: rank_scan}, direction).rows

    @property
    def _partitioning(self) -> tuple[str, ...]:
        return (*self.keys, _SLICE) if self.hot else self.keys

    def _scan(
        self, scans: Mapping[str, Scan], direction: Callable[[str], Column]
    ) -> OrderedGroups:
        value_name = "_value_{}".format
        outer_name = "_outer_{}".format
        input_df = self.frame.withColumns(
            {value_name(name): scan.value for name, scan in scans.items()}
        )
        window = Window.partitionBy(*self._partitioning).orderBy(
            *map(direction, self.order)
        )
        result_df = input_df.withColumns(
            {
                name: scan.inside(value_name(name), window)
                for name, scan in scans.items()
            }
        )
        if self.hot:
            sort_key = F.struct(*self.order)
            partial_aggs_df = (
                input_df.where(self.hot.is_member)
                .groupBy(*self._partitioning)
                .agg(
                    *(
                        scan.summary(value_name(name), sort_key).alias(value_name(name))
                        for name, scan in scans.items()
                    )
                )
            )
            cross_slice_window = Window.partitionBy(*self.keys).orderBy(
                direction(_SLICE)
            )
            cross_slice_df = partial_aggs_df.select(
                *self._partitioning,
                *(
                    scan.outside(value_name(name), cross_slice_window).alias(
                        outer_name(name)
                    )
                    for name, scan in scans.items()
                ),
            )
            # Safe to broadcast: there is one row per slice, and the sample size bounds the number of slices.
            result_df = null_safe_join(
                result_df, F.broadcast(cross_slice_df), self._partitioning, "left"
            ).withColumns(
                {
                    name: scan.merge(F.col(name), F.col(outer_name(name)))
                    for name, scan in scans.items()
                }
            )
        return replace(
            self, frame=result_df.drop(*map(value_name, scans), *map(outer_name, scans))
        )


def _over_row_frame(
    agg_func: Callable[[str], Column], start: int, end: int
) -> Callable[[str, WindowSpec], Column]:
    return lambda name, window: agg_func(name).over(window.rowsBetween(start, end))


def _group_aggregate(agg_func: Callable[[str], Column], value: ColumnOrName) -> Scan:
    unbounded_agg = _over_row_frame(
        agg_func, Window.unboundedPreceding, Window.unboundedFollowing
    )

    def merge(inside: Column, outside: Column) -> Column:
        return F.coalesce(outside, inside)

    return Scan(
        column(value),
        unbounded_agg,
        lambda name, _: agg_func(name),
        unbounded_agg,
        merge,
    )


def _add_offset(inside: Column, outside: Column) -> Column:
    return inside + F.coalesce(outside, F.lit(0))
