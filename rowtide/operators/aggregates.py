"""Temporal aggregations: snapshot series, time-weighted averages, concurrency and time in state."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.instants import Instant, literal, seconds_between
from rowtide.operators.scans import all_versions, between, from_to, is_visible
from rowtide.plans.checkpoints import materialize_with_count
from rowtide.plans.ordered import OrderedGroups, first_following, group_sum, running_sum
from rowtide.table import VersionedTable


def compute_month_start_totals(
    table: VersionedTable,
    start_date: date,
    end_date: date,
    group_cols: Sequence[str],
    amount_col: str,
) -> DataFrame:
    """Compute `row_count` and `total` per group at each month start, from `start_date`'s month through `end_date`'s.

    Versions are pre-aggregated by the range of months they cover before being exploded per month, so the
    table is scanned once regardless of the number of months.
    """
    first_month = start_date.replace(day=1)
    last_month = end_date.replace(day=1)
    month_count = (
        (last_month.year - first_month.year) * 12
        + last_month.month
        - first_month.month
        + 1
    )

    def ceil_month_index(time_col: str) -> Column:
        day = F.col(time_col).cast("date")
        month_index = (
            (F.year(day) - first_month.year) * 12 + F.month(day) - first_month.month
        )
        return month_index + (
            F.col(time_col) > F.trunc(day, "month").cast("timestamp_ntz")
        ).cast("int")

    versions_df = between(
        table, first_month.isoformat(), last_month.isoformat(), *table.columns
    )
    ranges_df = versions_df.groupBy(
        *group_cols,
        F.greatest(ceil_month_index(table.spec.start), F.lit(0)).alias("_from"),
        F.least(ceil_month_index(table.spec.end), F.lit(month_count)).alias("_until"),
    ).agg(F.count("*").alias("row_count"), F.sum(amount_col).alias("total"))
    covered_months = F.when(
        F.col("_from") < F.col("_until"), F.sequence("_from", F.col("_until") - 1)
    )
    monthly_df = ranges_df.withColumn("_month", F.explode(covered_months))
    return monthly_df.groupBy(
        F.add_months(F.lit(first_month), F.col("_month")).alias("snapshot_date"),
        *group_cols,
    ).agg(
        F.sum("row_count").alias("row_count"),
        F.sum("total").cast(ranges_df.schema["total"].dataType).alias("total"),
    )


def compute_time_weighted_average(
    table: VersionedTable, amount_col: str, start: Instant, end: Instant
) -> DataFrame:
    """Compute the `average` amount per key over a time range, weighted by each version's duration within it.

    Gaps and null amounts are excluded from `covered_seconds`. The result also includes `minimum` and `maximum`.
    """
    spec = table.spec
    overlap_seconds = seconds_between(
        F.greatest(spec.start, literal(start)), F.least(spec.end, literal(end))
    )
    versions_df = from_to(table, start, end, *table.columns).withColumn(
        "_seconds", overlap_seconds
    )
    weighted_sum = F.sum(F.col(amount_col) * F.col("_seconds").cast("decimal(12,0)"))
    return (
        versions_df.where(F.col(amount_col).isNotNull() & (F.col("_seconds") > 0))
        .groupBy(*spec.keys)
        .agg(
            F.sum("_seconds").alias("covered_seconds"),
            (weighted_sum.cast("double") / F.sum("_seconds")).alias("average"),
            F.min(amount_col).alias("minimum"),
            F.max(amount_col).alias("maximum"),
        )
    )


def count_over_time(table: VersionedTable, where: Column) -> DataFrame:
    """Return the maximal periods over which the number of matching versions (`row_count`) is constant and positive."""
    start, end = table.spec.period
    versions_df = all_versions(table, *table.columns).where(where)
    deltas_df = versions_df.select(
        F.stack(F.lit(2), start, F.lit(1), end, F.lit(-1)).alias(start, "_change")
    )
    net_deltas_df = (
        deltas_df.groupBy(start)
        .agg(F.sum("_change").alias("_change"))
        .where(F.col("_change") != 0)
    )
    changes_df, change_count = materialize_with_count(net_deltas_df)
    ordered_groups = OrderedGroups.of(changes_df, [], [start], row_count=change_count)
    periods_df = ordered_groups.scan(
        row_count=running_sum("_change"), _next=first_following(start)
    ).rows
    return periods_df.where(F.col("row_count") > 0).select(
        start, F.col("_next").alias(end), "row_count"
    )


def compute_time_in_state(
    table: VersionedTable, state_col: str, where: Column
) -> DataFrame:
    """Summarize the seconds each key spent in each value of `state_col`, over history rows matching `where`."""
    spec = table.spec
    state_groups = table.history.where(is_visible(spec) & where).groupBy(
        state_col, *spec.keys
    )
    return summarize_distribution(
        state_groups.agg(F.sum(seconds_between(*spec.period)).alias("seconds")),
        [state_col],
        "seconds",
    )


def summarize_distribution(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the `row_count`, `total`, exact `median` and `maximum` of a non-null numeric column per group.

    Spark's built-in median collects each group in a single task. This scans a histogram that can span many tasks.
    """
    histogram_df, bin_count = materialize_with_count(
        df.groupBy(*group_cols, value_col).agg(F.count("*").alias("_rows"))
    )
    ordered_groups = OrderedGroups.of(
        histogram_df, group_cols, [value_col], row_count=bin_count
    )
    cumulative_df = ordered_groups.scan(
        _through=running_sum("_rows"), _all=group_sum("_rows")
    ).rows
    is_median_bin = F.col("_all").between(
        2 * (F.col("_through") - F.col("_rows")), 2 * F.col("_through")
    )
    return cumulative_df.groupBy(*group_cols).agg(
        F.sum("_rows").alias("row_count"),
        F.sum(F.col(value_col) * F.col("_rows")).alias("total"),
        F.avg(F.when(is_median_bin, F.col(value_col))).alias("median"),
        F.max(value_col).alias("maximum"),
    )
