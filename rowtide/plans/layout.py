"""Physical data layout that enables data skipping for reads by time or by key.

Spark does not use `timestamp_ntz` column statistics for data skipping, so all saved history also stores its period
in epoch minutes. Every file has a Bloom filter on its keys. The rest depends on the spec's `cluster_by`.

When clustered by time, a write sorts each file by version end day and then by key, grouping versions that started
on an earlier day separately. This needs no shuffle. A read skips pages that end before its time range and, except
for those few long-lived versions, pages that start after it. `cluster_history` goes further and also compacts
small appends. It partitions by end month and by whether the version started in an earlier month, so partition
pruning avoids opening irrelevant files. Each file covers a range of days, or a key range within one day, and is
sorted by key, end and start.

When clustered by key, every file is sorted by key, end and start, and `cluster_history` range-partitions the files
by key. A key's full timeline then fits in one or a few pages, instead of one page for each day on which it changed.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.buckets import KEY_BUCKET, ShuffleRequirement, KeyBuckets
from rowtide.functions.columns import as_predicate, quoted
from rowtide.functions.instants import literal, month_number
from rowtide.parts import AnyPart, PendingPart, SavedPart, key_lookup_options
from rowtide.plans.skew import get_shuffle_partitions
from rowtide.table import (
    BY_KEY,
    BY_TIME,
    END_MINUTE,
    MINUTE_COLUMNS,
    START_MINUTE,
    TableSpec,
    VersionedTable,
    union_all,
)

END_MONTH = "period_end_month"
SPANS_MONTHS = "period_spans_months"
PARTITION_COLUMNS = (END_MONTH, SPANS_MONTHS)

# Defaults for missing layout columns, chosen so that those rows are never pruned.
_LAYOUT_DEFAULTS = {
    END_MONTH: 999912,
    SPANS_MONTHS: True,
    START_MINUTE: -(2**62),
    END_MINUTE: 2**62,
}
# Reads skip whole pages, so pages smaller than Parquet's default of 20,000 rows improve data skipping.
_PAGE_ROWS = {BY_TIME: 2_000, BY_KEY: 1_000}


def apply_history_layout(
    history: Iterable[AnyPart], spec: TableSpec
) -> tuple[AnyPart, ...]:
    """Prepare history parts for writing. Parts that are already saved or partitioned keep their row order."""
    required_columns = {name.lower() for name in (*spec.keys, *spec.period)}

    def prepare_part(part: PendingPart) -> PendingPart:
        needs_sort = not part.partition_by and required_columns <= set(
            map(str.lower, part.rows.columns)
        )
        rows = sort_for_append(part.rows, spec) if needs_sort else part.rows
        return PendingPart(rows, part.partition_by, history_write_options(spec))

    return tuple(
        part if isinstance(part, SavedPart) else prepare_part(part) for part in history
    )


def history_write_options(spec: TableSpec) -> dict[str, str]:
    return key_lookup_options(spec.keys, _PAGE_ROWS[spec.cluster_by])


def sort_for_append(
    rows: DataFrame, spec: TableSpec, *leading_columns: str
) -> DataFrame:
    """Add the epoch-minute columns to history rows and sort within partitions for an append."""
    day_sort_keys = [_end_day_sort_key()] if spec.cluster_by == BY_TIME else []
    return _with_minute_columns(rows, spec).sortWithinPartitions(
        *leading_columns, *day_sort_keys, *spec.keys, spec.end, spec.start
    )


def sort_into_buckets(
    rows: DataFrame, buckets: KeyBuckets, shuffle: ShuffleRequirement
) -> PendingPart:
    """Prepare live rows for writing, with few files per bucket and each file sorted by key."""
    rows = rows.drop(KEY_BUCKET).withColumn(KEY_BUCKET, buckets.number())
    if shuffle == ShuffleRequirement.SHUFFLED:
        rows = rows.repartition(
            min(buckets.count, get_shuffle_partitions(rows.sparkSession)), KEY_BUCKET
        )
    elif shuffle == ShuffleRequirement.GROWN:
        rows = rows.hint("rebalance", KEY_BUCKET)
    # Give even small buckets several pages, so that a key range scan reads only part of the bucket.
    options = key_lookup_options(
        buckets.keys, page_rows=min(max(buckets.size // 500, 128), 2_000)
    )
    return PendingPart(
        rows.sortWithinPartitions(KEY_BUCKET, *buckets.keys), (KEY_BUCKET,), options
    )


def cluster_history(table: VersionedTable, by: str | None = None) -> VersionedTable:
    """Recluster all history by "time" or "key" for the next save. Defaults to the table's current clustering.

    Later appends use the same clustering. Range partitioning uses the full sort key, so a hot key or month is
    split across as many files as needed.
    """
    if by not in (None, *_PAGE_ROWS):
        raise ValueError(
            f"history is clustered by '{BY_TIME}' or by '{BY_KEY}', not by {by!r}"
        )
    table = table.with_spec(cluster_by=by or table.spec.cluster_by)
    return replace(table, past=(_build_clustered_part(table.history, table.spec),))


def cluster_imported_history(table: VersionedTable) -> VersionedTable:
    """Like `cluster_history`, but only for imported history files, which have no layout yet."""

    def cluster_if_imported(part: AnyPart) -> AnyPart:
        is_imported = (
            isinstance(part, SavedPart) and END_MINUTE not in part.schema.names
        )
        return (
            _build_clustered_part(part.rows.drop(*part.partition_by), table.spec)
            if is_imported
            else part
        )

    return replace(table, past=tuple(map(cluster_if_imported, table.past)))


def with_layout_columns(rows: DataFrame) -> DataFrame:
    """Add defaults for any missing layout columns that `overlap_predicate` references."""
    return rows.withColumns(
        {
            name: F.lit(value)
            for name, value in _LAYOUT_DEFAULTS.items()
            if name not in rows.columns
        }
    )


def overlap_predicate(start: str | None, end: str | None) -> str:
    """Build a SQL pruning predicate that holds for every version overlapping the SQL bounds [`start`, `end`]."""
    conditions = ["true"]
    if start is not None:
        conditions += [
            f"{END_MONTH} >= {_year_month_sql(start)}",
            f"{END_MINUTE} >= {_epoch_minute_sql(start)}",
        ]
    if end is not None:
        conditions += [
            f"({SPANS_MONTHS} OR {END_MONTH} <= {_year_month_sql(end)})",
            f"{START_MINUTE} <= {_epoch_minute_sql(end)}",
        ]
    return " AND ".join(conditions)


def prune_history(
    table: VersionedTable, start: datetime | None = None, end: datetime | None = None
) -> DataFrame:
    """Read history, skipping the partitions and pages that have no version overlapping [`start`, `end`]."""
    condition = overlap_predicate(
        *(bound and f"TIMESTAMP_NTZ '{bound}'" for bound in (start, end))
    )

    def prune(rows: DataFrame) -> DataFrame:
        return (
            with_layout_columns(rows).where(condition).drop(*_LAYOUT_DEFAULTS)
            if END_MINUTE in rows.columns
            else rows
        )

    return union_all(prune(part.rows) for part in table.past)


def split_by_end_time(
    part: AnyPart, spec: TableSpec, cutoff: datetime
) -> tuple[list[AnyPart], list[AnyPart]]:
    """Split a history part into the rows that end at or before `cutoff`, and the rest.

    If the part is partitioned by month, only the cutoff month has to be rewritten; other months keep their files.
    """
    earlier_parts = []
    later_parts = []
    cutoff_month = cutoff.year * 100 + cutoff.month
    if isinstance(part, SavedPart) and part.partition_by == PARTITION_COLUMNS:
        earlier_months, remaining = part.split(
            lambda month: month.isdigit() and int(month) < cutoff_month
        )
        part, later_months = remaining.split(lambda month: month == str(cutoff_month))
        earlier_parts = [earlier_months]
        later_parts = [later_months]
    has_ended = as_predicate(F.col(spec.end) <= literal(cutoff))
    ended, remaining = (
        PendingPart(part.rows.where(condition), part.partition_by)
        for condition in (has_ended, ~has_ended)
    )
    return [*earlier_parts, ended], [*later_parts, remaining]


def _build_clustered_part(history: DataFrame, spec: TableSpec) -> PendingPart:
    history = _with_minute_columns(history, spec)
    sort_columns = (*spec.keys, spec.end, spec.start)
    end_month = month_number(spec.end)
    if spec.cluster_by == BY_KEY:
        return PendingPart(history.repartitionByRange(*sort_columns))
    history = (
        history.withColumns(
            {END_MONTH: end_month, SPANS_MONTHS: month_number(spec.start) != end_month}
        )
        .repartitionByRange(*PARTITION_COLUMNS, _end_day_sort_key(), *sort_columns)
        .sortWithinPartitions(*PARTITION_COLUMNS, *sort_columns)
    )
    return PendingPart(history, PARTITION_COLUMNS)


def _end_day_sort_key() -> Column:
    """Return a sort key on the version's end day. Versions that started on an earlier day sort last."""
    start_day, end_day = (
        F.expr(f"{minute_column} DIV 1440") for minute_column in MINUTE_COLUMNS
    )
    return F.when(start_day < end_day, end_day + 2**32).otherwise(end_day)


def _with_minute_columns(rows: DataFrame, spec: TableSpec) -> DataFrame:
    epoch_minutes = (F.expr(_epoch_minute_sql(quoted(bound))) for bound in spec.period)
    return rows.drop(*MINUTE_COLUMNS).withColumns(
        dict(zip(MINUTE_COLUMNS, epoch_minutes, strict=True))
    )


def _epoch_minute_sql(timestamp_sql: str) -> str:
    return f"CAST({timestamp_sql} - TIMESTAMP_NTZ '1970-01-01' AS BIGINT) DIV 60"


def _year_month_sql(timestamp_sql: str) -> str:
    return f"year(CAST({timestamp_sql} AS DATE)) * 100 + month(CAST({timestamp_sql} AS DATE))"
