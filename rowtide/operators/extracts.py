"""Version a source that has no change feed by diffing its full extracts.

Most rows are unchanged between extracts, so the extracts are deduplicated in a single shuffle, without a sort.
Each distinct row gets a bitmap of the extracts that contain it. All later work scales only with the changes.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.errors import ConstraintError
from rowtide.functions.instants import literal, open_end
from rowtide.operators.constraints import (
    REASON,
    DUPLICATE_KEY,
    any_null,
    violation_reason,
)
from rowtide.operators.profile import get_last_change
from rowtide.operators.writes import WriteResult
from rowtide.plans.checkpoints import materialize, materialize_by
from rowtide.plans.joins import join_lookup, join_aggregate
from rowtide.table import CURRENT, HISTORY, TableSpec, VersionedTable

EXTRACTED_AT = "extracted_at"

# `_turn` is the 1-based extract index. `_page` identifies a block of this many extracts, stored as one integer bitmap.
_EXTRACTS_PER_BITMAP = 64


def merge_extracts(
    table: VersionedTable, rows: DataFrame, extract_times: Sequence[datetime]
) -> WriteResult:
    """Sync the current rows to each extract in time order, in one pass. Unchanged rows get no new version.

    `extract_times` lists every extract, including empty ones, and `extracted_at` assigns each row to one. Exact
    duplicates count once. A key with conflicting or invalid rows in an extract is rejected and left unchanged.
    """
    table.require_versioning(True, "merge extracts")
    spec = table.spec
    keys = list(table.spec.keys)
    extract_times = sorted(extract_times)
    changed_later = table.current.where(
        F.col(spec.start) > literal(extract_times[0])
    ).select(keys)
    if not changed_later.union(
        get_last_change(table, extract_times[0]).select(keys)
    ).isEmpty():
        raise ConstraintError(
            f"the extract of {extract_times[0]} is late: the table has been changed since"
        )

    times_array = F.array(*map(literal, extract_times))
    row = F.struct(*table.data_columns)
    rows = rows.withColumn(
        "_turn", F.array_position(times_array, F.col(EXTRACTED_AT)).cast("int")
    )
    deduped = materialize(_deduplicate_extract_rows(rows, table.data_columns))
    suspect_keys = materialize(_find_suspect_keys(deduped, spec))
    violations = materialize(_find_extract_violations(deduped, suspect_keys, spec))
    rejected_bitmaps = violations.groupBy(*keys, "_page").agg(
        _aggregate_extract_bitmap().alias("_set_aside")
    )
    deduped = join_aggregate(deduped, rejected_bitmaps, [*keys, "_page"])
    bitmap = F.col("_turns")

    current_rows = table.current.select(
        *keys, F.lit(0).alias("_turn"), row.alias("_row"), spec.start
    )
    accepted_bitmap = bitmap.bitwiseAND(
        F.bitwise_not(F.coalesce("_set_aside", F.lit(0)))
    )
    runs = deduped.where(~any_null(*keys)).select(
        *keys, row.alias("_row"), F.inline(_bitmap_to_runs(accepted_bitmap))
    )
    observations = current_rows.unionByName(runs, allowMissingColumns=True).unionByName(
        violations, allowMissingColumns=True
    )
    side = F.when(F.col(spec.end) == open_end(), CURRENT).otherwise(HISTORY)
    versions = materialize_by(
        _versions(observations, table, times_array).withColumn("_side", side), "_side"
    )

    rejected = deduped.withColumn(
        "_turns",
        F.when(any_null(*keys), bitmap).otherwise(
            bitmap.bitwiseAND(F.col("_set_aside"))
        ),
    )
    if suspect_keys.isEmpty():
        # Nothing was rejected, so avoid scanning the rows again.
        rejected = rejected.limit(0)
    rejected = join_lookup(
        _explode_by_extract(rejected.where(bitmap != 0)),
        violations,
        [*keys, "_page", "_turn"],
    ).select(
        F.get(times_array, F.col("_turn") - 1).alias(EXTRACTED_AT),
        *table.data_columns,
        F.coalesce(violation_reason(spec), REASON).alias(REASON),
    )
    return WriteResult(
        table.advanced(
            versions.of_value(CURRENT).rows, versions.of_value(HISTORY).rows
        ),
        rejected,
    )


def _deduplicate_extract_rows(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate rows per `_page`, adding a `_turns` bitmap of the extracts that contain each row."""
    # Repartition first: a task reads only one or a few extracts, so map-side aggregation would buffer rows without merging them.
    rows = rows.select(*columns, "_turn").repartition(*columns)
    page = F.floor(F.col("_turn") / _EXTRACTS_PER_BITMAP).cast("int")
    return rows.groupBy(*columns, page.alias("_page")).agg(
        _aggregate_extract_bitmap().alias("_turns")
    )


def _find_suspect_keys(deduped: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the (key, `_page`) pairs that have conflicting or invalid rows, including null keys."""
    group_keys = [*spec.keys, "_page"]
    has_conflict = F.sum(F.bit_count("_turns")) > F.bit_count(F.bit_or("_turns"))
    has_violation = has_conflict | F.bool_or(violation_reason(spec).isNotNull())
    return (
        deduped.groupBy(*group_keys)
        .agg(has_violation.alias("_is_flawed"))
        .where("_is_flawed")
        .select(group_keys)
    )


def _find_extract_violations(
    deduped: DataFrame, suspect_keys: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return each key and extract with conflicting or invalid rows, and the reason. Only `suspect_keys` are exploded."""
    group_keys = [*spec.keys, "_page"]
    reason = F.coalesce(
        F.max(violation_reason(spec)), F.when(F.count("*") > 1, DUPLICATE_KEY)
    )
    rows = _explode_by_extract(
        join_lookup(deduped, suspect_keys, group_keys, "left_semi")
    )
    return (
        rows.groupBy(*group_keys, "_turn")
        .agg(reason.alias(REASON))
        .dropna(subset=REASON)
    )


def _aggregate_extract_bitmap() -> Column:
    return F.bit_or(F.expr(f"shiftleft(1L, _turn % {_EXTRACTS_PER_BITMAP})"))


def _bitmap_to_indices(bitmap: Column) -> Column:
    """Return the extract indices of the set bits, in order. The common single-bit case skips the scan."""
    offset = F.col("_page") * _EXTRACTS_PER_BITMAP
    indices = F.filter(
        F.sequence(offset, offset + _EXTRACTS_PER_BITMAP - 1),
        lambda _, i: F.getbit(bitmap, i) == 1,
    )
    return F.when(
        F.bit_count(bitmap) == 1, F.array(offset + F.length(F.bin(bitmap)) - 1)
    ).otherwise(indices)


def _explode_by_extract(deduped: DataFrame) -> DataFrame:
    return deduped.withColumn("_turn", F.explode(_bitmap_to_indices(F.col("_turns"))))


def _bitmap_to_runs(bitmap: Column) -> Column:
    """Return the runs of consecutive set bits as inclusive (`_turn`, `_through`) ranges of extract indices."""
    starts, ends = (
        bitmap.bitwiseAND(F.bitwise_not(shift(bitmap, 1)))
        for shift in (F.shiftleft, F.shiftrightunsigned)
    )
    return F.arrays_zip(_bitmap_to_indices(starts), _bitmap_to_indices(ends)).cast(
        "array<struct<_turn: int, _through: int>>"
    )


def _versions(
    observations: DataFrame, table: VersionedTable, times_array: Column
) -> DataFrame:
    """Build row versions from each key's observations across the extracts.

    A key has at most one observation per extract, so window size is bounded, and all windows share one sort.
    A rejected observation has a null `_row`. `_gone_at` is the time of the next extract, if the key is missing from it.
    """
    spec = table.spec
    extract_index = F.col("_turn")
    after_run = F.coalesce("_through", "_turn") + 1
    key_window = Window.partitionBy(*spec.keys).orderBy("_turn")
    row = F.col("_row")
    deleted_at = F.col("_gone_at")
    opens_version = F.col("_opens")
    next_index = F.coalesce(
        F.lead(extract_index).over(key_window), F.size(times_array) + 1
    )
    is_unchanged = F.lag(deleted_at).over(key_window).isNull() & row.eqNullSafe(
        F.lag(row).over(key_window)
    )
    changes = (
        observations.withColumn(
            "_gone_at",
            F.when(next_index > after_run, F.get(times_array, after_run - 1)),
        )
        .where(row.isNotNull() | deleted_at.isNotNull())
        .withColumn("_opens", row.isNotNull() & ~is_unchanged)
        .where(opens_version | deleted_at.isNotNull())
        .withColumn(
            spec.start,
            F.when(
                opens_version,
                F.coalesce(F.get(times_array, extract_index - 1), spec.start),
            ).otherwise(deleted_at),
        )
        .withColumn(
            spec.end,
            F.coalesce(deleted_at, F.lead(spec.start).over(key_window), open_end()),
        )
    )
    return (
        changes.where(opens_version)
        .select("_row.*", *spec.period)
        .select(table.columns)
    )
