"""Schema and data consistency checks for a pair of current and history tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.errors import ConstraintError, SchemaError
from rowtide.functions.columns import all_matching_labels, as_predicate
from rowtide.functions.instants import Instant, literal, open_end
from rowtide.operators.constraints import NULL_KEY, any_null
from rowtide.operators.scans import is_visible
from rowtide.plans.ordered import OrderedGroups, max_preceding
from rowtide.table import CURRENT, HISTORY, VersionedTable, union_all, union_with_label

DATA_RULES = ("key", "history_key", "live_period", "period", "overlap")


def find_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return null and duplicate keys, each with its `row_count` and number of `distinct_rows`."""
    row_counts_df = df.groupBy(df.columns).agg(F.count("*").alias("_copies"))
    key_counts_df = row_counts_df.groupBy(*keys).agg(
        F.sum("_copies").alias("row_count"), F.count("*").alias("distinct_rows")
    )
    problem = F.when(any_null(*keys), NULL_KEY).when(
        F.col("row_count") > 1, "duplicate"
    )
    return key_counts_df.select(
        *keys, problem.alias("problem"), "row_count", "distinct_rows"
    ).dropna(subset="problem")


def find_invalid_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return null and duplicate keys with their `row_count`, reading only the key columns."""
    key_counts_df = df.groupBy(*keys).agg(F.count("*").alias("row_count"))
    return key_counts_df.where(any_null(*keys) | (F.col("row_count") > 1))


def require_valid_key(df: DataFrame, keys: Sequence[str], description: str) -> None:
    """Raise `ConstraintError` if any key is null or duplicated."""
    summary = (
        find_invalid_keys(df, keys)
        .agg(F.count("*").alias("keys"), F.min(F.struct(*keys)).alias("example"))
        .first()
    )
    if summary["keys"]:
        raise ConstraintError(
            f"{description} has {summary['keys']} null or repeated keys, such as {summary['example'].asDict()}"
        )


def find_mismatched_columns(table: VersionedTable) -> list[str]:
    """Return columns that are missing from current or history, or differ in type. Ignores case and column order."""
    current_fields, history_fields = (
        {(name.lower(), dtype) for name, dtype in df.dtypes}
        for df in (table.current, table.history)
    )
    return sorted({name for name, _ in current_fields ^ history_fields})


def difference(df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Return the distinct rows of `df` not in `other_df`. Columns are matched by name and comparison is null-safe."""
    if sorted(map(str.lower, df.columns)) != sorted(map(str.lower, other_df.columns)):
        raise SchemaError("only tables with the same columns can be compared")
    return df.subtract(other_df.select(df.columns))


def column_difference(table: VersionedTable) -> DataFrame:
    """Return each `column_name` and `data_type` found only in current or only in history, as labeled by `only_in`."""

    def describe_schema(df: DataFrame) -> DataFrame:
        column_types = F.create_map(
            *(
                F.lit(text)
                for name, dtype in df.dtypes
                for text in (name.lower(), dtype)
            )
        )
        return table.spark.range(1, numPartitions=1).select(
            F.explode(column_types).alias("column_name", "data_type")
        )

    current_schema_df = describe_schema(table.current)
    history_schema_df = describe_schema(table.history)
    return union_with_label(
        "only_in",
        {
            CURRENT: difference(current_schema_df, history_schema_df),
            HISTORY: difference(history_schema_df, current_schema_df),
        },
    )


def link_report(
    table: VersionedTable,
    now: Instant | None,
    rules: Sequence[str] = ("columns", *DATA_RULES),
) -> DataFrame:
    """Return one row per rule with its number of `violations` and whether it `passed`. The rules count:

    - columns: columns that differ between current and history.
    - key: current rows with a null or duplicate key.
    - history_key: history rows with a null key.
    - live_period: current rows that have no start or are not open-ended.
    - period: history rows with a null bound, an end before the start, or an end after `now`.
    - overlap: keys with overlapping validity periods.

    If `now` is None, the current time is used.
    """
    cutoff = literal(datetime.now(timezone.utc) if now is None else now)
    count_dfs = (
        check(table, cutoff) for check in dict.fromkeys(_CHECKS[rule] for rule in rules)
    )
    report_df = union_all(
        count_df.unpivot([], count_df.columns, "rule", "violations")
        for count_df in count_dfs
    )
    return report_df.where(F.col("rule").isin(*rules)).withColumn(
        "passed", F.col("violations") == 0
    )


def find_history_violations(
    table: VersionedTable, now: Instant, tiebreak_col: str
) -> DataFrame:
    """Return one row per history row and `problem` that blocks versioning. `tiebreak_col` identifies a history row.

    The problems are 'missing' (null key or bound), 'inverted', 'future', 'overlap' (an earlier row for the
    same key ends after this one starts) and 'overlaps_live'. Gaps and zero-length periods are allowed.
    """
    spec = table.spec
    start, end = map(F.col, spec.period)
    history_df = table.history.select(*spec.keys, *spec.period, tiebreak_col)
    # These rows have a null start, so they sort first within each key and propagate the live start without a join.
    live_starts_df = (
        table.current.groupBy(*spec.keys)
        .agg(F.min(start).alias("_live_start"))
        .dropna()
    )
    is_well_formed = ~any_null(*spec.keys) & is_visible(spec)
    combined_df = history_df.unionByName(live_starts_df, allowMissingColumns=True)
    scanned_df = (
        OrderedGroups.of(
            combined_df, spec.keys, [spec.start, tiebreak_col], like=history_df
        )
        .scan(
            _reach=max_preceding(F.when(is_well_formed, end)),
            _live_from=max_preceding("_live_start"),
        )
        .rows.where(F.col("_live_start").isNull())
    )
    problems = all_matching_labels(
        [
            (any_null(*spec.keys, *spec.period), "missing"),
            (end < start, "inverted"),
            (end > literal(now), "future"),
            (is_well_formed & (F.col("_reach") > start), "overlap"),
            (is_well_formed & (end > F.col("_live_from")), "overlaps_live"),
        ]
    )
    return scanned_df.select(
        tiebreak_col, F.explode(problems).alias("problem"), *spec.keys
    )


def _count_column_violations(table: VersionedTable, _now: Column) -> DataFrame:
    count = F.lit(len(find_mismatched_columns(table))).cast("bigint")
    return table.spark.range(1, numPartitions=1).select(count.alias("columns"))


def _count_key_violations(table: VersionedTable, _now: Column) -> DataFrame:
    return find_invalid_keys(table.current, table.spec.keys).agg(
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("key")
    )


def _count_live_period_violations(table: VersionedTable, _now: Column) -> DataFrame:
    is_open = is_visible(table.spec) & (F.col(table.spec.end) == open_end())
    return table.current.agg(F.count_if(~as_predicate(is_open)).alias("live_period"))


def _count_history_row_violations(table: VersionedTable, now: Column) -> DataFrame:
    start, end = map(F.col, table.spec.period)
    return table.history.agg(
        F.count_if(any_null(*table.spec.keys)).alias("history_key"),
        F.count_if(~as_predicate((start <= end) & (end <= now))).alias("period"),
    )


def _count_overlap_violations(table: VersionedTable, _now: Column) -> DataFrame:
    spec = table.spec
    columns = [*spec.keys, *spec.period]
    periods_df = table.current.select(columns).unionByName(
        table.history.select(columns)
    )
    visible_df = periods_df.where(~any_null(*spec.keys) & is_visible(spec))
    ordered_groups = OrderedGroups.of(
        visible_df, spec.keys, spec.period, like=periods_df
    ).thinned(count_as="_copies")
    overlapping_df = ordered_groups.scan(_reach=max_preceding(spec.end)).rows.where(
        (F.col("_copies") > 1) | (F.col("_reach") > F.col(spec.start))
    )
    return overlapping_df.agg(F.count_distinct(*spec.keys).alias("overlap"))


# Each check returns a single row with one violation count column per rule it covers.
_CHECKS: Mapping[str, Callable[[VersionedTable, Column], DataFrame]] = {
    "columns": _count_column_violations,
    "key": _count_key_violations,
    "history_key": _count_history_row_violations,
    "live_period": _count_live_period_violations,
    "period": _count_history_row_violations,
    "overlap": _count_overlap_violations,
}
