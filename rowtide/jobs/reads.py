"""Jobs that run temporal queries on versioned tables."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.errors import RowtideError
from rowtide.functions.columns import all_matching_labels
from rowtide.functions.instants import format_with_zone_offset, to_datetime, to_local
from rowtide.jobs.datasets import (
    EXPORT_TIME,
    PENDING,
    STATUS_COLUMN,
    customers,
    production,
    read_input,
)
from rowtide.jobs.results import publish, format_timestamp_columns
from rowtide.operators import profile, scans, timelines, views
from rowtide.plans.checkpoints import materialize
from rowtide.plans.joins import join_aggregate
from rowtide.plans.layout import cluster_history

CENTRAL_EUROPE = "Europe/Warsaw"


def live_rows_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current production rows without scanning the history table."""
    return format_timestamp_columns(scans.current(production(spark, data_dir)))


def stored_history_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw production history, including the zero-duration rows that temporal scans exclude."""
    return format_timestamp_columns(scans.history(production(spark, data_dir)))


def all_versions_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every current and historical production version that was ever visible."""
    return format_timestamp_columns(scans.all_versions(production(spark, data_dir)))


def as_of_snapshot(
    spark: SparkSession, data_dir: str, *, now: str = EXPORT_TIME, minutes_ago: int = 15
) -> DataFrame:
    """Return a snapshot of the production table as of `minutes_ago` minutes before `now`."""
    instant = to_datetime(now) - timedelta(minutes=minutes_ago)
    return format_timestamp_columns(scans.as_of(production(spark, data_dir), instant))


def from_to_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    first: str = "2026-10-31 23:50:00",
    last: str = "2026-10-31 23:55:00",
) -> DataFrame:
    """Return the production versions that overlap a time range, treating both bounds as exclusive."""
    return format_timestamp_columns(
        scans.from_to(production(spark, data_dir), first, last)
    )


def between_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    first: str = "2026-10-31 23:50:00",
    last: str = "2026-10-31 23:55:00",
) -> DataFrame:
    """Return the production versions that overlap a time range, including those that start at its upper bound."""
    return format_timestamp_columns(
        scans.between(production(spark, data_dir), first, last)
    )


def contained_in_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    first: str = "2026-10-31 23:45:00",
    last: str = "2026-10-31 23:55:00",
) -> DataFrame:
    """Return the production versions that both start and end within a time range."""
    return format_timestamp_columns(
        scans.contained_in(production(spark, data_dir), first, last)
    )


def production_timeline_report(
    spark: SparkSession,
    data_dir: str,
    *,
    now: str = EXPORT_TIME,
    sample_size: int = 100,
    seed: int = 42,
) -> DataFrame:
    """Run four temporal scans on a random sample of started items, and return each timeline newest first."""
    sampled_table = profile.sample_timelines(
        production(spark, data_dir), F.col(STATUS_COLUMN) > PENDING, sample_size, seed
    )
    minutes_ago = {
        minutes: to_datetime(now) - timedelta(minutes=minutes)
        for minutes in (15, 10, 5)
    }
    matching_scans = all_matching_labels(
        [
            (F.lit(True), "all"),
            (scans.is_valid_at(sampled_table.spec, minutes_ago[15]), "as_of"),
            (
                scans.is_from_to(sampled_table.spec, minutes_ago[10], minutes_ago[5]),
                "from_to",
            ),
            (
                scans.is_contained_in(
                    sampled_table.spec, minutes_ago[15], minutes_ago[5]
                ),
                "contained_in",
            ),
        ]
    )
    report_df = materialize(
        scans.all_versions(sampled_table, *sampled_table.columns)
    ).select(F.explode(matching_scans).alias("scan"), "*")
    return format_timestamp_columns(
        report_df.orderBy("scan", "production_id", F.desc("valid_from"))
    )


def chosen_key_timelines(
    spark: SparkSession,
    data_dir: str,
    *,
    keys: str | None = None,
    time_scans: str = ",".join(scans.SCAN_TYPES),
    first: str = "2026-01-01 00:00:00",
    last: str = "2026-07-01 00:00:00",
) -> DataFrame:
    """Return the timelines of selected customers for each scan type in `time_scans`, newest first.

    `keys` is the path to a Parquet table with a `c_custkey` column. It defaults to the customers changed in the feed
    by a login that is null or has no role. Once `save_table` or `history_layout_rewrite` has written the customer
    table to the data directory, a lookup of a few keys reads only the Parquet pages that contain them.
    """
    if keys is None:
        changes_df, members_df = (
            read_input(spark, data_dir, name)
            for name in ("customer_feed", "role_members")
        )
        keys_df = join_aggregate(
            changes_df,
            members_df.select("login_name").distinct(),
            ["login_name"],
            "left_anti",
        )
    else:
        keys_df = spark.read.parquet(keys)
    versions_df = scans.label_versions_by_scan(
        scans.filter_by_keys(customers(spark, data_dir), keys_df),
        first,
        last,
        time_scans.split(","),
    )
    return format_timestamp_columns(
        versions_df.orderBy(
            "scan", "c_custkey", F.desc("c_valid_from"), F.desc("c_valid_to")
        )
    )


def audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored production rows, labelled as current or history and numbered newest first per item."""
    return format_timestamp_columns(
        timelines.build_audit_trail(production(spark, data_dir))
    )


def most_changed_timeline(
    spark: SparkSession, data_dir: str, *, keys: int = 1
) -> DataFrame:
    """Return all versions of the customers with the most history rows."""
    table = customers(spark, data_dir)
    columns = (
        "c_custkey",
        "history_rows",
        "c_name",
        "c_email",
        "c_acctbal",
        *table.spec.period,
    )
    return format_timestamp_columns(
        profile.get_most_changed_versions(table, keys).select(*columns)
    )


def zone_labelled_periods(
    spark: SparkSession, data_dir: str, *, zone: str = CENTRAL_EUROPE
) -> DataFrame:
    """Format each production version's period with the UTC offset of `zone`, leaving the wall-clock time unchanged."""
    table = production(spark, data_dir)
    formatted_bounds = (
        format_with_zone_offset(bound, zone).alias(bound) for bound in table.spec.period
    )
    return scans.all_versions(table, *table.columns).select(
        "production_id", STATUS_COLUMN, *formatted_bounds
    )


def local_time_periods(
    spark: SparkSession, data_dir: str, *, zone: str = CENTRAL_EUROPE
) -> DataFrame:
    """Return each customer version's period in UTC and local time, with the UTC offset in effect at each bound."""
    table = customers(spark, data_dir)
    periods_df = scans.all_versions(table, "c_custkey", *table.spec.period).toDF(
        "c_custkey", "utc_from", "utc_to"
    )
    local_bounds = {
        "local_from": to_local("utc_from", zone),
        "local_to": to_local("utc_to", zone),
    }
    return format_timestamp_columns(periods_df.withColumns(local_bounds))


def history_layout_rewrite(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "production",
    by: str | None = None,
    first: str = "2026-10-01 00:00:00",
    last: str = EXPORT_TIME,
    output: str | None = None,
) -> DataFrame:
    """Rewrite a table with its history clustered by time or key for data skipping, then query a time range.

    `table` is 'production' or 'customers'. `by` is 'time' or 'key' and defaults to the table's own setting.
    """
    readers = {"production": production, "customers": customers}
    if table not in readers:
        raise RowtideError(
            f"the table must be one of {', '.join(readers)}, not {table}"
        )
    return format_timestamp_columns(
        scans.from_to(
            publish(cluster_history(readers[table](spark, data_dir), by), output),
            first,
            last,
        )
    )


def sql_views_segment_report(
    spark: SparkSession, data_dir: str, *, then: str = "2026-01-01 00:00:00"
) -> DataFrame:
    """Register the customer SQL views and count customers per segment: current, as of `then`, and all-time."""
    views.register_views(customers(spark, data_dir), "customers")
    return spark.sql(
        """
        WITH sightings AS (
            SELECT c_mktsegment, c_custkey, true AS is_now, false AS is_then FROM customers
            UNION ALL
            SELECT c_mktsegment, c_custkey, false, true FROM customers_as_of(CAST(:instant AS TIMESTAMP_NTZ))
            UNION ALL
            SELECT c_mktsegment, c_custkey, false, false FROM customers_all
        ), per_customer AS (
            SELECT c_mktsegment, bool_or(is_now) AS is_now, bool_or(is_then) AS is_then
            FROM sightings GROUP BY c_mktsegment, c_custkey
        )
        SELECT c_mktsegment, count_if(is_now) AS live_now, count_if(is_then) AS live_then, count(*) AS ever_seen
        FROM per_customer GROUP BY c_mktsegment
        """,
        args={"instant": to_datetime(then).isoformat()},
    )
