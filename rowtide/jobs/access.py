"""Access control jobs for current and historical customer data: masking, row-level security and erasure."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.jobs.datasets import (
    CLERK,
    CONTACT_COLUMNS,
    LAST_ROLE,
    PHONE_MASK,
    ROLE_BOUNDS,
    WRITE_TIME,
    customers,
    is_overdrawn,
    role_policy,
)
from rowtide.jobs.results import (
    list_stored_rows,
    resolve_output_path,
    open_output_store,
    publish,
    format_timestamp_columns,
)
from rowtide.operators import adoption, maintenance, scans, security, writes
from rowtide.sources.exports import export, export_all
from rowtide.sources.store import Store
from rowtide.sources.tables import is_from_store, read_table, save_table
from rowtide.table import BOTH, CURRENT, SIDE, Sides, VersionedTable, union_with_label

MID_YEAR = "2026-07-01 00:00:00"


def snapshot_only_publish(
    spark: SparkSession,
    data_dir: str,
    *,
    instant: str = MID_YEAR,
    output: str | None = None,
) -> DataFrame:
    """Export `live` contact data and one `snapshot`, without period columns, for readers with no history access."""
    table = customers(spark, data_dir).selecting(*CONTACT_COLUMNS)
    datasets = {
        "live": scans.current(table, *table.data_columns),
        "snapshot": scans.lookup(table, instant),
    }
    return union_with_label(
        "dataset", export_all(datasets, resolve_output_path(spark, output))
    )


def customer_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    instant: str = MID_YEAR,
    key: str | None = None,
) -> DataFrame:
    """Return contact data as of `instant`, without period columns, for one customer or (by default) all."""
    table = customers(spark, data_dir).selecting(*CONTACT_COLUMNS)
    return scans.lookup(table, instant, None if key is None else int(key))


def masked_history_export(
    spark: SparkSession,
    data_dir: str,
    *,
    at: str = WRITE_TIME,
    output: str | None = None,
) -> DataFrame:
    """Mask phone numbers, flag overdrawn customers and export all versions as a restricted reader sees them.

    The table stores unmasked phone numbers, including in new versions. The export goes to the `masked` subdirectory.
    """
    output_dir = resolve_output_path(spark, output)
    table = security.add_mask(customers(spark, data_dir), "c_phone", PHONE_MASK)
    table = publish(
        writes.update(table, {"c_comment": "overdrawn"}, is_overdrawn(), at=at),
        output_dir,
    )
    columns = (
        "c_custkey",
        "c_name",
        "c_phone",
        "c_email",
        "c_comment",
        *table.spec.period,
    )
    return format_timestamp_columns(
        export(
            scans.all_versions(security.masked(table), *columns), f"{output_dir}/masked"
        )
    )


def mask_removal(
    spark: SparkSession,
    data_dir: str,
    *,
    at: str = WRITE_TIME,
    output: str | None = None,
) -> DataFrame:
    """Mask phone numbers, mark overdrawn customers as under review, then drop the mask without rewriting rows.

    Return all versions as a restricted reader sees them in the 'masked' and 'clear' phases.
    """
    output_dir = resolve_output_path(spark, output)
    table = security.add_mask(customers(spark, data_dir), "c_phone", PHONE_MASK)
    table = publish(
        writes.update(table, {"c_name": "under review"}, is_overdrawn(), at=at),
        output_dir,
    )
    tables_by_phase = {
        "masked": table,
        "clear": publish(security.drop_mask(table, "c_phone"), output_dir),
    }
    columns = ("c_custkey", "c_name", "c_phone", "c_email", *table.spec.period)
    versions_by_phase = {
        phase: scans.all_versions(security.masked(phase_table), *columns)
        for phase, phase_table in tables_by_phase.items()
    }
    return format_timestamp_columns(union_with_label("phase", versions_by_phase))


def role_backfill(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Backfill missing roles for live customers by alphabetical name range, without creating history."""
    table = publish(_backfill_roles(customers(spark, data_dir)), output)
    return format_timestamp_columns(
        scans.current(table, "c_custkey", "c_name", "c_role", *table.spec.period)
    )


def row_filter_live_only(
    spark: SparkSession, data_dir: str, *, login: str = CLERK
) -> DataFrame:
    """Return the versions visible to a login when only live rows are filtered, which exposes all history."""
    versions_df = _visible_versions(spark, data_dir, login, CURRENT)
    return versions_df.select(
        SIDE, "c_custkey", "c_name", "c_role", "c_valid_from", "c_valid_to"
    )


def row_filter_both_sides(
    spark: SparkSession, data_dir: str, *, login: str = CLERK
) -> DataFrame:
    """Return the live and historical versions visible to a login, filtering each version on its own role."""
    return _visible_versions(spark, data_dir, login, BOTH)


def update_under_row_filter(
    spark: SparkSession,
    data_dir: str,
    *,
    login: str = CLERK,
    role: str = "I-P",
    at: str = WRITE_TIME,
    output: str | None = None,
) -> DataFrame:
    """As a restricted login, reassign the overdrawn customers visible to that login to another role."""
    policy = role_policy(spark, data_dir)
    table = security.update_as_login(
        customers(spark, data_dir),
        policy,
        login,
        {"c_role": role},
        is_overdrawn(),
        at=at,
    )
    return list_stored_rows(publish(table, output))


def row_security_rollout(
    spark: SparkSession,
    data_dir: str,
    *,
    login: str = CLERK,
    handover_at: str = WRITE_TIME,
    owner_at: str = "2026-11-01 07:00:00",
    output: str | None = None,
) -> DataFrame:
    """Roll out row-level security end to end and return the versions still visible to the restricted login.

    Missing roles are backfilled. The login reassigns its overdrawn customers to 'I-P', then an owner
    reassigns the same customers to 'Q-Z'.
    """
    policy = role_policy(spark, data_dir)
    is_handed_over = F.col("handed_over")
    table = writes.flag_rows(
        _backfill_roles(customers(spark, data_dir)),
        "handed_over",
        policy.visible_to(login) & is_overdrawn(),
    )
    table = writes.update(table, {"c_role": "I-P"}, is_handed_over, at=handover_at)
    table = publish(
        writes.update(table, {"c_role": "Q-Z"}, is_handed_over, at=owner_at), output
    )
    columns = ("c_custkey", "c_name", "c_role", *table.spec.period)
    return format_timestamp_columns(
        scans.all_versions(security.apply_row_policy(table, policy, login), *columns)
    )


def history_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the historical versions each login could read without the required role if history were unfiltered."""
    report_df = security.build_leak_report(
        customers(spark, data_dir), role_policy(spark, data_dir)
    )
    return report_df.withColumnRenamed("keys_leaked", "customers_leaked")


def audience_exports(
    spark: SparkSession,
    data_dir: str,
    *,
    instant: str = MID_YEAR,
    output: str | None = None,
) -> DataFrame:
    """Export one partition per audience: each role's customers with masked phones, and all unmasked for owners."""
    table = security.add_mask(customers(spark, data_dir), "c_phone", PHONE_MASK)
    snapshots_df = security.build_audience_snapshots(
        table, role_policy(spark, data_dir), instant
    )
    export_df = snapshots_df.select(
        security.AUDIENCE, "c_custkey", "c_name", "c_phone", "c_role"
    )
    # Partition paths do not distinguish an empty role from null. No audience is null, so restore the empty string.
    return export(
        export_df, resolve_output_path(spark, output), [security.AUDIENCE]
    ).fillna({security.AUDIENCE: ""})


def erase_deleted_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    clean_copy: str | None = None,
) -> DataFrame:
    """Erase the contact data and comments of deleted customers from all their historical versions.

    The values are also erased from rejected rows and reports stored with the table. Earlier commits still contain
    them, so set `clean_copy` to a new directory to write a copy without those commits that can replace the original.
    """
    table = customers(spark, data_dir)
    store = open_output_store(spark, output)
    columns = [*CONTACT_COLUMNS, "c_comment"]
    erased_table = adoption.with_versioning_off(
        table, partial(maintenance.erase_deleted, columns=columns)
    )
    reports = (
        _find_reports_with_columns(store, table, columns)
        if is_from_store(table, store)
        else {}
    )
    erase_columns = maintenance.make_column_eraser(table, columns) if reports else None
    store = save_table(
        erased_table,
        store,
        overwrite={name: erase_columns(df) for name, df in reports.items()},
        link_live=True,
    )
    return format_timestamp_columns(
        read_table(store.copy_to(clean_copy) if clean_copy else store).history
    )


def _find_reports_with_columns(
    store: Store, table: VersionedTable, columns: list[str]
) -> dict[str, DataFrame]:
    """Return the store's other datasets that contain the table's key columns and at least one of `columns`."""
    other_datasets = {
        name: store.read(name)
        for name in store.datasets
        if name not in (CURRENT, table.spec.history_name)
    }
    keyed_datasets = {
        name: df
        for name, df in other_datasets.items()
        if set(table.spec.keys) <= set(df.columns)
    }
    return {
        name: df
        for name, df in keyed_datasets.items()
        if set(columns) & set(df.columns)
    }


def _backfill_roles(table: VersionedTable) -> VersionedTable:
    return adoption.with_versioning_off(
        table,
        lambda unversioned: security.assign_roles(
            unversioned, "c_role", "c_name", ROLE_BOUNDS, LAST_ROLE
        ),
    )


def _visible_versions(
    spark: SparkSession, data_dir: str, login: str, sides: Sides
) -> DataFrame:
    view = security.apply_row_policy(
        customers(spark, data_dir), role_policy(spark, data_dir), login, sides
    )
    return format_timestamp_columns(
        scans.get_stored_rows(view).where(scans.is_visible(view.spec))
    )
