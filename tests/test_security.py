"""Tests for row-level security, masking and erasure. All logins, roles and phone numbers are synthetic."""

import pytest
from pyspark.sql import functions as F

from rowtide import Mask, Store, open_table, save_table
from rowtide.errors import SchemaError, VersioningError
from rowtide.jobs import access
from rowtide.jobs.datasets import customers
from rowtide.operators import adoption, maintenance, scans, security, writes
from tests.support import (
    END,
    to_multiset,
    frame,
    collect_versions,
    tick,
    make_versioned_table,
)

ROWS = [
    (1, "A-H", 0, 1),
    (1, "I-P", 1, 2),
    (1, "Q-Z", 2, END),
    (2, None, 0, END),
    (3, "A-H", 0, END),
]


@pytest.fixture
def table(spark):
    return make_versioned_table(spark, ROWS, "id bigint, role string")


@pytest.fixture
def policy(spark):
    memberships = [
        ("clerk", "A-H"),
        ("clerk", "A-H"),
        ("clerk", "other"),
        ("boss", "other"),
        ("boss", "more"),
        ("boss", "db_owner"),
    ]
    return security.RowAccessPolicy(
        frame(spark, memberships, "login_name string, role_name string"), "role"
    )


@pytest.mark.parametrize("inlined", [security.MAX_INLINED_ROLES, 1])
def test_row_policy_filters_each_version_by_its_own_role(
    table, policy, monkeypatch, inlined
):
    monkeypatch.setattr(security, "MAX_INLINED_ROLES", inlined)
    assert collect_versions(
        security.apply_row_policy(table, policy, "clerk")
    ) == to_multiset([ROWS[0], ROWS[4]])
    assert collect_versions(
        security.apply_row_policy(table, policy, "boss")
    ) == to_multiset(ROWS)
    assert not collect_versions(security.apply_row_policy(table, policy, "CLERK"))


def test_filtering_only_current_rows_leaks_history(table, policy):
    assert collect_versions(
        security.apply_row_policy(table, policy, "clerk", sides="current")
    ) == to_multiset([*ROWS[:2], ROWS[4]])
    assert to_multiset(security.build_leak_report(table, policy)) == to_multiset(
        [("clerk", 1, 1, 1, 1), ("boss", 3, 2, 0, 0)]
    )


@pytest.mark.parametrize("inlined", [security.MAX_INLINED_ROLES, 1])
def test_update_affects_only_visible_rows_and_can_hide_them(
    table, policy, monkeypatch, inlined
):
    monkeypatch.setattr(security, "MAX_INLINED_ROLES", inlined)
    updated = security.update_as_login(
        table, policy, "clerk", {"role": "I-P"}, at=tick(5)
    )
    assert collect_versions(updated) == to_multiset(
        [*ROWS[:4], (3, "A-H", 0, 5), (3, "I-P", 5, END)]
    )
    assert security.apply_row_policy(updated, policy, "clerk").current.isEmpty()


def test_filtered_and_masked_views_are_read_only(spark, table, policy, tmp_path):
    for view in (
        security.apply_row_policy(table, policy, "clerk"),
        security.masked(table),
    ):
        with pytest.raises(VersioningError):
            writes.delete(view, at=tick(5))
        with pytest.raises(VersioningError):
            save_table(view, Store.open(spark, str(tmp_path)))


def test_masks_apply_to_all_versions_without_changing_stored_values(spark):
    table = security.add_mask(
        make_versioned_table(
            spark, [(1, "0555-1234567", 0, END)], "id int, phone string"
        ),
        "phone",
        Mask(2, "xxx", 5),
    )
    table = writes.update(table, {"phone": F.col("phone")}, at=tick(1))
    assert to_multiset(
        scans.all_versions(security.masked(table), "phone")
    ) == to_multiset([("05xxx34567",)] * 2)
    assert to_multiset(
        scans.all_versions(security.masked(security.drop_mask(table, "phone")), "phone")
    ) == to_multiset([("0555-1234567",)] * 2)
    with pytest.raises(SchemaError):
        security.add_mask(table, "id", Mask(0, "x", 0))


def test_masked_export_leaves_stored_phone_numbers_unmasked(
    spark, odd_data_dir, tmp_path
):
    access.masked_history_export(spark, odd_data_dir, output=str(tmp_path))
    is_masked = F.col("c_phone").contains("xxx")
    assert (
        scans.get_stored_rows(open_table(spark, str(tmp_path)))
        .where(is_masked)
        .isEmpty()
    )
    assert spark.read.parquet(f"{tmp_path}/masked").where(~is_masked).isEmpty()


def test_audience_partition_contains_only_authorized_data(spark, data_dir, tmp_path):
    access.audience_exports(spark, data_dir, output=f"{tmp_path}/exports")
    partitions = {
        path.name.removeprefix("audience="): spark.read.parquet(str(path))
        for path in tmp_path.glob("exports/audience=*")
    }
    assert sorted(partitions) == ["A-H", "I-P", "Q-Z", "db_owner"]
    assert partitions.pop("db_owner").where(F.col("c_phone").contains("xxx")).isEmpty()
    for audience, df in partitions.items():
        assert df.columns == ["c_custkey", "c_name", "c_phone", "c_role"]
        assert df.where(
            (F.col("c_role") != audience) | ~F.col("c_phone").contains("xxx")
        ).isEmpty()


def test_role_backfill_reuses_history_files_and_erasure_reuses_current_files(
    spark, odd_data_dir, tmp_path
):
    original = customers(spark, odd_data_dir)
    access.role_backfill(spark, odd_data_dir, output=f"{tmp_path}/roles")
    access.erase_deleted_customers(spark, odd_data_dir, output=f"{tmp_path}/erased")
    assert (
        open_table(spark, f"{tmp_path}/roles").history.inputFiles()
        == original.history.inputFiles()
    )
    erased = open_table(spark, f"{tmp_path}/erased")
    assert erased.current.inputFiles() == original.current.inputFiles()
    assert not set(erased.history.inputFiles()) & set(original.history.inputFiles())


def test_erasure_requires_versioning_disabled_and_nullable_column(table):
    with pytest.raises(VersioningError):
        maintenance.erase_deleted(table, ["role"])
    with pytest.raises(SchemaError):
        maintenance.erase_deleted(adoption.disable_versioning(table), ["id"])
