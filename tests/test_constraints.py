"""Tests that every write path enforces the table's constraints."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from rowtide.errors import ConstraintError, SchemaError
from rowtide.operators import adoption, consistency, repair, schema
from tests.support import (
    ACCOUNTS,
    END,
    to_multiset,
    frame,
    collect_in_ticks,
    collect_versions,
    make_versioned_table,
)

STRICT_SPEC = replace(
    ACCOUNTS, required=("name",), max_lengths={"name": 3}, versioning=False
)
ROWS = [(1, "old", 0, 1), (1, "new", 1, END)]


@pytest.mark.parametrize(
    ("value", "reason"), [("long", "too_long"), (None, "missing_value")]
)
@pytest.mark.parametrize("side", ["current", "history"])
def test_backfill_rejects_too_long_and_null_values(spark, value, reason, side):
    table = make_versioned_table(spark, ROWS, spec=STRICT_SPEC)
    with pytest.raises(Exception, match=reason):
        collect_versions(schema.backfill(table, {"name": value}, sides=side))
    assert collect_versions(
        schema.backfill(table, {"name": value}, F.col("id") == 2, side)
    ) == to_multiset(ROWS)


def test_import_history_rejects_too_long_and_null_values(spark):
    source_df = make_versioned_table(
        spark, [(2, "ok", 0, 1), (3, "long", 0, 1), (4, None, 0, 1)]
    ).history
    table, rejected_df = repair.import_history(
        make_versioned_table(spark, ROWS, spec=STRICT_SPEC), source_df
    )
    assert collect_versions(table) == to_multiset([*ROWS, (2, "ok", 0, 1)])
    assert to_multiset(rejected_df.select("id", "reason")) == to_multiset(
        [(3, "too_long"), (4, "missing_value")]
    )


@pytest.mark.parametrize("versioning", [True, False])
def test_with_versioning_off_restores_previous_setting(spark, versioning):
    table = make_versioned_table(spark, ROWS).with_spec(versioning=versioning)
    assert (
        adoption.with_versioning_off(table, lambda t: t).spec.versioning == versioning
    )


def test_align_history_schema_adds_nullable_columns_but_required_only_if_empty(spark):
    table = make_versioned_table(spark, ROWS, spec=STRICT_SPEC)
    missing_name_table = table.refilled(
        table.live, table.history.select("valid_to", "valid_from", "id")
    )
    with pytest.raises(ConstraintError, match="name"):
        adoption.align_history_schema(missing_name_table)

    aligned = adoption.align_history_schema(missing_name_table.with_spec(required=()))
    assert (
        collect_in_ticks(aligned.history) == to_multiset([(1, None, 0, 1)])
        and adoption.align_history_schema(aligned) is aligned
    )
    empty_history_table = adoption.align_history_schema(
        table.refilled(table.live, table.history.select("id").limit(0))
    )
    assert (
        adoption.enable(empty_history_table, rules=()).history.columns == table.columns
    )


def test_difference_matches_columns_by_name(spark):
    left_df = frame(
        spark, [(1, "a"), (1, "a"), (2, None), (3, "c")], "id int, name string"
    )
    right_df = frame(spark, [(None, 2), ("C", 3)], "name string, id int")
    assert to_multiset(consistency.difference(left_df, right_df)) == to_multiset(
        [(1, "a"), (3, "c")]
    )
    with pytest.raises(SchemaError):
        consistency.difference(left_df, right_df.select("id"))
