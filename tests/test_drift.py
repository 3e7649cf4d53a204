"""Schema evolution tests: adding and renaming columns must not rewrite existing data files."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rowtide import Store, open_table, read_table, save_table
from rowtide.errors import ConstraintError
from rowtide.jobs import evolution
from rowtide.jobs.datasets import customers
from rowtide.operators import scans, schema, writes
from rowtide.plans.layout import cluster_history
from rowtide.sources.drift import QUARANTINE, DriftingSource, load_deliveries
from tests.support import (
    ACCOUNTS,
    END,
    to_multiset,
    get_final_plan,
    frame,
    collect_in_ticks,
    collect_versions,
    tick,
    make_versioned_table,
)

ROWS = [(1, "old", 0, 1), (1, "a", 1, END), (500, "b", 0, END), (900, None, 0, END)]
SOURCE = DriftingSource(
    "lsn", renames={"name": "title", "title": "label"}, defaults={"size": -1}
)


def get_input_files(store: Store, dataset: str) -> set[str]:
    return set(store.read(dataset).inputFiles())


@pytest.fixture
def store(spark, tmp_path):
    table = make_versioned_table(
        spark, ROWS, spec=replace(ACCOUNTS, max_lengths={"name": 5})
    )
    return save_table(cluster_history(table), Store.open(spark, f"{tmp_path}/table"))


def write_inbox_delivery(spark, tmp_path, day: int, columns: str, *rows: tuple) -> str:
    delivery_df = frame(spark, rows, f"lsn int, op string, id int, {columns}")
    delivery_df.write.parquet(f"{tmp_path}/inbox/delivery_date=2026-03-{day:02}")
    return f"{tmp_path}/inbox"


def test_adding_and_swapping_columns_rewrites_no_files(spark, store):
    table = schema.add_column(
        read_table(store), "note", "string", nullable=False, default='it\'s \\ "new"'
    )
    for old, new in (
        ("NAME", "spare"),
        ("note", "name"),
        ("spare", "note"),
        ("valid_to", "until"),
        ("id", "key"),
    ):
        table = schema.rename_column(table, old, new)
    after = save_table(table, store)
    reopened = open_table(spark, store.path)

    assert all(
        get_input_files(after, dataset) == get_input_files(store, dataset)
        for dataset in ("current", "history")
    )
    assert reopened.columns == ["key", "note", "name", "valid_from", "until"]
    assert collect_versions(reopened) == to_multiset(
        (key, name, 'it\'s \\ "new"', *period) for key, name, *period in ROWS
    )
    assert to_multiset(
        scans.as_of(reopened, tick(0), "note").where("key = 1")
    ) == to_multiset([("old",)])
    assert "EqualTo(id,1)" in get_final_plan(reopened.history.where("key = 1"))


def test_reads_mixed_schema_files_and_does_not_restore_dropped_column_values(
    spark, store
):
    table = schema.add_column(
        schema.rename_column(read_table(store), "name", "title"),
        "name",
        "int",
        default=7,
    )
    store = save_table(
        writes.update(table, {"name": None}, F.col("id") == 1, at=tick(3)), store
    )
    store = save_table(
        writes.delete(read_table(store), F.col("id") == 1, at=tick(4)), store
    )
    history_rows = [(1, "old", 7, 0, 1), (1, "a", 7, 1, 3), (1, "a", None, 3, 4)]
    assert collect_versions(open_table(spark, store.path)) == to_multiset(
        [*history_rows, (500, "b", 7, 0, END), (900, None, 7, 0, END)]
    )

    after_readd = save_table(
        schema.add_column(
            schema.drop_column(read_table(store), "title"), "title", "string"
        ),
        store,
    )
    assert (
        scans.get_stored_rows(read_table(after_readd)).dropna(subset="title").isEmpty()
    )
    assert get_input_files(after_readd, "history").isdisjoint(
        get_input_files(store, "history")
    )


def test_column_defaults_of_any_type_round_trip(spark, store):
    defaults = {
        "decimal(30,10)": Decimal("12345678901234567890.0123456789"),
        "double": float("inf"),
        "binary": b"\x00\xff",
        "date": date(1999, 12, 31),
        "timestamp_ntz": "2026-03-08 02:30:00.123456",
        "array<int>": [1, None],
        "boolean": None,
        "string": "",
    }
    table = read_table(store)
    for i, (data_type, default) in enumerate(defaults.items()):
        table = schema.add_column(table, f"added_{i}", data_type, default=default)
    save_table(table, store)
    expected = (
        spark.range(1)
        .select(
            *(F.lit(default).cast(data_type) for data_type, default in defaults.items())
        )
        .first()
    )
    assert open_table(spark, store.path).history.first()[2:-2] == tuple(expected)


@pytest.mark.parametrize(
    "job", [evolution.add_columns_with_history, evolution.rename_column_with_history]
)
def test_evolution_jobs_reuse_input_history_files(spark, data_dir, tmp_path, job):
    job(spark, data_dir, output=str(tmp_path))
    assert set(customers(spark, data_dir).history.inputFiles()) <= get_input_files(
        Store.open(spark, str(tmp_path)), "history"
    )


def test_load_deliveries_evolves_schema_and_is_idempotent(spark, store, tmp_path):
    changes = [
        (1, "put", 1, "x"),
        *[(2, "put", 1, "y")] * 2,
        (3, "put", 1, "too long"),
        (4, "put", None, ""),
    ]
    inbox = write_inbox_delivery(spark, tmp_path, 9, "name string", *changes)
    after = load_deliveries(store, inbox, SOURCE)
    write_inbox_delivery(
        spark,
        tmp_path,
        10,
        "label string, size int",
        (5, "delete", 900, None, None),
        (6, "put", 2, "n", None),
    )
    write_inbox_delivery(
        spark, tmp_path, 11, "title string, flag boolean", (7, "put", 500, "late", True)
    )
    write_inbox_delivery(spark, tmp_path, 12, "nothing date")
    after = load_deliveries(after, inbox, SOURCE)

    table = open_table(spark, store.path)
    assert table.data_columns == ["id", "label", "size", "flag", "nothing"]
    assert (table.spec.required, table.spec.max_lengths) == (("size",), {"label": 5})
    null_flag_rows = [
        (1, "old", 0, 1),
        (1, "a", 1, 24),
        (1, "y", 24, END),
        (900, None, 0, 48),
        (2, "n", 48, END),
    ]
    expected = [
        (key, name, -1, None, None, *period)
        for key, name, *period in [*null_flag_rows, (500, "b", 0, 72)]
    ]
    assert collect_versions(table) == to_multiset(
        [*expected, (500, "late", -1, True, None, 72, END)]
    )
    assert to_multiset(after.read(QUARANTINE).select("lsn", "reason")) == to_multiset(
        [(3, "too_long"), (4, "null_key")]
    )
    assert get_input_files(store, "history") < get_input_files(after, "history")
    assert (
        load_deliveries(after, inbox, SOURCE).version
        == after.version
        == store.version + 4
    )


def test_rejected_delivery_leaves_data_and_schema_unchanged(spark, store, tmp_path):
    store = load_deliveries(
        store,
        write_inbox_delivery(
            spark, tmp_path, 20, "name string", (1, "delete", 1, None)
        ),
        SOURCE,
    )
    with pytest.raises(ConstraintError, match="late"):
        load_deliveries(
            store,
            write_inbox_delivery(
                spark, tmp_path, 10, "title string, size int", (2, "put", 1, "x", 3)
            ),
            SOURCE,
        )
    table = open_table(spark, store.path)
    assert table.data_columns == ["id", "name"] and collect_in_ticks(
        table.current
    ) == to_multiset(ROWS[2:])
