"""Tests for file imports. All input files are synthetic, and some are intentionally malformed."""

import os
import random
import shutil

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtide import Store, TableSpec, read_table, save_table
from rowtide.errors import VersioningError
from rowtide.operators import adoption
from rowtide.sources.deliveries import (
    QUARANTINE,
    import_delivery,
    read_delivery,
    write_delivery,
)
from tests.support import (
    ACCOUNT_COLUMNS,
    END,
    PERIOD_COLUMNS,
    to_multiset,
    frame,
    collect_in_ticks,
    settings,
    tick,
)

PARTITION_BYTES = "spark.sql.files.maxPartitionBytes"
CAPTURE = "<RingBufferTarget><event/></RingBufferTarget>"
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " padded ",
    "007",
    '"',
    '""',
    'a,"b"',
    "a\nb",
    "a\r\nb",
    "a\rb",
    "\r",
    "\\",
    '\\"',
    "\\N",
    "#x",
    "é😀",
    "\t",
]


@pytest.fixture(params=["128m", "50"], ids=["whole files", "byte ranges"])
def store(spark, tmp_path, request):
    empty_table = adoption.create(
        spark, ACCOUNT_COLUMNS, TableSpec(keys=("id",), versioning=False)
    )
    saved_store = save_table(empty_table, Store.open(spark, f"{tmp_path}/table"))
    with settings(
        spark, {PARTITION_BYTES: request.param, "spark.sql.files.maxPartitionNum": "4"}
    ):
        yield saved_store


def write_file(path, text: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return str(path.parent)


def test_edge_case_strings_round_trip_and_reimport_is_idempotent(
    spark, store, tmp_path
):
    rows = [(key, text, tick(2), tick(END)) for key, text in enumerate(EDGE_CASE_TEXTS)]
    write_delivery(
        frame(spark, rows, f"{ACCOUNT_COLUMNS}, {PERIOD_COLUMNS}"),
        f"{tmp_path}/delivery",
    )
    store = import_delivery(store, f"{tmp_path}/delivery")
    assert to_multiset(read_table(store).history) == to_multiset(rows)
    assert import_delivery(store, f"file:{tmp_path}/delivery/").version == store.version


@pytest.mark.parametrize("line_break", ["\n", "\r\n"])
def test_invalid_and_unparsable_records_are_quarantined(store, tmp_path, line_break):
    lines = [
        "id,name,valid_from,valid_to",
        "1,inverted but kept,2026-03-08 05:00:00,2026-03-08 01:00:00",
        ",no key,2026-03-08 00:00:00,2026-03-08 01:00:00",
        "2,no end,2026-03-08 00:00:00,",
        "x,bad key,2026-03-08 00:00:00,2026-03-08 01:00:00",
        "3,bad time,yesterday,2026-03-08 01:00:00",
        "4,too short",
    ]
    store = import_delivery(
        store, write_file(tmp_path / "delivery" / "a.csv", line_break.join(lines))
    )
    assert collect_in_ticks(read_table(store).history) == to_multiset(
        [(1, "inverted but kept", 5, 1)]
    )
    unparsable = [(name, "unparsable") for name in ("bad key", "bad time", "too short")]
    assert to_multiset(store.read(QUARANTINE).select("name", "reason")) == to_multiset(
        [("no key", "null_key"), ("no end", "null_bound"), *unparsable]
    )


def test_header_mismatch_rejects_entire_delivery(spark, store, tmp_path):
    with pytest.raises(Exception, match="header"):
        import_delivery(
            store,
            write_file(
                tmp_path / "delivery" / "a.csv", "name,id,valid_from,valid_to\n1,2,,\n"
            ),
        )
    assert Store.open(spark, store.path).version == store.version


def test_import_raises_when_versioning_is_enabled(store, tmp_path):
    store = save_table(adoption.enable(read_table(store), rules=()), store)
    with pytest.raises(VersioningError):
        import_delivery(store, str(tmp_path))


@pytest.mark.usefixtures("split_groups")
def test_large_multiline_csv_is_parsed_in_parallel(spark, tmp_path):
    rng = random.Random(5)
    schema = StructType.fromDDL("id int, a string, b string")
    fragments = ['"', '""', ",", "\n", "\n\n", "\r\n", "x", " ", "é🙂", "7,a,b"]
    rows = [
        (key, *("".join(rng.choices(fragments, k=rng.randint(0, 6))) for _ in "ab"))
        for key in range(3_000)
    ]
    rows[1_500] = (1_500, "1,looks like,a record\n" * 2_000, "")
    lines = [
        ",".join([str(key), *('"' + text.replace('"', '""') + '"' for text in texts)])
        for key, *texts in rows
    ]
    # A stray quote in an unquoted value would invert a naive quote-parity check for the rest of the file.
    rows[100], lines[100] = (100, '5" disk', None), '100,5" disk,'
    delivery_dir = write_file(
        tmp_path / "delivery" / "all.csv", "\n".join(['\ufeffID,a,"b"', "", *lines])
    )

    expected = to_multiset((*row, None) for row in rows)
    assert to_multiset(read_delivery(spark, delivery_dir, schema)) == expected
    with settings(
        spark,
        {
            PARTITION_BYTES: "9001",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        actual = (
            read_delivery(spark, delivery_dir, schema)
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert (
        to_multiset(row[:-1] for row in actual) == expected
        and len({row.task for row in actual}) > 8
    )
