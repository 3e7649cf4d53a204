"""Helpers for building small tables and comparing results."""

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from urllib.parse import unquote

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowtide import TableSpec, VersionedTable
from rowtide.functions.instants import OPEN_END

END = None
ACCOUNTS = TableSpec(keys=("id",))
ACCOUNT_COLUMNS = "id bigint, name string"
PERIOD_COLUMNS = "valid_from timestamp_ntz, valid_to timestamp_ntz"

# In the test session's time zone, daylight saving skips the hour that starts at tick 2.
BASE_TIME = datetime(2026, 3, 8)


def tick(hours: int | None) -> datetime:
    return OPEN_END if hours is END else BASE_TIME + timedelta(hours=hours)


def frame(spark: SparkSession, rows: Iterable[tuple], columns: str) -> DataFrame:
    schema = StructType.fromDDL(columns)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_versioned_table(
    spark: SparkSession,
    rows: Iterable[tuple],
    columns: str = ACCOUNT_COLUMNS,
    spec: TableSpec = ACCOUNTS,
) -> VersionedTable:
    """Build a table from `(*values, start_tick, end_tick)` rows. Rows ending at END are current; the rest are history."""
    timestamped_rows = [
        (*values, tick(start), tick(end)) for *values, start, end in rows
    ]
    current, history = (
        [row for row in timestamped_rows if (row[-1] == OPEN_END) == is_current]
        for is_current in (True, False)
    )
    return VersionedTable.of(
        spec,
        frame(spark, current, f"{columns}, {PERIOD_COLUMNS}"),
        frame(spark, history, f"{columns}, {PERIOD_COLUMNS}"),
    )


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return rows as a multiset for order-insensitive comparison. Floats are rounded to 11 significant digits."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(
            float(f"{value:.11g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def collect_in_ticks(df: DataFrame) -> Counter:
    def to_ticks(value):
        if not isinstance(value, datetime):
            return value
        return END if value == OPEN_END else (value - BASE_TIME) / timedelta(hours=1)

    return to_multiset(tuple(map(to_ticks, row)) for row in df.collect())


def collect_versions(table: VersionedTable) -> Counter:
    """Collect all rows in `make_versioned_table` format, asserting that current rows are open and history rows closed."""
    current = collect_in_ticks(table.current)
    history = collect_in_ticks(table.history.select(table.columns))
    assert all(row[-1] is END for row in current) and all(
        row[-1] is not END for row in history
    )
    return current + history


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def local(uri: str) -> Path:
    return Path(unquote(uri).removeprefix("file:"))


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def get_final_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan after adaptive query execution."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.split(r"^\+- == Initial Plan ==", plan, flags=re.MULTILINE)[0]


def count_scanned_rows(df: DataFrame) -> int:
    """Count the rows output by the plan's Parquet scans, before any filter operator."""
    return _sum_metric(df, "Scan", "numOutputRows")


def count_shuffled_rows(df: DataFrame) -> int:
    return _sum_metric(df, "Exchange", "shuffleRecordsWritten")


def _sum_metric(df: DataFrame, operator: str, metric: str) -> int:
    def sum_subtree(node) -> int:
        node_value = (
            node.metrics().apply(metric).value()
            if node.nodeName().startswith(operator)
            else 0
        )
        return node_value + sum(
            sum_subtree(node.children().apply(i)) for i in range(node.children().size())
        )

    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df = df.select("*")
        df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())
