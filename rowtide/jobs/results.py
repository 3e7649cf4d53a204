"""Helpers for writing job output and formatting job results.

Jobs reference exported history files in place and append to that history. Only `history_layout_rewrite` copies
the data to optimize its layout.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.errors import RowtideError
from rowtide.functions.instants import format_timestamp
from rowtide.operators.scans import get_stored_rows
from rowtide.plans.checkpoints import new_scratch_path
from rowtide.sources.store import Store
from rowtide.sources.tables import has_table, read_table, save_table
from rowtide.table import VersionedTable

log = logging.getLogger(__name__)


def resolve_output_path(spark: SparkSession, output: str | None) -> str:
    """Return `output` if set, otherwise a new path in the cluster's shared scratch directory."""
    return output or new_scratch_path(spark, "output")


def open_output_store(spark: SparkSession, output: str | None) -> Store:
    return Store.open(spark, resolve_output_path(spark, output))


def publish(
    table: VersionedTable, output: str | None, **reports: DataFrame
) -> VersionedTable:
    """Commit the table together with any reports, and return the table read back from the store."""
    return read_table(
        save_table(
            table,
            open_output_store(table.spark, output),
            overwrite=reports,
            link_history=True,
        )
    )


def open_or_create_store(
    spark: SparkSession,
    output: str | None,
    table_factory: Callable[[], VersionedTable],
    *,
    link_live: bool = False,
) -> Store:
    """Open the store at `output`, initializing it from `table_factory` if it does not contain a table yet."""
    store = open_output_store(spark, output)
    return (
        store
        if has_table(store)
        else save_table(table_factory(), store, link_live=link_live, link_history=True)
    )


def try_steps(
    spark: SparkSession, steps: Mapping[str, Callable[[], object]]
) -> DataFrame:
    """Run each step, catching `RowtideError`. Return each `step` with its error in `refusal` (null on success)."""
    map_entries = []
    for name, step in steps.items():
        error_message = None
        try:
            step()
        except RowtideError as error:
            error_message = str(error)
            log.info("%s was refused: %s", name, error_message)
        map_entries += [F.lit(name), F.lit(error_message).cast("string")]
    return spark.range(1, numPartitions=1).select(
        F.explode(F.create_map(*map_entries)).alias("step", "refusal")
    )


def format_timestamp_columns(df: DataFrame) -> DataFrame:
    """Format `timestamp_ntz` columns as UTC strings so any client can represent them, even the open-end sentinel."""
    return df.withColumns(
        {
            name: format_timestamp(name)
            for name, dtype in df.dtypes
            if dtype == "timestamp_ntz"
        }
    )


def list_stored_rows(table: VersionedTable) -> DataFrame:
    """Return all stored rows, labelled as current or history, with the period columns formatted as strings."""
    return format_timestamp_columns(get_stored_rows(table))


def equivalent_sql(job_name: str) -> str:
    """Return the DuckDB SQL that reproduces a job's result with default parameters, over views named after the inputs."""
    return (files(__package__) / "sql" / f"{job_name}.sql").read_text(encoding="utf-8")
