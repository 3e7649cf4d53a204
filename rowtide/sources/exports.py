"""Plain Parquet exports for downstream consumers that cannot read the store format."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from rowtide.plans.parallel import run_concurrently
from rowtide.sources.store import COMPRESSION


def export(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `rows` as Parquet to a new folder and read them back. Fails if the folder already exists."""
    rows.write.parquet(
        path, partitionBy=list(partition_by) or None, compression=COMPRESSION
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(rows.columns)


def export_all(datasets: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Export the datasets concurrently, each to a subfolder named after it."""
    spark = next(iter(datasets.values())).sparkSession
    return run_concurrently(
        spark,
        {
            name: partial(export, df, f"{folder}/{name}")
            for name, df in datasets.items()
        },
    )
