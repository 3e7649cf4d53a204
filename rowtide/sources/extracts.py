"""Load full extracts. Each is a Parquet folder `extract_date=yyyy-MM-dd` holding a snapshot as of midnight UTC."""

from __future__ import annotations

from pyspark.sql import functions as F

from rowtide.files import HadoopDirectory
from rowtide.functions.instants import to_datetime
from rowtide.operators.extracts import EXTRACTED_AT, merge_extracts
from rowtide.sources.store import Store
from rowtide.sources.tables import read_table, save_table

EXTRACT_DATE = "extract_date"
QUARANTINE = "extract_quarantine"

_LOADED_EXTRACTS_KEY = "loaded_extracts"


def load_extracts(store: Store, folder: str) -> Store:
    """Merge all new extracts into the stored table in one commit. Each must be fully written by the time it is visible.

    Rejected rows go to 'extract_quarantine'. An extract older than the table's latest change is rejected.
    """
    prefix = f"{EXTRACT_DATE}="
    loaded_dates = store.properties.get(_LOADED_EXTRACTS_KEY, [])
    available_dates = {
        name.removeprefix(prefix)
        for name in HadoopDirectory(store.spark, folder).names()
        if name.startswith(prefix)
    }
    new_dates = sorted(available_dates.difference(loaded_dates))
    if not new_dates:
        return store

    table = read_table(store)
    schema = table.current.select(
        *table.data_columns, F.current_date().alias(EXTRACT_DATE)
    ).schema
    extracts_df = (
        store.spark.read.schema(schema)
        .parquet(folder)
        .where(F.col(EXTRACT_DATE).isin(new_dates))
    )
    extracts_df = extracts_df.withColumn(
        EXTRACTED_AT, F.col(EXTRACT_DATE).cast("timestamp_ntz")
    )
    table, rejected_df = merge_extracts(
        table, extracts_df, list(map(to_datetime, new_dates))
    )
    return save_table(
        table,
        store,
        append={QUARANTINE: rejected_df},
        properties={_LOADED_EXTRACTS_KEY: [*loaded_dates, *new_dates]},
    )
