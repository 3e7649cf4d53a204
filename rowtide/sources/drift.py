"""Load CDC deliveries from a source with schema drift (added and renamed columns).

A delivery is a Parquet folder `delivery_date=yyyy-MM-dd` with its own schema, and is applied at midnight UTC.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.files import HadoopDirectory
from rowtide.functions.columns import as_predicate
from rowtide.functions.instants import Instant
from rowtide.operators import schema, writes
from rowtide.operators.constraints import NULL_KEY, REASON, any_null, violation_reason
from rowtide.sources.store import Store
from rowtide.sources.tables import read_table, save_table
from rowtide.table import VersionedTable

DELIVERY_DATE = "delivery_date"
QUARANTINE = "delivery_quarantine"

_LOADED_DELIVERIES_KEY = "loaded_deliveries"


@dataclass(frozen=True)
class DriftingSource:
    """Source settings that cannot be inferred from a delivery. Any other new column is added to the table.

    Attributes:
        position: The sequence column that orders the changes. Only the latest valid change per key in a delivery is applied.
        op: The operation column. 'delete' deletes the key; any other row is an upsert.
        ignored: Additional CDC metadata columns that are not loaded into the table.
        renames: Maps old column names to new ones. A rename applies to all versions once a delivery uses the new name.
        defaults: Default values by column, used to backfill versions that predate the column and to replace nulls.
    """

    position: str
    op: str = "op"
    ignored: Collection[str] = ()
    renames: Mapping[str, str] = field(default_factory=dict)
    defaults: Mapping[str, Any] = field(default_factory=dict)

    def apply(
        self, table: VersionedTable, delivery_df: DataFrame, *, at: Instant
    ) -> writes.WriteResult:
        """Evolve the schema and apply the delivery. Return the updated table and the changes that violate a constraint."""
        table = self._evolved(table, delivery_df)
        spec = table.spec
        target_schema = table.live.schema
        is_delete = as_predicate(F.col(self.op) == "delete")
        source_cols = {
            self._column_for(table, name): F.col(name)
            for name in self._row_columns(delivery_df)
        }
        target_cols = {
            name: F.coalesce(
                *(
                    F.lit(value).cast(target_schema[name].dataType)
                    for value in (source_cols.get(name), self.defaults.get(name))
                )
            )
            for name in table.data_columns
        }
        changes_df = delivery_df.select(
            self.position,
            self.op,
            *(value.alias(name) for name, value in target_cols.items()),
        )
        reason = F.when(is_delete, F.when(any_null(*spec.keys), NULL_KEY)).otherwise(
            violation_reason(spec)
        )

        latest_change = F.max_by(
            F.struct(self.op, *table.value_columns), self.position
        ).alias("_last")
        latest_df = (
            changes_df.where(reason.isNull())
            .groupBy(*spec.keys)
            .agg(latest_change)
            .select(*spec.keys, "_last.*")
        )
        rejected_df = changes_df.withColumn(REASON, reason).dropna(subset=REASON)
        return writes.WriteResult(
            writes.upsert(table, latest_df, at=at, deletes=is_delete), rejected_df
        )

    def _evolved(self, table: VersionedTable, delivery_df: DataFrame) -> VersionedTable:
        for name in self._row_columns(delivery_df):
            existing_name = self._column_for(table, name)
            default = self.defaults.get(name)
            if existing_name is None:
                data_type = delivery_df.schema[name].dataType.simpleString()
                table = schema.add_column(
                    table, name, data_type, nullable=default is None, default=default
                )
            elif name.lower() in self._names_from(existing_name)[1:]:
                table = schema.rename_column(table, existing_name, name)
        return table

    def _row_columns(self, delivery_df: DataFrame) -> list[str]:
        return delivery_df.drop(self.position, self.op, *self.ignored).columns

    def _column_for(self, table: VersionedTable, name: str) -> str | None:
        """Resolve `name` to a table column by its current, former or future name."""
        matches = (
            candidate
            for candidate in table.data_columns
            if self._names_from(candidate)[-1] == self._names_from(name)[-1]
        )
        return table.find_column(name) or next(matches, None)

    def _names_from(self, name: str) -> list[str]:
        """Return the lowercased rename chain that starts at `name`."""
        renames = {old.lower(): new.lower() for old, new in self.renames.items()}
        rename_chain = [name.lower()]
        while rename_chain[-1] in renames:
            rename_chain.append(renames.pop(rename_chain[-1]))
        return rename_chain


def load_deliveries(store: Store, folder: str, source: DriftingSource) -> Store:
    """Apply new deliveries to the stored table, oldest first. Each must be fully written by the time it is visible.

    A delivery's schema changes and rows are saved in one commit, without rewriting history. Invalid changes go to
    'delivery_quarantine'. A delivery older than the latest change to any of its keys is rejected.
    """
    prefix = f"{DELIVERY_DATE}="
    available_dates = {
        name.removeprefix(prefix)
        for name in HadoopDirectory(store.spark, folder).names()
        if name.startswith(prefix)
    }
    for date in sorted(
        available_dates.difference(store.properties.get(_LOADED_DELIVERIES_KEY, []))
    ):
        table, rejected_df = source.apply(
            read_table(store),
            store.spark.read.parquet(f"{folder}/{prefix}{date}"),
            at=date,
        )
        appends = {QUARANTINE: rejected_df.withColumn(DELIVERY_DATE, F.lit(date))}
        store = save_table(
            table,
            store,
            append=appends,
            properties={
                _LOADED_DELIVERIES_KEY: [
                    *store.properties.get(_LOADED_DELIVERIES_KEY, []),
                    date,
                ]
            },
        )
    return store
