"""Dataset parts: pending rows that have yet to be written, and saved Parquet paths."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from rowtide.files import HadoopDirectory
from rowtide.functions.columns import constant_from_json, quoted


@dataclass(frozen=True)
class PendingPart:
    """Rows that have not been saved yet.

    Attributes:
        partition_by: Columns of `rows` to partition the output by.
        options: Parquet writer options.
    """

    rows: DataFrame
    partition_by: tuple[str, ...] = ()
    options: Mapping[str, str] = field(default_factory=dict)

    def renamed(self, old_name: str, new_name: str) -> PendingPart:
        return replace(self, rows=self.rows.withColumnRenamed(old_name, new_name))

    def with_column(
        self, new_field: StructField, default: str, before: Collection[str]
    ) -> PendingPart:
        """Add a constant column with the JSON-encoded value `default`, followed by the columns in `before`."""
        value = constant_from_json(default, new_field.dataType).alias(new_field.name)
        return replace(
            self,
            rows=self.rows.select(
                *map(quoted, self.rows.drop(*before).columns), value, *before
            ),
        )


@dataclass(frozen=True)
class SavedPart:
    """Immutable Parquet paths that share a schema and are read in a single scan.

    Files are listed lazily, so the cost of an append-only write does not depend on the number of existing files.
    Adding or renaming a column is a metadata-only change that is applied on read.

    Attributes:
        schema: The current read schema.
        paths: Files or directories. With `partition_by`, dataset roots or their first-level partition directories.
        stored_as: The physical name of each column renamed since the files were written.
        defaults: The JSON-encoded value of each column added since the files were written.
    """

    spark: SparkSession
    schema: StructType
    paths: tuple[str, ...]
    partition_by: tuple[str, ...] = ()
    options: Mapping[str, str] = field(default_factory=dict)
    stored_as: Mapping[str, str] = field(default_factory=dict)
    defaults: Mapping[str, str] = field(default_factory=dict)

    @cached_property
    def rows(self) -> DataFrame:
        stored_columns = [
            column for column in self.schema if column.name not in self.defaults
        ]
        physical_fields = [
            StructField(self.stored_as.get(column.name, column.name), column.dataType)
            for column in stored_columns
        ]
        reader = self.spark.read.schema(StructType(physical_fields))
        if self.partition_by and self.paths:
            roots = [
                path if self._value_of(path) is None else path.rpartition("/")[0]
                for path in self.paths
            ]
            base_path = (
                commonprefix([f"{root}/" for root in roots]).rpartition("/")[0] + "/"
            )
            reader = reader.options(
                basePath=base_path, ignoreInvalidPartitionPaths=True
            )
        rows = reader.parquet(*self.paths)
        matches_schema = not (self.partition_by or self.stored_as or self.defaults)
        return rows if matches_schema else rows.select(*map(self._column, self.schema))

    def split(self, predicate: Callable[[str], bool]) -> tuple[SavedPart, SavedPart]:
        """Split into (matching, other) partitions by the first partition column's value, without listing data files."""
        paths_by_match: dict[bool, list[str]] = {True: [], False: []}
        for path in self.paths:
            is_root = self._value_of(path) is None
            for directory in (
                [f"{path}/{name}" for name in HadoopDirectory(self.spark, path).names()]
                if is_root
                else [path]
            ):
                if (value := self._value_of(directory)) is not None:
                    paths_by_match[predicate(value)].append(directory)
        return replace(self, paths=tuple(paths_by_match[True])), replace(
            self, paths=tuple(paths_by_match[False])
        )

    def of_value(self, value: int | str) -> SavedPart:
        """Return the partition for `value`, without the partition column. Assumes a single partition column."""
        partition, _ = self.split(str(value).__eq__)
        columns = [
            column for column in self.schema if column.name not in self.partition_by
        ]
        return replace(partition, schema=StructType(columns), partition_by=())

    def size(self) -> int:
        """Return the total file size in bytes."""
        return sum(HadoopDirectory(self.spark, path).size() for path in self.paths)

    def renamed(self, old_name: str, new_name: str) -> SavedPart:
        def rename(column: str) -> str:
            return new_name if column.lower() == old_name.lower() else column

        physical_names = {
            rename(column): self.stored_as.get(column, column)
            for column in self.schema.names
        }
        defaults = {rename(column): value for column, value in self.defaults.items()}
        return replace(
            self,
            schema=StructType(
                [
                    StructField(rename(column.name), column.dataType)
                    for column in self.schema
                ]
            ),
            stored_as={
                column: physical
                for column, physical in physical_names.items()
                if column != physical and column not in defaults
            },
            defaults=defaults,
        )

    def with_column(
        self, new_field: StructField, default: str, before: Collection[str]
    ) -> SavedPart:
        """See `PendingPart.with_column`."""
        trailing_columns = {name.lower() for name in before}
        fields = sorted(
            [*self.schema, new_field],
            key=lambda column: column.name.lower() in trailing_columns,
        )
        return replace(
            self,
            schema=StructType(fields),
            defaults={**self.defaults, new_field.name: default},
        )

    def _value_of(self, path: str) -> str | None:
        """Parse the first partition column's value from the directory name, or return None if it has none."""
        column, _, value = path.rpartition("/")[2].partition("=")
        return value if column == self.partition_by[0] else None

    def _column(self, column: StructField) -> Column:
        if column.name in self.defaults:
            return constant_from_json(
                self.defaults[column.name], column.dataType
            ).alias(column.name)
        return F.col(quoted(self.stored_as.get(column.name, column.name))).alias(
            column.name
        )


AnyPart = PendingPart | SavedPart


def as_part(rows: DataFrame | AnyPart) -> AnyPart:
    return rows if isinstance(rows, AnyPart) else PendingPart(rows)


def split_by_partition_values(
    parts: Iterable[SavedPart], values: Iterable[object]
) -> tuple[list[SavedPart], list[SavedPart]]:
    """Split parts into the partitions whose first partition column is in `values`, and the rest.

    Empty parts are dropped, except that one is kept if nothing matches, to preserve the schema.
    """
    partition_values = set(map(str, values))
    matching, remaining = zip(
        *(part.split(partition_values.__contains__) for part in parts), strict=True
    )
    return [part for part in matching if part.paths] or [matching[0]], [
        part for part in remaining if part.paths
    ]


def key_lookup_options(keys: Iterable[str], page_rows: int) -> dict[str, str]:
    """Return Parquet options for key lookups: adaptive Bloom filters to skip files, and small pages to skip rows."""
    options = {
        "parquet.page.row.count.limit": str(page_rows),
        "parquet.bloom.filter.adaptive.enabled": "true",
    }
    for key in keys:
        options[f"parquet.bloom.filter.enabled#{key}"] = "true"
        options[f"parquet.bloom.filter.candidates.number#{key}"] = "10"
    return options
