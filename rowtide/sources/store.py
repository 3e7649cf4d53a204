"""A directory of Parquet datasets with atomic multi-dataset commits.

A commit writes its rows to new directories and then publishes a numbered JSON manifest that lists the
directories of every dataset. Readers use the latest manifest, so they never see a partial commit or
block on a writer, and a failed job leaves only unreferenced directories. Nothing is overwritten or
deleted. If two writers start from the same version, the second fails with a conflict. Simultaneous
commits can both succeed only on file systems without atomic renames or links, such as object stores.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial, reduce
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtide.buckets import KEY_BUCKET
from rowtide.errors import CommitConflictError, RowtideError
from rowtide.files import HadoopDirectory, path_and_ancestors
from rowtide.parts import AnyPart, PendingPart, SavedPart, as_part
from rowtide.plans.parallel import run_concurrently
from rowtide.table import MINUTE_COLUMNS, union_all

COMMITS = "_commits"
DATA = "data"
COMPRESSION = "zstd"

Rows = DataFrame | AnyPart | Sequence[AnyPart]
# The JSON representation of a saved part.
ManifestEntry = dict[str, Any]
_OPTIONAL_ENTRY_FIELDS = ("options", "stored_as", "defaults")


@dataclass(frozen=True)
class Store:
    """An immutable snapshot of a store at one commit. Version 0 is the empty store."""

    spark: SparkSession
    path: str
    version: int = 0
    datasets: Mapping[str, list[ManifestEntry]] = field(default_factory=dict)
    properties: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def open(cls, spark: SparkSession, path: str, version: int | None = None) -> Store:
        """Open the store at `path` as of `version`, which defaults to the latest."""
        path = HadoopDirectory(spark, path).location
        commits_dir = HadoopDirectory(spark, f"{path}/{COMMITS}")
        version = _find_latest_version(commits_dir) if version is None else version
        if version == 0:
            return cls(spark, path)
        return cls(
            spark,
            path,
            version,
            **json.loads(commits_dir.read_text(_commit_filename(version))),
        )

    def __contains__(self, name: str) -> bool:
        return name in self.datasets

    def parts(self, name: str) -> tuple[SavedPart, ...]:
        if name not in self:
            raise RowtideError(
                f"{self.path} has no dataset {name} at version {self.version}"
            )
        return tuple(map(self._load, self.datasets[name]))

    def read(self, name: str) -> DataFrame:
        """Read a dataset. Columns missing from some appends are filled with nulls."""
        dfs = (part.rows.drop(KEY_BUCKET, *MINUTE_COLUMNS) for part in self.parts(name))
        return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)

    def stage(self, name: str, rows: Rows) -> tuple[SavedPart, ...]:
        """Write any pending parts to files. Staged data is invisible to readers until it is committed."""
        parts = [as_part(rows)] if isinstance(rows, DataFrame | AnyPart) else rows
        saved = [part for part in parts if isinstance(part, SavedPart)]
        pending = [part for part in parts if isinstance(part, PendingPart)]
        for partition_by, last_part in {
            part.partition_by: part for part in pending
        }.items():
            combined_df = union_all(
                part.rows for part in pending if part.partition_by == partition_by
            )
            saved.append(self.stage_one(name, replace(last_part, rows=combined_df)))
        return tuple(saved)

    def stage_one(self, name: str, rows: DataFrame | PendingPart) -> SavedPart:
        part = as_part(rows)
        path = f"{self.path}/{DATA}/{name}-{uuid4().hex}"
        writer = part.rows.write.options(**part.options)
        writer.parquet(
            path, partitionBy=list(part.partition_by) or None, compression=COMPRESSION
        )
        return SavedPart(
            self.spark,
            part.rows.schema.toNullable(),
            (path,),
            part.partition_by,
            part.options,
        )

    def stage_split(
        self,
        df: DataFrame,
        dataset_col: str,
        columns: Mapping[str, Sequence[str]],
        options: Mapping[str, str] | None = None,
    ) -> dict[str, SavedPart]:
        """Stage several datasets in one pass. `dataset_col` routes each row; `columns` lists each dataset's columns."""
        datasets_by_column = {
            column: [name for name in columns if column in columns[name]]
            for column in df.columns
        }
        masked_cols = [
            F.when(F.col(dataset_col).isin(names), F.col(column)).alias(column)
            for column, names in datasets_by_column.items()
            if names
        ]
        staged = self.stage_one(
            "split",
            PendingPart(
                df.select(dataset_col, *masked_cols), (dataset_col,), options or {}
            ),
        )

        def get_dataset_part(name: str) -> SavedPart:
            part, _ = staged.split(name.__eq__)
            return replace(
                part,
                schema=df.select(*columns[name]).schema.toNullable(),
                partition_by=(),
            )

        return {name: get_dataset_part(name) for name in columns}

    def commit(
        self,
        *,
        overwrite: Mapping[str, Rows] | None = None,
        append: Mapping[str, Rows] | None = None,
        drop: Iterable[str] = (),
        properties: Mapping[str, Any] | None = None,
    ) -> Store:
        """Publish the next version. Datasets and properties that are not specified carry over unchanged."""
        overwrite, append = overwrite or {}, append or {}
        removed = {*overwrite, *drop}
        datasets = {
            name: entries
            for name, entries in self.datasets.items()
            if name not in removed
        }
        writes = {
            name: partial(self.stage, name, rows)
            for name, rows in {**overwrite, **append}.items()
        }
        for name, parts in run_concurrently(self.spark, writes).items():
            datasets[name] = _merge_entries(
                [*datasets.get(name, []), *map(self._entry, parts)]
            )

        manifest = {
            "datasets": datasets,
            "properties": {**self.properties, **(properties or {})},
        }
        commits_dir = HadoopDirectory(self.spark, f"{self.path}/{COMMITS}")
        if not commits_dir.publish_text(
            _commit_filename(self.version + 1), json.dumps(manifest)
        ):
            raise CommitConflictError(
                f"{self.path} has moved on from version {self.version}; reopen it and retry"
            )
        return replace(self, version=self.version + 1, **manifest)

    def cleared(self) -> Store:
        """Return this snapshot without datasets or properties, so the next commit starts from an empty state."""
        return replace(self, datasets={}, properties={})

    def copy_to(self, path: str) -> Store:
        """Deep-copy this snapshot to a new store. Data that was replaced or erased is not copied."""
        target = Store.open(self.spark, path, version=0)

        def copy_part(name: str, part: SavedPart) -> SavedPart:
            return target.stage_one(
                name, PendingPart(part.rows, part.partition_by, part.options)
            )

        copies = {
            name: [copy_part(name, part) for part in self.parts(name)]
            for name in self.datasets
        }
        return target.commit(overwrite=copies, properties=self.properties)

    def unused_paths(self) -> list[str]:
        """List the data files and directories this snapshot does not reference, for a retention policy to remove."""
        used_paths = {
            path
            for entries in self.datasets.values()
            for entry in entries
            for path in entry["paths"]
        }
        ancestor_dirs = {
            directory for path in used_paths for directory in path_and_ancestors(path)
        } - used_paths

        def find_unused(directory: str) -> Iterator[str]:
            for name in HadoopDirectory(self.spark, f"{self.path}/{directory}").names():
                path = f"{directory}/{name}"
                if path in ancestor_dirs:
                    yield from find_unused(path)
                elif path not in used_paths and not name.startswith("_"):
                    yield f"{self.path}/{path}"

        return list(find_unused(DATA))

    def _entry(self, part: SavedPart) -> ManifestEntry:
        """Build a part's manifest entry. Paths inside the store are relative, so the store can be relocated."""
        return {
            "schema": part.schema.jsonValue(),
            "partition_by": list(part.partition_by),
            "paths": [
                path.replace(f"{self.path}/{DATA}/", f"{DATA}/", 1)
                for path in part.paths
            ],
            **{
                name: dict(getattr(part, name))
                for name in _OPTIONAL_ENTRY_FIELDS
                if getattr(part, name)
            },
        }

    def _load(self, entry: ManifestEntry) -> SavedPart:
        paths = tuple(
            f"{self.path}/{path}" if path.startswith(f"{DATA}/") else path
            for path in entry["paths"]
        )
        schema = StructType.fromJson(entry["schema"])
        optional_fields = {name: entry.get(name, {}) for name in _OPTIONAL_ENTRY_FIELDS}
        return SavedPart(
            self.spark, schema, paths, tuple(entry["partition_by"]), **optional_fields
        )


def _merge_entries(entries: Iterable[ManifestEntry]) -> list[ManifestEntry]:
    """Merge entries that can be read in a single scan. Partitioned directories must also share a root path."""
    merged: dict[str, ManifestEntry] = {}
    for entry in entries:
        root = (
            entry["paths"][0].rpartition(f"{DATA}/")[0]
            if entry["partition_by"] and entry["paths"]
            else ""
        )
        group_key = json.dumps(
            [root, {**entry, "paths": None, "options": None}], sort_keys=True
        )
        merged[group_key] = {
            **entry,
            "paths": [*merged.get(group_key, {}).get("paths", []), *entry["paths"]],
        }
    return list(merged.values())


def _commit_filename(version: int) -> str:
    return f"{version:010d}.json"


def _find_latest_version(commits_dir: HadoopDirectory) -> int:
    """Find the latest version by exponential search. Versions have no gaps, so even long streams need few probes."""
    latest, step = 0, 1
    while step:
        if commits_dir.has(_commit_filename(latest + step)):
            latest, step = latest + step, step * 2
        else:
            step //= 2
    return latest
