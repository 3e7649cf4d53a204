"""Hash bucketing of live rows by key, so that changing k keys rewrites at most k partition directories.

A saved table has at least `spark.rowtide.minBuckets` buckets, and the count doubles whenever the bucket size exceeds
twice `spark.rowtide.bucketBytes`. The cost of changing one row therefore does not grow with the table.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from enum import IntEnum
from functools import cached_property, reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtide.functions.columns import hashable, get_hash_types
from rowtide.parts import SavedPart

# Partition column for saved live rows. It is hidden from table reads.
KEY_BUCKET = "live_key_bucket"

MIN_BUCKETS = "spark.rowtide.minBuckets"
DEFAULT_MIN_BUCKETS = 16
BUCKET_BYTES = "spark.rowtide.bucketBytes"
DEFAULT_BUCKET_BYTES = 64 * 2**20
# Limits the number of bucket ids that a write collects and the number of directories that a commit lists.
MAX_BUCKETS = 2**17


class ShuffleRequirement(IntEnum):
    """The shuffle needed to save rows, based on how far their partitioning differs from the bucket layout."""

    # Rows are read bucket by bucket, so no shuffle is needed.
    NONE = 0
    # Rows are in arbitrary order, but each bucket still fits in one task.
    SHUFFLED = 1
    # The number of new rows is unbounded, so a bucket may have to be split across tasks.
    GROWN = 2


def bucket_filter(bucket_ids: Collection[int]) -> Column:
    """Build a partition-pruning predicate that matches saved rows in the given buckets and all new rows."""
    return F.expr(
        f"{KEY_BUCKET} IS NULL OR {KEY_BUCKET} IN ({', '.join(map(str, [-1, *bucket_ids]))})"
    )


def distinct_buckets(bucket_ids_df: DataFrame) -> list[int]:
    return bucket_ids_df.agg(F.sort_array(F.collect_set(KEY_BUCKET))).first()[0]


@dataclass(frozen=True)
class KeyBuckets:
    """Hash-partitions keys of the given `types` into `count` buckets.

    Attributes:
        run_length: Number of consecutive values that share a bucket when the last key column is an integer.
            Operations on a key range, such as the newest rows or the head of a queue, then touch few buckets.
        size: Approximate bytes per bucket when last measured.
    """

    keys: tuple[str, ...]
    types: tuple[str, ...]
    count: int
    run_length: int
    size: int

    @classmethod
    def fitting(
        cls,
        spark: SparkSession,
        keys: tuple[str, ...],
        types: tuple[str, ...],
        total_size: int,
    ) -> KeyBuckets:
        """Size the buckets for `total_size` bytes of live rows. Large buckets hold hundreds of runs, limiting skew."""
        count = max(int(spark.conf.get(MIN_BUCKETS, str(DEFAULT_MIN_BUCKETS))), 1)
        bucket_bytes = int(spark.conf.get(BUCKET_BYTES, str(DEFAULT_BUCKET_BYTES)))
        while 2 * count <= MAX_BUCKETS and total_size > 2 * count * bucket_bytes:
            count *= 2
        return cls(
            keys,
            types,
            count,
            min(max(total_size // count // 2**14, 32), 4_096),
            total_size // count,
        )

    @classmethod
    def from_dict(cls, metadata: Mapping[str, Any]) -> KeyBuckets:
        return cls(
            **{
                **metadata,
                "keys": tuple(metadata["keys"]),
                "types": tuple(metadata["types"]),
            }
        )

    def number(self) -> Column:
        """Return an expression that computes the bucket id from a row's key."""
        hash_inputs = list(map(hashable, self.keys, self.types))
        if self.types[-1] == "bigint":
            hash_inputs[-1] = F.call_function(
                "div", hash_inputs[-1], F.lit(self.run_length)
            )
        return (
            F.pmod(F.xxhash64(*hash_inputs), F.lit(self.count))
            .cast("int")
            .alias(KEY_BUCKET)
        )

    def holding(self, keys_df: DataFrame) -> Sequence[int]:
        """Return the bucket ids for the keys. If the hash types differ, any bucket could match, so return all."""
        if get_hash_types(keys_df.schema, self.keys) != self.types:
            return range(self.count)
        return distinct_buckets(keys_df.select(self.number()))


@dataclass(frozen=True)
class LiveRows:
    """The current side of a table: its saved rows and any pending changes.

    Attributes:
        buckets: Bucket layout of the saved rows, or None for externally written files.
        unsaved: All rows, once they differ from the saved ones. A row that stays in its bucket keeps `KEY_BUCKET`.
        touched: DataFrames with the ids of all modified buckets, or None if these are unknown.
    """

    saved: tuple[SavedPart, ...] = ()
    buckets: KeyBuckets | None = None
    unsaved: DataFrame | None = None
    touched: tuple[DataFrame, ...] | None = ()
    disorder: ShuffleRequirement = ShuffleRequirement.NONE

    @classmethod
    def of(cls, source: DataFrame | SavedPart | LiveRows) -> LiveRows:
        if isinstance(source, LiveRows):
            return source
        return (
            cls((source,)) if isinstance(source, SavedPart) else cls().replaced(source)
        )

    @cached_property
    def rows(self) -> DataFrame:
        if self.unsaved is not None:
            return self.unsaved
        return reduce(DataFrame.unionByName, (part.rows for part in self.saved))

    @property
    def spark(self) -> SparkSession:
        return (
            self.saved[0].spark if self.unsaved is None else self.unsaved.sparkSession
        )

    @property
    def schema(self) -> StructType:
        return self.saved[0].schema if self.unsaved is None else self.unsaved.schema

    @property
    def is_bucketed(self) -> bool:
        """Whether unmodified buckets can be reused without being rewritten."""
        return self.buckets is not None and self.touched is not None

    def replaced(self, df: DataFrame) -> LiveRows:
        """Return a copy with all rows replaced by `df`, discarding bucket-level change tracking."""
        return replace(
            self,
            unsaved=df.drop(KEY_BUCKET),
            touched=None,
            disorder=ShuffleRequirement.GROWN,
        )

    def changed(
        self,
        df: DataFrame,
        *key_dfs: DataFrame,
        disorder: ShuffleRequirement = ShuffleRequirement.NONE,
    ) -> LiveRows:
        """Return a copy holding `df`, derived from `self.rows`. Stored columns may differ only for the given keys."""
        touched = (
            (
                *self.touched,
                *(keys_df.select(self.buckets.number()) for keys_df in key_dfs),
            )
            if self.is_bucketed
            else None
        )
        return replace(
            self, unsaved=df, touched=touched, disorder=max(self.disorder, disorder)
        )

    def may_have(self, keys_df: DataFrame) -> Column:
        """Build a predicate on `rows` that matches all given keys and lets Spark prune partitions without any."""
        return (
            bucket_filter(self.buckets.holding(keys_df))
            if self.is_bucketed
            else F.lit(True)
        )
