"""Sample-based skew detection and range partitioning of groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from rowtide.functions.columns import LOSSLESS_JSON_OPTIONS
from rowtide.plans.checkpoints import materialize

# Groups with up to this many rows, or smaller than half a shuffle partition, are never split.
WHOLE_GROUP_ROWS = "spark.rowtide.wholeGroupRows"
DEFAULT_WHOLE_GROUP_ROWS = 100_000

# Expected number of sampled rows for the smallest hot group.
_SAMPLES_PER_GROUP = 20
# Beyond this many split points, or two per shuffle partition, planning overhead outweighs better task balance.
_TARGET_SPLIT_POINTS = 127


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def materialize_sample(df: DataFrame) -> tuple[DataFrame, int]:
    """Return a materialized sample for skew detection and the hot group threshold scaled to that sample.

    This scans the input once, instead of once to count it and again to sample it.
    """
    whole_group_rows = int(
        df.sparkSession.conf.get(WHOLE_GROUP_ROWS, str(DEFAULT_WHOLE_GROUP_ROWS))
    )
    fraction = _SAMPLES_PER_GROUP / max(whole_group_rows, _SAMPLES_PER_GROUP)
    return materialize(df.sample(fraction, seed=1)), _SAMPLES_PER_GROUP


@dataclass(frozen=True)
class HotGroups:
    """Skew statistics estimated from a sample. They affect only partitioning, never results.

    Attributes:
        hashes: The hashes of the hot groups' keys.
        cuts: Sorted split points (JSON tuples of keys and sort values) that divide hot groups into similar-sized slices.
        has_large_tie: Whether enough rows share the same keys and sort values to form a hot group on their own.
    """

    keys: tuple[str, ...]
    hashes: tuple[int, ...] = ()
    cuts: tuple[str, ...] = ()
    cut_schema: StructType | None = None
    has_large_tie: bool = False

    @classmethod
    def find(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str] = (),
        row_count: int | None = None,
        whole_group_rows: int | None = None,
    ) -> HotGroups:
        """Detect hot groups by sampling `df`, unless it is too small to have any. Counts it if `row_count` is None.

        The sample is aggregated on the executors. Only the split points of hot groups, a few per shuffle
        partition, are collected to the driver.
        """
        spark = df.sparkSession
        num_partitions = get_shuffle_partitions(df.sparkSession)
        row_count = df.count() if row_count is None else row_count
        whole_group_rows = max(
            whole_group_rows
            or int(spark.conf.get(WHOLE_GROUP_ROWS, str(DEFAULT_WHOLE_GROUP_ROWS))),
            row_count // (2 * num_partitions),
            _SAMPLES_PER_GROUP,
        )
        if row_count <= whole_group_rows:
            return cls(tuple(keys))

        sort_keys_df = df.select(*keys, *order_by)
        fraction = _SAMPLES_PER_GROUP / whole_group_rows
        target_split_points = max(_TARGET_SPLIT_POINTS, 2 * num_partitions)
        stride = min(
            _SAMPLES_PER_GROUP, 1 + int(row_count * fraction) // target_split_points
        )
        group_window = Window.partitionBy("group").orderBy("place")
        unbounded_window = group_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        split_rows = (
            sort_keys_df.sample(fraction, seed=0)
            .select(
                F.struct("*").alias("place"),
                _group_hash(list(map(F.col, keys))).alias("group"),
            )
            .withColumns(
                {
                    "size": F.count("*").over(unbounded_window),
                    "number": F.row_number().over(group_window),
                    "ties": F.count("*").over(Window.partitionBy("group", "place")),
                }
            )
            .where(
                (F.col("size") >= _SAMPLES_PER_GROUP) & (F.col("number") % stride == 0)
            )
            .orderBy("place")
            .select(
                F.to_json("place", LOSSLESS_JSON_OPTIONS).alias("place"),
                "group",
                "ties",
            )
            .limit(2 * target_split_points)
            .collect()
        )
        hashes = {row.group for row in split_rows}
        split_points = dict.fromkeys(row.place for row in split_rows)
        has_large_tie = any(row.ties >= _SAMPLES_PER_GROUP for row in split_rows)
        return cls(
            tuple(keys),
            tuple(hashes),
            tuple(split_points),
            sort_keys_df.schema,
            has_large_tie,
        )

    def __bool__(self) -> bool:
        return bool(self.hashes)

    @property
    def is_member(self) -> Column:
        """Predicate for rows in hot groups. It uses only the keys, so Spark pushes it below windows and shuffles."""
        cast_keys = [
            F.col(key).try_cast(self.cut_schema[key].dataType) for key in self.keys
        ]
        return _group_hash(cast_keys).isin(*self.hashes)

    def sliced(self, df: DataFrame, name: str) -> DataFrame:
        """Add slice index column `name`: the number of split points at or before the row, or 0 outside hot groups.

        The index is computed by binary search, with one projection per bit.
        """
        df = df.withColumns(
            {
                "_place": F.when(self.is_member, F.struct(*self.cut_schema.names)),
                name: F.lit(0),
            }
        )
        for bit in reversed(range(len(self.cuts).bit_length())):
            pivots = ",".join(self.cuts[2**bit - 1 :: 2 ** (bit + 1)])
            pivot = F.get(
                F.from_json(
                    F.lit(f"[{pivots}]"),
                    ArrayType(self.cut_schema),
                    LOSSLESS_JSON_OPTIONS,
                ),
                F.col(name),
            )
            df = df.withColumn(
                name, F.col(name) * 2 + F.when(F.col("_place") >= pivot, 1).otherwise(0)
            )
        return df.drop("_place")


def _group_hash(keys: Sequence[Column]) -> Column:
    return F.xxhash64(*keys) if keys else F.lit(0)
