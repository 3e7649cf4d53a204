"""Semi joins against key sets of any size that filter out non-matching rows before the shuffle."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, NumericType, StringType

from rowtide.functions.columns import hashable, get_hash_types, quoted
from rowtide.plans import joins
from rowtide.plans.checkpoints import CountedDataFrame, materialize

# Maximum number of keys to push down as an IN predicate, which lets Parquet skip non-matching files and pages.
MAX_PUSHED_KEYS = 2_000
_LOSSLESS_STRING_TYPES = (NumericType, StringType, BinaryType, DateType)

# Each Bloom filter block has eight 64-bit words. A key sets one bit in each word of a single block.
_WORDS_PER_BLOCK = 8
# This many keys per block gives a false positive rate of about 0.1%.
_KEYS_PER_BLOCK = 32
# Caps the broadcast bitset at 64 MB. Exceeding its capacity raises the false positive rate.
MAX_BLOOM_BLOCKS = 2**20
# At this many keys per block, most non-matching keys would be false positives.
_SATURATED_KEYS_PER_BLOCK = 192


@dataclass(frozen=True)
class KeyFilter:
    """A size-bounded broadcast filter on a key set. It may have false positives, but no false negatives.

    Small key sets are broadcast directly. Larger ones use a split-block Bloom filter that is built on the
    executors and probed by joining on the block index. If the Bloom filter would saturate, all rows pass.
    """

    lookup: DataFrame | None
    match: Column
    is_exact: bool

    @classmethod
    def of(cls, keys_df: DataFrame, max_key_count: int) -> KeyFilter:
        """Build a filter from at most `max_key_count` rows of key columns only, typed like the data to filter."""
        if max_key_count <= joins.MAX_BROADCAST_ROWS:
            aliases = [f"_chosen_{index}" for index in range(len(keys_df.columns))]
            conditions = (
                F.col(quoted(name)) == F.col(alias)
                for name, alias in zip(keys_df.columns, aliases, strict=True)
            )
            return cls(keys_df.toDF(*aliases), reduce(and_, conditions), is_exact=True)
        if max_key_count > MAX_BLOOM_BLOCKS * _SATURATED_KEYS_PER_BLOCK:
            return cls(None, F.lit(True), is_exact=False)

        hash_inputs = list(
            map(
                hashable,
                keys_df.columns,
                get_hash_types(keys_df.schema, keys_df.columns),
            )
        )
        block_index = F.pmod(
            F.xxhash64(*hash_inputs),
            F.lit(min(max_key_count // _KEYS_PER_BLOCK + 1, MAX_BLOOM_BLOCKS)),
        )
        masks = {
            f"_word_{word}": _bloom_bit_mask(F.xxhash64(F.lit(0), *hash_inputs), word)
            for word in range(_WORDS_PER_BLOCK)
        }
        blocks_df = keys_df.groupBy(block_index.alias("_block")).agg(
            *(F.bit_or(mask).alias(word) for word, mask in masks.items())
        )
        bit_checks = (F.col(word).bitwiseAND(mask) != 0 for word, mask in masks.items())
        return cls(
            materialize(blocks_df),
            reduce(and_, bit_checks, block_index == F.col("_block")),
            is_exact=False,
        )

    def passing(self, df: DataFrame) -> DataFrame:
        return (
            df
            if self.lookup is None
            else df.join(F.broadcast(self.lookup), self.match, "left_semi")
        )

    def failing(self, df: DataFrame) -> DataFrame:
        """Return the rows rejected by the filter, which are guaranteed not to match any key."""
        return (
            df.limit(0)
            if self.lookup is None
            else df.join(F.broadcast(self.lookup), self.match, "left_anti")
        )


def make_semi_join_filter(keys: CountedDataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return an exact semi join on `keys`, which must be materialized, distinct and typed like the data to filter.

    The keys or their range are pushed down to Parquet, and a `KeyFilter` drops nearly all other rows map-side.
    Only if that filter is approximate are the remaining rows shuffled for a join, with hot keys salted.
    """
    predicate = _pushdown_predicate(keys)
    key_filter = KeyFilter.of(*keys)

    def semi_join(df: DataFrame) -> DataFrame:
        candidates_df = key_filter.passing(df.where(predicate))
        if key_filter.is_exact:
            return candidates_df
        return joins.salted_join(
            candidates_df, keys.rows, keys.rows.columns, "left_semi"
        ).select(df.columns)

    return semi_join


def _pushdown_predicate(keys: CountedDataFrame) -> Column:
    """Build a predicate on the first key column that Spark can push down to Parquet."""
    name = quoted(keys.rows.columns[0])
    key_type = keys.rows.schema[0].dataType
    if keys.row_count == 0 or not isinstance(key_type, _LOSSLESS_STRING_TYPES):
        return F.lit(keys.row_count > 0)
    use_in_list = keys.row_count <= MAX_PUSHED_KEYS
    key_values = (
        F.collect_set(name) if use_in_list else F.array(F.min(name), F.max(name))
    )
    (hex_values,) = keys.rows.agg(
        F.transform(key_values, lambda key: F.hex(key.cast("string")))
    ).first()
    # Parsing one SQL expression is much faster than passing thousands of literals to Spark individually.
    literals = [
        f"CAST(string(X'{hex_value}') AS {key_type.simpleString()})"
        for hex_value in hex_values
    ]
    return F.expr(
        f"{name} IN ({', '.join(literals)})"
        if use_in_list
        else f"{name} BETWEEN {' AND '.join(literals)}"
    )


def _bloom_bit_mask(key_hash: Column, word_index: int) -> Column:
    bit_index = (
        F.shiftrightunsigned(key_hash, 6 * word_index).bitwiseAND(63).cast("int")
    )
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
