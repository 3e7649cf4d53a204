"""Skew-tolerant equi-joins that never broadcast a DataFrame of unknown size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.plans.checkpoints import materialize
from rowtide.plans.skew import HotGroups, get_shuffle_partitions

MAX_BROADCAST_ROWS = 200_000

_SALT = "_rowtide_salt"
_SECOND_SALT = "_rowtide_second_salt"


def broadcast_if_small(rows: DataFrame, max_row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if `max_row_count`, an upper bound on its size, is small enough."""
    return F.broadcast(rows) if max_row_count <= MAX_BROADCAST_ROWS else rows


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Inner or left join on same-named columns using null-safe equality. Keeps the left side's join keys."""
    right_aliases = {name: f"_right_{name}" for name in on}
    join_condition = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    like: DataFrame | None = None,
) -> DataFrame:
    """Inner, left, semi or anti join to a narrow lookup table that has one row per key and is read directly from files.

    Small lookups are broadcast; large ones use a salted join. `like` is an optional, cheaper DataFrame to scan for hot keys.
    """
    if lookup.count() <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup), list(on), how)
    return salted_join(rows, lookup, on, how, like=like)


def salted_join(
    rows: DataFrame,
    partners: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    like: DataFrame | None = None,
) -> DataFrame:
    """Inner, left, semi or anti join that salts hot keys. `partners` may be wide but should have few rows per key."""
    rows, partners, on = salted(
        rows, partners, HotGroups.find(rows if like is None else like, on)
    )
    return (
        rows.join(partners, on, how).drop(_SALT)
        if _SALT in on
        else rows.join(partners, on, how)
    )


def join_many_to_many(
    left: DataFrame, right: DataFrame, hot_left: HotGroups, hot_right: HotGroups
) -> DataFrame:
    """Inner join that handles skew on either side. Keys that are hot on both sides are salted in two dimensions."""
    left, right, left_join_keys = salted(left, right, hot_left)
    right, left, right_join_keys = salted(right, left, hot_right, _SECOND_SALT)
    return left.join(
        right, list(dict.fromkeys([*left_join_keys, *right_join_keys]))
    ).drop(_SALT, _SECOND_SALT)


def salted(
    rows: DataFrame, partners: DataFrame, hot: HotGroups, salt: str = _SALT
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the hot keys in `rows` to spread them across tasks, and replicate the matching `partners` for each salt.

    Returns both sides and the join keys. Deriving the salt from the input partition ID also spreads
    duplicate rows, and is deterministic across task retries.
    """
    if not hot:
        return rows, partners, list(hot.keys)
    num_salts = F.when(
        hot.is_member, get_shuffle_partitions(rows.sparkSession)
    ).otherwise(1)
    salted_rows = rows.withColumn(salt, F.spark_partition_id() % num_salts)
    return (
        salted_rows,
        partners.withColumn(salt, F.explode(F.sequence(F.lit(0), num_salts - 1))),
        [*hot.keys, salt],
    )


def join_aggregate(
    rows: DataFrame, aggregate: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Like `join_lookup`, but materialize the aggregate first so that its size is known."""
    return join_lookup(rows, materialize(aggregate), on, how)
