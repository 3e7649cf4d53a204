"""Tracking of the log positions a store has ingested, used to deduplicate redelivered rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.sources.store import Store

# Position ranges never cross a multiple of 2 ** _RANGE_BITS, which bounds the work per range.
_RANGE_BITS = 14


@dataclass(frozen=True)
class PositionLedger:
    """The values of a log's integer `position` column that a store has already ingested.

    A writer appends a batch's `entries` to `dataset` and sets `properties` in the same commit that applies
    the batch. A batch that lies entirely above the high-water mark needs no ledger lookup.
    """

    store: Store
    position: str

    @property
    def dataset(self) -> str:
        return f"seen_{self.position}"

    @property
    def highest(self) -> int | None:
        return self.store.properties.get(self.dataset)

    def may_have_seen(self, min_position: int | None) -> bool:
        """Return whether a batch starting at `min_position` may contain redelivered rows."""
        return None not in (min_position, self.highest) and min_position <= self.highest

    def unseen(
        self, df: DataFrame, min_position: int | None, max_position: int | None
    ) -> DataFrame:
        """Drop already ingested rows. Reads the ledger only from the batch's `min_position` to its `max_position`."""
        if not self.may_have_seen(min_position):
            return df
        ranges_df = self.store.read(self.dataset).where(
            (F.col("last") >= min_position) & (F.col("first") <= max_position)
        )
        seen_df = ranges_df.select(
            F.explode(F.sequence("first", "last")).alias(self.position)
        )
        # Force a sort-merge join: Spark would estimate the exploded positions' size from the ranges and broadcast them.
        return df.join(seen_df.hint("merge"), self.position, "left_anti").select(
            df.columns
        )

    def entries(self, df: DataFrame, *group_cols: str) -> DataFrame:
        """Collapse the rows' positions into contiguous ranges from `first` to `last`, grouped by `group_cols`."""
        position = F.col(self.position).cast("bigint")
        positions_df = df.groupBy(*group_cols, F.shiftright(position, _RANGE_BITS)).agg(
            F.collect_set(position).alias("held")
        )

        def find_boundaries(offset: int) -> Column:
            return F.sort_array(
                F.array_except(
                    "held", F.transform("held", lambda value: value - offset)
                )
            )

        bounds_df = positions_df.select(
            *group_cols,
            find_boundaries(-1).alias("first"),
            find_boundaries(1).alias("last"),
        )
        return bounds_df.select(*group_cols, F.inline(F.arrays_zip("first", "last")))

    def properties(self, max_position: int | None) -> dict[str, int | None]:
        """Return the store properties with the high-water mark after a batch ending at `max_position`."""
        return {
            self.dataset: max(
                (value for value in (self.highest, max_position) if value is not None),
                default=None,
            )
        }
