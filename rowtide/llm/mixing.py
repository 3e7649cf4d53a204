"""Source mixing to target weights by capped water-filling, using only DataFrame functions.

A word budget is split across sources by weight, with each source capped at `max_epochs` epochs. Sources over the
cap are clamped and their excess is redistributed by weight, until no target exceeds its cap. Every document is
then included once per whole epoch of its source. For the remaining fractional epoch, documents are sampled in a
seeded random order for as long as that brings the source closer to its target.

The full corpus is never sorted or shuffled. For a source of n documents, the random sample keys are split into
about sqrt(n) bins. Per-bin totals locate the bin that contains the sampling cutoff, and only that bin is sorted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.llm.documents import temp_column_name
from rowtide.plans.checkpoints import materialize, materialize_with_count
from rowtide.plans.joins import join_lookup
from rowtide.plans.ordered import OrderedGroups, running_sum

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Sample keys fit exactly in a double, so scaling them preserves their order.
_SAMPLE_KEY_BITS = 53


@dataclass(frozen=True)
class MixturePlan:
    """The sampling plan for each source.

    Attributes:
        sources: One materialized row per `source`, with its `weight`, `source_size`, `target`, `whole_epochs` and
            `last_draw`, the inclusive sample key cutoff for the fractional epoch (null if there is none).
    """

    sources: DataFrame
    seed: int


def add_word_counts(docs: DataFrame) -> DataFrame:
    """Add the word count as `size`, with 0 for null text. Any other count, such as tokens, can be used instead."""
    return docs.withColumn(
        "size",
        F.coalesce(F.regexp_count("text", F.lit(_WORD_PATTERN)), F.lit(0)).cast(
            "bigint"
        ),
    )


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` by cycling through `pattern`, with sources in code point order and nulls last."""
    sources, source_count = materialize_with_count(
        docs.select("source", F.isnull("source").alias("unnamed")).distinct()
    )
    ranked = OrderedGroups.of(
        sources, [], ["unnamed", "source"], row_count=source_count
    ).scan(rank=running_sum(F.lit(1)))
    weight = F.get(
        F.lit(list(map(float, pattern))),
        ((F.col("rank") - 1) % len(pattern)).cast("int"),
    )
    return ranked.rows.select("source", weight.alias("weight"))


def plan_mixture(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget: float | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixturePlan:
    """Plan a mixture of `budget` words (by default the corpus size) from rows with `doc_id`, `source` and `size`.

    `weights` has a `weight` per `source`; multiple weights for a source are summed. Null is treated as a regular
    source. Sources with no positive weight or no words are not sampled. If the caps sum to less than the budget,
    every weighted source is repeated `max_epochs` times and the mixture falls short of the budget.

    Each source is within half a document of its target. Rows with the same id, source and size are treated as
    one document and all get the same number of copies. A null size is treated as 0.
    """
    if max_epochs < 1 or max_epochs % 1 or (budget or 0) < 0:
        raise ValueError(
            "max_epochs must be a positive whole number, and the budget must not be negative"
        )
    keyed_docs = docs.select(
        _source_join_key().alias("key"),
        _size().alias("size"),
        _sample_key(seed).alias("draw"),
    )
    totals = keyed_docs.groupBy("key").agg(
        F.sum("size").alias("source_size"), F.ceil(F.sqrt(F.count("*"))).alias("bins")
    )
    valid_weights = weights.where(
        (F.col("weight") > 0) & (F.col("weight") < float("inf"))
    )
    source_weights = valid_weights.groupBy(_source_join_key().alias("key")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = materialize(
        totals.join(source_weights, "key", "left").fillna({"weight": 0.0})
    )

    size = F.col("source_size")
    target = F.col("target")
    sources = (
        sources.withColumn(
            "target", _water_filling_targets(sources, budget, max_epochs)
        )
        .withColumn(
            "whole_epochs", F.coalesce(F.floor(F.try_divide(target, size)), F.lit(0))
        )
        .withColumn("wanted", target - F.col("whole_epochs") * size)
    )
    planned = sources.join(
        _sampling_cutoffs(keyed_docs, sources.where(F.col("wanted") > 0)), "key", "left"
    )
    columns = (
        "key.source",
        "weight",
        "source_size",
        "target",
        "whole_epochs",
        "last_draw",
    )
    return MixturePlan(materialize(planned.select(*columns)), seed)


def allocate_copies(docs: DataFrame, mixture: MixturePlan) -> DataFrame:
    """Add each row's number of `copies` in the mixture, their total size as `taken`, and its `source_size` and `target`.

    Rows whose source is not in the plan get zeros.
    """
    key_col = temp_column_name()
    plan_col = temp_column_name()
    plan_struct = F.struct("source_size", "target", "whole_epochs", "last_draw")
    source_plans = mixture.sources.select(
        _source_join_key().alias(key_col), plan_struct.alias(plan_col)
    )
    joined = join_lookup(
        docs.withColumn(key_col, _source_join_key()), source_plans, [key_col]
    )

    def get_plan_field(name: str) -> Column:
        return F.coalesce(F.col(plan_col)[name], F.lit(0))

    copies = get_plan_field("whole_epochs") + F.when(
        _sample_key(mixture.seed) <= F.col(plan_col)["last_draw"], 1
    ).otherwise(0)
    source_columns = {name: get_plan_field(name) for name in ("source_size", "target")}
    return joined.withColumns(
        {**source_columns, "copies": copies.cast("int"), "taken": copies * _size()}
    ).drop(key_col, plan_col)


def apply_mixture(docs: DataFrame, mixture: MixturePlan) -> DataFrame:
    """Explode the output of `allocate_copies` into one row per copy, with a one-based `epoch` number."""
    sampled = allocate_copies(docs, mixture).where(F.col("copies") > 0)
    return sampled.withColumn("epoch", F.explode(F.sequence(F.lit(1), "copies")))


def _water_filling_targets(
    sources: DataFrame, budget: float | None, max_epochs: int
) -> Column:
    """Compute each source's target as its weight times a common water level, limited to its cap.

    Each pass clamps the sources that have reached their cap and splits the remaining budget among the others.
    A pass at least halves either the excess or the unclamped weight, so few passes are needed.
    """
    cap = F.col("source_size").cast("double") * max_epochs
    weight = F.col("weight")
    level, prev_clamped_count = 0.0, None
    while True:
        is_clamped = weight * level >= cap
        total_size, clamped_count, clamped_size, unclamped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_clamped),
            F.sum(F.when(is_clamped, cap).otherwise(0.0)),
            F.sum(F.when(~is_clamped, weight)),
        ).first()
        if clamped_count == prev_clamped_count or not unclamped_weight:
            return F.least(weight * level, cap)
        level = max(
            level,
            ((total_size if budget is None else budget) - clamped_size)
            / unclamped_weight,
        )
        prev_clamped_count = clamped_count


def _sampling_cutoffs(keyed_docs: DataFrame, sources: DataFrame) -> DataFrame:
    """For each source, find the sample key cutoff at which the cumulative size is closest to `wanted`."""
    binned = join_lookup(
        keyed_docs, sources.select("key", "bins", "wanted"), ["key"], "inner"
    ).withColumn("bin", F.floor(F.col("draw") / 2**_SAMPLE_KEY_BITS * F.col("bins")))
    cutoff_bins = materialize(_find_cumulative_cutoff(binned, "bin").drop("size"))
    candidates = join_lookup(
        binned.drop("wanted"), cutoff_bins, ["key", "bin"], "inner"
    )
    overshoots = F.col("size") > 2 * F.col("wanted")
    return _find_cumulative_cutoff(candidates, "draw").select(
        "key", (F.col("draw") - overshoots.cast("int")).alias("last_draw")
    )


def _find_cumulative_cutoff(df: DataFrame, order_col: str) -> DataFrame:
    """For each source, find the `order_col` value at which the running total reaches `wanted`.

    The result has that value's `size`, and `wanted` reduced by the total of all preceding values.
    """
    totals = df.groupBy("key", "wanted", order_col).agg(F.sum("size").alias("size"))
    preceding_size = F.sum("size").over(
        Window.partitionBy("key").orderBy(order_col)
    ) - F.col("size")
    remaining = totals.withColumn("wanted", F.col("wanted") - preceding_size)
    return remaining.where((F.col("wanted") > 0) & (F.col("wanted") <= F.col("size")))


def _source_join_key() -> Column:
    """Wrap `source` in a struct to make a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source"))


def _size() -> Column:
    return F.greatest(F.col("size").cast("bigint"), F.lit(0))


def _sample_key(seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), F.col("doc_id").cast("bigint"), _size()),
        64 - _SAMPLE_KEY_BITS,
    )
