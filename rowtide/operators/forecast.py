"""Forecast from history how long a row's counter will take to get from a milestone value to a target value.

Each key has its own pace, estimated from its steps before the milestone. The model therefore has one parameter:
the ratio of remaining time to that pace. It is fitted as a median, so that stalled keys do not skew it,
and on integers, so that results are exactly reproducible.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.instants import Instant, literal, seconds_between
from rowtide.operators.aggregates import summarize_distribution
from rowtide.operators.scans import is_visible, get_stored_rows
from rowtide.plans.checkpoints import materialize
from rowtide.plans.joins import join_aggregate
from rowtide.table import VersionedTable

_RATIO_SCALE = 1_000


@dataclass(frozen=True)
class PaceModel:
    """Predicts remaining time as a multiple of a key's pace, falling back to the median time if the pace is unknown."""

    pace_multiple: float | None
    typical_seconds: float | None

    @classmethod
    def fit(cls, finished: DataFrame) -> PaceModel:
        """Fit the model on finished rows from `compute_progress`. With no training rows, it predicts null."""
        ratio = F.floor(F.col("actual_seconds") * _RATIO_SCALE / F.col("pace"))
        examples = finished.select(ratio.alias("ratio"), "actual_seconds").unpivot(
            [], None, "measure", "value"
        )
        medians = dict(
            summarize_distribution(examples.dropna(), ["measure"], "value")
            .select("measure", "median")
            .collect()
        )
        return cls(
            medians["ratio"] / _RATIO_SCALE if "ratio" in medians else None,
            medians.get("actual_seconds"),
        )

    def predict(self) -> Column:
        pace_estimate = F.col("pace") * F.lit(self.pace_multiple).cast("double")
        return F.coalesce(pace_estimate, F.lit(self.typical_seconds).cast("double"))


def compute_progress(
    table: VersionedTable, counter: str, milestone: int, target: int
) -> DataFrame:
    """For each key that reached `milestone`, return when it first did, its `pace` until then, and when it reached `target`.

    The pace is the mean step duration, excluding the longest step, which is often a pause. Time spent at
    counter value 0 is waiting time and does not count as a step.
    """
    spec, keys = table.spec, list(table.spec.keys)
    start = F.col(spec.start)
    end = F.col(spec.end)
    value = F.col(counter)
    rows = get_stored_rows(table)
    milestone_times = (
        rows.where(value == milestone)
        .groupBy(*keys)
        .agg(F.min(start).alias("marked_at"))
    )
    relevant = join_aggregate(
        rows.where(value.between(1, milestone) | (value == target)),
        milestone_times,
        keys,
        "inner",
    )

    step_seconds = F.when(
        is_visible(spec) & (value < milestone) & (end <= F.col("marked_at")),
        seconds_between(start, end),
    )
    summary = relevant.groupBy(*keys, "marked_at").agg(
        F.nullif(
            F.try_divide(
                F.sum(step_seconds) - F.max(step_seconds), F.count(step_seconds) - 1
            ),
            F.lit(0.0),
        ).alias("pace"),
        F.min(F.when((value == target) & (start >= F.col("marked_at")), start)).alias(
            "finished_at"
        ),
    )
    return summary.withColumn(
        "actual_seconds", seconds_between("marked_at", "finished_at")
    )


def forecast_remaining(
    table: VersionedTable,
    counter: str,
    milestone: int,
    target: int,
    split_time: Instant,
) -> DataFrame:
    """Train on keys that finished before `split_time`, and predict for keys that reach `milestone` at or after it."""
    progress = materialize(compute_progress(table, counter, milestone, target))
    model = PaceModel.fit(progress.where(F.col("finished_at") < literal(split_time)))
    return progress.where(F.col("marked_at") >= literal(split_time)).select(
        *table.spec.keys,
        "marked_at",
        "actual_seconds",
        model.predict().alias("predicted_seconds"),
    )
