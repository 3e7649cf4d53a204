"""Cumulative-link ordinal regression by proximal Newton (Lee, Sun and Saunders, 2014), with the loss aggregated in Spark.

The probability of a grade has three factors: the probability of exceeding its lower threshold, the probability of not
exceeding its upper threshold, and a term that depends only on the gap between them. Each example therefore reduces to
at most two logistic trials, which stay on the executors, while the gap terms need only the example count per grade.
Each step collects only the loss, gradient and Hessian, whose size depends on the number of parameters, not examples.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.arrays import factorise, flatten_lists, list_sizes, group_indices
from rowtide.llm.documents import arrow_schema, record_batch
from rowtide.plans.checkpoints import materialize

# Stop when the predicted decrease falls below this fraction of the penalised loss.
_TOLERANCE = 1e-6
_MAX_STEPS = 50
# The loss is evaluated at all of these step sizes in a single pass.
_LINE_SEARCH_STEP_SIZES = 0.5 ** np.arange(12)
_BLOCK_ROWS = 256
_LASSO_ITERATIONS = 1_000
# Each task emits its partial sums as this many packed stripes, which are reduced independently.
_STRIPE_COUNT = 8
_STRIPES_SCHEMA = "stripe int, values binary"


class FitResult(NamedTuple):
    """The fitted parameters and the relative reduction in penalised loss."""

    weights: np.ndarray
    thresholds: np.ndarray
    gain: float


def fit_ordinal_regression(
    examples: DataFrame,
    rank_counts: np.ndarray,
    weights: np.ndarray,
    thresholds: np.ndarray,
    l1_penalties: np.ndarray,
    l2_penalty: float,
) -> FitResult:
    """Maximise the log-likelihood under L2 and per-weight L1 penalties, starting from the given parameters.

    Each example has the zero-based `rank` of its grade, the indices of the features `present` in it, and an `offset`
    that is added to the sum of their weights. `rank_counts` holds the number of examples per rank.
    """
    objective = _Objective(
        _build_binary_trials(examples, len(weights), len(thresholds)),
        rank_counts,
        l1_penalties,
        l2_penalty,
    )
    initial = current = objective.expand(np.concatenate([weights, -thresholds])[None])
    for _ in range(_MAX_STEPS):
        step, predicted_decrease = _lasso_step(
            current, np.append(l1_penalties, np.zeros_like(thresholds))
        )
        if predicted_decrease <= _TOLERANCE * current.loss:
            break
        points = current.point + _LINE_SEARCH_STEP_SIZES[:, None] * step
        candidate = objective.expand(points)
        if candidate.losses.min() >= current.loss:
            break
        accept_full_step = (
            current.loss - candidate.loss >= (current.loss - candidate.losses.min()) / 2
        )
        current = (
            candidate
            if accept_full_step
            else objective.expand(points[[candidate.losses.argmin()]])
        )
    return FitResult(
        current.point[: len(weights)],
        -current.point[len(weights) :],
        1 - current.loss / initial.loss,
    )


class _QuadraticApproximation(NamedTuple):
    """The penalised `losses` at several points, with the gradient and Hessian (excluding L1) at the first `point`."""

    point: np.ndarray
    losses: np.ndarray
    slope: np.ndarray
    curvature: np.ndarray

    @property
    def loss(self) -> float:
        return self.losses[0]


@dataclass(frozen=True)
class _Objective:
    """The penalised loss as a function of a parameter vector: the weights followed by the negated thresholds."""

    trials: DataFrame
    totals: np.ndarray
    costs: np.ndarray
    ridge: float

    def expand(self, points: np.ndarray) -> _QuadraticApproximation:
        """Compute the loss at each point and the derivatives at the first. Non-increasing thresholds give infinite loss."""
        losses, gradient, hessian = _compute_loss_and_derivatives(self.trials, points)
        width = len(self.costs)
        n_params = points.shape[1]
        interior_counts = self.totals[1:-1]
        l2_penalties = self.ridge * (np.arange(n_params) < width)
        gap_matrix = -np.diff(np.eye(n_params)[:, width:])
        gaps = points @ gap_matrix
        is_ordered = (gaps > 0).all(axis=1)
        gaps = np.where(gaps > 0, gaps, 1)
        penalties = (
            np.abs(points[:, :width]) @ self.costs + points**2 @ l2_penalties / 2
        )
        gap_grads = np.exp(-gaps[0]) / -np.expm1(-gaps[0])
        return _QuadraticApproximation(
            points[0],
            np.where(
                is_ordered,
                losses + penalties - np.log(-np.expm1(-gaps)) @ interior_counts,
                np.inf,
            ),
            gradient
            + l2_penalties * points[0]
            - gap_matrix @ (interior_counts * gap_grads),
            hessian
            + np.diag(l2_penalties)
            + (gap_matrix * interior_counts * gap_grads * (1 + gap_grads))
            @ gap_matrix.T,
        )


def _build_binary_trials(
    examples: DataFrame, width: int, threshold_count: int
) -> DataFrame:
    """Materialize the `count` of each distinct trial. Its threshold is appended to `present`; `sign` is 1 if exceeded."""
    signed_examples = examples.withColumn("sign", F.explode(F.lit([1, -1])))
    threshold = F.when(F.col("sign") == 1, F.col("rank") - 1).otherwise(F.col("rank"))
    trials = signed_examples.where(threshold.between(0, threshold_count - 1))
    present = F.array_append("present", width + threshold).alias("present")
    return materialize(trials.groupBy(present, "offset", "sign").count())


def _compute_loss_and_derivatives(
    trials: DataFrame, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the logistic loss at each point, and its gradient and Hessian at the first, in one pass over the trials."""
    (n_points, n_params), schema = points.shape, arrow_schema(_STRIPES_SCHEMA)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        losses = np.zeros(n_points)
        gradient = np.zeros(n_params)
        hessian = np.zeros((n_params, n_params))
        for block in (
            batch.slice(start, _BLOCK_ROWS)
            for batch in batches
            for start in range(0, len(batch), _BLOCK_ROWS)
        ):
            active, codes = factorise(flatten_lists(block["present"]))
            features = np.zeros((len(active), len(block)))
            features[codes, group_indices(list_sizes(block["present"]))] = 1
            offsets, signs, counts = (
                block[name].to_numpy() for name in ("offset", "sign", "count")
            )
            log_losses = np.logaddexp(
                0, -signs * (offsets + points[:, active] @ features)
            )
            error_probs = -np.expm1(-log_losses[0])
            losses += log_losses @ counts
            gradient[active] -= features @ (counts * signs * error_probs)
            hessian[np.ix_(active, active)] += (
                features * (counts * error_probs * (1 - error_probs))
            ) @ features.T
        stripes = np.array_split(
            np.concatenate([losses, gradient, hessian[np.triu_indices(n_params)]]),
            _STRIPE_COUNT,
        )
        yield record_batch(
            [np.arange(_STRIPE_COUNT), [stripe.tobytes() for stripe in stripes]], schema
        )

    def sum_stripes(stripes: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(values.as_py()) for values in stripes["values"])
        return pa.table(
            record_batch([[stripes["stripe"][0].as_py()], [total.tobytes()]], schema)
        )

    totals = (
        trials.mapInArrow(aggregate_partition, _STRIPES_SCHEMA)
        .groupBy("stripe")
        .applyInArrow(sum_stripes, _STRIPES_SCHEMA)
        .toArrow()
    )
    sums = np.frombuffer(b"".join(totals.sort_by("stripe")["values"].to_pylist()))
    upper_hessian = np.zeros((n_params, n_params))
    losses, gradient, upper_hessian[np.triu_indices(n_params)] = np.split(
        sums, [n_points, n_points + n_params]
    )
    return losses, gradient, upper_hessian + np.triu(upper_hessian, 1).T


def _lasso_step(
    approx: _QuadraticApproximation, l1_penalties: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the step that minimises the quadratic approximation plus the L1 penalty, and its predicted loss decrease.

    Uses FISTA (Beck and Teboulle, 2009) with adaptive restart: momentum is reset when it points uphill.
    """
    step_sizes = 1 / np.maximum(
        np.abs(approx.curvature).sum(axis=1), np.finfo(np.float32).eps
    )
    point = approx.point
    lookahead = approx.point
    momentum_steps = 0
    for _ in range(_LASSO_ITERATIONS):
        next_point = lookahead - step_sizes * (
            approx.slope + approx.curvature @ (lookahead - approx.point)
        )
        next_point -= np.clip(
            next_point, -step_sizes * l1_penalties, step_sizes * l1_penalties
        )
        momentum_steps = (
            0
            if (lookahead - next_point) / step_sizes @ (next_point - point) > 0
            else momentum_steps + 1
        )
        point, lookahead = next_point, next_point + momentum_steps / (
            momentum_steps + 3
        ) * (next_point - point)
    step = point - approx.point
    l1_decrease = l1_penalties @ (np.abs(approx.point) - np.abs(point))
    return step, l1_decrease - step @ (approx.slope + approx.curvature @ step / 2)
