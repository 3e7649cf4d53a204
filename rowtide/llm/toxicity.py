"""Toxicity grading with cumulative-link ordinal regression (McCullagh, 1980) on sparse word features.

The features of a text are its words and word stems. With one weight per feature and ascending thresholds,
P(grade > k) = sigmoid(sum of weights - threshold k). Features are binary and are not normalised by text length,
so padding a text cannot dilute an insult.

Training considers every feature in the examples, with a ridge penalty and an adaptive lasso (Zou, 2006): the weaker a
feature's marginal association with the grade, the higher its L1 penalty. A rare word therefore gets a nonzero weight
if it explains something that other features do not.

The examples are never collected to the driver. Each pass aggregates the likelihood gradient for all features, selects
an active set of those furthest from optimal, and optimises their weights jointly, warm-starting from the previous pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm import ordinal_fit
from rowtide.llm.arrays import (
    to_list_array,
    distinct_in_groups,
    factorise,
    group_sums,
    index_in,
)
from rowtide.llm.documents import annotate, collect_as_arrays, flat_map_texts
from rowtide.llm.sampling import get_consistent_labels, sample_texts
from rowtide.llm.words import ALPHANUMERIC, Words

MAX_EXAMPLES = 50_000
MAX_PASSES = 40

_STEM_BYTES = (4, 6)
# Size of the active set, which bounds the data collected per step. It does not limit the size of the model.
_FEATURES_PER_PASS = 512
# Training stops after the first pass that reduces the penalised loss by less than this fraction.
_MIN_IMPROVEMENT = 2e-3
# One in this many examples is held out to select the lasso strength.
_HOLDOUT_MODULUS = 4


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model: hashed `features` with their `weights`, sorted `grades`, and the `thresholds` between grades."""

    features: np.ndarray
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Return the probability of each grade, with one row per text."""
        feature_indices, counts = _find_feature_indices(texts, self.features)
        return -np.diff(
            _exceedance_probabilities(
                group_sums(self.weights[feature_indices], counts), self.thresholds
            )
        )


def train(
    docs: DataFrame,
    labels: DataFrame,
    grade: str = "toxic",
    *,
    max_examples: int = MAX_EXAMPLES,
    max_passes: int = MAX_PASSES,
    penalty: float = 0.02,
    lassos: Sequence[float] = (5,),
) -> OrdinalModel:
    """Fit a model to the integer column `grade` of `labels`, where 0 is harmless and higher is more toxic.

    Uses at most `max_examples` labelled documents and `max_passes` passes. `penalty` is the ridge (L2) strength. A
    feature's L1 penalty is the lasso strength divided by the absolute z-score of its texts' mean grade against the
    overall mean. Given several `lassos`, the one with the lowest loss on a 25% holdout set is selected. Noisy labels
    need stronger regularisation, so pass (5, 20, 80) for those.

    Examples are deduplicated, and null or conflicting labels are dropped. If the labels contain a single grade, the
    model always predicts it; if there are no labels, it predicts 0.
    """
    if not lassos or min(lassos) < 0 or penalty <= 0:
        raise ValueError(
            "the fit needs a positive penalty, and at least one lasso strength, none of them negative"
        )
    examples = sample_texts(docs, get_consistent_labels(labels, grade), max_examples)
    lasso, model = lassos[0], None
    if len(lassos) > 1:
        is_holdout = F.pmod(F.xxhash64("text"), F.lit(_HOLDOUT_MODULUS)) == 0
        models_by_lasso = {}
        for lasso in sorted(lassos, reverse=True):
            model = models_by_lasso[lasso] = _fit(
                examples.where(~is_holdout), model, lasso, penalty, max_passes
            )
        lasso, model = min(
            models_by_lasso.items(),
            key=lambda trial: _loss(examples.where(is_holdout), trial[1]),
        )
    return _fit(examples, model, lasso, penalty, max_passes)


def score_toxicity(
    docs: DataFrame,
    model: OrdinalModel,
    *,
    toxic_from: int = 1,
    min_probability: float = 0.3,
) -> DataFrame:
    """Add the columns `severity` (expected grade), `grade` (median grade) and `toxic`.

    A text is toxic if P(grade >= `toxic_from`) is at least `min_probability`. The default treats a false negative
    as about twice as costly as a false positive. A null or empty text is scored like any other text with no known
    features. If two grades tie for the median, the lower one is used.
    """

    def score_texts(texts: list[bytes]) -> list:
        probabilities = model.probabilities(texts)
        median = model.grades[np.argmax(probabilities.cumsum(axis=1) >= 0.5, axis=1)]
        return [
            probabilities @ model.grades,
            median,
            probabilities @ (model.grades >= toxic_from) >= min_probability,
        ]

    return annotate(docs, score_texts, "severity double, grade int, toxic boolean")


def _extract_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of every word and its stems, and the number of hashes per text."""
    words = Words.split(texts, ALPHANUMERIC, lower=True)
    hash_arrays = [
        words.hashes(),
        *(
            words.hashes(stem_bytes) + np.uint64(stem_bytes)
            for stem_bytes in _STEM_BYTES
        ),
    ]
    return (
        np.stack(hash_arrays, axis=1).ravel().view(np.int64),
        len(hash_arrays) * words.counts,
    )


def _find_feature_indices(
    texts: list[bytes], features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct indices into `features` that occur in each text, and their count per text."""
    hashes, counts = _extract_features(texts)
    indices = index_in(hashes, features)
    return distinct_in_groups(indices[indices >= 0], group_sums(indices >= 0, counts))


def _fit(
    examples: DataFrame,
    start: OrdinalModel | None,
    lasso: float,
    ridge: float,
    max_passes: int,
) -> OrdinalModel:
    grades, grade_counts = collect_as_arrays(
        examples.groupBy("label").count().orderBy("label")
    )
    features = np.zeros(0, np.int64)
    weights = np.zeros(0)
    model = start
    if len(grades) < 2:
        return OrdinalModel(
            features, weights, grades if len(grades) else np.zeros(1, int), np.zeros(0)
        )
    if start is None or not np.array_equal(start.grades, grades):
        model = OrdinalModel(
            features, weights, grades, _compute_prior_thresholds(grade_counts)
        )

    for _ in range(max_passes):
        active_features, weights, l1_penalties = _select_active_features(
            examples, model, grade_counts, lasso, ridge
        )
        is_frozen = ~np.isin(model.features, active_features)
        features = np.append(active_features, model.features[is_frozen])
        frozen_weights = model.weights[is_frozen]
        input_df = _build_fit_input(examples, grades, features, frozen_weights)
        result = ordinal_fit.fit_ordinal_regression(
            input_df, grade_counts, weights, model.thresholds, l1_penalties, ridge
        )
        weights = np.append(result.weights, frozen_weights)
        model = OrdinalModel(
            features[weights != 0], weights[weights != 0], grades, result.thresholds
        )
        if result.gain < _MIN_IMPROVEMENT:
            break
    return model


def _loss(examples: DataFrame, model: OrdinalModel) -> float:
    """Return the negative log-likelihood of the examples, ignoring those whose grade is not in the model."""

    def compute_batch_loss(texts: list[bytes], labels: pa.Array) -> list:
        likelihoods = model.probabilities(texts)[
            labels.to_numpy()[:, None] == model.grades
        ]
        return [[-np.log(np.maximum(likelihoods, np.finfo(float).eps)).sum()]]

    return (
        flat_map_texts(examples, compute_batch_loss, "loss double", F.col("label"))
        .agg(F.sum("loss"))
        .first()[0]
        or 0.0
    )


def _build_fit_input(
    examples: DataFrame,
    grades: np.ndarray,
    features: np.ndarray,
    frozen_weights: np.ndarray,
) -> DataFrame:
    """Convert the examples to `ordinal_fit` input. The trailing features keep their `frozen_weights` and form the offset."""
    num_active = len(features) - len(frozen_weights)
    offset_weights = np.append(
        np.zeros(len(features) - len(frozen_weights)), frozen_weights
    )

    def encode_examples(texts: list[bytes], labels: pa.Array) -> list:
        feature_indices, counts = _find_feature_indices(texts, features)
        active_indices = to_list_array(
            feature_indices[feature_indices < num_active],
            group_sums(feature_indices < num_active, counts),
        )
        return [
            np.searchsorted(grades, labels.to_numpy()),
            active_indices,
            group_sums(offset_weights[feature_indices], counts),
        ]

    return flat_map_texts(
        examples,
        encode_examples,
        "rank int, present array<int>, offset double",
        F.col("label"),
    )


def _select_active_features(
    examples: DataFrame,
    model: OrdinalModel,
    grade_counts: np.ndarray,
    lasso: float,
    ridge: float,
) -> list[np.ndarray]:
    """Return the features to optimise next, with their current weights and L1 penalties.

    Candidates have a nonzero weight or a gradient that exceeds their L1 penalty. Those with the largest optimality
    violation, scaled by document frequency, are selected. `grade_counts` is the number of examples per grade.
    """
    mean = float(np.average(model.grades, weights=grade_counts))
    variance = float(np.average((model.grades - mean) ** 2, weights=grade_counts))

    def compute_feature_stats(texts: list[bytes], labels: pa.Array) -> list:
        features, counts = distinct_in_groups(*_extract_features(texts))
        unique_features, codes = factorise(features)
        weights = np.append(model.weights, 0)[index_in(unique_features, model.features)]
        grades = labels.to_numpy()
        exceedance = _exceedance_probabilities(
            group_sums(weights[codes], counts), model.thresholds
        )
        row_indices = np.arange(len(texts))
        grade_indices = np.searchsorted(model.grades, grades)
        gradients = (
            exceedance[row_indices, grade_indices]
            + exceedance[row_indices, grade_indices + 1]
            - 1
        )
        sums = (
            np.bincount(codes, np.repeat(values, counts))
            for values in (grades, gradients)
        )
        return [unique_features, weights, np.bincount(codes), *sums]

    schema = "feature bigint, weight double, texts bigint, total double, slope double"
    stats_df = flat_map_texts(
        examples, compute_feature_stats, schema, F.col("label"), chunk_bytes=2**22
    )
    doc_freq = F.sum("texts")
    weight = F.max("weight")
    gradient = F.sum("slope")
    z_score = F.greatest(
        F.abs(F.sum("total") - mean * doc_freq) / F.sqrt(variance * doc_freq),
        F.lit(1e-6),
    )
    l1_penalty = lasso / z_score
    violation = F.when(
        weight != 0, F.abs(gradient + ridge * weight + l1_penalty * F.signum(weight))
    )
    violation = violation.when(
        F.abs(gradient) > l1_penalty, F.abs(gradient) - l1_penalty
    )
    # Round so that floating-point summation order does not break ties between features.
    scaled_violation = F.round(violation / F.sqrt(doc_freq), 9).alias("steepness")
    candidates_df = (
        stats_df.groupBy("feature")
        .agg(weight.alias("weight"), l1_penalty.alias("cost"), scaled_violation)
        .dropna()
    )
    return collect_as_arrays(
        candidates_df.orderBy(F.desc("steepness"), "feature").limit(_FEATURES_PER_PASS)
    )[:3]


def _compute_prior_thresholds(grade_counts: np.ndarray) -> np.ndarray:
    """Return the optimal thresholds of an intercept-only model, given the number of examples per grade."""
    cdf = np.cumsum(grade_counts)[:-1] / grade_counts.sum()
    return np.log(cdf / (1 - cdf))


def _exceedance_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return one row per score with the probability of exceeding each threshold, padded with a leading 1 and trailing 0."""
    return 0.5 + 0.5 * np.tanh(
        (scores[:, None] - np.concatenate([[-np.inf], thresholds, [np.inf]])) / 2
    )
