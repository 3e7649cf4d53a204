"""Quality rules whose cutoffs come with a guarantee on false rejections (Angelopoulos et al., "Learn then Test").

Each rule is a score from 0 to 1, where higher means lower quality. One split of the labelled documents is used
to propose a cutoff for each rule. The rest are held out to test, per stratum, the proposed cutoffs at each
leniency level. Testing starts at the most lenient level and continues while an exact binomial test shows that
the false rejection rate is within the limit. Fixed-sequence testing needs no correction, and the error
probability is split equally across strata (Bonferroni), so the guarantee holds for all strata simultaneously.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.llm.arrays import (
    factorise,
    group_sums,
    group_offsets,
    group_indices,
    concat_ranges,
)
from rowtide.llm.documents import (
    annotate,
    arrow_schema,
    collect_as_arrays,
    record_batch,
    text_bytes,
    temp_column_name,
)
from rowtide.llm.sampling import get_consistent_labels
from rowtide.llm.words import Words, byte_class, byte_class_mask
from rowtide.plans.checkpoints import materialize
from rowtide.plans.joins import join_lookup, join_aggregate

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_REPEAT_NGRAM_SIZE = 3
_COUNTED_BYTE_CLASSES = {
    "word_chars": byte_class(rb"[^\x20\x09-\x0D\x80-\xBF]"),
    "n_symbols": byte_class(rb"[#*$%&|<>]"),
    "n_capitals": byte_class(rb"[A-Z]"),
}
_SIGNAL_COLUMNS = (
    "n_words",
    *_COUNTED_BYTE_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

RULES = {
    "symbols": "n_symbols / word_chars",
    "capitals": "n_capitals / word_chars",
    "duplicate_lines": "n_dup_lines / n_lines",
    "repetition": "n_repeat_words / n_words",
    "short_words": "n_words / word_chars",
    "long_words": "1 - n_words / word_chars",
}

# Cutoffs are multiples of 1 / _CUTOFF_GRID_SIZE.
_CUTOFF_GRID_SIZE = 1000
# One in this many labelled documents goes to the proposal split; the rest are held out.
_PROPOSAL_SPLIT_MODULUS = 3
# Leniency k multiplies every cutoff by this factor to the power of k.
_LENIENCY_FACTOR = 1.05
_MAX_LENIENCY = 60


@dataclass(frozen=True)
class Thresholds:
    """Quality thresholds returned by `calibrate`.

    Attributes:
        cutoffs: The proposed cutoff for each rule that reduces the classification error.
        certified: One row per `stratum` with enough evidence: its `leniency`, the number of good documents
            `held_out`, how many of them were `rejected` at that leniency, and the `p_value` under the null
            hypothesis that the true false rejection rate exceeds the limit.
    """

    strata: tuple[str, ...]
    cutoffs: Mapping[str, float]
    certified: DataFrame


def compute_quality_signals(docs: DataFrame) -> DataFrame:
    """Add `text_hash`, `base_failed`, and the following counts, which are all 0 for null or empty text.

    - `n_words`, `word_chars`: whitespace-separated words, and the code points in them.
    - `n_symbols`, `n_capitals`: characters in #*$%&|<> and in A-Z.
    - `n_lines`, `n_dup_lines`: non-blank lines, and those that duplicate an earlier line.
    - `n_repeat_words`: words covered by a trigram that occurs more than once in the text.

    A text fails the base filter if it has fewer than 50 words, or if more than half of them are repeated.
    """
    signals_df = annotate(
        docs,
        _compute_quality_signals,
        ", ".join(f"{name} bigint" for name in _SIGNAL_COLUMNS),
    )
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )
    return signals_df.withColumns(
        {"text_hash": F.xxhash64(text_bytes()), "base_failed": base_failed}
    )


def calibrate(
    signals_df: DataFrame,
    labels: DataFrame,
    strata: Sequence[str] = ("lang",),
    *,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> Thresholds:
    """Calibrate cutoffs on all documents in `signals_df` whose `quality` label is 1 (good) or 0.

    With probability `confidence`, the false rejection rate among good documents that pass the base filter is at
    most `max_false_rejection` in every stratum. Duplicate texts count once. Null and conflicting labels are
    excluded. Null is treated as its own stratum, and a stratum with too few labels, or none, gets no cutoffs.
    """
    if not (0 < max_false_rejection < 1 and 0 < confidence < 1):
        raise ValueError("the rate and the confidence must lie between 0 and 1")
    rule_cols = [F.expr(formula).alias(name) for name, formula in RULES.items()]
    passed_df = signals_df.where(~F.col("base_failed")).select(
        "doc_id", "text_hash", _stratum(strata), *rule_cols
    )
    labelled_df = join_aggregate(
        passed_df, get_consistent_labels(labels, "quality"), ["doc_id"], "inner"
    )
    labelled_df = materialize(labelled_df.drop("doc_id").distinct())
    is_proposal = F.pmod("text_hash", F.lit(_PROPOSAL_SPLIT_MODULUS)) == 0
    cutoffs = _propose_cutoffs(labelled_df.where(is_proposal))

    min_leniency = _required_leniency(
        {name: F.col(name) for name in RULES}, cutoffs
    ).alias("needs")
    histogram = materialize(
        labelled_df.where(~is_proposal & (F.col("label") > 0))
        .groupBy("stratum", min_leniency)
        .count()
    )
    alpha = (1 - confidence) / max(1, histogram.select("stratum").distinct().count())
    schema = (
        "stratum string, leniency int, held_out bigint, rejected bigint, p_value double"
    )
    pa_schema = arrow_schema(schema)

    def certify(group: pa.Table) -> pa.Table:
        counts = np.bincount(group["needs"], group["count"], _MAX_LENIENCY + 1).astype(
            np.int64
        )
        n_held_out = int(counts.sum())
        result = pa_schema.empty_table()
        for leniency in range(_MAX_LENIENCY, -1, -1):
            n_rejected = int(counts[leniency + 1 :].sum())
            p_value = binomial_cdf(n_rejected, n_held_out, max_false_rejection)
            if p_value > alpha:
                break
            row = (
                group["stratum"][0].as_py(),
                leniency,
                n_held_out,
                n_rejected,
                p_value,
            )
            result = pa.table(record_batch([[value] for value in row], pa_schema))
        return result

    return Thresholds(
        tuple(strata),
        cutoffs,
        materialize(histogram.groupBy("stratum").applyInArrow(certify, schema)),
    )


def apply_thresholds(signals_df: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Add `kept`, which is false if the text fails the base filter or exceeds a cutoff certified for its stratum.

    A score equal to its cutoff is accepted.
    """
    stratum_col = temp_column_name()
    leniency_col = temp_column_name()
    certified_df = thresholds.certified.select(
        F.col("stratum").alias(stratum_col), F.col("leniency").alias(leniency_col)
    )
    joined_df = join_lookup(
        signals_df.withColumn(stratum_col, _stratum(thresholds.strata)),
        certified_df,
        [stratum_col],
    )
    min_leniency = _required_leniency(
        {name: F.expr(formula) for name, formula in RULES.items()}, thresholds.cutoffs
    )
    is_kept = F.when(F.col("base_failed"), False).otherwise(
        F.coalesce(min_leniency <= F.col(leniency_col), F.lit(True))
    )
    return joined_df.withColumn("kept", is_kept).drop(stratum_col, leniency_col)


def binomial_cdf(successes: int, trials: int, rate: float) -> float:
    """Return the exact binomial P(X <= successes). Tail terms are summed until they no longer change the total."""
    if not 0 <= successes < trials:
        return float(successes >= 0)
    if successes > trials * rate:
        return 1 - binomial_cdf(trials - successes - 1, trials, 1 - rate)
    failures = trials - successes
    log_comb = (
        math.lgamma(trials + 1) - math.lgamma(successes + 1) - math.lgamma(failures + 1)
    )
    total = 0.0
    term = math.exp(
        log_comb + successes * math.log(rate) + failures * math.log1p(-rate)
    )
    while total + term > total:
        total += term
        term *= successes / (trials - successes + 1) * (1 - rate) / rate
        successes -= 1
    return total


def _stratum(columns: Sequence[str]) -> Column:
    return F.to_json(F.struct(*columns)).alias("stratum")


def _required_leniency(
    scores: Mapping[str, Column], cutoffs: Mapping[str, float]
) -> Column:
    """Return the minimum leniency at which a document passes every rule, capped at `_MAX_LENIENCY + 1`."""
    max_ratio = F.array_max(
        F.array(
            F.lit(1.0), *(scores[name] / cutoff for name, cutoff in cutoffs.items())
        )
    )
    return F.least(F.ceil(F.log(_LENIENCY_FACTOR, max_ratio)), F.lit(_MAX_LENIENCY + 1))


def _propose_cutoffs(labelled_df: DataFrame) -> dict[str, float]:
    """Return each rule's median error-minimising cutoff, omitting rules that do no better than having no cutoff."""
    bins = F.array(*(F.ceil(F.col(name) * _CUTOFF_GRID_SIZE) for name in RULES))
    scored_df = labelled_df.select(
        F.when(F.col("label") > 0, -1).otherwise(1).alias("gain"), F.posexplode(bins)
    )
    rule_ids, bins, gains = collect_as_arrays(
        scored_df.groupBy("pos", "col").sum("gain")
    )
    cutoffs = {}
    for rule_id, name in enumerate(RULES):
        gain_by_bin = np.bincount(
            bins[rule_ids == rule_id], gains[rule_ids == rule_id], _CUTOFF_GRID_SIZE + 1
        )
        gain_by_cutoff = (gain_by_bin.sum() - np.cumsum(gain_by_bin))[1:]
        if gain_by_cutoff.max() > 0:
            best_bins = np.flatnonzero(gain_by_cutoff == gain_by_cutoff.max()) + 1
            cutoffs[name] = int(best_bins[len(best_bins) // 2]) / _CUTOFF_GRID_SIZE
    return cutoffs


def _compute_quality_signals(texts: list[bytes]) -> list:
    words = Words.split(texts)
    sizes = np.diff(words.text_starts)
    class_counts = [
        group_sums(byte_class_mask(words.data, members)[1:], sizes)
        for members in _COUNTED_BYTE_CLASSES.values()
    ]
    lines = [list(filter(bytes.strip, text.split(b"\n"))) for text in texts]
    dup_line_counts = [len(doc_lines) - len(set(doc_lines)) for doc_lines in lines]
    return [
        words.counts,
        *class_counts,
        list(map(len, lines)),
        dup_line_counts,
        _count_repeated_words(words),
    ]


def _count_repeated_words(words: Words) -> np.ndarray:
    ngram_counts = np.maximum(words.counts - _REPEAT_NGRAM_SIZE + 1, 0)
    ngram_starts = concat_ranges(group_offsets(words.counts)[:-1], ngram_counts)
    (vocabulary, word_ids), ngram_ids = words.numbered(), group_indices(ngram_counts)
    # Extend the n-grams one word at a time, pruning those that no longer repeat within their text.
    for offset in range(_REPEAT_NGRAM_SIZE):
        _, ngram_ids = factorise(
            ngram_ids.astype(np.int64) * len(vocabulary)
            + word_ids[ngram_starts + offset]
        )
        is_duplicate = np.bincount(ngram_ids)[ngram_ids] > 1
        ngram_starts = ngram_starts[is_duplicate]
        ngram_ids = ngram_ids[is_duplicate]
    is_repeated = np.zeros(len(words.starts), bool)
    is_repeated[ngram_starts[:, None] + np.arange(_REPEAT_NGRAM_SIZE)] = True
    return group_sums(is_repeated, words.counts)
