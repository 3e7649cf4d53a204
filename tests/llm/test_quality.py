import math
import random
import re
from collections import Counter, defaultdict
from statistics import mean, median_high

import pytest
from pyspark.sql import functions as F

from rowtide.llm import quality, queries
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, read_parquet_rows
from tests.support import to_multiset, frame

LABEL_COLUMNS = "doc_id bigint, quality int"
COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def reference_counts(rows):
    for doc_id, text in rows:
        words = re.findall(WORD_PATTERN, text or "")
        lines = [
            line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)
        ]
        trigrams = list(zip(words, words[1:], words[2:]))
        trigram_counts = Counter(trigrams)
        n_repeat_words = len(
            {
                start + offset
                for start, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for offset in range(3)
            }
        )
        n_symbols, n_dup_lines = len(re.findall("[#*$%&|<>]", text or "")), len(
            lines
        ) - len(set(lines))
        base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
        yield doc_id, len(words), sum(
            map(len, words)
        ), n_symbols, n_dup_lines, n_repeat_words, base_failed


@pytest.mark.parametrize(
    ("successes", "trials"), [(0, 0), (0, 90), (3, 90), (40, 900), (60, 900), (90, 90)]
)
def test_binomial_cdf_matches_exact_sum(successes, trials):
    expected = sum(
        math.comb(trials, k) * 0.05**k * 0.95 ** (trials - k)
        for k in range(successes + 1)
    )
    assert quality.binomial_cdf(successes, trials, 0.05) == pytest.approx(expected)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["awkward", "none"])
def test_counts_match_reference_and_only_base_rules_apply_with_too_few_labels(
    spark, rows
):
    signals_df = quality.compute_quality_signals(
        documents(spark, rows).withColumn("lang", F.lit(None).cast("string"))
    )
    labels = frame(
        spark, [(7, 1), (7, 0), (8, None), (None, 1), (10, 0), (10, 0)], LABEL_COLUMNS
    )
    verdicts_df = quality.apply_thresholds(
        signals_df, quality.calibrate(signals_df, labels)
    )
    assert to_multiset(verdicts_df.select(*COUNT_COLUMNS, "kept")) == to_multiset(
        (*counts, not counts[-1]) for counts in reference_counts(rows)
    )


def test_holdout_false_rejection_rate_is_bounded_per_stratum(spark):
    rng, rows, labels = random.Random(0), [], []
    mean_symbols_by_lang = {"plain": 10, None: 10, "marked up": 45}
    for doc_id in range(9_000):
        lang = rng.choices([*mean_symbols_by_lang, "rare"], [6, 2, 2, 0.1])[0]
        is_good = rng.random() < 0.7
        n_symbols = abs(
            round(rng.gauss(mean_symbols_by_lang.get(lang, 10) if is_good else 60, 8))
        )
        rows.append(
            (doc_id, f"{generate_text(doc_id, 60)} {'#' * n_symbols}", lang, is_good)
        )
        labels.append((doc_id, int(is_good)))
    signals_df = quality.compute_quality_signals(
        frame(spark, rows, "doc_id bigint, text string, lang string, good boolean")
    )
    thresholds = quality.calibrate(
        signals_df, frame(spark, labels[:5_000], LABEL_COLUMNS)
    )

    holdout_groups = (
        quality.apply_thresholds(signals_df, thresholds)
        .where("doc_id >= 5000")
        .groupBy("lang", "good")
    )
    pass_rates = {
        (lang, is_good): rate
        for lang, is_good, rate in holdout_groups.agg(
            F.avg(F.col("kept").cast("int"))
        ).collect()
    }
    assert all(pass_rates[lang, True] >= 0.95 for lang in mean_symbols_by_lang)
    assert (
        pass_rates["plain", False] < 0.1
        and pass_rates[None, False] < 0.1
        and pass_rates["rare", False] == 1
    )
    assert all(row.p_value <= 0.05 / 4 for row in thresholds.certified.collect())


def reference_verdicts(rows, labels):
    """Return the IDs of accepted documents, calibrating cutoffs and per-language leniency by brute-force search."""

    def compute_scores(row):
        counts = (row.n_symbols, row.n_capitals, row.n_words)
        dup_line_ratio = row.n_dup_lines / row.n_lines
        repeat_word_ratio = row.n_repeat_words / row.n_words
        return [
            *(count / row.word_chars for count in counts),
            dup_line_ratio,
            repeat_word_ratio,
            1 - row.n_words / row.word_chars,
        ]

    def is_rejected(scores, leniency):
        return any(
            scores[rule] > cutoff * 1.05**leniency for rule, cutoff in cutoffs.items()
        )

    passed_rows = [row for row in rows if not row.base_failed]
    labelled_scores = {
        (row.text_hash, row.lang, labels[row.doc_id]): compute_scores(row)
        for row in passed_rows
        if row.doc_id in labels
    }
    train_samples = [
        (scores, 1 - 2 * label)
        for (text_hash, _, label), scores in labelled_scores.items()
        if text_hash % 3 == 0
    ]
    cutoffs = {}
    holdout_by_lang = defaultdict(list)
    leniencies = {}
    for rule in range(6):
        gains = {
            step: sum(
                gain for scores, gain in train_samples if scores[rule] * 1000 > step
            )
            for step in range(1, 1001)
        }
        if (max_gain := max(gains.values())) > 0:
            cutoffs[rule] = (
                median_high(step for step in gains if gains[step] == max_gain) / 1000
            )
    for (text_hash, lang, label), scores in labelled_scores.items():
        if text_hash % 3 and label:
            holdout_by_lang[lang].append(scores)
    for lang, positives in holdout_by_lang.items():
        for leniency in range(60, -1, -1):
            tail_range = range(
                sum(is_rejected(scores, leniency) for scores in positives) + 1
            )
            if sum(
                math.comb(len(positives), k) * 0.05**k * 0.95 ** (len(positives) - k)
                for k in tail_range
            ) > 0.05 / len(holdout_by_lang):
                break
            leniencies[lang] = leniency
    return {
        row.doc_id
        for row in passed_rows
        if not is_rejected(compute_scores(row), leniencies.get(row.lang, math.inf))
    }


def test_score_equal_to_cutoff_is_kept(spark):
    base_text = " ".join(f"w{i:02}" for i in range(100))
    signals_df = quality.compute_quality_signals(
        documents(
            spark, [(count, f"{base_text} {'#' * count}") for count in (100, 101)]
        )
    )
    certified_df = frame(spark, [('{"lang":"xx"}', 0)], "stratum string, leniency int")
    thresholds = quality.Thresholds(("lang",), {"symbols": 0.25}, certified_df)
    verdicts_df = quality.apply_thresholds(
        signals_df.withColumn("lang", F.lit("xx")), thresholds
    )
    assert to_multiset(verdicts_df.select("doc_id", "kept")) == to_multiset(
        [(100, True), (101, False)]
    )


def test_quality_verdicts_match_reference_and_agree_with_labels(spark, large_data_dir):
    report = queries.quality_verdicts(spark, large_data_dir).collect()
    assert to_multiset(row[:-1] for row in report) == to_multiset(
        reference_counts(read_parquet_rows(large_data_dir))
    )
    assert not any(row.kept and row.base_failed for row in report)

    labels = dict(read_parquet_rows(large_data_dir, "labels", ("doc_id", "quality")))
    passed_rows = [row for row in report if not row.base_failed]
    bad_pass_rate, good_pass_rate = (
        mean(row.kept for row in passed_rows if labels.get(row.doc_id) == label)
        for label in (0, 1)
    )
    assert good_pass_rate > 0.97 and bad_pass_rate < 0.1
    signal_rows = (
        quality.compute_quality_signals(
            queries.read_table(spark, large_data_dir, "documents")
        )
        .drop("text")
        .collect()
    )
    assert {row.doc_id for row in report if row.kept} == reference_verdicts(
        signal_rows, labels
    )
