import math
import random
import re
from functools import cache
from statistics import mean

import numpy as np
import pytest

from rowtide.llm import ordinal_fit, queries, toxicity
from rowtide.llm.sampling import get_consistent_labels, sample_texts
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    to_lowercase_bytes,
    generate_text,
    read_parquet_rows,
)
from tests.support import frame

LABEL_COLUMNS = "doc_id bigint, toxic int"
# Synthetic insult tokens and the weight each adds to a text's severity.
INSULTS = {"grx": 2.0, "zlk": 4.0, "wqp": 7.0}
THRESHOLDS = [3.0, 5.5, 8.0]


def test_fit_recovers_shared_weights_and_ordered_thresholds(spark):
    rng, rows, labels = random.Random(0), [], []
    for doc_id in range(100, 6_000):
        doc_insults = [insult for insult in INSULTS if rng.random() < 0.3]
        quantile = rng.random()
        severity = sum(map(INSULTS.get, doc_insults)) + np.log(
            quantile / (1 - quantile)
        )
        rows.append((doc_id, " ".join([generate_text(doc_id, 6), *doc_insults])))
        labels.append((doc_id, int(np.searchsorted(THRESHOLDS, severity))))
    model = toxicity.train(
        documents(spark, rows + EDGE_CASE_ROWS),
        frame(spark, [*labels, (1, 0), (8, 0)], LABEL_COLUMNS),
    )
    assert model.thresholds == pytest.approx(THRESHOLDS, abs=0.4)

    test_rows = [
        (20, "ba"),
        (21, "ba ZLK!"),
        (22, "wqp"),
        (23, "zlk wqp " + generate_text(0, 5_000)),
    ]
    scored_rows = toxicity.score_toxicity(
        documents(spark, test_rows + EDGE_CASE_ROWS), model
    ).collect()
    by_id = {row.doc_id: row for row in scored_rows}
    assert len(scored_rows) == len(test_rows + EDGE_CASE_ROWS)
    assert [by_id[doc_id].grade for doc_id, _ in test_rows] == [0, 1, 2, 3]
    assert by_id[22].severity == pytest.approx(
        sum(1 / (1 + np.exp(threshold - 7)) for threshold in THRESHOLDS), abs=0.1
    )
    assert {row.doc_id for row in scored_rows if row.toxic} == {21, 22, 23}


@pytest.mark.parametrize("per_pass", [4_096, 4], ids=["all at once", "a few at a time"])
def test_learns_rare_insults_from_balanced_labels(spark, monkeypatch, per_pass):
    monkeypatch.setattr(toxicity, "_FEATURES_PER_PASS", per_pass, raising=False)
    insult_per_doc = ["grx"] * 84 + ["zlk"] * 8 + ["wqp"] * 8 + [""] * 100
    rows = [
        (doc_id, f"{generate_text(doc_id, 20)} {insult}")
        for doc_id, insult in enumerate(insult_per_doc)
    ]
    labels = [
        (doc_id, int(bool(insult))) for doc_id, insult in enumerate(insult_per_doc)
    ]
    model = toxicity.train(documents(spark, rows), frame(spark, labels, LABEL_COLUMNS))
    test_rows = [
        (doc_id, f"{generate_text(900, 20)} {insult}")
        for doc_id, insult in enumerate(["", *INSULTS])
    ]
    assert {
        row.doc_id
        for row in toxicity.score_toxicity(documents(spark, test_rows), model).collect()
        if row.toxic
    } == {1, 2, 3}


def test_fit_minimizes_reference_loss_along_each_coordinate(spark):
    rng = random.Random(3)
    l1_penalties = np.array([0.5, 0.5, 2.0, 40.0])
    examples = []
    for _ in range(600):
        active_features, offset = [
            index for index in range(4) if rng.random() < 0.4
        ], rng.choice([0.0, 0.7])
        severity = (
            offset
            + sum((2, -1, 3, 0)[index] for index in active_features)
            + rng.gauss(0, 1.5)
        )
        examples.append(
            (int(np.searchsorted([0.5, 2, 4], severity)), active_features, offset)
        )

    def loss(parameters):
        weights = parameters[:4]
        thresholds = [-50, *parameters[4:], 50]
        total = l1_penalties @ np.abs(weights) + 0.05 * weights @ weights
        for rank, active_features, offset in examples:
            lower, upper = (
                1 / (1 + math.exp(threshold - offset - sum(weights[active_features])))
                for threshold in thresholds[rank : rank + 2]
            )
            total -= math.log(lower - upper)
        return total

    examples_df = frame(spark, examples, "rank int, present array<int>, offset double")
    rank_counts = np.bincount([rank for rank, _, _ in examples])
    fit = ordinal_fit.fit_ordinal_regression(
        examples_df,
        rank_counts,
        np.array([-6.0, 6, 0, 5]),
        np.array([-3.0, 6, 6.1]),
        l1_penalties,
        0.1,
    )
    optimum = np.append(fit.weights, fit.thresholds)
    assert fit.weights[3] == 0 and all(
        loss(optimum) < loss(optimum + delta)
        for delta in np.kron([[0.02], [-0.02]], np.eye(7))
    )


def test_fit_collects_bounded_data_to_driver(spark, monkeypatch):
    examples_df = spark.range(20_000).selectExpr(
        "int(id % 2) AS rank", "array(int(id % 3)) AS present", "id / 1e4 AS offset"
    )
    collected = []
    to_arrow = type(examples_df).toArrow
    monkeypatch.setattr(
        type(examples_df),
        "toArrow",
        lambda self: collected.append(to_arrow(self)) or collected[-1],
    )
    ordinal_fit.fit_ordinal_regression(
        examples_df,
        np.array([10_000, 10_000]),
        np.zeros(3),
        np.zeros(1),
        np.ones(3),
        0.1,
    )
    assert collected and all(len(sums) < 40 and sums.nbytes < 500 for sums in collected)


def test_holdout_selects_stronger_lasso_for_noisy_labels(spark):
    rng = random.Random(5)
    rows = [
        (doc_id, f"{generate_text(doc_id, 20)} {'grx' * (doc_id % 4 == 0)}")
        for doc_id in range(1_200)
    ]
    labels = [
        (doc_id, int((doc_id % 4 == 0) != (rng.random() < 0.1))) for doc_id, _ in rows
    ]
    model = toxicity.train(
        documents(spark, rows), frame(spark, labels, LABEL_COLUMNS), lassos=(4, 40)
    )
    clean_texts, toxic_texts = (
        [f"{generate_text(n, 20)} {word}".encode() for n in range(2_000, 2_500)]
        for word in ("", "grx")
    )
    assert len(model.features) <= 3
    assert (
        model.probabilities(clean_texts)[:, 1].max()
        < 0.3
        < model.probabilities(toxic_texts)[:, 1].min()
    )


@pytest.mark.parametrize(
    ("labels", "grade"), [([], 0), ([(4, 2), (5, None), (None, 0), (7, 0), (7, 1)], 2)]
)
def test_prediction_is_constant_with_fewer_than_two_grades(spark, labels, grade):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    model = toxicity.train(docs_df, frame(spark, labels, LABEL_COLUMNS))
    assert {
        (row.severity, row.grade)
        for row in toxicity.score_toxicity(docs_df, model).collect()
    } == {(grade, grade)}
    assert not toxicity.score_toxicity(documents(spark, []), model).collect()


def test_sample_size_is_bounded_with_duplicate_ids(spark):
    docs_df = documents(spark, [(i % 20, generate_text(i, 5)) for i in range(100)])
    labels_df = get_consistent_labels(
        frame(spark, [(i % 20, 1) for i in range(40)], LABEL_COLUMNS), "toxic"
    )
    assert sample_texts(docs_df, labels_df, 7).count() == 7


def test_classifies_held_out_documents_correctly(spark, large_data_dir):
    docs_df, labels_df = (
        queries.read_table(spark, large_data_dir, name)
        for name in ("documents", "labels")
    )
    model = toxicity.train(docs_df, labels_df.where("doc_id % 4 > 0"))
    holdout_df = docs_df.join(
        labels_df.where("doc_id % 4 = 0").withColumnRenamed("toxic", "truth"), "doc_id"
    )
    scored_rows = (
        toxicity.score_toxicity(holdout_df, model).select("truth", "toxic").collect()
    )
    false_positive_rate, recall = (
        mean(row.toxic for row in scored_rows if row.truth == truth) for truth in (0, 1)
    )
    # Some insults occur only a few times among these 3,000 labels, which limits the achievable recall.
    assert recall > 0.85 and false_positive_rate < 0.005


def test_median_tie_resolves_to_lower_grade(spark):
    tied_model = toxicity.OrdinalModel(
        np.zeros(0, np.int64), np.zeros(0), np.array([0, 2]), np.zeros(1)
    )
    assert toxicity.score_toxicity(documents(spark, [(1, "ba")]), tied_model).select(
        "severity", "grade"
    ).first() == (1, 0)


@cache
def features_of(word):
    return toxicity._extract_features([word])[0].tolist()


def test_corpus_report_matches_reference_scores_and_mean_label(spark, data_dir):
    model = toxicity.train(
        *(queries.read_table(spark, data_dir, name) for name in ("documents", "labels"))
    )
    weights, (threshold,), expected = (
        dict(zip(model.features.tolist(), model.weights)),
        model.thresholds,
        {},
    )
    for doc_id, text in read_parquet_rows(data_dir):
        active_features = set().union(
            *map(
                features_of,
                re.findall(rb"[0-9a-z\x80-\xff]+", to_lowercase_bytes(text)),
            )
        )
        expected[doc_id] = 1 / (
            1
            + math.exp(
                threshold - sum(weights.get(feature, 0) for feature in active_features)
            )
        )
    report = (
        queries.toxicity_grades(spark, data_dir).select("doc_id", "severity").collect()
    )
    assert len(report) == len(expected) and dict(report) == pytest.approx(expected)

    # At the maximum likelihood estimate, the mean severity of the examples equals their mean grade.
    texts = dict(read_parquet_rows(data_dir))
    examples = {
        (texts[i], grade): expected[i]
        for i, grade in read_parquet_rows(data_dir, "labels", ("doc_id", "toxic"))
    }
    assert mean(examples.values()) == pytest.approx(
        mean(grade for _, grade in examples), abs=0.002
    )
