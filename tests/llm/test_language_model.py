import math
from collections import Counter, defaultdict
from functools import cache
from statistics import mean
from zlib import crc32

import pytest

from rowtide.llm import language_model, queries
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    to_lowercase_bytes,
    generate_text,
    read_parquet_rows,
)


def count_context_bits(text, depth):
    padded = b"\xff" * depth + to_lowercase_bytes(text) + b"\xff"
    for ngram, count in Counter(
        padded[start : start + depth + 1] for start in range(len(padded) - depth)
    ).items():
        bits = f"{ngram[-1]:08b}"
        yield from (
            (bits[:index], ngram[:-1][::-1], int(bits[index]), count)
            for index in range(8)
        )


def reference_scorer(train_texts, depth):
    """Build a scorer directly from the definition of context tree weighting.

    A bit's probability is the ratio of the root's weighted probability with and without that bit.
    """
    counts = defaultdict(lambda: [0, 0])
    children = defaultdict(set)
    for text in train_texts:
        for tree, context, bit, count in count_context_bits(text, depth):
            for size in range(depth + 1):
                counts[tree, context[:size]][bit] += count
                children[tree, context[:size]].add(context[: size + 1])

    def log_kt_estimate(zeros, ones):
        return (
            math.lgamma(zeros + 0.5)
            + math.lgamma(ones + 0.5)
            - math.lgamma(zeros + ones + 1)
            - math.log(math.pi)
        )

    @cache
    def log_weighted_prob(tree, node, context=None, bit=None):
        node_log_prob = log_kt_estimate(
            *(count + (value == bit) for value, count in enumerate(counts[tree, node]))
        )
        if len(node) == depth:
            return node_log_prob
        on_path = set() if context is None else {context[: len(node) + 1]}
        children_log_prob = sum(
            log_weighted_prob(tree, child) for child in children[tree, node] - on_path
        )
        children_log_prob += sum(
            log_weighted_prob(tree, child, context, bit) for child in on_path
        )
        return (
            max(node_log_prob, children_log_prob)
            + math.log1p(math.exp(-abs(node_log_prob - children_log_prob)))
            - math.log(2)
        )

    return lambda text: sum(
        count
        * (log_weighted_prob(tree, b"", context, bit) - log_weighted_prob(tree, b""))
        / math.log(10)
        for tree, context, bit, count in count_context_bits(text, depth)
    )


def tokens(text):
    return [*to_lowercase_bytes(text).split(), None]


def reference_baseline_scorer(train_texts):
    counts = Counter(token for text in train_texts for token in tokens(text))
    total = counts.total() + len(counts) + 1
    return lambda text: (
        len(tokens(text)),
        sum(token in counts for token in tokens(text)),
        sum(math.log10((counts[token] + 1) / total) for token in tokens(text)),
    )


@pytest.mark.parametrize("depth", [2, 4])
def test_scores_match_reference_when_split_into_blocks(spark, depth):
    train_rows = [(100, generate_text(9, 400)), *EDGE_CASE_ROWS[:8]]
    model = language_model.train(documents(spark, train_rows), depth)
    scored = language_model.score(
        documents(spark, EDGE_CASE_ROWS), model, block_bytes=40_000
    ).collect()

    train_texts = [text for _, text in train_rows]
    tree_scorer = reference_scorer(train_texts, depth)
    baseline_scorer = reference_baseline_scorer(train_texts)
    expected = sorted(
        (str(doc_id), tree_scorer(text), *baseline_scorer(text))
        for doc_id, text in EDGE_CASE_ROWS
    )
    actual = sorted(
        (str(row.doc_id), row.score, row.n_tokens, row.n_known, row.base_score)
        for row in scored
    )
    assert actual == [pytest.approx(row) for row in expected]


def test_untrained_model_scores_eight_bits_per_byte_and_handles_empty_input(spark):
    model = language_model.train(documents(spark, []))
    (row,) = language_model.score(documents(spark, [(1, "two words")]), model).collect()
    assert (
        row.n_tokens,
        row.n_known,
        row.base_score,
        row.bits_per_byte,
    ) == pytest.approx((3, 0, 0, 8))
    assert language_model.score(documents(spark, []), model).collect() == []


def test_rejects_invalid_depth(spark):
    with pytest.raises(ValueError, match="depth"):
        language_model.train(documents(spark, []), depth=7)


def test_corpus_model_uses_training_split_and_compresses_held_out_texts(
    spark, data_dir
):
    texts = dict(read_parquet_rows(data_dir))
    held_out_ids = {doc_id for doc_id in texts if crc32(str(doc_id).encode()) % 7 == 2}
    train_texts = [text for doc_id, text in texts.items() if doc_id not in held_out_ids]
    baseline_scorer = reference_baseline_scorer(train_texts)
    scored = queries.context_tree_scores(spark, data_dir).collect()

    assert (
        len(scored) == len(texts)
        and {row.doc_id for row in scored if row.held_out} == held_out_ids
    )
    assert {row.train_tokens for row in scored} == {
        sum(len(tokens(text)) for text in train_texts)
    }
    assert all(
        (row.n_tokens, row.n_known, row.base_score)
        == pytest.approx(baseline_scorer(texts[row.doc_id]))
        for row in scored
    )
    assert mean(row.bits_per_byte for row in scored if row.held_out) < 3
