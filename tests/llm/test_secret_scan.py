import math
import random
import re
import string
from base64 import encodebytes
from collections import Counter, defaultdict

import numpy as np
import pytest

from rowtide.llm import queries, secret_scan
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, read_parquet_rows
from tests.llm.patterns import SECRET_PATTERNS, reference_report, reference_spans
from tests.support import to_multiset, frame

# These credentials are synthetic test data.
KEY = "q7ZxK2vWn9TgB4mYc8RdL1sF"
CREDENTIAL_ROWS = [
    (20, 'é🙂 API_KEY" = "0123456789abcdef0123" and Password:short'),
    (21, "token:secret: aaaaaaaaaaaaaa toKen=abcdefghijklmn apikey=exactly12chr"),
    (22, "AKIAMADEUPFORTEST AKIAMADEUPFORTESTS 0123456789abcde 0123456789abcdef"),
    (23, f"日本 {KEY} and bado_figu_loresi_tuve"),
]
TOKEN_PATTERN = "[A-Za-z0-9+/_=-]+"


def generate_fake_key(seed):
    return "ghp_" + "".join(
        random.Random(seed).choices(string.ascii_letters + string.digits, k=36)
    )


def reference_markov_model(texts):
    """Fit a pure-Python character Markov model and return a function that computes a token's log2 probability."""
    transition_counts = defaultdict(Counter)
    for token in re.findall(TOKEN_PATTERN, " ".join(texts)):
        for position, symbol in enumerate(token):
            for order in range(3):
                transition_counts[f"  {token}"[position + 2 - order : position + 2]][
                    symbol
                ] += 1

    def probability(context, symbol):
        counts = transition_counts[context]
        lower_order_prob = probability(context[1:], symbol) if context else 1 / 68
        backoff = max((list(counts.values()).count(1) + 1) / (counts.total() + 1), 0.1)
        return (1 - backoff) * counts[symbol] / max(
            counts.total(), 1
        ) + backoff * lower_order_prob

    return lambda token: sum(
        math.log2(probability(f"  {token}"[i : i + 2], token[i]))
        for i in range(len(token))
    )


@pytest.fixture(scope="module")
def model(spark):
    corpus = documents(
        spark,
        [(doc_id, generate_text(doc_id, 100)) for doc_id in range(100, 500)]
        + EDGE_CASE_ROWS,
    )
    return secret_scan.train(secret_scan.bootstrap_samples(corpus))


def test_model_distinguishes_unseen_keys_from_identifiers(model):
    rng = random.Random(0)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=20))
        for _ in range(500)
    ]
    word_lists = [
        generate_text(seed, 5).encode("ascii", "ignore").split()
        for seed in range(1000, 1250)
    ]
    identifiers = [b"_".join(parts) for parts in word_lists] + [
        b"".join(map(bytes.title, parts)) for parts in word_lists
    ]
    assert np.mean(model.bits_per_character([key.encode() for key in keys]) >= 1) > 0.98
    assert np.mean(model.bits_per_character(identifiers) >= 1) < 0.01


def test_find_secrets_combines_model_and_pattern_spans(spark, model):
    findings = secret_scan.find_secrets(
        documents(spark, EDGE_CASE_ROWS + CREDENTIAL_ROWS), model
    ).collect()
    assert to_multiset((row.doc_id, row.text) for row in findings) == to_multiset(
        EDGE_CASE_ROWS + CREDENTIAL_ROWS
    )
    for row in findings:
        assert [span for span in row.spans if span.kind != "random"] == reference_spans(
            row.text, SECRET_PATTERNS
        )
    spans = {row.doc_id: row.spans for row in findings}
    assert spans[23] == [("random", 3, 3 + len(KEY))]
    assert [span.kind for span in spans[20]] == ["assign", "hex"]


def test_model_scores_zero_when_a_class_has_no_samples(spark):
    samples = frame(
        spark,
        [(KEY, True), ("name", None), (None, False)],
        "text string, is_secret boolean",
    )
    for training_df in (samples, secret_scan.bootstrap_samples(documents(spark, []))):
        assert secret_scan.train(training_df).bits_per_character([KEY.encode()]) == [0]


def test_empty_input(spark, model):
    assert not secret_scan.find_secrets(documents(spark, []), model).collect()


def test_secret_findings_match_reference_with_few_false_positives(spark, data_dir):
    report = queries.secret_findings(spark, data_dir).collect()
    assert to_multiset(row[:-1] for row in report) == to_multiset(
        reference_report(read_parquet_rows(data_dir), SECRET_PATTERNS)
    )
    assert sum("random" in row.spans for row in report) < 0.01 * len(report)


def test_detects_keys_in_sampled_texts_and_matches_reference_markov_models(
    spark, data_dir, tmp_path
):
    rows = [
        (i, f"{text} {generate_fake_key(i % 300)}" if i % 20 == 0 else text)
        for i, text in read_parquet_rows(data_dir)
    ]
    # Three near-duplicates of a synthetic base64 image must not train the model to treat random strings as normal text.
    image = encodebytes(random.Random(0).randbytes(800_000)).decode()
    corpus = documents(
        spark,
        [
            *rows,
            *((-copy_index, f"copy {copy_index}: {image}") for copy_index in (1, 2, 3)),
        ],
    )
    corpus.write.parquet(f"{tmp_path}/documents.parquet")
    spans_by_doc_id = dict(
        queries.secret_findings(spark, str(tmp_path))
        .select("doc_id", "spans")
        .collect()
    )
    assert all(
        spans_by_doc_id[i].endswith(f"random:{len(text) - 40}:{len(text)}")
        for i, text in rows
        if i % 20 == 0
    )
    assert sum("random" in spans_by_doc_id[i] for i, _ in rows if i % 20) < 0.005 * len(
        rows
    )

    samples = secret_scan.bootstrap_samples(corpus).collect()
    background_log_prob, secret_log_prob = (
        reference_markov_model(row.text for row in samples if row.is_secret == label)
        for label in (0, 1)
    )
    for doc_id, text in rows:
        spans = reference_spans(text, SECRET_PATTERNS)
        spans += [
            ("random", *token.span())
            for token in re.finditer(TOKEN_PATTERN, text)
            if 16
            <= len(token[0])
            <= secret_log_prob(token[0]) - background_log_prob(token[0])
            and not any(
                start <= token.start() and token.end() <= end for _, start, end in spans
            )
        ]
        assert spans_by_doc_id[doc_id] == ",".join(
            ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
        )


def test_detects_out_of_sample_keys_but_not_numbers_or_repeated_characters(
    spark, data_dir
):
    model = secret_scan.train(
        secret_scan.bootstrap_samples(
            queries.read_table(spark, data_dir, "documents"), 100
        )
    )
    assert (
        min(
            model.bits_per_character(
                [generate_fake_key(seed).encode() for seed in range(300)]
            )
        )
        >= 1
    )
    assert (
        max(
            model.bits_per_character(
                [b"4111-1111-1111-1111", b"2026/03/08-120000", b"=" * 40, b"x" * 30]
            )
        )
        < 1
    )
