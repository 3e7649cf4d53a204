import math
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowtide.llm import jaccard, queries
from rowtide.llm.personal_data import PATTERNS
from rowtide.llm.sanitisation import (
    SPAN_KINDS,
    SanitisationPolicy,
    measure_disclosure,
    sanitise,
)
from rowtide.llm.spans import detect_spans, sort_spans
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    generate_text,
    read_parquet_rows,
)
from tests.llm.patterns import PII_PATTERNS, reference_report, reference_spans
from tests.support import to_multiset

# All names, addresses and numbers here are synthetic test data.
PII_ROWS = [
    (20, "é🙂 ann@example.com, 192.0.2.1; 4111 1111 1111 1111 or +1 (202) 555-0100."),
    (21, "a@b.example_c@d.example 192.0.2.256, 4111111111111112 +1 234"),
    (22, "root@192.0.2.7 wrote"),
]
FRAGMENTS = st.sampled_from(
    [*"@@..-+ (_aé019", "b.c", "255", "0.0", "4111 1111", "11111111", "+12345"]
)


@settings(deadline=None, max_examples=1500)
@given(st.lists(FRAGMENTS, max_size=24).map("".join))
def test_detected_spans_match_reference_patterns(text):
    assert sort_spans(
        detect_spans([text.encode()], PATTERNS)[0], SPAN_KINDS
    ) == reference_spans(text, PII_PATTERNS)


def test_long_runs_do_not_cause_catastrophic_backtracking():
    texts = [b"a" * 10**6 + b" @", b"1" * 10**5 + b" .1.1.1", b"0" * 10**4 + b"1.2.3.4"]
    assert detect_spans(texts, PATTERNS) == [[], [], [("ip", 0, 10**4 + 7)]]


def test_masks_pii_and_leaves_other_text_unchanged(spark):
    docs = documents(spark, EDGE_CASE_ROWS + PII_ROWS)
    sanitised_df = sanitise(docs, measure_disclosure(docs))
    masked_rows = [
        (20, "é🙂 [EMAIL], [IP]; [CARD] or [PHONE]."),
        (21, "[EMAIL][EMAIL] 192.0.2.256, 4111111111111112 +1 234"),
        (22, "[EMAIL] wrote"),
    ]
    assert to_multiset(sanitised_df.select("doc_id", "sanitised")) == to_multiset(
        EDGE_CASE_ROWS + masked_rows
    )


@pytest.mark.parametrize(
    "bitmap_bits", [2**26, 64], ids=["sparse bitmap", "crowded bitmap"]
)
def test_quasi_identifiers_are_removed_or_generalised_in_all_documents(
    spark, monkeypatch, bitmap_bits
):
    monkeypatch.setattr("rowtide.llm.sanitisation._BITMAP_BITS", bitmap_bits)
    rows = [
        *(
            (100 + n, f"the Quillon u{n} Velmar w{n} oboist ann@example.com")
            for n in range(8)
        ),
        *((110 + n, f"the glimmerpox needs v{n} zorvex") for n in range(4)),
        *((120 + n, "the copied words beside bob@example.com") for n in range(8)),
        (130, "the oboist from Velmar"),
        *((200 + n, f"the {generate_text(n, 5)} needs") for n in range(200)),
        *EDGE_CASE_ROWS,
    ]
    policy = SanitisationPolicy(
        protected_words=["Glimmerpox"],
        broader={"oboist": "Velmar player", "velmar player": "musician"},
    )
    docs = documents(spark, rows)
    disclosures = measure_disclosure(docs, policy)
    n_distinct_texts = len({text or "" for _, text in rows})
    partial_disclosure = math.log(n_distinct_texts / 9) / math.log(n_distinct_texts / 8)
    assert sorted(row.disclosure for row in disclosures.collect())[
        -4:
    ] == pytest.approx([partial_disclosure, partial_disclosure, 1, 1])

    sanitised_df = sanitise(docs, disclosures, policy)
    sanitised_rows = sanitised_df.collect()
    texts = {row.doc_id: row.sanitised for row in sanitised_rows}
    assert len(sanitised_rows) == len(rows) and set(sanitised_df.columns) == {
        *docs.columns,
        "sanitised",
    }
    assert {row.term for row in sanitised_rows} == {"term"}
    assert texts[100] == "the [REMOVED] u0 [name] w0 musician [EMAIL]"
    assert texts[110] == "the [PROTECTED] needs v0 [REMOVED]"
    assert texts[120] == "the copied words beside [EMAIL]"
    assert texts[130] == "the musician from [name]"
    assert all(
        row.sanitised == row.text
        for row in sanitised_rows
        if not 100 <= (row.doc_id or 0) < 200
    )


def test_near_duplicates_alone_produce_no_disclosures(spark):
    near_duplicates = [
        (
            doc_id,
            f"{apply_random_edits(generate_text(7, 30), doc_id, 1)} ann@example.com",
        )
        for doc_id in range(500)
    ]
    assert not measure_disclosure(
        documents(spark, near_duplicates + EDGE_CASE_ROWS)
    ).collect()


def test_adding_duplicates_does_not_change_disclosures_or_spans(spark):
    def get_disclosures_and_spans(rows):
        docs = documents(spark, rows)
        disclosures = measure_disclosure(docs)
        spans = {
            row.doc_id: row.spans
            for row in sanitise(docs, disclosures).where("doc_id < 1000").collect()
        }
        return dict(disclosures.collect()), spans

    # The names and email address are synthetic test data.
    rows = [
        *(
            (n, f"{generate_text(n, 60)} Quillon u{n} Velmar w{n} ann@example.com")
            for n in range(8)
        ),
        (8, "the oboist from Velmar"),
        *((200 + n, generate_text(200 + n, 30)) for n in range(200)),
    ]
    duplicates = [(1_000 + n, rows[(0, 8, 9)[n % 3]][1]) for n in range(1_000)]
    near_duplicates = [(2_000 + n, f"x{n} {rows[0][1]}") for n in range(100)]
    disclosures, spans = get_disclosures_and_spans(rows)
    assert [span.kind for span in spans[1]] == ["removed", "generalised", "email"]
    assert get_disclosures_and_spans(rows + duplicates + near_duplicates) == (
        disclosures,
        spans,
    )


def test_removes_name_in_signature_shared_by_unrelated_documents(spark):
    # The signature is synthetic test data.
    signed_rows = [
        (n, f"{generate_text(n, 40)} Regards, Ann Quillon, ann@example.com")
        for n in range(4)
    ]
    other_rows = [
        (100 + n, f"{generate_text(100 + n, 40)} Regards, Ann") for n in range(100)
    ]
    docs = documents(spark, signed_rows + other_rows)
    masked_rows = [
        (n, f"{generate_text(n, 40)} Regards, Ann [REMOVED], [EMAIL]") for n in range(4)
    ]
    sanitised_df = sanitise(docs, measure_disclosure(docs)).select(
        "doc_id", "sanitised"
    )
    assert to_multiset(sanitised_df) == to_multiset(masked_rows + other_rows)


@pytest.fixture
def compared(monkeypatch):
    """Record the number of texts in each near-duplicate search. The first search samples about 32 per entity-term pair."""
    counts, original_incidence = [], jaccard.incidence
    monkeypatch.setattr("rowtide.llm.sanitisation._FIRST_WITNESSES", 32)
    monkeypatch.setattr(
        jaccard,
        "incidence",
        lambda docs, width: counts.append(docs.count())
        or original_incidence(docs, width),
    )
    return counts


def test_common_footer_is_sanitised_after_comparing_only_a_small_sample(
    spark, compared
):
    # The footer is synthetic test data.
    footers = ["write to us", "write to Quillon ann@example.com"]
    docs = documents(
        spark, ((n, f"{generate_text(n, 30)} {footers[n % 2]}") for n in range(3_000))
    )
    policy = SanitisationPolicy(window=3)
    masked_rows = [
        (n, f"{generate_text(n, 30)} write to {'[REMOVED] [EMAIL]' if n % 2 else 'us'}")
        for n in range(3_000)
    ]
    assert to_multiset(
        sanitise(docs, measure_disclosure(docs, policy), policy).select(
            "doc_id", "sanitised"
        )
    ) == to_multiset(masked_rows)
    assert len(compared) == 1 and compared[0] < 64


def test_sample_grows_to_find_independent_texts_among_near_duplicates(spark, compared):
    # The signature is synthetic test data.
    bodies = [
        *(f"x{n} {generate_text(0, 60)}" for n in range(600)),
        *(generate_text(n, 60) for n in range(1, 4)),
    ]
    texts = [
        *(f"{body} Quillon ann@example.com" for body in bodies),
        *(generate_text(n, 30) for n in range(100, 200)),
    ]
    disclosures = measure_disclosure(
        documents(spark, enumerate(texts)), SanitisationPolicy(window=1)
    ).collect()
    assert (
        [row.disclosure for row in disclosures] == [1]
        and compared[0] < 64
        and compared[-1] == len(bodies)
    )


def test_disclosure_scores_match_reference(spark):
    rng = random.Random(6)
    policy = SanitisationPolicy(protected_words=["glimmerpox", "fernfever"], window=3)
    texts = []
    for doc_id in range(300):
        words = [
            *(f"only{doc_id}x{n}" for n in range(12)),
            *rng.choices("bcdfghjk", range(1, 9), k=4),
        ]
        words += rng.sample(policy.protected_words, rng.choice([0, 0, 0, 1, 2]))
        texts.append(rng.sample(words, len(words)))

    doc_freq = Counter(word for words in texts for word in set(words))
    cooccurrences = Counter()
    expected = {}
    for words in texts:
        for position in (
            i for i, word in enumerate(words) if word in policy.protected_words
        ):
            context_terms = set(words[max(position - 3, 0) : position + 4]).difference(
                policy.protected_words
            )
            cooccurrences.update((words[position], term) for term in context_terms)
    for (entity, term), count in cooccurrences.items():
        if count >= policy.min_documents:
            score = math.log(
                300 * count / doc_freq[entity] / doc_freq[term]
            ) / math.log(300 / doc_freq[entity])
            expected[term] = max(score, expected.get(term, score))
    disclosures = measure_disclosure(
        documents(spark, enumerate(map(" ".join, texts + texts[:50]))), policy
    ).collect()
    assert expected and sorted(row.disclosure for row in disclosures) == pytest.approx(
        sorted(expected.values())
    )


def test_empty_input(spark):
    docs = documents(spark, [])
    assert not sanitise(docs, measure_disclosure(docs)).collect()


def test_personal_data_findings_match_reference_with_few_false_positives(
    spark, data_dir
):
    report = queries.personal_data_findings(spark, data_dir).collect()
    assert to_multiset(row[:-1] for row in report) == to_multiset(
        reference_report(read_parquet_rows(data_dir), PII_PATTERNS)
    )
    assert sum(bool(row.spans) and not any(row[1:5]) for row in report) < 0.005 * len(
        report
    )
