"""Redact personal data and the terms that disclose it (based on Sánchez and Batet, 2016).

Protected entities are the values detected by `personal_data` plus any words supplied by the caller. An entity c
mentioned in n(c) of N documents has information content log(N / n(c)). A term t that occurs in n(t) documents, and
near c in n(c, t) of them, reveals log(N n(c, t) / (n(c) n(t))) of that information: their pointwise mutual
information (PMI). A term's disclosure score is the largest fraction it reveals of any entity, and is 1 if the term
only occurs near one entity.

Terms are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Tables store 64-bit
hashes, never plaintext entities or terms. Tasks prefilter terms with a fixed-size Bloom filter, so only candidate
matches are joined.

Near-duplicates of a text in which t occurs near c add equally to all four counts, which can only raise the score.
Near-duplicate detection therefore runs only on texts that support an (entity, term) pair that reaches a threshold, and
stops once the pair's redaction level would be the same even if all its remaining texts were duplicates. For example,
an address in the footer of half the corpus requires comparing only a few of those texts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from rowtide.llm import jaccard
from rowtide.llm.arrays import (
    to_list_array,
    distinct_in_groups,
    group_sums,
    group_offsets,
    index_in,
)
from rowtide.llm.documents import (
    annotate,
    collect_as_arrays,
    flat_map_texts,
    row_key,
    text_bytes,
    temp_column_name,
)
from rowtide.llm.personal_data import PATTERNS
from rowtide.llm.spans import SPANS_SCHEMA, Detector, Span, detect_spans, sort_spans
from rowtide.llm.words import ALPHANUMERIC, Words
from rowtide.plans.checkpoints import (
    CountedDataFrame,
    materialize,
    materialize_with_count,
)
from rowtide.plans.joins import join_lookup, salted_join, join_aggregate

PROTECTED = "protected"
GENERALISED = "generalised"
REMOVED = "removed"
SPAN_KINDS = (*PATTERNS, PROTECTED, GENERALISED, REMOVED)

_BITMAP_BITS = 2**26
# Detect near-duplicates with word bigrams, because a single edit to a short text changes too many longer shingles.
_SHINGLE_WORDS = 2
# Approximate initial sample size per undecided pair, and its growth factor for each round that leaves pairs undecided.
_FIRST_WITNESSES, _WITNESS_GROWTH = 1_024, 32
_RESULT_SCHEMA = f"sanitised string, spans {SPANS_SCHEMA}"


@dataclass(frozen=True)
class SanitisationPolicy:
    """Configuration for the entities to protect and the disclosure thresholds.

    Attributes:
        protected_words: Single terms to protect in addition to the patterns, such as diagnoses.
        patterns: Detectors for additional entity kinds, such as `secret_scan.PATTERNS`.
        window: Number of words before and after an entity that count as near it.
        min_documents: Minimum number of documents in which a term must occur near an entity, excluding exact and
            near-duplicates, however worded. Without it, every rare word would appear to identify adjacent entities.
        generalise_from, remove_from: Disclosure thresholds at which a term is generalised and removed, respectively.
        broader: Mapping from a term to a more general one. The chain is followed until it reaches a safe term; a term
            with no safe generalisation becomes [name], [number] or [word].
    """

    protected_words: Collection[str] = ()
    patterns: Mapping[str, Detector] = field(default_factory=dict)
    window: int = 20
    min_documents: int = 4
    generalise_from: float = 0.85
    remove_from: float = 0.98
    broader: Mapping[str, str] = field(default_factory=dict)


def measure_disclosure(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Compute the corpus-wide `disclosure` score of each hashed `term` that occurs near an entity often enough.

    Identical texts count as one document, and all null and empty texts count as one document with no terms. An entity
    is recurring if at least `min_documents` distinct texts mention it. Among the texts compared to decide a redaction
    level, each near-duplicate group also counts as one document, containing the union of its members' contents.
    An entity mentioned in every document has zero information content, so no term discloses it.
    """
    mentions, mention_count = _find_recurring_mentions(docs, policy)
    if mention_count == 0:
        return docs.sparkSession.createDataFrame([], "term bigint, disclosure double")
    duplicate_groups = mentions.select(
        "text_hash", F.col("text_hash").alias("group")
    ).limit(0)
    pairs = _find_frequent_pairs(mentions, duplicate_groups, policy)
    text_terms = _find_terms_by_text(docs, _TermBloomFilter.of(pairs))
    sample_size = _FIRST_WITNESSES
    while True:
        pairs = _add_disclosure_scores(pairs, text_terms, duplicate_groups, policy)
        undecided_pairs = pairs.where(
            _redaction_level("share", policy) > _redaction_level("least_share", policy)
        )
        if undecided_pairs.isEmpty():
            return materialize(
                pairs.groupBy("term").agg(F.max("share").alias("disclosure")).dropna()
            )
        duplicate_groups = _group_near_duplicates(
            docs,
            _sample_supporting_texts(mentions, undecided_pairs, sample_size).union(
                duplicate_groups.select("text_hash")
            ),
        )
        pairs = _find_frequent_pairs(mentions, duplicate_groups, policy)
        sample_size = sample_size * _WITNESS_GROWTH


def sanitise(
    docs: DataFrame,
    disclosures: DataFrame,
    policy: SanitisationPolicy = SanitisationPolicy(),
) -> DataFrame:
    """Add the `sanitised` text and the redacted `spans` of the original, sorted by start and then by `SPAN_KINDS`.

    Each entity is replaced with its uppercased kind, such as [EMAIL]; overlapping spans share one replacement. Every
    occurrence of a high-disclosure term is generalised or replaced with [REMOVED]. Texts with no spans are returned
    unchanged, and null texts stay null.
    """
    risky_terms, risky_count = materialize_with_count(
        disclosures.where(F.col("disclosure") >= policy.generalise_from)
    )
    generalisations = _build_safe_generalisations(policy, risky_terms)

    def redact(texts: list[bytes], term_scores: pa.Array | None = None) -> list:
        score_by_term = (
            {}
            if term_scores is None
            else {
                row["term"]: row["disclosure"]
                for row in term_scores.flatten().to_pylist()
            }
        )
        spans_by_text = _find_sensitive_spans(texts, score_by_term, policy)
        return [
            [
                _replace_spans(text, spans, generalisations)
                for text, spans in zip(texts, spans_by_text)
            ],
            spans_by_text,
        ]

    if risky_count == 0:
        result = annotate(docs, redact, _RESULT_SCHEMA)
    else:
        bloom_filter = _TermBloomFilter.of(risky_terms)
        key_col = temp_column_name()
        terms_col = temp_column_name()
        scores_col = temp_column_name()

        def redact_and_prefilter(texts: list[bytes]) -> list:
            return [*redact(texts), to_list_array(*bloom_filter.terms_in(texts))]

        first_pass = annotate(
            docs, redact_and_prefilter, f"{_RESULT_SCHEMA}, {terms_col} array<bigint>"
        )
        candidates = materialize(
            first_pass.where(F.size(terms_col) > 0).withColumn(key_col, row_key())
        )
        matches = join_lookup(
            candidates.select(key_col, F.explode(terms_col).alias("term")),
            risky_terms,
            ["term"],
            "inner",
        )
        matches = matches.groupBy(key_col).agg(
            F.collect_set(F.struct("term", "disclosure")).alias(scores_col)
        )
        second_pass = annotate(
            salted_join(candidates, matches, [key_col]),
            redact,
            _RESULT_SCHEMA,
            F.col(scores_col),
        ).drop(key_col, scores_col)
        result = (
            first_pass.where(F.size(terms_col) == 0).union(second_pass).drop(terms_col)
        )
    return result.withColumn(
        "sanitised", F.coalesce("sanitised", F.col("text").cast("string"))
    )


@dataclass(frozen=True)
class _TermBloomFilter:
    """Fixed-size (8 MB) Bloom filter of term hashes. It can give false positives but no false negatives."""

    cells: np.ndarray

    @classmethod
    def of(cls, df: DataFrame) -> _TermBloomFilter:
        bits = df.select(F.pmod("term", F.lit(_BITMAP_BITS)).cast("int").alias("bit"))
        cell_indices, bitmasks = collect_as_arrays(
            bits.groupBy(F.shiftright("bit", 6)).agg(
                F.expr("bit_or(shiftleft(1L, bit % 64))")
            )
        )
        cells = np.zeros(_BITMAP_BITS // 64, np.int64)
        cells[cell_indices] = bitmasks
        return cls(cells)

    def terms_in(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct terms that match the filter, and the number of such terms per text."""
        words, terms = _tokenize_and_hash(texts)
        is_match = self.cells[(terms & _BITMAP_BITS - 1) >> 6] >> (terms & 63) & 1 == 1
        return distinct_in_groups(terms[is_match], group_sums(is_match, words.counts))


def _find_recurring_mentions(
    docs: DataFrame, policy: SanitisationPolicy
) -> CountedDataFrame:
    """Return one row per recurring entity and distinct text that mentions it."""
    schema = "text_hash bigint, entity bigint, terms array<bigint>"
    mentions = flat_map_texts(
        docs,
        partial(_extract_mentions, policy=policy),
        schema,
        F.xxhash64(text_bytes()),
    )
    mentions = materialize(mentions.distinct())
    recurring_entities = (
        mentions.groupBy("entity").count().where(F.col("count") >= policy.min_documents)
    )
    return materialize_with_count(
        join_aggregate(mentions, recurring_entities, ["entity"], "left_semi")
    )


def _find_frequent_pairs(
    mentions: DataFrame, duplicate_groups: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Return the (`entity`, `term`) pairs that co-occur in at least `min_documents` documents.

    `together` is the pair's document count and `with_entity` is the entity's. `texts` counts the distinct texts that
    support the pair, and `uncompared` counts those not yet checked for near-duplicates.
    """
    mentions = join_lookup(mentions, duplicate_groups, ["text_hash"])
    uncompared_count = F.count_if(F.isnull("group"))
    doc_count = F.count_distinct("group") + uncompared_count
    cooccurrences = mentions.select("entity", "group", F.explode("terms").alias("term"))
    pairs = cooccurrences.groupBy("entity", "term").agg(
        doc_count.alias("together"),
        F.count("*").alias("texts"),
        uncompared_count.alias("uncompared"),
    )
    pairs = materialize(pairs.where(F.col("together") >= policy.min_documents))
    return join_aggregate(
        pairs,
        mentions.groupBy("entity").agg(doc_count.alias("with_entity")),
        ["entity"],
        "inner",
    )


def _add_disclosure_scores(
    pairs: DataFrame,
    text_terms: CountedDataFrame,
    duplicate_groups: DataFrame,
    policy: SanitisationPolicy,
) -> DataFrame:
    """Add the disclosure score `share`, and `least_share`, its lower bound if all uncompared texts are near-duplicates."""
    (known_duplicates,) = duplicate_groups.agg(
        F.count("*") - F.count_distinct("group")
    ).first()

    def disclosure_score(assumed_duplicates: Column | int) -> Column:
        pair_count, term_count, entity_count = (
            F.col(name) - assumed_duplicates
            for name in ("together", "with_term", "with_entity")
        )
        information_content = F.log(
            (text_terms.row_count - known_duplicates - assumed_duplicates)
            / entity_count
        )
        return F.when(
            pair_count >= policy.min_documents,
            1 + F.try_divide(F.log(pair_count / term_count), information_content),
        )

    pair_counts = join_aggregate(
        pairs, _frequencies(text_terms.rows, duplicate_groups), ["term"], "inner"
    )
    max_duplicates = F.least("uncompared", F.col("together") - 1)
    return materialize(
        pair_counts.withColumns(
            {
                "share": disclosure_score(0),
                "least_share": disclosure_score(max_duplicates),
            }
        )
    )


def _redaction_level(score_col: str, policy: SanitisationPolicy) -> Column:
    """Map a disclosure score to a redaction level: 2 to remove the term, 1 to generalise it, 0 to keep it."""
    is_removed = F.col(score_col) >= policy.remove_from
    return F.when(
        F.col(score_col) >= policy.generalise_from, 1 + is_removed.cast("int")
    ).otherwise(0)


def _sample_supporting_texts(
    mentions: DataFrame, pairs: DataFrame, sample_size: int
) -> DataFrame:
    """Sample the `text_hash` of about `sample_size` texts per pair, or of all its texts if it has no more than that."""
    cooccurrences = mentions.select(
        "text_hash", "entity", F.explode("terms").alias("term")
    )
    supporting_texts = join_lookup(
        cooccurrences,
        pairs.select("entity", "term", "texts"),
        ["entity", "term"],
        "inner",
    )
    hash_fraction = F.shiftrightunsigned("text_hash", 11) / 2.0**53
    return supporting_texts.where(
        hash_fraction * F.col("texts") <= float(sample_size)
    ).select("text_hash")


def _group_near_duplicates(docs: DataFrame, sampled_hashes: DataFrame) -> DataFrame:
    """Assign each sampled `text_hash` to a `group` of near-duplicates within the sample."""
    texts = docs.select(F.xxhash64(text_bytes()).alias("doc_id"), "text")
    texts = join_aggregate(
        texts,
        sampled_hashes.selectExpr("text_hash AS doc_id").distinct(),
        ["doc_id"],
        "left_semi",
    )
    matrix = jaccard.incidence(materialize(texts.distinct()), _SHINGLE_WORDS)
    return materialize(
        jaccard.find_components(matrix)
        .select("doc_id", "component_id")
        .toDF("text_hash", "group")
    )


def _find_terms_by_text(
    docs: DataFrame, bloom_filter: _TermBloomFilter
) -> CountedDataFrame:
    """Return the `text_hash` of each distinct text, with its `terms` that match the Bloom filter."""

    def extract_candidate_terms(texts: list[bytes], text_hashes: pa.Array) -> list:
        return [text_hashes, to_list_array(*bloom_filter.terms_in(texts))]

    text_terms = flat_map_texts(
        docs,
        extract_candidate_terms,
        "text_hash bigint, terms array<bigint>",
        F.xxhash64(text_bytes()),
    )
    return materialize_with_count(text_terms.distinct())


def _frequencies(text_terms: DataFrame, duplicate_groups: DataFrame) -> DataFrame:
    """Compute each `term`'s document frequency, `with_term`, counting each group and each ungrouped text once."""
    terms = join_lookup(text_terms, duplicate_groups, ["text_hash"]).select(
        "group", F.explode("terms").alias("term")
    )
    deduplicated_terms = terms.where(F.isnull("group")).union(
        terms.dropna(subset="group").distinct()
    )
    return deduplicated_terms.groupBy("term").agg(F.count("*").alias("with_term"))


def _tokenize_and_hash(texts: list[bytes]) -> tuple[Words, np.ndarray]:
    words = Words.split(texts, ALPHANUMERIC, lower=True)
    return words, words.hashes().view(np.int64)


def _hash_terms(words: Iterable[str]) -> np.ndarray:
    return _tokenize_and_hash([word.encode() for word in words])[1]


def _find_term_occurrences(
    texts: list[bytes], target_terms: np.ndarray
) -> Iterable[tuple[int, int, int, int]]:
    """Return (index in `target_terms`, text index, start, end) for each occurrence of a target term."""
    if len(target_terms) == 0:
        return ()
    words, terms = _tokenize_and_hash(texts)
    target_indices = index_in(terms, target_terms)
    match_indices = np.flatnonzero(target_indices >= 0)
    return zip(
        *(
            values.tolist()
            for values in (
                target_indices[match_indices],
                *words.in_code_points(match_indices),
            )
        )
    )


def _detect_entities(
    texts: list[bytes], policy: SanitisationPolicy
) -> list[list[Span]]:
    spans_by_text = detect_spans(texts, {**PATTERNS, **policy.patterns})
    for _, text_index, start, end in _find_term_occurrences(
        texts, _hash_terms(policy.protected_words)
    ):
        spans_by_text[text_index].append(Span(PROTECTED, start, end))
    return spans_by_text


def _extract_mentions(
    texts: list[bytes], text_hashes: pa.Array, policy: SanitisationPolicy
) -> list:
    """Return the text hash, entity hash and distinct nearby non-entity terms for each entity in each text."""
    spans_by_text = _detect_entities(texts, policy)
    matched_texts = [
        (text, text_hash, spans)
        for text, text_hash, spans in zip(texts, text_hashes.to_pylist(), spans_by_text)
        if spans
    ]
    words, terms = _tokenize_and_hash([text for text, _, _ in matched_texts])
    _, starts, ends = words.in_code_points(np.arange(len(terms)))
    offsets = group_offsets(words.counts)
    is_non_entity = np.ones(len(terms), bool)
    source_hashes = []
    entities = []
    context_terms = []
    for (raw_text, text_hash, spans), text_start, text_end in zip(
        matched_texts, offsets, offsets[1:]
    ):
        text, windows = raw_text.decode(errors="replace"), defaultdict(list)
        for span in spans:
            entity_start = text_start + np.searchsorted(
                ends[text_start:text_end], span.start, "right"
            )
            entity_end = text_start + np.searchsorted(
                starts[text_start:text_end], span.end
            )
            is_non_entity[entity_start:entity_end] = False
            window = np.arange(
                max(text_start, entity_start - policy.window),
                min(text_end, entity_end + policy.window),
            )
            windows[_hash_entity(span.kind, text[span.start : span.end])].append(window)
        for entity, word_indices in zip(windows, map(np.concatenate, windows.values())):
            source_hashes.append(text_hash)
            entities.append(entity)
            context_terms.append(
                np.unique(terms[word_indices[is_non_entity[word_indices]]])
            )
    return [source_hashes, entities, context_terms]


def _hash_entity(kind: str, value: str) -> int:
    """Hash an entity, ignoring case and the formatting of card and phone numbers."""
    canonical = (
        "".join(filter(str.isdigit, value))
        if kind in ("card", "phone")
        else value.lower()
    )
    return xxh3_64_intdigest(f"{kind}:{canonical}".encode()) >> 1


def _find_sensitive_spans(
    texts: list[bytes], disclosures: Mapping[int, float], policy: SanitisationPolicy
) -> list[list[Span]]:
    spans_by_text = _detect_entities(texts, policy)
    kinds = [
        REMOVED if disclosure >= policy.remove_from else GENERALISED
        for disclosure in disclosures.values()
    ]
    for term_index, text_index, start, end in _find_term_occurrences(
        texts, np.fromiter(disclosures, np.int64)
    ):
        spans_by_text[text_index].append(Span(kinds[term_index], start, end))
    return [
        sort_spans(spans, [*SPAN_KINDS, *policy.patterns]) for spans in spans_by_text
    ]


def _replace_spans(
    raw_text: bytes, spans: list[Span], generalisations: Mapping[str, str]
) -> str | None:
    """Return the text with its spans replaced, or None if there are no spans."""
    if not spans:
        return None
    text = raw_text.decode(errors="replace")
    position = 0
    parts = []
    for kind, start, end in spans:
        if start >= position:
            replacement = (
                _generalise_term(text[start:end], generalisations)
                if kind == GENERALISED
                else f"[{kind.upper()}]"
            )
            parts += [text[position:start], replacement]
        position = max(position, end)
    return "".join([*parts, text[position:]])


def _generalise_term(term: str, generalisations: Mapping[str, str]) -> str:
    return generalisations.get(
        term.lower(),
        "[number]" if term.isdigit() else "[name]" if term.istitle() else "[word]",
    )


def _build_safe_generalisations(
    policy: SanitisationPolicy, risky_terms: DataFrame
) -> dict[str, str]:
    """Map each term in the policy's taxonomy to its nearest ancestor that contains no high-disclosure or protected word."""
    if not policy.broader:
        return {}
    taxonomy = {term.lower(): ancestor for term, ancestor in policy.broader.items()}
    (risky_hashes,) = collect_as_arrays(
        risky_terms.where(
            F.col("term").isin(_hash_terms(taxonomy.values()).tolist())
        ).select("term")
    )
    unsafe_hashes = {*risky_hashes, *_hash_terms(policy.protected_words)}
    generalisations = {}
    for term, ancestor in taxonomy.items():
        visited = set()
        while (
            ancestor is not None
            and ancestor not in visited
            and not unsafe_hashes.isdisjoint(_hash_terms([ancestor]))
        ):
            visited.add(ancestor)
            ancestor = taxonomy.get(ancestor.lower())
        if ancestor is not None and ancestor not in visited:
            generalisations[term] = ancestor
    return generalisations
