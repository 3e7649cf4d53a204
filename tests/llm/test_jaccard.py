from collections import Counter, defaultdict
from itertools import combinations

import pytest

from rowtide.llm import jaccard, queries
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    to_lowercase_bytes,
    generate_text,
    read_parquet_rows,
)
from tests.support import to_multiset

NUMBERS = [f"n{number}" for number in range(300)]
NEAR_DUPLICATES = [
    *(
        (
            100 + variant,
            apply_random_edits(generate_text(40, 150), variant, variant % 7),
        )
        for variant in range(60)
    ),
    # A chain: each document meets the similarity threshold only with its neighbours.
    *(
        (200 + step, " ".join(NUMBERS[100 + 8 * step : 200 + 8 * step]))
        for step in range(8)
    ),
    # Document 300 has 50 shingles; 301 and 302 share 40 and 31 of them.
    (300, " ".join(NUMBERS[:54])),
    (301, " ".join(NUMBERS[:44])),
    (302, " ".join(NUMBERS[:35])),
]


def build_shingles(text, width):
    words = to_lowercase_bytes(text).split()
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def reference_edges(rows, width=5, percent=80):
    inverted_index = defaultdict(list)
    for shingles in {build_shingles(text, width) for _, text in rows}:
        for shingle in shingles:
            inverted_index[shingle].append(shingles)
    overlaps = Counter(
        pair
        for shingle_sets in inverted_index.values()
        for pair in combinations(shingle_sets, 2)
    )
    return [
        (a, b)
        for (a, b), overlap in overlaps.items()
        if 100 * overlap >= percent * (len(a) + len(b) - overlap)
    ]


def reference_components(rows):
    shingle_sets = [build_shingles(text, 5) for _, text in rows]
    labels = [shingles or index for index, shingles in enumerate(shingle_sets)]
    for a, b in reference_edges(rows):
        old_label, new_label = (
            labels[shingle_sets.index(a)],
            labels[shingle_sets.index(b)],
        )
        labels = [new_label if label == old_label else label for label in labels]
    members = defaultdict(list)
    for (doc_id, _), label in zip(rows, labels):
        members[label].append(doc_id)
    return [
        (
            doc_id,
            len(shingles),
            min(set(members[label]) - {None}, default=None),
            len(members[label]),
        )
        for (doc_id, _), shingles, label in zip(rows, shingle_sets, labels)
    ]


def test_components_match_all_pairs_reference(spark, split_groups):
    rows = EDGE_CASE_ROWS + NEAR_DUPLICATES
    components = jaccard.find_components(
        jaccard.incidence(documents(spark, rows), block_bytes=50_000, block_rows=4)
    )
    assert to_multiset(
        components.select("doc_id", "n_shingles", "component_id", "component_size")
    ) == to_multiset(reference_components(rows))


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (2, 55)])
def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, width, percent):
    pairs = jaccard.find_similar_pairs(
        jaccard.incidence(
            documents(spark, NEAR_DUPLICATES), width, percent, block_rows=16
        )
    )
    expected = [
        (len(a & b) / len(a | b),)
        for a, b in reference_edges(NEAR_DUPLICATES, width, percent)
    ]
    assert to_multiset(pairs.select("jaccard")) == to_multiset(expected)


def test_large_near_duplicate_cluster_needs_few_comparisons_per_document(
    spark, monkeypatch
):
    pair_counts = []
    original_confirmed = jaccard._confirmed

    def count_and_confirm(matrix, pairs):
        pair_counts.append(pairs.count())
        return original_confirmed(matrix, pairs)

    monkeypatch.setattr(jaccard, "_confirmed", count_and_confirm)
    rows = [
        (
            100 + variant,
            apply_random_edits(generate_text(41, 150), variant, variant % 3),
        )
        for variant in range(900)
    ] + EDGE_CASE_ROWS
    docs = documents(spark, rows)
    deduplicated = jaccard.drop_near_duplicates(docs)

    assert deduplicated.columns == docs.columns and sum(pair_counts) < 2 * len(rows)
    assert Counter(row.doc_id for row in deduplicated.collect()) == Counter(
        [None, -9, 1, 2, 3, 4, 6, 7, 8, 8, 10, 11, 12, 100]
    )


def test_rejects_invalid_similarity_threshold(spark):
    with pytest.raises(ValueError, match="per cent"):
        jaccard.incidence(documents(spark, []), percent=0)


def test_corpus_groups_match_all_pairs_reference(spark, data_dir):
    assert to_multiset(queries.near_duplicate_groups(spark, data_dir)) == to_multiset(
        reference_components(read_parquet_rows(data_dir))
    )
