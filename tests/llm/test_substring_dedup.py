import random
import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowtide.llm import queries
from rowtide.llm.substring_dedup import remove_duplicate_substrings
from rowtide.llm.suffix_array import DIFFERENCE_COVER, COVER_PERIOD, SuffixSorter
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, read_parquet_rows
from tests.support import to_multiset, get_final_plan

PASSAGE = generate_text(20, 60)
SHARED_PASSAGE_ROWS = [
    (20, f"{generate_text(21, 30)} {PASSAGE} {generate_text(22, 30)}"),
    (21, f"{PASSAGE}|{generate_text(23, 30)}|{PASSAGE}"),
    (22, "<" + "".join(map(str, range(100, 133))) + ">"),
    (23, "(" + "".join(map(str, range(100, 133))) + ")"),
    (24, "[" + "".join(map(str, range(100, 133))) + ">"),
    *(
        (
            30 + i,
            f"{generate_text(30 + i, 8)} {PASSAGE[:130]} {generate_text(60 + i % 3, 20)}",
        )
        for i in range(25)
    ),
]


def reference_substring_dedup(rows, length):
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                duplicate_mask[start : start + length] = b"x" * length
            seen.add(data[start : start + length])
        spans = tuple(run.span() for run in re.finditer(b"x+", duplicate_mask))
        results[doc_id, text] = (
            doc_id,
            len(data),
            spans,
            bytes(
                byte
                for byte, is_duplicate in zip(data, duplicate_mask)
                if not is_duplicate
            ),
        )
    return [results[row] for row in rows]


def run_substring_dedup(docs, *args, **options):
    rows = remove_duplicate_substrings(docs, *args, **options).collect()
    return to_multiset(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in rows
    )


def test_difference_cover_generates_all_residues():
    assert {
        (first - second) % COVER_PERIOD
        for first in DIFFERENCE_COVER
        for second in DIFFERENCE_COVER
    } == set(range(COVER_PERIOD))


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.tuples(st.text("\0ab", min_size=1, max_size=7), st.integers(1, 60)),
        max_size=4,
    )
)
def test_concatenated_buckets_equal_suffix_array(segments):
    text = "".join(segment * repeats for segment, repeats in segments).encode() * 2
    buckets = SuffixSorter(text).buckets(np.arange(len(text)), size=100)
    assert [start for bucket in buckets for start in bucket] == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


def test_bucket_size_is_bounded_for_single_repeated_byte():
    assert (
        max(
            map(len, SuffixSorter(b"a" * 20_000).buckets(np.arange(20_000), size=1_000))
        )
        < 2_000
    )


@pytest.mark.parametrize("division", [{}, {"block_bytes": 8_000, "hot_anchor": 3}])
def test_dedup_matches_reference_regardless_of_partitioning(spark, division):
    rows = EDGE_CASE_ROWS + SHARED_PASSAGE_ROWS
    assert run_substring_dedup(documents(spark, rows), **division) == to_multiset(
        reference_substring_dedup(rows, 100)
    )


@pytest.mark.parametrize("length", [1, 11])
def test_custom_lengths_match_reference_on_repetitive_text(spark, length):
    rng = random.Random(length)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randrange(60))))
        for doc_id in range(60)
    ]
    assert run_substring_dedup(
        documents(spark, rows), length, block_bytes=500
    ) == to_multiset(reference_substring_dedup(rows, length))


def test_empty_input(spark):
    assert not run_substring_dedup(documents(spark, []))


def test_repeated_passages_match_reference_with_single_file_scan(spark, data_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in reference_substring_dedup(
            read_parquet_rows(data_dir), 100
        )
    ]
    report = queries.repeated_passages(spark, data_dir)
    assert to_multiset(report) == to_multiset(expected)
    assert get_final_plan(report).count("FileScan") == 1
