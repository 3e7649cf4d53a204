import re
from collections import defaultdict
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowtide.llm import queries
from rowtide.llm.decontamination import SHARD_BYTES, find_contamination
from rowtide.llm.wu_manber import PatternSet
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    to_lowercase_bytes,
    generate_text,
    read_parquet_rows,
)
from tests.support import to_multiset, frame

ITEM_COLUMNS = "item_id bigint, text string"
QUESTION = generate_text(50, 25).split()
BENCHMARK_ITEMS = [
    (9, " ".join(QUESTION)),
    (10, " ".join(QUESTION[10:]) + " and more"),
    (11, "One!"),
    (11, "One!"),
    (12, "line same line"),
    (13, None),
    (14, "?!"),
    (None, "été 日本語"),
]
CONTAMINATED_ROWS = [
    (20, "So: " + ",\n".join(QUESTION[3:22]).replace("a", "A") + "."),
    (21, " ".join(QUESTION[:9])),
    (22, " ".join(QUESTION[9:18])),
    (23, "x" + " ".join(QUESTION[:10]) + " someone"),
]


def split_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", to_lowercase_bytes(text))
    )


def reference_search(rows, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for start in range(max(len(split_words(text)) - 9, bool(split_words(text)))):
            item_ids_by_ngram[split_words(text)[start : start + 10]].add(item_id)
    widths = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words = split_words(text)
        hit_positions = set()
        item_ids = set()
        for width in widths:
            for start in range(len(words) - width + 1):
                if words[start : start + width] in item_ids_by_ngram:
                    hit_positions.update(range(start, start + width))
                    item_ids |= item_ids_by_ngram[words[start : start + width]]
        yield doc_id, len(words), tuple(sorted(hit_positions)), tuple(
            sorted(map(str, item_ids - {None}))
        ), bool(hit_positions)


@settings(deadline=None)
@given(
    st.text("ab\0", max_size=200),
    st.lists(st.tuples(st.integers(0, 200), st.integers(1, 90)), max_size=8),
)
def test_pattern_set_finds_every_occurrence(base_text, pattern_slices):
    text = base_text.encode() * 4
    patterns = [
        text[start : start + size] or b"b" * size for start, size in pattern_slices
    ]
    expected = [
        (start, n)
        for start in range(len(text))
        for n, p in enumerate(patterns)
        if text.startswith(p, start)
    ]
    assert sorted(zip(*PatternSet(patterns).find(text))) == expected


@pytest.mark.parametrize("shard_bytes", [SHARD_BYTES, 150])
def test_contamination_matches_reference_with_one_or_more_shards(spark, shard_bytes):
    docs = documents(spark, EDGE_CASE_ROWS + CONTAMINATED_ROWS)
    result = find_contamination(
        docs, frame(spark, BENCHMARK_ITEMS, ITEM_COLUMNS), shard_bytes=shard_bytes
    ).collect()
    actual = (
        (
            row.doc_id,
            row.n_words,
            tuple(row.hit_words),
            tuple(row.item_ids),
            row.contaminated,
        )
        for row in result
    )
    assert to_multiset(actual) == to_multiset(
        reference_search(EDGE_CASE_ROWS + CONTAMINATED_ROWS, BENCHMARK_ITEMS)
    )
    assert set(result[0].asDict()) == {
        *docs.columns,
        "hit_words",
        "item_ids",
        "contaminated",
    }


@pytest.mark.parametrize("cells", [2**23, 16], ids=["roomy filter", "crowded filter"])
def test_multi_shard_benchmark_scans_corpus_twice(spark, monkeypatch, cells):
    monkeypatch.setattr("rowtide.llm.window_screen.MAX_CELLS", cells)
    items = [
        (item_id, generate_text(1_000 + item_id, 4 + item_id)) for item_id in range(30)
    ]
    rows = [
        (
            n,
            f"{generate_text(n, 50)} {items[n % 30][1] * (n % 3 == 0)} {generate_text(-n, n % 7)}",
        )
        for n in range(1, 200)
    ]
    rows += [
        (500, items[20][1]),
        (501, items[21][1]),
        (502, f"{items[25][1]} x {items[25][1]} {items[2][1]}"),
    ]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = frame(spark, rows, "doc_id bigint, text string").mapInArrow(
        count_rows, "doc_id bigint, text string"
    )
    result = find_contamination(
        docs, frame(spark, items, ITEM_COLUMNS), shard_bytes=500
    ).collect()
    actual = (
        (
            row.doc_id,
            row.n_words,
            tuple(row.hit_words),
            tuple(row.item_ids),
            row.contaminated,
        )
        for row in result
    )
    assert to_multiset(actual) == to_multiset(
        reference_search(rows, items)
    ) and rows_read.value == 2 * len(rows)


def test_handles_empty_corpus_and_empty_benchmark(spark):
    for shard_bytes in (SHARD_BYTES, 300):
        assert not find_contamination(
            documents(spark, []),
            frame(spark, BENCHMARK_ITEMS, ITEM_COLUMNS),
            shard_bytes=shard_bytes,
        ).head()
    result = find_contamination(
        documents(spark, CONTAMINATED_ROWS), frame(spark, [], ITEM_COLUMNS)
    )
    assert [row.contaminated for row in result.collect()] == [False] * len(
        CONTAMINATED_ROWS
    )


def test_corpus_report_matches_reference(spark, data_dir):
    items = read_parquet_rows(data_dir, "benchmark", ("item_id", "text"))
    expected = [
        (
            doc_id,
            n_words,
            len(hit_positions),
            len(item_ids),
            sha256(",".join(item_ids).encode()).hexdigest(),
            is_contaminated,
        )
        for doc_id, n_words, hit_positions, item_ids, is_contaminated in reference_search(
            read_parquet_rows(data_dir), items
        )
    ]
    assert any(row[-1] for row in expected) and to_multiset(
        queries.benchmark_overlap(spark, data_dir)
    ) == to_multiset(expected)
