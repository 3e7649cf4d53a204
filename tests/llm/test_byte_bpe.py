import struct
from base64 import b64decode
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from rowtide.llm import byte_bpe, queries
from tests.llm.corpus import EDGE_CASE_ROWS, documents, read_parquet_rows
from tests.support import to_multiset, frame


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.Vocabulary.read(
        queries.resolve_tokenizer_path(queries.BYTE_VOCABULARY)
    )


@pytest.fixture(scope="module")
def expected_ids():
    lines = (
        Path(queries.resolve_tokenizer_path(queries.BYTE_VOCABULARY))
        .read_bytes()
        .splitlines()
    )
    ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding(
        "ranks",
        pat_str=byte_bpe.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


REPETITIVE_TEXTS = st.builds(
    str.__mul__, st.text("abe .'s\n0é", max_size=6), st.integers(1, 90)
)


@settings(deadline=None)
@given(st.lists(st.text() | REPETITIVE_TEXTS, min_size=1, max_size=6))
def test_token_ids_match_tiktoken(vocabulary, expected_ids, texts):
    ids, counts = vocabulary.encode([text.encode() for text in texts])
    assert ids.tolist() == [token for text in texts for token in expected_ids(text)]
    assert counts.tolist() == [len(expected_ids(text)) for text in texts]


@pytest.mark.parametrize("plane", [0, 1, 2, 3, 14])
def test_pretokenization_matches_tiktoken_for_every_code_point(
    vocabulary, expected_ids, plane
):
    code_points = (
        code_point
        for code_point in range(plane << 16, plane + 1 << 16)
        if not 0xD800 <= code_point < 0xE000
    )
    text = "".join(f"{chr(code_point)}'s " for code_point in code_points)
    assert np.array_equal(vocabulary.encode([text.encode()])[0], expected_ids(text))


@pytest.mark.parametrize("pairs", [2, 200])
def test_equal_rank_pairs_merge_leftmost_first(pairs):
    vocabulary = byte_bpe.Vocabulary(
        {bytes([value]): value for value in range(256)} | {b"aa": 256}
    )
    assert vocabulary.encode([b"aa" * pairs + b"a"])[0].tolist() == [256] * pairs + [
        ord("a")
    ]


def test_edge_case_documents_round_trip(spark, vocabulary, expected_ids):
    encoded = byte_bpe.encode(documents(spark, EDGE_CASE_ROWS), vocabulary)
    rows = encoded.select(
        "doc_id", "token_ids", byte_bpe.decode("token_ids", vocabulary), "block"
    ).collect()
    expected = [
        (doc_id, tuple(expected_ids(text)), (text or "").encode(), "block")
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert to_multiset(
        (doc_id, tuple(ids), bytes(decoded), extra)
        for doc_id, ids, decoded, extra in rows
    ) == to_multiset(expected)


def test_handles_empty_input_and_null_token_ids(spark, vocabulary):
    assert not byte_bpe.encode(documents(spark, []), vocabulary).collect()
    ids_df = frame(spark, [(None,), ([],)], "ids array<int>")
    assert to_multiset(
        ids_df.select(byte_bpe.decode("ids", vocabulary))
    ) == to_multiset([(None,), (b"",)])


def test_corpus_report_matches_tiktoken(spark, data_dir, expected_ids):
    def compute_count_and_digests(text):
        ids = expected_ids(text)
        return (
            len(ids),
            sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    expected = [
        (doc_id, *compute_count_and_digests(text))
        for doc_id, text in read_parquet_rows(data_dir)
    ]
    assert to_multiset(queries.byte_bpe_round_trip(spark, data_dir)) == to_multiset(
        expected
    )
