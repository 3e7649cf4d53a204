from itertools import accumulate
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from rowtide.llm import queries
from rowtide.llm.range_coder import MAX_ID, compress, decompress
from rowtide.llm.token_files import read_tokens, write_tokens
from rowtide.llm.word_encoder import WordCache, load_word_encoder
from tests.llm.corpus import EDGE_CASE_ROWS, documents, read_parquet_rows
from tests.support import to_multiset


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(queries.resolve_tokenizer_path(queries.WORD_TOKENIZER))


@pytest.fixture(scope="module")
def tiny_cache(tokenizer):
    return WordCache(tokenizer, slot_bits=3, capacity=50)


def encode_token_bytes(tokenizer, text):
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
    ).tobytes()


@settings(deadline=None, max_examples=30)
@given(
    st.lists(st.integers(0, 5) | st.integers(0, MAX_ID), max_size=40),
    st.integers(1, 60),
)
def test_compression_round_trips_arbitrary_blocks(ids, repeats):
    assert (
        decompress(compress(np.array(ids * repeats, np.int64))).tolist()
        == ids * repeats
    )


def test_compression_round_trips_large_random_block():
    ids = np.random.default_rng(0).integers(0, MAX_ID, 400_003)
    assert np.array_equal(decompress(compress(ids)), ids)


def test_compression_uses_each_context_order():
    rng = np.random.default_rng(0)
    first, second = rng.integers(0, 16, (2, 60_000))
    skewed = rng.choice(256, 60_000, p=[0.9, *[0.1 / 255] * 255])
    pairs = np.stack([first, first + 16], 1)
    triples = np.stack([first, second + 16, (first ^ second) + 32], 1)
    bits_per_token = [
        8 * len(compress(ids.ravel())) / ids.size for ids in (skewed, pairs, triples)
    ]
    # Without the corresponding context order, these would take about 8, 5 and 5.6 bits per token.
    assert bits_per_token[0] < 1.6 and bits_per_token[1] < 3 and bits_per_token[2] < 4.3


def test_rejects_corrupt_blocks_and_out_of_range_ids():
    block = compress(np.arange(1000))
    # Deliberately corrupt blocks: empty, truncated and with one bit flipped.
    for corrupt_block in (
        b"",
        block[:-1],
        block[:200] + bytes([block[200] ^ 1]) + block[201:],
    ):
        with pytest.raises(ValueError, match="damaged"):
            decompress(corrupt_block)
    with pytest.raises(ValueError, match="token ids"):
        compress(np.array([-1]))


@settings(deadline=None, max_examples=200)
@given(st.lists(st.text() | st.text("aBsΣ'.,!1 \ń क़"), min_size=1, max_size=5))
def test_word_cache_matches_tokenizer_on_overflow(tokenizer, tiny_cache, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    ids, counts = tiny_cache.encode([text.encode() for text in texts])
    assert (ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="word"):
        load_word_encoder(spark, queries.resolve_tokenizer_path("byte_bpe_50k.json"))


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["awkward", "none"])
def test_token_files_store_all_rows_in_order_with_contiguous_offsets(
    spark, tmp_path, tokenizer, rows
):
    encoder = load_word_encoder(
        spark, queries.resolve_tokenizer_path(queries.WORD_TOKENIZER)
    )
    write_tokens(documents(spark, rows), str(tmp_path), encoder, 2, block_ids=300)
    token_rows = read_tokens(spark, str(tmp_path)).orderBy("start").collect()

    assert to_multiset(
        (row.doc_id, bytes(row.ids)) for row in token_rows
    ) == to_multiset((i, encode_token_bytes(tokenizer, text)) for i, text in rows)
    assert [row.doc_id for row in token_rows] == sorted(
        (i for i, _ in rows), key=lambda i: (i is None, i or 0)
    )
    assert [row.start for row in token_rows] == [
        0,
        *accumulate(row.n_tokens for row in token_rows),
    ][:-1]
    with pytest.raises(AnalysisException, match="exists"):
        write_tokens(documents(spark, rows), str(tmp_path), encoder, 2)


def test_token_stream_round_trip_matches_tokenizer(spark, data_dir, tokenizer):
    expected, offset = [], 0
    for doc_id, text in sorted(read_parquet_rows(data_dir)):
        token_bytes = encode_token_bytes(tokenizer, text)
        expected.append((doc_id, offset, len(token_bytes) // 4, crc32(token_bytes)))
        offset += len(token_bytes) // 4
    assert to_multiset(queries.token_stream_round_trip(spark, data_dir)) == to_multiset(
        expected
    )
