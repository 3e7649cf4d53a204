"""Byte-level BPE tokenizer that uses a rank file to encode texts as token ids and decode them.

A regex pre-tokenizes each text into pieces. Within a piece, the adjacent token pair whose concatenated bytes
have the lowest rank is merged (leftmost first on ties) until no pair has a rank. A segment tree over the
piece's byte positions stores the rank of the pair starting at each position, with the position packed into
the low bits, so the root is always the next merge. Each merge updates three leaves in logarithmic time.

Short pieces are deduplicated and merged in vectorised batches, one tree per piece. Long pieces are too rare
to benefit from batching and are merged individually.
"""

from __future__ import annotations

import sys
from base64 import b64decode
from collections.abc import Mapping
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.llm.arrays import (
    to_binary_array,
    to_list_array,
    bounded_slices,
    flatten_lists,
    group_sums,
    list_sizes,
    group_offsets,
    concat_ranges,
    item_lengths,
)
from rowtide.llm.documents import CHUNK_BYTES, annotate, chunk_slices

# Pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NO_RANK = 2**31 - 1
_POSITION_MASK = 2**32 - 1
_NO_PAIR = _NO_RANK << 32
_TOMBSTONE = -1
_MAX_SHORT_PIECE_LENGTH = 128
_LEAVES_PER_BATCH = 2**17
# Chunk size for encoding. Duplicate pieces within a chunk are merged only once.
_SHARED_BYTES = 2**22
_SURROGATES = range(0xD800, 0xE000)
_UNASSIGNED_CHAR = "\uffff"


class _PreTokenizer:
    """Splits texts into regex matches, consistent with the Unicode tables of the tokenizer libraries.

    `regex` adopts new Unicode versions before those libraries do. A letter known only to `regex` would shift
    piece boundaries and change the ids a model expects, so such characters are treated as unassigned.
    """

    def __init__(self, pattern: str) -> None:
        code_points = chain(
            range(_SURROGATES.start), range(_SURROGATES.stop, sys.maxunicode + 1)
        )
        assigned_chars = regex.sub(
            r"[\p{Cn}\p{Co}]+", "", "".join(map(chr, code_points))
        )
        newer_chars = tokenizers.normalizers.Replace(
            tokenizers.Regex(r"\P{Cn}+"), ""
        ).normalize_str(assigned_chars)
        self._pattern = regex.compile(pattern)
        self._newer = frozenset(newer_chars)

    def pieces(self, text: str) -> list[str]:
        if text.isascii() or self._newer.isdisjoint(text):
            return self._pattern.findall(text)
        masked = "".join(
            _UNASSIGNED_CHAR if character in self._newer else character
            for character in text
        )
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        ]


class Vocabulary:
    """A BPE vocabulary in which each token's rank is also its id. All 256 single bytes must be tokens."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        self._ranks = dict(ranks)
        self._splitter = _PreTokenizer(pattern)
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )
        self._byte_ids = np.array([ranks[bytes([value])] for value in range(256)])
        pairs = [
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        self._pairs, self._pair_ranks = np.array(
            sorted([*pairs, (_NO_PAIR, _NO_RANK)])
        ).T.copy()

    @classmethod
    def read(cls, path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a vocabulary from a local file with one base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls({b64decode(token): int(rank) for token, rank in lines}, pattern)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        pieces, piece_counts = [], []
        for chunk in bounded_slices(item_lengths(texts) + 1, CHUNK_BYTES):
            pieces_per_text = [
                self._splitter.pieces(text.decode(errors="replace"))
                for text in texts[chunk]
            ]
            pieces.append(
                pa.array(list(chain.from_iterable(pieces_per_text)), pa.string())
            )
            piece_counts.extend(map(len, pieces_per_text))
        dict_encoded = (
            pa.chunked_array(pieces, pa.string())
            .combine_chunks()
            .cast(pa.binary())
            .dictionary_encode()
        )
        ids = self._encode_pieces(dict_encoded.dictionary).take(dict_encoded.indices)
        return flatten_lists(ids), group_sums(
            list_sizes(ids), np.array(piece_counts, np.int64)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes. Null lists decode to null."""
        token_chunks = (
            to_list_array(
                self._tokens.take(ids[chunk].flatten()), list_sizes(ids[chunk])
            )
            for chunk in chunk_slices(ids)
        )
        return pc.if_else(
            ids.is_valid(),
            pa.concat_arrays([pc.binary_join(tokens, b"") for tokens in token_chunks]),
            None,
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode each piece. A piece in the vocabulary maps directly to its id, even if no merges would produce it."""
        lengths = pc.binary_length(pieces).to_numpy().astype(np.int64)
        starts = group_offsets(lengths)[:-1]
        exact_match_ids = (
            pc.index_in(pieces, self._tokens).fill_null(_TOMBSTONE).to_numpy()
        )
        data = b"".join(pieces.to_pylist())
        # Store each token id at the offset of the token's first byte.
        ids = np.full(len(data), _TOMBSTONE, np.int32)
        ids[starts] = exact_match_ids

        widths = np.where(
            exact_match_ids == _TOMBSTONE,
            2 ** np.ceil(np.log2(lengths)).astype(np.int64),
            0,
        )
        for piece_index in np.flatnonzero(widths > _MAX_SHORT_PIECE_LENGTH):
            span = slice(
                starts[piece_index], starts[piece_index] + lengths[piece_index]
            )
            ids[span] = self._merge_alone(data[span])
        for width in np.unique(
            widths[(widths > 0) & (widths <= _MAX_SHORT_PIECE_LENGTH)]
        ).tolist():
            piece_indices = np.flatnonzero(widths == width)
            for batch in np.array_split(
                piece_indices, 1 + len(piece_indices) * width // _LEAVES_PER_BATCH
            ):
                positions = concat_ranges(starts[batch], lengths[batch])
                ids[positions] = self._merge_together(
                    np.frombuffer(data, np.uint8)[positions], lengths[batch], width
                )
        return to_list_array(
            ids[ids != _TOMBSTONE], group_sums(ids != _TOMBSTONE, lengths)
        )

    def _merge_together(
        self, data: np.ndarray, lengths: np.ndarray, width: int
    ) -> np.ndarray:
        """Run BPE on a batch of pieces, applying one merge to every unfinished piece per iteration."""
        # Each piece has `width` slots plus an empty sentinel slot, so its first and last tokens have a neighbour.
        piece_offsets = np.arange(len(lengths)) * (width + 1)
        slots = concat_ranges(piece_offsets, lengths)
        ids = np.full(len(lengths) * (width + 1), _TOMBSTONE)
        ids[slots] = self._byte_ids[data]
        next_pos = np.arange(len(ids)) + 1
        prev_pos = np.arange(len(ids)) - 1

        trees = np.empty((len(lengths), 2 * width), np.int64)
        trees[:, width:] = self._rank(ids, np.roll(ids, -1)).reshape(-1, width + 1)[
            :, :width
        ] << 32 | np.arange(width)
        for node in reversed(range(1, width)):
            trees[:, node] = np.minimum(trees[:, 2 * node], trees[:, 2 * node + 1])
        trees = trees.ravel()
        tree_offsets = np.arange(len(lengths)) * 2 * width

        while (unfinished := trees[tree_offsets + 1] < _NO_PAIR).any():
            tree_offsets = tree_offsets[unfinished]
            piece_offsets = piece_offsets[unfinished]
            best_pair = trees[tree_offsets + 1]
            left = piece_offsets + (best_pair & _POSITION_MASK)
            right, before = next_pos[left], prev_pos[left]
            after = next_pos[right]
            ids[left], ids[right], next_pos[left], prev_pos[after] = (
                best_pair >> 32,
                _TOMBSTONE,
                after,
                left,
            )

            changed = np.stack([np.maximum(before, piece_offsets), left, right])
            nodes = changed - piece_offsets + width
            trees[tree_offsets + nodes] = (
                self._rank(ids[changed], ids[next_pos[changed]]) << 32
                | changed - piece_offsets
            )
            for _ in range(width.bit_length() - 1):
                min_values = np.minimum(
                    trees[tree_offsets + nodes], trees[tree_offsets + (nodes ^ 1)]
                )
                nodes >>= 1
                trees[tree_offsets + nodes] = min_values
        return ids[slots]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[indices] == pairs, self._pair_ranks[indices], _NO_RANK
        )

    def _merge_alone(self, piece: bytes) -> list[int]:
        size = len(piece)
        ids = self._byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        tree = [_NO_PAIR] * (2 * size)
        next_pos = list(range(1, size + 1))
        prev_pos = list(range(-1, size))

        def update_tree(start: int) -> None:
            has_pair = ids[start] != _TOMBSTONE and next_pos[start] < size
            rank = (
                self._ranks.get(piece[start : next_pos[next_pos[start]]], _NO_RANK)
                if has_pair
                else _NO_RANK
            )
            node, min_value = size + start, rank << 32 | start
            while node and tree[node] != min_value:
                tree[node] = min_value
                node, min_value = node >> 1, min(min_value, tree[node ^ 1])

        for start in range(size):
            update_tree(start)
        while tree[1] < _NO_PAIR:
            rank, left = tree[1] >> 32, tree[1] & _POSITION_MASK
            right = next_pos[left]
            after = next_pos[right]
            ids[left], ids[right], next_pos[left], prev_pos[after] = (
                rank,
                _TOMBSTONE,
                after,
                left,
            )
            for start in (max(prev_pos[left], 0), left, right):
                update_tree(start)
        return ids


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each document, adding `token_ids` and `n_tokens` columns.

    Null and empty texts produce no tokens, and special tokens are encoded as ordinary text. The ids are an array,
    or a binary of little-endian uint32 values if `packed` is set. `round_trip` also adds a `decoded` column with
    the decoded bytes, which uses half the memory of a separate `decode` call in the same stage.
    """

    def encode_batch(texts: list[bytes]) -> list:
        ids, counts = vocabulary.encode(texts)
        columns = [
            (
                to_binary_array(ids.astype("<u4"), 4 * counts)
                if packed
                else to_list_array(ids, counts)
            ),
            counts,
        ]
        return (
            [*columns, vocabulary.decode(to_list_array(ids, counts))]
            if round_trip
            else columns
        )

    schema = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens bigint"
    return annotate(
        docs,
        encode_batch,
        f"{schema}, decoded binary" if round_trip else schema,
        chunk_bytes=_SHARED_BYTES,
    )


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode a column of token id arrays to bytes, preserving nulls. An out-of-range id fails the job."""

    def compute(id_lists: pa.Array) -> pa.Array:
        return vocabulary.decode(id_lists)

    return F.arrow_udf(compute, "binary")(ids)
