"""NumPy and Arrow helpers shared by the operators' executor-side code."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2**64 divided by the golden ratio: an odd multiplier that spreads neighbouring values far apart.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
# The mask at index n keeps the first n bytes of a little-endian uint64.
LEADING_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hashes uint64 values with the SplitMix64 finaliser, which is bijective."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def uint64_windows(data: bytes, byte_order: str = "<") -> np.ndarray:
    """Returns a sliding 8-byte window as a uint64 at every offset from 0 to `len(data)`, zero-padded at the end."""
    return np.ndarray(len(data) + 1, f"{byte_order}u8", data + bytes(8), strides=(1,))


def item_lengths(items: Sequence[Sequence]) -> np.ndarray:
    return np.fromiter(map(len, items), np.int64, len(items))


def group_offsets(sizes: np.ndarray) -> np.ndarray:
    """Returns the start offset of each contiguous group, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def group_indices(sizes: np.ndarray) -> np.ndarray:
    """Returns the group index of each element, given the sizes of contiguous groups."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenates `range(start, start + size)` for each pair of start and size."""
    offsets = group_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def group_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Returns the sum of each contiguous group. Empty groups sum to zero."""
    sums = np.zeros(len(sizes), np.float64 if values.dtype.kind == "f" else np.int64)
    non_empty = sizes > 0
    sums[non_empty] = np.add.reduceat(
        values, group_offsets(sizes)[:-1][non_empty], dtype=sums.dtype
    )
    return sums


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Returns a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def run_length_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Returns the value and length of each run of equal values."""
    starts = np.flatnonzero(is_run_start(values))
    return values[starts], np.diff(starts, append=len(values))


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Returns the distinct values in ascending order and their counts."""
    return run_length_encode(np.sort(values))


def distinct_in_groups(
    values: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sorts and deduplicates the values within each contiguous group. Returns the values and the new group sizes."""
    values = values.copy()
    offsets = group_offsets(sizes)
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = is_run_start(values)
    is_first[offsets[:-1][sizes > 0]] = True
    return values[is_first], group_sums(is_first, sizes)


def sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Returns the distinct keys and the total count for each."""
    distinct_keys, codes = factorise(keys)
    return distinct_keys, np.bincount(codes, counts, len(distinct_keys)).astype(
        np.int64
    )


def factorise(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encodes `values`. Returns the distinct values in order of appearance and each value's code."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def index_in(values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Returns the index of each value in `keys`, or -1 if it is not found."""
    return (
        pc.index_in(pa.array(values), value_set=pa.array(keys)).fill_null(-1).to_numpy()
    )


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Returns a stable argsort of values in [0, 2**31), using `np.sort` because it is much faster than `np.argsort`."""
    return np.sort(values.astype(np.int64) << 32 | np.arange(len(values))) & 0xFFFFFFFF


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Splits items into contiguous slices whose total size, excluding the slice's last item, is below `limit`."""
    bounds = group_offsets(
        run_length_encode(group_offsets(sizes)[:-1] // limit)[1]
    ).tolist()
    return map(slice, bounds, bounds[1:])


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(group_offsets(sizes), pa.int32()), values)


def to_binary_array(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Wraps a contiguous array's buffer as an Arrow binary array whose values have the given byte sizes."""
    offsets = pa.array(group_offsets(sizes), pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, offsets, pa.py_buffer(data)]
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def list_sizes(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()
