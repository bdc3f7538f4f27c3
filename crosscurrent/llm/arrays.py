"""NumPy utilities for ragged arrays: variable-length sequences stored as flat values and offsets."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_MAX_VECTORIZED_HASH_BYTES = 96


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def random_uint64(count: int, seed: int) -> np.ndarray:
    """Generate ``count`` pseudo-random 64-bit values that are reproducible across machines."""
    initial_state = mix64(np.array([seed], np.uint64))
    return mix64(
        initial_state + np.arange(1, count + 1, dtype=np.uint64) * _GOLDEN_RATIO
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the sequence index for each position in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each run of consecutive true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def batch_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into consecutive slices, each at most ``target_size`` plus its last item's size."""
    batch_ids = lengths_to_offsets(sizes)[:-1] // target_size
    starts = np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(sizes)]))


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each range in ``data``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    first_blocks = uint64_windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(first_blocks + lengths.astype(np.uint64) * _GOLDEN_RATIO)
    active_indices = np.flatnonzero(lengths > 8)
    for offset in range(8, _MAX_VECTORIZED_HASH_BYTES, 8):
        remaining = lengths[active_indices] - offset
        blocks = (
            uint64_windows[starts[active_indices] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[active_indices] = mix64(hashes[active_indices] ^ blocks)
        active_indices = active_indices[remaining > 8]
    for index in active_indices:
        hashes[index] = xxhash.xxh3_64_intdigest(padded[starts[index] : ends[index]])
    return hashes


def unpack_binary(
    array: pa.Array, dtype: np.typing.DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a string or binary array without nulls into flat ``dtype`` values and offsets."""
    array = array.cast(pa.large_binary())
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(array) + 1, array.offset * 8)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each sequence into one binary value. This is the inverse of ``unpack_binary``."""
    values = np.ascontiguousarray(values)
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Pack each row of ``matrix`` into one binary value."""
    return pack_binary(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per sequence."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per row of ``matrix``."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def binomial_upper_bound(trials: int, success_prob: float, tail_prob: float) -> int:
    """Return the smallest count that a binomial variable exceeds with probability at most ``tail_prob``."""
    pmf = np.polynomial.polynomial.polypow([1 - success_prob, success_prob], trials)
    return int(np.searchsorted(np.cumsum(pmf), 1 - tail_prob))
