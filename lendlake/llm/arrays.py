"""Ragged arrays for use inside tasks.

A ragged array is a flat numpy array with `bounds`: row i is `values[bounds[i]:bounds[i + 1]]`.
That is also Arrow's layout for strings and lists, so the two convert without a loop.
"""

import numpy as np
import pyarrow as pa


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def bounds_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """For each value, the row that it belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges `[start, start + length)`, one after another."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """The bounds of the runs of equal neighbours."""
    is_bound = np.ones(len(values) + 1, bool)
    is_bound[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_bound)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Like `np.unique`, which is several times slower on many distinct integers."""
    values = np.sort(values)
    return values[run_bounds(values)[:-1]]


def reduce_rows(
    operation: np.ufunc, values: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Reduce each row, giving zero for an empty one."""
    reduced = np.zeros((len(bounds) - 1, *values.shape[1:]), values.dtype)
    filled = np.flatnonzero(np.diff(bounds))
    if len(filled):
        reduced[filled] = operation.reduceat(values, bounds[filled], dtype=values.dtype)
    return reduced


def find_key_indices(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The place of each wanted key among sorted keys, or `len(keys)` if it isn't there."""
    places = np.searchsorted(keys, wanted)
    if len(keys):
        places[keys.take(places, mode="clip") != wanted] = len(keys)
    return places


def might_contain(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For each hash, whether its bit is set. The bytes of `bits` number a power of two."""
    return (
        bits.take(keys >> 3 & len(bits) - 1) >> (keys.astype(np.uint8) & 7) & 1
    ).view(bool)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Spread integers evenly over 64 bits, one to one. This is SplitMix64's output function."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def flatten_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and bounds of a string or binary column. Null is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Each row's values as one binary string."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def to_list_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)
