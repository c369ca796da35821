"""NumPy helpers for hashing, grouping, and conversion to and from Arrow."""

import numpy as np
import pyarrow as pa

# Odd-valued constants from the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= _MIX_MULTIPLIER_2
    values ^= values >> 31
    return values


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise into an order-sensitive hash."""
    return mix64(first * GOLDEN_RATIO_64 + second)


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the hash of every complete sliding window of ``window_size`` values."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    acc = hashes[:num_windows].copy()
    for shift in range(1, window_size):
        acc *= GOLDEN_RATIO_64
        acc += hashes[shift : shift + num_windows]
    return mix64(acc)


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with these lengths, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges defined by ``starts`` and ``lengths``."""
    offsets = offsets_of(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_boundaries(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_boundary)


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order and the column sums of ``values`` for each key."""
    unique_keys, group_ids = np.unique(keys, return_inverse=True)
    return unique_keys, np.column_stack(
        [np.bincount(group_ids, column, len(unique_keys)) for column in values.T]
    )


def to_binary(values: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with the raw bytes of each slice of rows between adjacent ``row_offsets``."""
    values = np.ascontiguousarray(values)
    byte_offsets = (
        row_offsets.astype(np.int64) * values.itemsize * int(np.prod(values.shape[1:]))
    )
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(values.reshape(-1).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(row_offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return a string or binary column's bytes as a flat ``dtype`` array, plus row offsets. Nulls become empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets_buffer, data_buffer = column.buffers()
    byte_offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, column.offset * 8
    )
    values = np.frombuffer(data_buffer or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize
