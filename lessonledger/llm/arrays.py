"""Conversion between Arrow columns and flat NumPy arrays, and NumPy grouping helpers."""

import numpy as np
import pyarrow as pa


def unpack_column(
    column: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and row offsets of a string or binary column."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def pack_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column whose row ``i`` holds ``values[offsets[i]:offsets[i + 1]]``."""
    data = np.ascontiguousarray(values).view(np.uint8)
    byte_offsets = np.asarray(offsets, np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the cumulative sums of ``lengths`` with a leading 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def sum_segments(values: np.ndarray, offsets: np.ndarray, dtype=np.int64) -> np.ndarray:
    """Sum each segment between consecutive offsets. The offsets must span all of ``values``."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any column."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal rows."""
    return np.append(np.flatnonzero(is_run_start(*columns)), len(columns[0]))


def has_lower_ranked_duplicate(ranks: np.ndarray, *key_cols: np.ndarray) -> np.ndarray:
    """Return a mask of the rows for which another row has the same key and a smaller rank."""
    order = np.argsort(key_cols[0])
    offsets = find_run_offsets(*(column[order] for column in key_cols))
    # Sorting by the first key column is much faster, and suffices unless other columns split a run.
    if len(offsets) != len(find_run_offsets(key_cols[0][order])):
        order = np.lexsort(key_cols)
        offsets = find_run_offsets(*(column[order] for column in key_cols))
    sorted_ranks = ranks[order]
    result = np.empty(len(ranks), bool)
    result[order] = sorted_ranks > np.repeat(
        np.minimum.reduceat(sorted_ranks, offsets[:-1]), np.diff(offsets)
    )
    return result


def span_coverage_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of size ``length`` marking the positions covered by any half-open span."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        ends, minlength=length + 1
    )
    return np.cumsum(deltas[:length]) > 0


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values
