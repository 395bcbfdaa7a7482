"""Utilities for ragged arrays (stored as flat values plus offsets) and 64-bit hashing."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_row_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def row_sums(values: np.ndarray, offsets: np.ndarray, dtype=None) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    is_nonempty = offsets[:-1] < offsets[1:]
    sums = np.zeros((len(is_nonempty), *values.shape[1:]), dtype or values.dtype)
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def run_offsets(values: np.ndarray, breaks: np.ndarray | int = 0) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values, forcing a boundary at each index in ``breaks``."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    is_boundary[breaks] = True
    return np.flatnonzero(is_boundary)


def group_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable ascending sort indices of unsigned hashes, and the offsets of runs of equal hashes.

    Sorting the high bits packed with the indices is several times faster than ``argsort``. Only the
    rare hashes that collide on those bits can end up out of order and need a second sort.
    """
    if not len(hashes):
        return np.zeros(0, np.int64), np.zeros(1, np.int64)
    high_bits = hashes - hashes.min()
    index_bits = len(hashes).bit_length()
    high_bits >>= np.uint64(max(0, int(high_bits.max()).bit_length() + index_bits - 63))
    order = high_bits.view(np.int64) << index_bits | np.arange(len(hashes))
    order.sort()
    order &= (1 << index_bits) - 1
    sorted_hashes = hashes.take(order)
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        permutation = np.argsort(sorted_hashes, kind="stable")
        order = order[permutation]
        sorted_hashes = sorted_hashes[permutation]
    return order, run_offsets(sorted_hashes)


def scatter_run_values(
    values: np.ndarray, order: np.ndarray, runs: np.ndarray
) -> np.ndarray:
    """Scatter one value per :func:`group_hashes` run back to the original positions of that run's elements."""
    result = np.empty(len(order), values.dtype)
    result[order] = np.repeat(values, np.diff(runs))
    return result


def balanced_row_ranges(offsets: np.ndarray, target_size: int) -> list[tuple[int, int]]:
    """Split rows into ranges of similar total size. A range may exceed ``target_size`` by less than one row."""
    total_size = int(offsets[-1] - offsets[0])
    chunk_size = min(target_size, total_size // (total_size // target_size + 1) + 1)
    boundaries = run_offsets((offsets[:-1] - offsets[0]) // chunk_size).tolist()
    return list(zip(boundaries, boundaries[1:]))


def to_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    values = values + _GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    values ^= values >> np.uint64(31)
    return values


def extend(prefix_hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Combine each sequence's hash with the hash of its next element. Both inputs must be well mixed."""
    combined = prefix_hashes ^ (prefix_hashes >> np.uint64(29))
    combined *= _GOLDEN_GAMMA
    combined += next_hashes
    return combined


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each variable-length span ``values[start:end]`` in eight-byte chunks."""
    padded = np.concatenate((values.view(np.uint8), np.zeros(8, np.uint8)))
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    starts, sizes = starts * values.itemsize, (ends - starts) * values.itemsize
    hashes = (
        mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        + sizes.astype(np.uint64) * _GOLDEN_GAMMA
    )

    long_spans = np.flatnonzero(sizes > 8)
    n_extra_chunks = (sizes[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, n_extra_chunks)
    byte_offsets = 8 * concat_ranges(1, n_extra_chunks)
    chunks = (
        uint64_view[starts[span_ids] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(sizes[span_ids] - byte_offsets, 8)]
    )
    hashes[long_spans] += row_sums(
        mix64(chunks + byte_offsets.astype(np.uint64) * _GOLDEN_GAMMA),
        lengths_to_offsets(n_extra_chunks),
    )
    return hashes


def label_components(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node ``0 .. n_nodes - 1`` with the smallest node in its connected component."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        left, right = roots[left], roots[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    return roots
