"""NumPy utilities for ragged arrays: many short runs of values concatenated into one flat array."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

# Odd multipliers with well-distributed bits: the golden ratio and the SplitMix64 finaliser constants.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def enable_memory_reuse() -> None:
    """Make this process reuse the memory of temporary arrays instead of faulting in new pages for each.

    The C allocator returns freed blocks to the OS unless a larger block (up to 32 MB) has already been freed.
    """
    np.empty(31 << 20, np.uint8)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with a bijective mixing function."""
    mixed = values.astype(np.uint64)
    for multiplier in _MIX_MULTIPLIERS:
        mixed ^= mixed >> np.uint64(30)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run ``sizes`` to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def sizes_to_run_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the run ``sizes``."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row of ``columns`` and each row that differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the maximal runs of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[0::2], boundaries[1::2]


def count_true_by_segment(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values between each pair of consecutive ``offsets``."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return them sorted."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    running_max_end = np.maximum.accumulate(ends[order])
    is_new_interval = np.ones(len(starts), bool)
    is_new_interval[1:] = starts[1:] > running_max_end[:-1]
    return starts[is_new_interval], running_max_end[np.roll(is_new_interval, -1)]


def radix_argsort(*columns: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort rows by unsigned ``columns``, most significant column first.

    NumPy's integer sort is many times faster than its argsort, so this radix sort packs each digit and its
    row index into a single integer, using the widest digits that fit.
    """
    row_indices = np.arange(len(columns[0]), dtype=np.uint64)
    index_bits = len(row_indices).bit_length()
    order = None
    for digit in _radix_digits(columns, 64 - index_bits) if len(row_indices) else ():
        keys = (digit if order is None else digit.take(order)) << np.uint64(index_bits)
        keys |= row_indices
        keys.sort()
        keys &= np.uint64((1 << index_bits) - 1)
        order = (
            keys.view(np.int64) if order is None else order.take(keys.view(np.int64))
        )
    return row_indices.view(np.int64) if order is None else order


def _radix_digits(columns: Sequence[np.ndarray], width: int) -> Iterator[np.ndarray]:
    """Yield the columns' varying bits, least significant first, packed into the low ``width`` bits of each digit."""
    digit, used_bits = None, 0
    for column in reversed(columns):
        values = (column - column.min()).astype(np.uint64, copy=False)
        remaining_bits = int(values.max()).bit_length()
        while remaining_bits > 0:
            digit = digit | values << np.uint64(used_bits) if used_bits else values
            added_bits = min(remaining_bits, width - used_bits)
            used_bits = (used_bits + added_bits) % width
            remaining_bits = remaining_bits - added_bits
            if not used_bits:
                yield digit
                values = values >> np.uint64(added_bits)
    if used_bits:
        yield digit


def is_repeated(keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the keys that occur more than once."""
    order = np.argsort(keys)
    is_run_start = run_start_mask(keys[order])
    is_duplicate = np.empty(len(keys), bool)
    is_duplicate[order] = ~(is_run_start & np.roll(is_run_start, -1))
    return is_duplicate


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from the raw bytes of each run of ``values`` between ``offsets``."""
    byte_offsets = pa.py_buffer(offsets.astype(np.int32) * values.itemsize)
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def binary_values(
    column: pa.Array, dtype: np.dtype | type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and values of a binary or string array. Inverse of :func:`binary_array`."""
    column = column.cast(pa.large_binary())
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return (offsets - offsets[0]) // values.itemsize, values
