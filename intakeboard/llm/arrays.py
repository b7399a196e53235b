"""Vectorised helpers for the work inside a task.

Rows of different lengths are held as one flat array plus `bounds`, so that row i is `flat[bounds[i]:bounds[i + 1]]`.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The constants of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The bounds of rows with these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """The row of every item."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of every row of integers."""
    return np.diff(lengths_to_offsets(values)[bounds])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all the ranges, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    numbers = np.repeat(starts - bounds[:-1], lengths)
    numbers += np.arange(bounds[-1])
    return numbers


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Whether each item is the first or differs from the one before in any key."""
    opens = np.ones(len(keys[0]), bool)
    opens[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return opens


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers, one to one."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every `width` consecutive hashes."""
    count = max(len(hashes) - width + 1, 0)
    combined = np.zeros(count, np.uint64)
    for place in range(width):
        combined ^= hashes[place : place + count]
        combined *= GOLDEN_RATIO_64
    return combined


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and the bounds of strings or binary values that are not null."""
    _, offsets, data = values.buffers()
    kind = (
        np.int64 if values.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    bounds = np.frombuffer(offsets, kind, values.offset + len(values) + 1)[
        values.offset :
    ].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """For every position up to the end itself, the next eight bytes as one integer. Zeros follow the end."""
    return np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )


def to_binary_array(items: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The memory of every row as a binary value."""
    buffers = [None, pa.py_buffer(bounds * items.itemsize), pa.py_buffer(items)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)
