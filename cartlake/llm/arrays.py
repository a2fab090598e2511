"""Small vectorized building blocks for work on batches inside tasks."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
SPLITMIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on all others."""
    mixed = values ^ (values >> 30)
    mixed *= SPLITMIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= SPLITMIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def gram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of ``length`` consecutive hashes, by the run's first position."""
    n_grams = max(len(hashes) - length + 1, 0)
    grams = hashes[:n_grams].copy()
    for position in range(1, length):
        grams *= GOLDEN_RATIO_64
        grams += hashes[position : position + n_grams]
    return mix(grams)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several ranges starts when they are laid end to end, and where all end."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the given ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value is the first, or differs from the one before it."""
    starts = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=starts[1:])
    return starts


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    ordered = np.sort(values)
    return ordered[run_start_mask(ordered)]


def range_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Whether each of ``size`` positions lies in any of the ranges."""
    depth = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(depth[:size]) > 0


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """The bytes between consecutive offsets, without copying them."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary_array(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The inverse of :func:`as_strings`: all bytes, and the offsets of the strings from 0."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def extract_substrings(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.LargeBinaryArray:
    """Copies of byte ranges that may overlap and come in any order."""
    # Every second entry spans one of the ranges; those in between are never read.
    edges = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [len(data)]])
    return to_binary_array(data, edges).take(np.arange(1, 2 * len(starts), 2))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """The values between consecutive offsets, as a column of arrays."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
