"""Vectorized word splitting and hashing for text batches, without a Python object per word."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartlake.llm.arrays import (
    GOLDEN_RATIO_64,
    from_binary_array,
    mix,
    lengths_to_offsets,
    expand_ranges,
    extract_substrings,
)

SPACE = 0x20
WHITESPACE = b" \t\n\v\f\r"

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def build_word_translation(separators: bytes, lower_case: bool = False) -> bytes:
    """Build a byte translation table that maps separators to spaces and optionally lowercases A-Z."""
    uppercase = string.ascii_uppercase.encode() if lower_case else b""
    return bytes.maketrans(
        separators + uppercase, b" " * len(separators) + uppercase.lower()
    )


@dataclass(frozen=True)
class Words:
    """The words of several texts, concatenated in ``data`` with one space after each word.

    Word ``i`` starts at byte ``bounds[i]``, and text ``t`` starts at word ``firsts[t]``. Both
    arrays include a final end offset.
    """

    data: np.ndarray
    bounds: np.ndarray
    firsts: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, translation: bytes) -> "Words":
        """Split UTF-8 texts into words using a table from :func:`build_word_translation`."""
        empty, space = (pa.scalar(value, texts.type) for value in (b"", b" "))
        raw, offsets = from_binary_array(
            pc.binary_join_element_wise(texts, empty, space)
        )
        data = np.frombuffer(raw.tobytes().translate(translation), np.uint8)
        keep_mask = data != SPACE
        last_byte_indices = np.flatnonzero(keep_mask[:-1] > keep_mask[1:])
        keep_mask[last_byte_indices + 1] = True
        return cls.of_spaced(
            data[keep_mask], np.searchsorted(last_byte_indices, offsets)
        )

    @classmethod
    def of_spaced(cls, data: np.ndarray, text_offsets: np.ndarray) -> "Words":
        """Build an instance from bytes that already have exactly one space after each word."""
        return cls(
            data, np.concatenate([[0], np.flatnonzero(data == SPACE) + 1]), text_offsets
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.firsts)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word position."""
        return np.searchsorted(self.firsts, positions, "right") - 1

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and text index of each ``length``-word window within a text."""
        n_windows = np.maximum(self.counts - length + 1, 0)
        return expand_ranges(self.firsts[:-1], n_windows), np.repeat(
            np.arange(len(n_windows)), n_windows
        )

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> pa.LargeBinaryArray:
        """Return the bytes of each word range, including the space after each word."""
        return extract_substrings(self.data, self.bounds[starts], self.bounds[ends])

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes in 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        blocks = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        starts = self.bounds[:-1]
        lengths = np.diff(self.bounds)
        hashes = mix(blocks[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])

        long_indices = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_indices] - 1) // 8
        block_offsets = 8 * expand_ranges(
            np.ones(len(long_indices), np.int64), n_extra_blocks
        )
        block_sizes = np.minimum(
            np.repeat(lengths[long_indices], n_extra_blocks) - block_offsets, 8
        )
        extra_blocks = (
            blocks[np.repeat(starts[long_indices], n_extra_blocks) + block_offsets]
            & LOW_BYTE_MASKS[block_sizes]
        )
        extra_blocks += block_offsets.view(np.uint64) * GOLDEN_RATIO_64
        hashes[long_indices] += np.add.reduceat(
            mix(extra_blocks), lengths_to_offsets(n_extra_blocks)[:-1]
        )
        return hashes
