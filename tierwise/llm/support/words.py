"""Vectorised word splitting and hashing.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tierwise.llm.support import arrays

CHUNK_BYTES = 1024 * 1024

_ROW_BYTES = 128
_SPACE, _TAB, _CARRIAGE_RETURN = 0x20, 0x09, 0x0D
_PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)
_ROLLING_HASH_BASE = 0xD6E8FEB86659FD93


def iter_slices_by_size(
    texts: pa.Array, target_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield row slices of about ``target_bytes`` each, to limit memory use during processing."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES
    for start, stop in pairwise(
        arrays.run_bounds(arrays.lengths_to_bounds(lengths)[:-1] // target_bytes)
    ):
        yield slice(start, stop)


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    target_bytes: int = CHUNK_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Yield batches with about ``target_bytes`` of data in ``column``. Rows are never split."""
    for batch in batches:
        for row_slice in iter_slices_by_size(batch[column], target_bytes):
            yield batch[row_slice]


def find_word_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the byte offset of each word in concatenated, unnormalised texts."""
    is_whitespace = (data == _SPACE) | (data >= _TAB) & (data <= _CARRIAGE_RETURN)
    follows_boundary = np.concatenate([[True], is_whitespace])
    follows_boundary[bounds] = True
    return np.flatnonzero(follows_boundary[:-1] & ~is_whitespace)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, concatenated in ``data`` with one space after each word.

    Word ``i`` starts at byte ``offsets[i]``, and text ``j`` starts at word ``bounds[j]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, lower: bool = False) -> Words:
        """Split the texts into words. ``lower`` lowercases ASCII letters only."""
        raw, byte_bounds = arrays.flatten_binary_array(
            pc.ascii_lower(texts) if lower else texts
        )
        raw = np.insert(raw, byte_bounds[1:], _SPACE)
        raw[(raw >= _TAB) & (raw <= _CARRIAGE_RETURN)] = _SPACE
        is_space = raw == _SPACE
        is_extra_space = is_space & np.concatenate([[True], is_space[:-1]])
        data = raw[~is_extra_space]
        byte_bounds = byte_bounds + np.arange(len(byte_bounds))
        byte_bounds -= np.searchsorted(np.flatnonzero(is_extra_space), byte_bounds)
        offsets = np.concatenate([[0], np.flatnonzero(data == _SPACE) + 1])
        return cls(data, offsets, np.searchsorted(offsets, byte_bounds))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return arrays.parent_indices(self.counts)

    @cached_property
    def prints(self) -> np.ndarray:
        """A 64-bit hash of each word, computed over all its bytes in 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        starts = self.offsets[:-1]
        lengths = np.diff(self.offsets) - 1

        def hash_blocks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            blocks = (
                uint64_view[offsets]
                & _PREFIX_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            return arrays.splitmix64(
                blocks
                + remaining_bytes.astype(np.uint64) * np.uint64(_ROLLING_HASH_BASE)
            )

        hashes = hash_blocks(starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_extra_blocks)
        block_offsets = 8 * arrays.concat_ranges(1, n_extra_blocks)
        np.add.at(
            hashes,
            word_indices,
            hash_blocks(
                starts[word_indices] + block_offsets,
                lengths[word_indices] - block_offsets,
            ),
        )
        return hashes

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every ``width``-word window that fits within a single text."""
        return arrays.concat_ranges(
            self.bounds[:-1], np.maximum(self.counts - width + 1, 0)
        )

    def window_prints(self, width: int) -> np.ndarray:
        """Return a rolling hash of every ``width``-word window, including those that span texts."""
        if width == 1:
            return self.prints
        suffix_width = 1 if width % 2 else width // 2
        prefix_hashes = self.window_prints(width - suffix_width)
        suffix_hashes = self.prints if width % 2 else prefix_hashes
        return (
            prefix_hashes[:-suffix_width]
            * np.uint64(pow(_ROLLING_HASH_BASE, suffix_width, 1 << 64))
            + suffix_hashes[width - suffix_width :]
        )
