"""Vectorised shingling and SuperMinHash signatures (Ertl, 2017)."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from tierwise.llm.support import arrays
from tierwise.llm.support.words import Words

_UNSET = np.iinfo(np.uint64).max
_FRACTION_BITS = 40


def build_shingle_sets(
    texts: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted hashes, with list bounds.

    Only ASCII letters are lowercased. A text with fewer than ``width`` words has one shingle, and
    a text with no words has none.
    """
    words = Words.of(texts, lower=True)
    shingle_counts = np.where(
        words.counts > 0, np.maximum(words.counts - width + 1, 1), 0
    )
    starts = arrays.concat_ranges(words.bounds[:-1], shingle_counts)
    bounds = arrays.lengths_to_bounds(shingle_counts)
    text_widths = np.minimum(words.counts, width)
    widths = np.repeat(text_widths, shingle_counts)
    hashes = np.empty(len(starts), np.uint64)
    for length in np.unique(text_widths[shingle_counts > 0]).tolist():
        hashes[widths == length] = words.window_prints(length)[starts[widths == length]]

    for start, stop in pairwise(bounds.tolist()):
        hashes[start:stop].sort()
    is_first = np.zeros(len(hashes) + 1, bool)
    is_first[arrays.run_bounds(hashes)] = is_first[bounds] = True
    return hashes[is_first[:-1]], arrays.lengths_to_bounds(
        arrays.count_true_per_list(is_first[:-1], bounds)
    )


def compute_signatures(
    elements: np.ndarray, bounds: np.ndarray, n_slots: int
) -> np.ndarray:
    """Return one signature of ``n_slots`` values per set.

    Two sets match in a slot with probability equal to their Jaccard similarity. Each element
    permutes the slots and assigns the slot at rank ``j`` a random value between ``j`` and
    ``j + 1``; each slot keeps the minimum. Since no element has low values in many slots, the
    estimate has lower variance than with independent hashes. Permutations advance one rank at a
    time, and a set stops once all its slots are filled, as later ranks only give larger values.
    """
    set_indices = arrays.parent_indices(np.diff(bounds))
    signatures = np.full((len(bounds) - 1, n_slots), _UNSET)
    is_incomplete = np.diff(bounds) > 0

    def update_signatures(slots: np.ndarray, values: np.ndarray) -> np.ndarray:
        np.minimum.at(signatures.reshape(-1), set_indices * n_slots + slots, values)
        is_incomplete[is_incomplete] = signatures[is_incomplete].max(axis=1) == _UNSET
        return is_incomplete[set_indices]

    # Large sets are complete after rank 0, so only store permutations for the remaining elements.
    swap_indices, values = draws(elements, 0, n_slots)
    is_active = update_signatures(swap_indices, values)
    elements, set_indices = elements[is_active], set_indices[is_active]
    permutations = np.tile(
        np.arange(n_slots, dtype=np.min_scalar_type(n_slots - 1)), len(elements)
    )
    offsets = np.arange(len(elements)) * n_slots
    permutations[offsets + swap_indices[is_active]] = 0

    for rank in range(1, n_slots):
        if not len(elements):
            break
        swap_indices, values = draws(elements, rank, n_slots)
        slots = permutations[offsets + swap_indices]
        permutations[offsets + swap_indices] = permutations[offsets + rank]
        is_active = update_signatures(slots, values)
        elements, set_indices, offsets = (
            elements[is_active],
            set_indices[is_active],
            offsets[is_active],
        )
    return signatures


def draws(
    elements: np.ndarray, rank: int, n_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's Fisher-Yates swap index and hash value for the given rank."""
    bits = arrays.splitmix64(elements + np.uint64(rank))
    high_bits = (bits >> np.uint64(_FRACTION_BITS)).view(np.int64)
    swap_indices = rank + (high_bits * (n_slots - rank) >> 64 - _FRACTION_BITS)
    return swap_indices, bits & np.uint64((1 << _FRACTION_BITS) - 1) | np.uint64(
        rank << _FRACTION_BITS
    )


def compute_band_keys(signatures: np.ndarray, band_size: int) -> np.ndarray:
    """Hash each LSH band of ``band_size`` values to a key, seeded by the band index."""
    n_bands = signatures.shape[1] // band_size
    keys = np.tile(arrays.splitmix64(np.arange(n_bands)), (len(signatures), 1))
    for offset in range(band_size):
        keys = arrays.splitmix64(
            keys ^ signatures[:, offset : n_bands * band_size : band_size]
        )
    return keys.view(np.int64)
