"""NumPy helpers for ragged arrays, where the values of all rows are stored in one flat array."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Compute a well-distributed, collision-free 64-bit hash of each integer."""
    mixed = values.astype(np.uint64, copy=False) + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Combine equal-length hash columns element-wise. The result depends on column order."""
    first, *rest = columns
    combined = first.copy()
    for column in rest:
        combined *= GOLDEN_RATIO_64
        combined += column
    return mix64(combined)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def owners(counts: np.ndarray) -> np.ndarray:
    """Return the row index of each value in the flat array."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(
    starts: np.ndarray | int, counts: np.ndarray, step: int = 1
) -> np.ndarray:
    """Concatenate one range per row, each with the given start and number of elements."""
    offsets = counts_to_offsets(counts) * step
    return np.arange(0, offsets[-1], step) + np.repeat(starts - offsets[:-1], counts)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row, returning 0 for empty rows. The last offset must equal `len(values)`."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    sums[non_empty_rows] = np.add.reduceat(
        values, offsets[non_empty_rows], dtype=sums.dtype
    )
    return sums


def row_counts(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values of `mask` in each row."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def intervals_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of the positions covered by any half-open interval [start, end)."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def mask_to_intervals(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the runs of true values, split at row boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def is_new(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    mask = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=mask[1:])
    return mask


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    sorted_values = np.sort(values)
    starts = np.flatnonzero(is_new(sorted_values))
    return sorted_values[starts], np.diff(starts, append=len(sorted_values))


class HashIndex:
    """Index of well-distributed integer keys, optimized for lookups that mostly miss. Allows duplicate keys."""

    def __init__(self, keys: np.ndarray):
        self._order = np.argsort(keys)
        self._keys = keys[self._order]
        self._occupied = np.zeros(16 << len(keys).bit_length(), bool)
        self._occupied[self._slots(keys)] = True

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return keys.astype(np.int64) & (len(self._occupied) - 1)

    def matches(self, probe_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the probe key indices and stored key indices of all matching pairs, ordered by probe index."""
        candidates = np.flatnonzero(self._occupied[self._slots(probe_keys)])
        starts = np.searchsorted(self._keys, probe_keys[candidates])
        counts = np.searchsorted(self._keys, probe_keys[candidates], "right") - starts
        return np.repeat(candidates, counts), self._order[concat_ranges(starts, counts)]


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from row offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
