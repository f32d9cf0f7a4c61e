"""Sparse text vectors built by feature hashing of word and character n-grams."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lodgebook.llm.arrays import (
    counts_to_offsets,
    concat_ranges,
    row_sums,
    value_counts,
)
from lodgebook.llm.batches import iter_slices, utf8_bytes
from lodgebook.llm.words import Words

FEATURE_BITS = 17
NUM_FEATURES = 1 << FEATURE_BITS

_MULTIPLIER = np.uint32(0x9E3779B1)
_NO_NGRAM = np.iinfo(np.uint32).max


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix of width `NUM_FEATURES`. Row `r` spans `offsets[r]:offsets[r + 1]` of `columns` and `values`."""

    columns: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def times(self, weights: np.ndarray) -> np.ndarray:
        return row_sums(weights[self.columns] * self.values, self.offsets)

    def take(self, rows: np.ndarray) -> "SparseRows":
        counts = np.diff(self.offsets)[rows]
        indices = concat_ranges(self.offsets[:-1][rows], counts)
        return SparseRows(
            self.columns[indices], self.values[indices], counts_to_offsets(counts)
        )


def character_ngrams(
    texts: pa.StringArray, orders: Sequence[int]
) -> Iterable[np.ndarray]:
    """For each order, yield the `row << FEATURE_BITS | feature` keys of all code point n-grams in a slice of texts."""
    lengths = pc.utf8_length(texts).to_numpy()
    code_points = np.frombuffer(
        utf8_bytes(texts)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    rows = np.repeat(np.arange(len(texts), dtype=np.uint32) << FEATURE_BITS, lengths)
    hashes = np.ones(len(code_points) + 1, np.uint32)
    for order in range(1, max(orders) + 1):
        hashes = (hashes[:-1] + code_points[order - 1 :]) * _MULTIPLIER
        if order in orders:
            keys = rows[: len(hashes)] | hashes >> (32 - FEATURE_BITS)
            keys[rows[: len(hashes)] != rows[order - 1 :]] = _NO_NGRAM
            yield keys


def word_ngrams(words: Words, orders: Sequence[int]) -> Iterable[np.ndarray]:
    """For each order, yield the `row << FEATURE_BITS | feature` keys of all word n-grams in a slice of texts."""
    for order in orders:
        starts, counts = words.windows(order)
        rows = np.repeat(
            np.arange(len(counts), dtype=np.uint32) << FEATURE_BITS, counts
        )
        yield rows | (
            words.rolling_hashes(order)[starts] >> (64 - FEATURE_BITS)
        ).astype(np.uint32)


def ngram_vectors(num_rows: int, *ngrams: np.ndarray) -> SparseRows:
    """Build unit vectors from the square roots of each row's relative frequencies, so no repeated n-gram dominates."""
    keys, counts = value_counts(np.concatenate(ngrams))
    offsets = np.searchsorted(
        keys, np.arange(num_rows + 1, dtype=np.uint32) << FEATURE_BITS
    )
    keys = keys[: offsets[-1]]
    counts = counts[: offsets[-1]]
    totals = np.repeat(row_sums(counts, offsets).astype(np.float32), np.diff(offsets))
    return SparseRows(
        (keys & NUM_FEATURES - 1).astype(np.int64),
        np.sqrt(counts.astype(np.float32) / totals),
        offsets,
    )


def vectorize(
    texts: Sequence[str], featurize: Callable[[pa.StringArray], SparseRows]
) -> SparseRows:
    """Vectorize texts one slice at a time and concatenate the results."""
    matrices = [featurize(batch) for batch in iter_slices(pa.array(texts, pa.string()))]
    return SparseRows(
        np.concatenate([matrix.columns for matrix in matrices]),
        np.concatenate([matrix.values for matrix in matrices]),
        counts_to_offsets(
            np.concatenate([np.diff(matrix.offsets) for matrix in matrices])
        ),
    )
