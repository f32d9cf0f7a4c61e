"""DartMinHash (Christiani, 2020): weighted MinHash signatures in time linear in the number of elements.

Each element seeds a unit-rate Poisson process of points ("darts" in the paper) in the weight-rank plane. Darts depend
only on the element, and each is assigned to one signature position. A dart hits a weighted set if it falls below the
element's weight, and the signature stores the lowest-ranked hit at each position. Two signatures match at a position
with probability equal to the weighted Jaccard similarity of their sets.
"""

import math
from dataclasses import dataclass

import numpy as np

from lodgebook.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    counts_to_offsets,
    owners,
    concat_ranges,
    row_sums,
)

_EMPTY = np.iinfo(np.uint64).max
_FRACTION_BITS = 40
# Poisson(1) CDF scaled to uint64: the hash thresholds at which a unit square contains more than 0, 1, 2, ... darts.
_POISSON_CDF = (
    np.cumsum([math.exp(-1) / math.factorial(count) for count in range(14)]) * 2.0**64
).astype(np.uint64)


@dataclass(frozen=True)
class WeightedSets:
    """Sets of distinct hashed `elements` with positive weights, in CSR layout: row `r` is `offsets[r]:offsets[r + 1]`."""

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @property
    def totals(self) -> np.ndarray:
        return row_sums(self.weights, self.offsets)

    def strips(self) -> "WeightedSets":
        """Split each element into sub-elements (strips) of weight at most 1, preserving all similarities."""
        counts = np.ceil(self.weights).astype(np.int64)
        element_idx = owners(counts)
        strip_idx = concat_ranges(0, counts)
        strip_ids = (
            mix64(self.elements)[element_idx]
            + strip_idx.view(np.uint64) * GOLDEN_RATIO_64
        )
        return WeightedSets(
            mix64(strip_ids),
            np.minimum(self.weights[element_idx] - strip_idx, 1),
            counts_to_offsets(counts)[self.offsets],
        )


def dart_signatures(sets: WeightedSets, num_hashes: int) -> np.ndarray:
    """Compute a signature of `num_hashes` hashes for each set.

    Empty sets share the same signature. Other sets should have a total weight of about 1 or more.

    Darts are generated from rank 0 upward, in batches roughly large enough to fill a signature, until no position
    is empty. Later darts can only rank higher, so the result does not depend on the batch size.
    """
    strips = sets.strips()
    sizes = np.diff(strips.offsets)
    totals = strips.totals
    signatures = np.full((len(sizes), num_hashes), _EMPTY)
    pending_rows, iteration = np.flatnonzero(sizes), 0
    while len(pending_rows):
        ranks = np.ceil(
            num_hashes * (math.log(num_hashes) + 1) / totals[pending_rows]
        ).astype(np.int64)
        strip_idx = concat_ranges(strips.offsets[pending_rows], sizes[pending_rows])
        ranks_per_strip = np.repeat(ranks, sizes[pending_rows])
        _throw_darts(
            signatures,
            rows=np.repeat(pending_rows, ranks * sizes[pending_rows]),
            names=np.repeat(strips.elements[strip_idx], ranks_per_strip),
            widths=np.repeat(strips.weights[strip_idx], ranks_per_strip),
            ranks=concat_ranges(iteration * ranks_per_strip, ranks_per_strip).view(
                np.uint64
            ),
        )
        pending_rows = pending_rows[(signatures[pending_rows] == _EMPTY).any(axis=1)]
        iteration = iteration + 1
    return signatures


def _throw_darts(
    signatures: np.ndarray,
    rows: np.ndarray,
    names: np.ndarray,
    widths: np.ndarray,
    ranks: np.ndarray,
) -> None:
    """Generate darts for each (strip, rank) unit square and update the minimum ranks in `signatures` in place."""
    num_hashes = signatures.shape[1]
    seeds = mix64(names + ranks * GOLDEN_RATIO_64)
    squares = np.arange(len(seeds))
    for dart_idx, threshold in enumerate(_POISSON_CDF):
        squares = squares[np.flatnonzero(seeds[squares] >= threshold)]
        # The first hash sets the dart's weight and signature position; the second sets its rank within the square.
        draws = mix64(seeds[squares] + np.uint64(dart_idx))
        rank = ranks[squares] << _FRACTION_BITS | mix64(draws) >> (64 - _FRACTION_BITS)
        rank[draws.astype(np.uint32) >= widths[squares] * 2.0**32] = _EMPTY
        position = ((draws >> 32) * num_hashes >> 32).view(np.int64)
        np.minimum.at(
            signatures.reshape(-1), rows[squares] * num_hashes + position, rank
        )
