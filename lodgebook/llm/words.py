"""Vectorized word tokenization and hashing for batches of texts."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lodgebook.llm.arrays import (
    combine_hashes,
    mask_to_intervals,
    to_list_array,
    mix64,
    counts_to_offsets,
    concat_ranges,
)
from lodgebook.llm.batches import strings_from_offsets, utf8_bytes

SPACE = ord(" ")
# A byte map is a translation table applied before tokenizing. Bytes mapped to a space are delimiters.
# Split on ASCII whitespace and leave words unchanged.
VERBATIM_BYTE_MAP = bytes(
    SPACE if bytes([byte]).isspace() else byte for byte in range(256)
)
# Lowercase ASCII letters, keep digits and non-ASCII characters, and split on everything else.
NORMALIZED_BYTE_MAP = bytes(
    byte if byte > 127 or bytes([byte]).isalnum() else SPACE for byte in range(256)
).lower()

# Half-open ranges `[start, end)` of zero-based word positions within a text.
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD = 64


@dataclass(frozen=True)
class Words:
    """Tokenized texts, with words indexed across the batch. Row `r` has words `[offsets[r], offsets[r + 1])`."""

    data: np.ndarray
    edges: np.ndarray
    offsets: np.ndarray
    byte_offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.edges) // 2

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each row."""
        return np.diff(self.offsets)

    def rows_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed in eight-byte chunks."""
        starts, ends = self.edges[::2], self.edges[1::2]
        lengths = ends - starts
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD, 8):
            bytes_left = lengths[pending] - offset
            hashes[pending] = mix64(
                hashes[pending]
                ^ uint64_view[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
            )
            pending = pending[bytes_left > 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[starts[index] : ends[index]]
            )
        return mix64(hashes + lengths.view(np.uint64))

    def windows(self, width: int, step: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Slide a `width`-word window within each row with stride `step`; return the starts and per-row counts."""
        counts = np.maximum((self.counts - width) // step + 1, 0)
        return concat_ranges(self.offsets[:-1], counts, step), counts

    def rolling_hashes(self, width: int) -> np.ndarray:
        """Hash the `width`-word n-gram at each position. Only hashes at the starts from `windows(width)` are valid."""
        padded = np.concatenate([self.hashes, np.zeros(width, np.uint64)])
        return combine_hashes(
            padded[shift : shift + len(self)] for shift in range(width)
        )

    def strings(self, positions: np.ndarray) -> pa.StringArray:
        return strings_from_offsets(
            self.data, np.append(self.edges, len(self.data))
        ).take(2 * positions)

    def joined(self, positions: np.ndarray, counts: np.ndarray) -> pa.StringArray:
        """Join the words at `positions` into space-separated strings of `counts` words each."""
        return pc.binary_join(
            to_list_array(counts_to_offsets(counts), self.strings(positions)), " "
        )

    def phrases(self, starts: np.ndarray, widths: np.ndarray | int) -> pa.StringArray:
        """Return `widths` consecutive words from each start position, joined by spaces."""
        counts = np.broadcast_to(widths, len(starts))
        return self.joined(concat_ranges(starts, counts), counts)

    def spans(self, mask: np.ndarray) -> pa.ListArray:
        """Return each row's maximal runs of words selected by `mask`, as `SPANS_TYPE`."""
        starts, ends = mask_to_intervals(mask, self.offsets)
        row_starts = self.offsets[self.rows_of(starts)]
        spans = pa.StructArray.from_arrays(
            [starts - row_starts, ends - row_starts], ["start", "end"]
        )
        return to_list_array(np.searchsorted(starts, self.offsets), spans)


def split_words(texts: pa.StringArray, byte_map: bytes = VERBATIM_BYTE_MAP) -> Words:
    """Tokenize non-null texts into words."""
    data, byte_offsets = utf8_bytes(pc.binary_join_element_wise("", texts, " "))
    data = np.frombuffer(data.tobytes().translate(byte_map) + b" " * 8, np.uint8)
    is_word_byte = data != SPACE
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    return Words(
        data,
        boundaries,
        np.searchsorted(boundaries, byte_offsets, "right") // 2,
        byte_offsets,
    )
