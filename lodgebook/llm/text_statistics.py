"""Document-level word, character and line statistics for quality filtering."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lodgebook.llm.arrays import (
    intervals_to_mask,
    is_new,
    mix64,
    counts_to_offsets,
    owners,
    row_counts,
    row_sums,
    value_counts,
)
from lodgebook.llm.batches import ROW_BITS, utf8_bytes
from lodgebook.llm.words import split_words

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW_WORDS = 8

_WHITESPACE = b" \t\n\v\f\r"


class TextCounts:
    """Per-text statistics for one batch. Words are split on ASCII whitespace."""

    def __init__(self, texts: pa.StringArray):
        self.texts = texts
        self.words = split_words(texts)

    def characters(self, chars: bytes) -> np.ndarray:
        """Count occurrences of the given ASCII characters."""
        data, offsets = utf8_bytes(self.texts)
        is_match = data.tobytes().translate(bytes(byte in chars for byte in range(256)))
        return row_counts(np.frombuffer(is_match, bool), offsets)

    def word_chars(self) -> np.ndarray:
        """Count code points, excluding ASCII whitespace."""
        return pc.utf8_length(self.texts).to_numpy() - self.characters(_WHITESPACE)

    @cached_property
    def _lines(self) -> tuple[np.ndarray, pa.StringArray]:
        lines = pc.split_pattern(self.texts, "\n")
        has_word = pc.not_equal(pc.ascii_ltrim_whitespace(lines.values), "")
        return pc.list_parent_indices(lines).filter(
            has_word
        ).to_numpy(), lines.values.filter(has_word)

    def lines(self) -> np.ndarray:
        """Count non-blank lines."""
        return np.bincount(self._lines[0], minlength=len(self.texts))

    def duplicate_lines(self) -> np.ndarray:
        """Count non-blank lines that duplicate an earlier line in the same text."""
        rows, lines = self._lines
        distinct, _ = value_counts(
            rows << 32 | lines.dictionary_encode().indices.to_numpy()
        )
        return self.lines() - np.bincount(distinct >> 32, minlength=len(self.texts))

    def repeated_words(self) -> np.ndarray:
        """Count words covered by n-grams that occur more than once in their text, comparing n-grams by 64-bit hash."""
        starts, counts = self.words.windows(REPEAT_WINDOW_WORDS)
        keys = self.words.rolling_hashes(REPEAT_WINDOW_WORDS)[starts] + np.repeat(
            mix64(np.arange(len(counts))), counts
        )
        order = np.argsort(keys)
        duplicate_idx = np.flatnonzero(~is_new(keys[order]))
        repeats = starts[order[np.concatenate([duplicate_idx - 1, duplicate_idx])]]
        return row_counts(
            intervals_to_mask(len(self.words), repeats, repeats + REPEAT_WINDOW_WORDS),
            self.words.offsets,
        )

    def vocabulary(self) -> tuple[np.ndarray, np.ndarray]:
        """Count distinct words, and ordered pairs of positions that contain the same word."""
        rows = owners(self.words.counts).view(np.uint64)
        distinct, frequencies = value_counts(
            rows << (64 - ROW_BITS) | self.words.hashes >> ROW_BITS
        )
        vocab_sizes = np.bincount(
            (distinct >> (64 - ROW_BITS)).view(np.int64), minlength=len(self.texts)
        )
        return vocab_sizes, row_sums(
            frequencies * (frequencies - 1), counts_to_offsets(vocab_sizes)
        )
