"""Exact token counts for documents of any length, using overlap resynchronisation.

Encoding takes over a hundred bytes of memory per character, so large documents are encoded in overlapping chunks.
Tokens near the edge of a chunk may be wrong, so two chunks are spliced only at a provably stable boundary:

- It starts a pre-token (the unit within which a tokenizer applies merges) in both chunks. Pre-tokenization runs
  left to right, so from a common start the later chunk produces the same tokens as the full text.
- Its distance from both chunk edges exceeds the length of the longest special token.
- Both chunks have the same ids and offsets for the next few pre-tokens, followed by at least one more pre-token.
  This ensures that truncating the earlier chunk did not affect the boundary.

If the overlap has no such boundary, it is doubled. In the worst case the earlier chunk covers the rest of the text.
"""

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lodgebook.llm.arrays import is_new
from lodgebook.llm.batches import add_columns
from lodgebook.llm.tokens import BATCH_BYTES, Encoder

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256

_MIN_MATCHING_PRE_TOKENS = 3


@dataclass(frozen=True)
class _TokenSpan:
    """The tokens of a chunk that start within a character range. `first` is the first token's index in the chunk.

    `placed` holds each token's (id, start, end). `opening` indexes the rows of `placed` that start a pre-token.
    """

    first: int
    placed: np.ndarray
    opening: np.ndarray

    def boundaries(self) -> dict[int, tuple[int, bytes]]:
        """Map each pre-token's start offset to its first token index and the tokens of the next few pre-tokens."""
        return {
            self.placed[token, 1]: (
                self.first + token,
                self.placed[token:lookahead_end].tobytes(),
            )
            for token, lookahead_end in zip(
                self.opening, self.opening[_MIN_MATCHING_PRE_TOKENS:]
            )
            if token and self.placed[token - 1, 2] <= self.placed[token, 1]
        }


class _Chunk:
    """The encoding of `text[start:end]`."""

    def __init__(self, encoder: Encoder, text: str, start: int, end: int):
        self.start, self.end = start, min(end, len(text))
        self._encoding = encoder.tokenizer.encode(
            text[start:end], add_special_tokens=False
        )
        self.ids = self._encoding.ids

    def tokens_between(self, start: int, end: int) -> _TokenSpan:
        """Return the tokens whose start offset in the full text is in `[start, end)`."""
        tokens = range(len(self.ids))
        char_span = self._encoding.token_to_chars
        low, high = (
            bisect_left(tokens, pos - self.start, key=lambda token: char_span(token)[0])
            for pos in (start, end)
        )
        ids_and_offsets = np.array(
            [(self.ids[token], *char_span(token)) for token in tokens[low:high]],
            np.int64,
        ).reshape(-1, 3)
        pre_tokens = np.array(
            [self._encoding.token_to_word(token) for token in tokens[low:high]]
        )
        return _TokenSpan(
            low,
            ids_and_offsets + [0, self.start, self.start],
            np.flatnonzero(is_new(pre_tokens)),
        )


@dataclass(frozen=True)
class ChunkedEncoder:
    """Encodes texts in chunks of `chunk_chars` characters, plus an overlap with the next chunk."""

    encoder: Encoder
    chunk_chars: int = CHUNK_CHARS
    overlap_chars: int = OVERLAP_CHARS

    def __post_init__(self):
        if min(self.chunk_chars, self.overlap_chars) < 1:
            raise ValueError("Chunks and overlaps must hold at least one character")

    @cached_property
    def _margin(self) -> int:
        added_tokens = self.encoder.tokenizer.get_added_tokens_decoder().values()
        return 1 + max((len(token.content) for token in added_tokens), default=0)

    def spliced_ids(self, text: str) -> Iterator[list[int]]:
        """Yield the token ids of `text`, one chunk at a time."""
        overlap, consumed = self.overlap_chars, 0
        left = _Chunk(self.encoder, text, 0, self.chunk_chars + overlap)
        while left.end < len(text):
            right = _Chunk(
                self.encoder, text, left.end - overlap, left.end + self.chunk_chars
            )
            if splice := self._splice(left, right, consumed):
                yield left.ids[consumed : splice[0]]
                left = right
                consumed = splice[1]
                overlap = self.overlap_chars
            else:
                left = _Chunk(self.encoder, text, left.start, left.end + overlap)
                overlap = 2 * overlap
        yield left.ids[consumed:]

    def _splice(
        self, left: _Chunk, right: _Chunk, consumed: int
    ) -> tuple[int, int] | None:
        """Return each chunk's token index for the first stable boundary after the `consumed` tokens, or None."""
        search_range = right.start + self._margin, left.end - self._margin
        right_boundaries = right.tokens_between(*search_range).boundaries()
        for position, (index, lookahead) in (
            left.tokens_between(*search_range).boundaries().items()
        ):
            if (
                index >= consumed
                and position in right_boundaries
                and right_boundaries[position][1] == lookahead
            ):
                return index, right_boundaries[position][0]
        return None

    def count(self, texts: pa.StringArray) -> dict:
        """Count bytes and tokens. Single-chunk texts need no splicing, so they are batch-encoded without offsets."""
        is_single_chunk = (
            pc.utf8_length(texts).to_numpy() <= self.chunk_chars + self.overlap_chars
        )
        counts = np.zeros(len(texts), np.int64)
        counts[is_single_chunk] = np.diff(
            self.encoder.encode(texts.filter(is_single_chunk)).offsets
        )
        for row in np.flatnonzero(~is_single_chunk):
            counts[row] = sum(map(len, self.spliced_ids(texts[row].as_py())))
        return {"n_bytes": pc.binary_length(texts), "n_tokens": counts}


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Add `n_bytes` and `n_tokens` for each row's full `text`, replacing any columns with those names.

    `tokenizer_file` is a `tokenizers` JSON file and only needs to exist on the driver. No special tokens are added;
    any that appear literally in a text count as one token each. Null and empty texts count as 0, duplicate rows
    are each counted, and empty input produces empty output.
    """
    encoder = ChunkedEncoder(
        Encoder.from_file(tokenizer_file), chunk_chars, overlap_chars
    )
    return add_columns(
        docs, "text", "n_bytes bigint, n_tokens bigint", encoder.count, BATCH_BYTES
    )
