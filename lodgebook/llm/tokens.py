"""Batch tokenization that produces exactly the same ids as the `tokenizers` library.

Most words in a corpus are repeats. If a tokenizer never crosses word boundaries, each distinct piece in a batch is
encoded only once, and plain words are encoded by `tiktoken`, which applies the same merges several times faster.
"""

import json
import os
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import tokenizers

from lodgebook.llm.arrays import to_list_array
from lodgebook.llm.batches import strings_from_offsets, utf8_bytes

# Larger batches benefit more from word deduplication, but use more memory.
BATCH_BYTES = 4 << 20

# The two normalizer and pre-tokenizer configs known never to cross a word boundary, in tokenizer file format.
_BYTE_LEVEL_CONFIG = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LEADING_SPACE_CONFIG = {
    "normalizer": None,
    "pre_tokenizer": {**_BYTE_LEVEL_CONFIG, "use_regex": True},
}
_END_OF_WORD_CONFIG = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": _WORD_PATTERN},
                "behavior": "Removed",
                "invert": True,
            },
            {**_BYTE_LEVEL_CONFIG, "use_regex": False},
        ],
    },
}
# A piece starts at this whitespace after a visible character, or at this punctuation after an ASCII letter.
_BLANKS, _MARKS = b" \n", b".,;:!?#$%&*"
# Latin, Greek and Cyrillic letters that are unchanged by normalization and lowercase to a single letter.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-įı-žΑ-ΡΣ-ώЀ-џ]+$"
_PLAIN_WORD_BYTES = 100

_BLANK, _MARK, _LETTER = 1, 2, 3
_BYTE_CLASSES = bytes(
    (
        _BLANK
        if byte in _BLANKS
        else _MARK if byte in _MARKS else _LETTER * bytes([byte]).isalpha()
    )
    for byte in range(256)
)


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Encoder:
    """A tokenizer that adds no special tokens and neither truncates nor pads. Serialized as its JSON definition."""

    definition: str

    @classmethod
    def from_file(cls, path: str) -> "Encoder":
        return cls(Path(path).read_text(encoding="utf-8"))

    @cached_property
    def tokenizer(self) -> tokenizers.Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _word_encoder(self) -> "_WordEncoder | None":
        config = json.loads(self.definition)
        return (
            _WordEncoder(config["model"])
            if _supports_per_word_encoding(config)
            else None
        )

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Return the token ids of each text."""
        if self._word_encoder is None:
            return self._encode_each(texts)
        data, offsets = utf8_bytes(texts)
        split_points = _find_safe_split_points(data, offsets)
        pieces = strings_from_offsets(data, split_points).dictionary_encode()
        is_plain = pc.match_substring_regex(pieces.dictionary, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        is_plain &= pc.binary_length(pieces.dictionary).to_numpy() <= _PLAIN_WORD_BYTES
        plain_words = pieces.dictionary.filter(is_plain)
        other_pieces = pieces.dictionary.filter(~is_plain)
        encoded = pa.concat_arrays(
            [self._word_encoder.encode(plain_words), self._encode_each(other_pieces)]
        )
        encoded_idx = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_words) + np.cumsum(~is_plain)
            )
            - 1
        )
        ids = encoded.take(encoded_idx).take(pieces.indices)
        return to_list_array(
            ids.offsets.to_numpy()[np.searchsorted(split_points, offsets)], ids.values
        )

    def _encode_each(self, texts: pa.StringArray) -> pa.ListArray:
        batches = (
            self.tokenizer.encode_batch_fast(batch, False, False)
            for batch in batched(texts.to_pylist(), 64)
        )
        return pa.array(
            [encoding.ids for batch in batches for encoding in batch],
            pa.list_(pa.int32()),
        )


class _WordEncoder:
    """Applies a byte-level BPE model's merges to single words. A space represents the end-of-word suffix."""

    def __init__(self, model: dict):
        self._end_mark = model.get("end_of_word_suffix")
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        unicode_to_byte = {
            256 + i: byte
            for i, byte in enumerate(sorted(set(range(256)) - set(printable)))
        }
        base_tokens = [
            token
            for token in model["vocab"]
            if len(token.removesuffix(self._end_mark or "")) == 1
        ]
        ranks = {}
        for token in [*base_tokens, *_get_merged_tokens(model)]:
            token_text = token.replace(self._end_mark, " ") if self._end_mark else token
            ranks[token_text.translate(unicode_to_byte).encode("latin-1")] = model[
                "vocab"
            ][token]
        self._separator = ranks[b"\n"]
        self._merges = tiktoken.Encoding(
            "words", pat_str=r"[^\n]+|\n", mergeable_ranks=ranks, special_tokens={}
        )

    def encode(self, words: pa.StringArray) -> pa.ListArray:
        if self._end_mark:
            words = pc.binary_join_element_wise(
                pc.utf8_lower(pc.ascii_ltrim(words, " ")), "", " "
            )
        lines, _ = utf8_bytes(pc.binary_join_element_wise(words, "", "\n"))
        ids = self._merges.encode_to_numpy(lines.tobytes().decode()).view(np.int32)
        ends = np.flatnonzero(ids == self._separator)
        return to_list_array(
            np.append(0, ends - np.arange(len(ends))), ids[ids != self._separator]
        )


def _get_merged_tokens(model: dict) -> list[str]:
    return [
        "".join(merge.split(" ") if isinstance(merge, str) else merge)
        for merge in model["merges"]
    ]


def _supports_per_word_encoding(config: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE with ids in merge order and a known preprocessing config."""
    model = config["model"]
    preprocessing = (
        _END_OF_WORD_CONFIG
        if model.get("end_of_word_suffix")
        else _LEADING_SPACE_CONFIG
    )
    if model.get("type") != "BPE" or any(
        config[step] != value for step, value in preprocessing.items()
    ):
        return False
    if any(
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ):
        return False
    for token in config["added_tokens"]:
        is_unsafe = token["content"].isalpha() or set(token["content"].encode()) & set(
            _BLANKS + _MARKS
        )
        if is_unsafe or token["lstrip"] or token["rstrip"] or token["single_word"]:
            return False
    has_all_bytes = (
        set(tokenizers.pre_tokenizers.ByteLevel.alphabet()) <= model["vocab"].keys()
    )
    return has_all_bytes and all(
        a < b for a, b in pairwise(map(model["vocab"].get, _get_merged_tokens(model)))
    )


def _find_safe_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return byte positions where splitting does not change the tokenization, including all `offsets`."""
    classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    # In UTF-8, non-ASCII whitespace is either two bytes starting with C2 or three starting with E1 to E3.
    ends_visible = data > ord(" ")
    ends_visible[1:] &= data[:-1] != 0xC2
    ends_visible[2:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = (classes[1:] == _BLANK) & ends_visible[:-1] | (
        classes[1:] == _MARK
    ) & (classes[:-1] == _LETTER)
    is_split[offsets] = True
    return np.flatnonzero(is_split)
