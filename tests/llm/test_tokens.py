import json
from collections import Counter
from itertools import chain

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lodgebook.llm import token_counts
from lodgebook.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER
from lodgebook.llm.token_counts import ChunkedEncoder, count_tokens
from lodgebook.llm.tokens import Encoder, tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, documents, read_input_rows

# Contractions, special tokens, whitespace variants, and characters that change under normalization.
FRAGMENTS = [
    *(
        "the",
        "Re",
        "s",
        "'",
        "'re",
        "'S",
        "12",
        ".",
        "!?",
        "#",
        "<|endoftext|>",
        "<|startoftext|>",
        "|>",
        "\x00",
    ),
    *(" ", " ", " ", "\n", "\r\n", "\t", "\x1c", "\x85", " ", " ", " ", "　"),
    *("é", "é", "̣̇", "İ", "ΟΣ", "ß", "ǅ", "Ж", "漢字", "가", "ᆨ", "😀"),
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)


@pytest.fixture(scope="module", params=[COUNTING_TOKENIZER, PACKING_TOKENIZER])
def encoder(request) -> Encoder:
    return Encoder.from_file(tokenizer_path(request.param))


def encode_full_text(encoder: Encoder, text: str | None) -> list[int]:
    return encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


@given(st.lists(TEXTS | st.text(), max_size=8))
@settings(deadline=None, database=None, max_examples=300)
def test_batch_encoding_matches_full_text_encoding(encoder, texts):
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == [
        encode_full_text(encoder, text) for text in texts
    ]


def test_word_encoding_matches_full_text_encoding_on_corpus_vocab_and_single_chars(
    encoder, data_root
):
    texts = [row["text"] for row in read_input_rows(data_root, "documents", "sf0.001")]
    texts.append(
        " ".join(
            token.removesuffix("</w>").lstrip("Ġ")
            for token in encoder.tokenizer.get_vocab()
        )
    )
    texts.append(
        " ".join(f"{chr(code_point)} a{chr(code_point)}" for code_point in range(0x500))
    )
    assert encoder._word_encoder is not None
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        encode_full_text(encoder, text) for text in texts
    ]


def test_cross_word_normalizer_falls_back_to_full_text_encoding(encoder):
    normalizer = {"type": "Replace", "pattern": {"String": "a b"}, "content": "ab"}
    cross_word_encoder = Encoder(
        json.dumps({**json.loads(encoder.definition), "normalizer": normalizer})
    )
    assert cross_word_encoder.encode(pa.array(["a bout"])).to_pylist() == [
        encode_full_text(encoder, "about")
    ]


@given(
    st.lists(TEXTS, min_size=4, max_size=12).map("".join),
    st.integers(1, 90),
    st.integers(1, 60),
)
@settings(deadline=None, database=None, max_examples=200)
def test_chunked_encoding_matches_full_text_encoding(
    encoder, text, chunk_chars, overlap_chars
):
    assert list(
        chain(*ChunkedEncoder(encoder, chunk_chars, overlap_chars).spliced_ids(text))
    ) == encode_full_text(encoder, text)


@pytest.mark.parametrize(
    "stretch",
    ["ab" * 1500, " " * 3000, "s" + "̣" * 3000 + "̇"],
    ids=["word", "blank", "marks"],
)
def test_chunk_overlap_grows_only_for_spans_without_boundaries(
    encoder, stretch, monkeypatch
):
    chunk_sizes = []
    encode_chunk = token_counts._Chunk

    def encode_and_record_size(encoder, text, start, end):
        chunk_sizes.append(end - start)
        return encode_chunk(encoder, text, start, end)

    monkeypatch.setattr(token_counts, "_Chunk", encode_and_record_size)
    text = "some words. " * 2000 + "it'" + stretch + " more words" * 2000
    assert list(
        chain(*ChunkedEncoder(encoder, 500, 64).spliced_ids(text))
    ) == encode_full_text(encoder, text)
    assert chunk_sizes[0] == chunk_sizes[-1] == 564 and 3000 < max(chunk_sizes) < 10_000


def test_count_tokens_handles_edge_case_rows(spark):
    path = tokenizer_path(COUNTING_TOKENIZER)
    encoder = Encoder.from_file(path)
    counts_df = count_tokens(documents(spark, EDGE_CASE_ROWS, "n_tokens"), path).select(
        "doc_id", "n_bytes", "n_tokens"
    )
    expected = [
        (doc_id, len((text or "").encode()), len(encode_full_text(encoder, text)))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert Counter(map(tuple, counts_df.collect())) == Counter(expected)
    assert count_tokens(documents(spark, []), path).isEmpty()
