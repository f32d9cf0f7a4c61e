import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lodgebook.llm.batches import ROW_BITS, add_columns, iter_slices
from lodgebook.llm.words import NORMALIZED_BYTE_MAP, split_words
from tests.llm.corpus import split_on_whitespace

TEXTS = st.lists(
    st.text(st.sampled_from("aB9 \t\n\x0b\x00_.É 漢😀"), max_size=30), max_size=6
)


def words_by_row(words) -> list[list[str]]:
    strings = words.strings(np.arange(len(words))).to_pylist()
    return [strings[start:end] for start, end in zip(words.offsets, words.offsets[1:])]


@given(TEXTS)
@settings(deadline=None, database=None)
def test_split_words_matches_reference_patterns_for_both_byte_maps(texts):
    sliced_texts = pa.array(["cut off", *texts], pa.string())[1:]
    expected_normalized = [
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.replace("B", "b"))
        for text in texts
    ]
    assert words_by_row(split_words(sliced_texts)) == [
        split_on_whitespace(text) for text in texts
    ]
    assert (
        words_by_row(split_words(sliced_texts, NORMALIZED_BYTE_MAP))
        == expected_normalized
    )


def test_word_hashes_are_consistent_and_do_not_collide():
    distinct_words = [
        prefix + suffix
        for prefix in ("a" * length for length in range(1, 80))
        for suffix in ("", "b", "\x00")
    ]
    hashes = split_words(
        pa.array([" ".join(distinct_words), "\n\n".join(distinct_words)])
    ).hashes.reshape(2, -1)
    assert (hashes[0] == hashes[1]).all()
    assert len(set(hashes[0])) == len(distinct_words)


def test_slices_respect_row_limit_without_splitting_texts():
    texts = [""] * 3000 + ["x" * 2_000_000, "y"]
    batches = list(iter_slices(pa.array(texts)))
    assert [text for batch in batches for text in batch.to_pylist()] == texts
    assert max(map(len, batches)) <= 1 << ROW_BITS


def test_add_columns_evaluates_udf_once_when_filtered_and_replaces_invalid_utf8(spark):
    # Deliberately corrupted: the byte 0xFF is not valid UTF-8.
    df = spark.range(1).select(F.unhex(F.lit("61FF2062")).cast("string").alias("text"))
    actual_df = add_columns(
        df, "text", "copy string", lambda texts: {"copy": texts.to_pylist()}
    ).filter("copy != ''")
    assert (
        actual_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    assert actual_df.select("copy").first().copy == "a� b"
