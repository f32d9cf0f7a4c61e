import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lodgebook.llm.decontamination import SHARD_BYTES, _PatternIndex, find_contamination
from lodgebook.llm.words import NORMALIZED_BYTE_MAP, split_words
from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_words


def tokenize_lowercase(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(text: str | None, items: list[tuple]) -> tuple:
    words = tokenize_lowercase(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize_lowercase(item_text))
        for item_id, item_text in items
        if tokenize_lowercase(item_text)
    ):
        ngram_size = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[start : start + ngram_size])
            for start in range(len(item_words) - ngram_size + 1)
        }
        for start in range(len(words)):
            if tuple(words[start : start + ngram_size]) in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        tuple(sorted(matched_ids - {None})),
        frozenset(hit_positions),
    )


def benchmark(spark, items):
    return documents(spark, items, names=("item_id", "text"))


@pytest.mark.parametrize("shard_bytes", [SHARD_BYTES, 250])
def test_hits_match_brute_force_with_single_or_multiple_shards(spark, shard_bytes):
    rng = random.Random(1)
    items = [
        (i, " ".join(random_words(i, rng.choice([6, 9, 10, 11, 25]), 2)))
        for i in range(12)
    ]
    items += [
        (20, "İstanbul"),
        (21, None),
        (22, "?!"),
        (None, "Without an"),
        (3, "the SAME, id"),
        items[0],
    ]
    rows = [
        (i, "-".join(random_words(100 + i, rng.randrange(400), 2)).upper())
        for i in range(40)
    ] + EDGE_CASE_ROWS

    docs = documents(spark, rows, "n_hit", "ITEM_IDS", "item_id")
    result = find_contamination(
        docs, benchmark(spark, items), shard_bytes=shard_bytes
    ).collect()

    def summarize_hits(row) -> tuple:
        assert all(
            previous.end < current.start
            for previous, current in zip(row.hit_spans, row.hit_spans[1:])
        )
        hit_positions = frozenset(
            position for span in row.hit_spans for position in range(*span)
        )
        return row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids), hit_positions

    assert Counter(map(summarize_hits, result)) == Counter(
        (doc_id, *brute_force_contamination(text, items)) for doc_id, text in rows
    )
    assert {row.item_id for row in result} == {"theirs"}


def test_matches_do_not_cross_document_boundaries(spark):
    docs = documents(spark, [(1, "b x a"), (2, "b x a")]).coalesce(1)
    assert [
        row.n_hit
        for row in find_contamination(docs, benchmark(spark, [(1, "a b")])).collect()
    ] == [0, 0]


def test_shift_table_skips_most_positions_in_unrelated_text():
    item_words = split_words(
        pa.array([" ".join(random_words(1, 500))]), NORMALIZED_BYTE_MAP
    )
    doc_words = split_words(
        pa.array([" ".join(random_words(2, 20_000))]), NORMALIZED_BYTE_MAP
    )
    assert (
        len(
            _PatternIndex(item_words, np.arange(491), 10).possible_starts(
                doc_words.hashes
            )
        )
        < len(doc_words) / 50
    )


def test_empty_tables(spark):
    assert find_contamination(
        documents(spark, []), benchmark(spark, [(1, "a")])
    ).isEmpty()
    row = find_contamination(
        documents(spark, [(1, "a b")]), benchmark(spark, [])
    ).first()
    assert (row.n_words, row.n_hit, row.item_ids) == (2, 0, [])
