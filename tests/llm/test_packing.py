from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lodgebook.llm.packing import (
    assemble_sequences,
    pack_pieces,
    plan_best_fit,
    tokenize_into_pieces,
)
from lodgebook.llm.queries import PACKING_TOKENIZER
from lodgebook.llm.tokens import tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_words


def pack_best_fit_reference(lengths: list[int], capacity: int) -> list[int]:
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in bin_loads if load + length <= capacity), default=0
        )
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
    return sorted(bin_loads)


def validate_sequence_lengths(placements) -> list[int]:
    """Assert that `(sequence, offset, length)` placements are contiguous and return the sorted sequence lengths."""
    token_counts = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == token_counts[sequence]
        token_counts[sequence] += length
    assert sorted(token_counts) == list(range(len(token_counts)))
    return sorted(token_counts.values())


@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
@settings(deadline=None, database=None)
def test_histogram_plan_matches_best_fit_reference(histogram):
    placements = {
        (run.length, run.first_rank + slot): (
            run.first_sequence + slot // run.per_sequence,
            run.first_offset + slot % run.per_sequence * run.length,
            run.length,
        )
        for run in plan_best_fit(histogram, 24)
        for slot in range(run.count)
    }
    assert set(placements) == {
        (length, rank) for length, count in histogram.items() for rank in range(count)
    }
    assert validate_sequence_lengths(placements.values()) == pack_best_fit_reference(
        list(Counter(histogram).elements()), 24
    )


def test_plan_stays_small_for_trillions_of_pieces():
    counts = np.random.default_rng(0).integers(1, 10**10, 1024).tolist()
    assert len(list(plan_best_fit(dict(enumerate(counts, 1))))) < 10_000


def test_documents_round_trip_through_packed_sequences(cluster):
    path = tokenizer_path(PACKING_TOKENIZER)
    rows = [
        (i, " ".join(random_words(i, i % 40 * 7))) for i in range(200)
    ] + EDGE_CASE_ROWS
    rows += [(-1, " a" * 1023), (-2, " a" * 1024), (-3, " a" * 2047)]
    packed = pack_pieces(
        tokenize_into_pieces(documents(cluster, rows, "length", "pieces"), path)
    )
    pieces = packed.collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed).collect()
    }

    expected = Counter()
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        ends = range(len(token_ids) % 1024 or 1024, len(token_ids) + 1, 1024)
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            expected[doc_id, piece, start, tuple(token_ids[start:end])] += 1
    actual = [
        (*row[:3], tuple(sequences[row.sequence_id][row.offset :][: row.length]))
        for row in pieces
    ]
    assert Counter(actual) == expected
    placements = [(row.sequence_id, row.offset, row.length) for row in pieces]
    assert validate_sequence_lengths(placements) == pack_best_fit_reference(
        [row.length for row in pieces], 1024
    )


def test_packs_heavily_duplicated_pieces_without_skew(cluster):
    pieces = cluster.range(0, 6000, 1, 4).selectExpr(
        "IF(id % 3 = 0, -1, id) AS doc_id", "5 AS length"
    )
    packed = pack_pieces(pieces, capacity=10).collect()
    assert (
        validate_sequence_lengths(
            (row.sequence_id, row.offset, row.length) for row in packed
        )
        == [10] * 3000
    )
    # If a single task ranked all the duplicate pieces, they would occupy adjacent slots.
    duplicates_per_decile = Counter(
        row.sequence_id // 300 for row in packed if row.doc_id == -1
    )
    assert (
        duplicates_per_decile.total() == 2000
        and max(duplicates_per_decile.values()) < 260
    )


def test_packing_of_distinct_pieces_is_independent_of_partitioning(spark):
    inputs = (
        spark.range(0, 500, 1, num_partitions).selectExpr(
            "id AS doc_id", "id % 9 + 1 AS length"
        )
        for num_partitions in (1, 5)
    )
    single_partition_rows, multi_partition_rows = (
        sorted(pack_pieces(pieces, capacity=10).collect()) for pieces in inputs
    )
    assert single_partition_rows == multi_partition_rows


def test_packing_preserves_extra_columns(spark):
    pieces = spark.range(6).selectExpr(
        "3 AS length", "'theirs' AS rank", "'theirs' AS row", "'old' AS offset"
    )
    expected = [
        (3, "theirs", "theirs", sequence, offset)
        for sequence in range(3)
        for offset in (0, 3)
    ]
    assert sorted(map(tuple, pack_pieces(pieces, capacity=7).collect())) == expected


def test_rejects_invalid_piece_lengths_and_handles_empty_input(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(spark.sql("VALUES (8), (NULL), (7) AS pieces(length)"), capacity=7)
    assert pack_pieces(
        tokenize_into_pieces(documents(spark, []), tokenizer_path(PACKING_TOKENIZER))
    ).isEmpty()
