import random
from collections import Counter

import pytest

from lodgebook.llm.substring_dedup import (
    _measure_size_and_hot_keys,
    find_duplicate_substrings,
)
from lodgebook.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    split_on_whitespace,
    documents,
    random_words,
)
from tests.support.rows import get_executed_plan


def brute_force_substring_dedup(rows: list[tuple], window: int) -> Counter:
    seen, outcomes = set(), Counter()
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        words, removed_positions = split_on_whitespace(text), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        remaining_words = tuple(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        outcomes[
            doc_id,
            len(words),
            len(removed_positions),
            frozenset(removed_positions),
            remaining_words,
        ] += 1
    return outcomes


def collect_outcomes(df) -> Counter:
    def to_outcome(row) -> tuple:
        removed_positions = frozenset(
            pos for span in row.removed_spans for pos in range(*span)
        )
        return (
            row.doc_id,
            row.n_words,
            row.n_removed,
            removed_positions,
            tuple(split_on_whitespace(row.text)),
        )

    return Counter(map(to_outcome, df.collect()))


def generate_overlapping_texts(num_docs: int) -> list[tuple]:
    """Generate texts from random slices of a few passages, so that duplicate blocks appear in many different contexts."""
    rng = random.Random(7)
    passages = [
        random_words(1, 70),
        random_words(2, 24),
        random_words(3, 12),
        random_words(4, 10),
        random_words(5, 200, 2),
        ["again"] * 50,
    ]

    def sample_fragment() -> list[str]:
        passage = rng.choice(passages)
        return (
            passage[rng.randrange(len(passage)) :][: rng.randrange(45)]
            if rng.random() < 0.6
            else passage
        )

    word_lists = (
        [word for _ in range(rng.randrange(6)) for word in sample_fragment()]
        for _ in range(num_docs)
    )
    return [
        (i - 50, rng.choice([" ", "\n", " \t"]).join(words))
        for i, words in enumerate(word_lists)
    ]


@pytest.mark.parametrize(
    "window, chunk_bytes", [(20, 1 << 22), (20, 20_000), (7, 40_000)]
)
def test_substring_dedup_matches_brute_force(cluster, window, chunk_bytes):
    rows = generate_overlapping_texts(300) + EDGE_CASE_ROWS
    actual_df = find_duplicate_substrings(
        documents(cluster, rows, "chunk", "row", "n_words"), window, chunk_bytes
    )
    assert actual_df.columns == [
        "doc_id",
        "text",
        "chunk",
        "row",
        "n_words",
        "n_removed",
        "removed_spans",
    ]
    assert collect_outcomes(actual_df) == brute_force_substring_dedup(rows, window)


def test_detects_duplicate_of_block_masked_by_earlier_anchor_and_preserves_whitespace(
    spark,
):
    rows = [
        (1, "a b x x"),
        (2, "a b c d"),
        (3, "Title\n\nq  a b\tc d\nend\n"),
        (4, " z a b c d \n"),
        (5, None),
    ]
    actual_df = find_duplicate_substrings(documents(spark, rows), window=4)
    assert dict(actual_df.select("doc_id", "text").collect()) == {
        **dict(rows),
        3: "Title\n\nq  end\n",
        4: " z",
    }


def test_duplicate_rows_exceeding_chunk_size_are_searched_once(cluster):
    long_text = " ".join(random_words(1, 70))
    other_text = " ".join(random_words(77, 20))
    hot_rows = [
        (-60, long_text),
        (None, other_text),
        (None, None),
        (7, " too\tshort "),
        (8, " ".join(random_words(78, 19))),
    ]
    rows = generate_overlapping_texts(40) + hot_rows * 400
    docs_df = materialize(documents(cluster, rows, "row_key", "copy"))
    size, hot_keys_df = _measure_size_and_hot_keys(docs_df, chunk_bytes=20_000)
    assert hot_keys_df.count() == len(hot_rows)
    assert size == _measure_size_and_hot_keys(docs_df.distinct(), chunk_bytes=20_000)[0]

    actual_df = materialize(find_duplicate_substrings(docs_df, chunk_bytes=20_000))
    assert collect_outcomes(actual_df) == brute_force_substring_dedup(rows, 20)
    text_counts = Counter(row.text for row in actual_df.collect())
    assert text_counts[None] == text_counts[" too\tshort "] == 400


def test_empty_table(spark):
    assert find_duplicate_substrings(documents(spark, [])).isEmpty()


def test_texts_are_shuffled_once_and_result_survives_shuffle_output_loss(cluster):
    rows = generate_overlapping_texts(100)
    actual_df = find_duplicate_substrings(
        materialize(documents(cluster, rows)), chunk_bytes=20_000
    )
    assert get_executed_plan(actual_df).count("FileScan") == 1
    spark_env = cluster._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert collect_outcomes(actual_df) == brute_force_substring_dedup(rows, 20)
