from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lodgebook.llm.linear import sigmoid
from lodgebook.llm.quality_classifier import (
    fit_rule_ensemble,
    score_quality,
    train_rule_ensemble,
)
from lodgebook.llm.quality_rules import (
    _apply_rules,
    apply_quality_rules,
    train_quality_filter,
)
from lodgebook.llm.queries import read_corpus_table
from lodgebook.llm.text_statistics import TextCounts
from lodgebook.llm.trees import holds
from tests.llm.corpus import EDGE_CASE_ROWS, split_on_whitespace, documents

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
EDGE_CASE_LABELS_SQL = "VALUES (9004, 1), (9004, 1), (9005, 0), (9005, 1), (9001, 0), (NULL, 1), (9008, NULL) t(doc_id, quality)"


def brute_force(text: str | None) -> tuple:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


@given(
    st.lists(
        st.lists(
            st.sampled_from(["a ", "a b c ", "é#\n", "\n", " \r\n", "\xa0", "😀|\t"])
        ).map("".join)
    )
)
@settings(deadline=None, database=None, max_examples=200)
def test_counts_match_brute_force(texts):
    actual = _apply_rules(TextCounts(pa.array(texts, pa.string())))
    assert list(zip(*(actual[name] for name in COUNT_COLUMNS))) == list(
        map(brute_force, texts)
    )


def test_filter_is_accurate_and_calibrated_on_held_out_labels(spark, data_root):
    docs_df, labels_df = (
        read_corpus_table(spark, f"{data_root}/sf0.01", name)
        for name in ("documents", "labels")
    )
    model = train_quality_filter(docs_df, labels_df.where("doc_id % 2 = 0"))
    held_out_pdf = (
        apply_quality_rules(docs_df, model)
        .join(labels_df.where("doc_id % 2 = 1"), "doc_id")
        .toPandas()
    )
    assert not held_out_pdf.kept[held_out_pdf.base_failed].any()
    base_passed_pdf = held_out_pdf[~held_out_pdf.base_failed]
    assert (base_passed_pdf.kept == base_passed_pdf.quality).mean() > 0.97
    assert (
        (base_passed_pdf.quality_probability - base_passed_pdf.quality) ** 2
    ).mean() < 0.02


@pytest.mark.parametrize("labelled", [True, False])
def test_filter_handles_edge_case_rows_and_missing_labels(spark, labelled):
    docs_df = documents(spark, EDGE_CASE_ROWS, "kept", "label", "quality")
    model = train_quality_filter(
        docs_df, spark.sql(EDGE_CASE_LABELS_SQL).where(F.lit(labelled))
    )
    actual = (
        apply_quality_rules(docs_df, model)
        .select("doc_id", "kept", *COUNT_COLUMNS)
        .collect()
    )
    expected = [
        (doc_id, not brute_force(text)[-1], *brute_force(text))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)
    assert apply_quality_rules(documents(spark, []), model).isEmpty()


def test_rule_ensemble_generalizes_and_spark_expression_matches_numpy(spark):
    features = dict(zip("xyz", np.random.default_rng(0).random((3, 3000))))
    targets = ((features["x"] > 0.3) & (features["y"] < 0.6)).astype(float)
    model = fit_rule_ensemble(
        {name: values[:2000] for name, values in features.items()}, targets[:2000]
    )
    expected = sigmoid(
        model.bias
        + sum(weight * holds(rule, features) for rule, weight in model.rules.items())
    )

    features_df = spark.createDataFrame(pa.table(features)).select(
        F.struct("*").alias("statistics")
    )
    assert [
        row[0]
        for row in features_df.select(model.probability(F.col("statistics"))).collect()
    ] == pytest.approx(expected)
    assert ((expected > 0.5) == targets)[2000:].mean() > 0.99
    assert len(model.rules) < 25 and " if " in str(model)


@pytest.mark.parametrize("labelled", [True, False])
def test_rule_ensemble_handles_edge_case_rows_and_missing_labels(spark, labelled):
    docs_df = documents(spark, EDGE_CASE_ROWS, "score", "statistics", "words")
    model = train_rule_ensemble(
        docs_df, spark.sql(EDGE_CASE_LABELS_SQL).where(F.lit(labelled))
    )
    actual = score_quality(docs_df, model).collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    assert all(
        row.words == "theirs" and (0 < row.score < 1 if labelled else row.score == 0.5)
        for row in actual
    )
    assert score_quality(documents(spark, []), model).isEmpty()
