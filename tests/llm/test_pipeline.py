from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lodgebook.scratch import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_words

CONFLICTING_COLUMNS = (
    "row",
    "score",
    "row_key",
    "turn",
    "n_words",
    "n_hit",
    "length",
    "a.b",
)


@pytest.fixture
def data_dir(tmp_path) -> str:
    pq.write_table(
        pa.table({"item_id": [1], "text": [" ".join(random_words(50, 30))]}),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def test_each_stage_drops_only_expected_documents(spark, data_dir):
    words_by_doc_id = {
        1: random_words(1, 200),
        2: random_words(1, 200),
        3: random_words(1, 199) + ["changed"],
        4: random_words(4, 80) + random_words(40, 60),
        5: random_words(5, 30) + random_words(40, 60) + random_words(55, 30),
        6: random_words(40, 60),
        7: random_words(7, 90) + random_words(50, 12),
        8: ["12", "+", "34"],
    }
    rows = [
        (doc_id, " ".join(words)) for doc_id, words in words_by_doc_id.items()
    ] + EDGE_CASE_ROWS
    docs = documents(spark, rows, *CONFLICTING_COLUMNS).withColumns(
        {
            "lang": F.when(F.col("doc_id") != 4, "en"),
            "n_chars": F.lit(None).cast("bigint"),
        }
    )
    dropped_ids_by_stage = {
        "language_id": [8, 9001, 9002, 9003],
        "near_dedup": [2, 3, 9004],
        "substring_dedup": [6],
        "benchmark_decontamination": [7],
    }
    remaining_ids = Counter(doc_id for doc_id, _ in rows)
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
        remaining_ids -= Counter(dropped_ids_by_stage[name])
        assert Counter(row.doc_id for row in docs.collect()) == remaining_ids, name
        assert docs.dtypes == input_dtypes

    expected_texts = dict(rows) | {
        5: " ".join(random_words(5, 30) + random_words(55, 30))
    }
    for row in docs.filter("doc_id != 9005").collect():
        assert (row.text, row.n_chars) == (expected_texts[row.doc_id], len(row.text))
        assert {row[name] for name in CONFLICTING_COLUMNS} == {"theirs"}
    pieces = corpus_pipeline.best_fit_packing(spark, docs, data_dir).collect()
    assert Counter(row.doc_id for row in pieces if row.piece == 0) == remaining_ids


def test_pipeline_handles_empty_corpus(spark, data_dir):
    documents(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).isEmpty()
