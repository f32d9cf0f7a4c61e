"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages except the last
preserve the input columns, regardless of their names. Every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgebook.llm.decontamination import drop_contaminated
from lodgebook.llm.language import filter_by_language, train_language_model
from lodgebook.llm.near_dedup import drop_near_duplicates
from lodgebook.llm.queries import (
    PACKING_TOKENIZER,
    build_packing_manifest,
    read_corpus_table,
)
from lodgebook.llm.substring_dedup import remove_duplicate_substrings
from lodgebook.llm.tokens import tokenizer_path
from lodgebook.scratch import delete_materialized, materialize
from lodgebook.sources.tables import repartition_if_needed


def language_id(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a language classifier on the `lang` column and drop documents whose language it cannot identify.

    Null texts and texts with no letters are always dropped. A null `lang` or `doc_id` only excludes a row from training.
    """
    return filter_by_language(repartition_if_needed(docs), train_language_model(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of near duplicates.

    Duplicate rows are reduced to one, and all null and blank texts form a single cluster. Null IDs sort last.
    """
    return drop_near_duplicates(repartition_if_needed(docs))


def substring_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove repeats of earlier passages, drop documents that lose all their words, and recompute `n_chars`.

    Null and empty texts are unchanged. Null IDs sort last, and one copy of a duplicate row keeps its words.
    """
    return remove_duplicate_substrings(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def benchmark_decontamination(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop rows that contain a passage from the `benchmark` table. Null and empty texts are kept."""
    return drop_contaminated(
        repartition_if_needed(docs), read_corpus_table(spark, data_dir, "benchmark")
    )


def best_fit_packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence. A null or empty text yields only the end token."""
    return build_packing_manifest(
        repartition_if_needed(docs), tokenizer_path(PACKING_TOKENIZER)
    )


STAGES = [
    ("language_id", language_id),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet in shared storage."""
    docs = read_corpus_table(spark, data_dir, "documents")
    previous_outputs = []
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
        delete_materialized(*previous_outputs)
        previous_outputs = [docs]
    return docs
