"""Queries that run the corpus operators with default settings on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgebook.llm.decontamination import find_contamination
from lodgebook.llm.html_extraction import extract_main_text
from lodgebook.llm.language import identify_languages, train_language_model
from lodgebook.llm.licenses import scan_licenses
from lodgebook.llm.near_dedup import cluster_near_duplicates
from lodgebook.llm.packing import pack_pieces, tokenize_into_pieces
from lodgebook.llm.quality_classifier import score_quality, train_rule_ensemble
from lodgebook.llm.quality_rules import apply_quality_rules, train_quality_filter
from lodgebook.llm.substring_dedup import find_duplicate_substrings
from lodgebook.llm.token_counts import count_tokens
from lodgebook.llm.tokens import tokenizer_path
from lodgebook.sources.tables import repartition_if_needed, table_path

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}
COUNTING_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 2048
MIN_QUALITY_SCORE = 0.3


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_needed(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document is in the given holdout fold. Documents with a null id are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def run_benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap benchmark items, and hash the ids of the matched items."""
    contamination = find_contamination(
        _read_texts(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(array_sort(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the rules and a model trained on quality labels."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return apply_quality_rules(
        _read_texts(spark, data_dir), train_quality_filter(docs, labels)
    ).drop("text")


def run_license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's comma-separated licenses, number of matched notices and maximum containment."""
    return scan_licenses(_read_texts(spark, data_dir)).selectExpr(
        "doc_id",
        "array_join(licenses, ',') AS licenses",
        "bigint(size(matches)) AS n_matches",
        "array_max(matches.containment) AS containment",
    )


def run_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    held_out = _in_fold(1, 3)
    model = train_language_model(
        read_corpus_table(spark, data_dir, "documents").filter(~held_out)
    )
    predictions = identify_languages(_read_texts(spark, data_dir), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "family"
    )


def run_quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a rule ensemble, holding out a fifth of the labels from training."""
    held_out = _in_fold(0, 5)
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = score_quality(
        _read_texts(spark, data_dir),
        train_rule_ensemble(docs, labels.filter(~held_out)),
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def run_html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(
        repartition_if_needed(read_corpus_table(spark, data_dir, "pages"))
    ).drop("html")


def run_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the `TOKEN_LIMIT` context length."""
    counts = count_tokens(
        _read_texts(spark, data_dir), tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def run_substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that duplicate earlier passages, and hash the remaining text."""
    deduped = find_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    single_spaced = F.trim(
        F.regexp_replace(
            "text", r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " "
        )
    )
    digest = F.sha2(F.coalesce(single_spaced, F.lit("")), 256)
    return deduped.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def run_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and mark the lowest id in each cluster as kept."""
    clusters = cluster_near_duplicates(_read_texts(spark, data_dir))
    return clusters.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))


def run_best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of every document piece in the packed training sequences."""
    return build_packing_manifest(
        _read_texts(spark, data_dir), tokenizer_path(PACKING_TOKENIZER)
    )


def build_packing_manifest(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Pack the output of `tokenize_into_pieces`, replacing token ids with their CRC-32 to avoid shuffling tokens."""
    pieces = tokenize_into_pieces(docs, tokenizer_file)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
