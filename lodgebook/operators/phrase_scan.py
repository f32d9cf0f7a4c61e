"""Search for a single Russian phrase with a full scan, without an index or a shuffle.

Matches are the same as those of `phrase_search`. A stem is always a prefix of its word, so only the few words
that start with one of the phrase's terms are stemmed.
"""

from collections.abc import Sequence
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgebook.functions.relevance import best_score_first, bm25, idf
from lodgebook.functions.russian import fold_yo, stem, mask_stop_words
from lodgebook.functions.words import words
from lodgebook.operators.columns import compute_once
from lodgebook.operators.ranking import top_n
from lodgebook.scratch import materialize


def _analyze_phrase(spark: SparkSession, phrase: str) -> dict[int, str]:
    tokenized = spark.sql("VALUES (0)").select(words(F.lit(phrase)).alias("words"))
    (terms,) = tokenized.select(
        F.transform(mask_stop_words("words"), lambda word: stem(word))
    ).first()
    return {offset: term for offset, term in enumerate(terms) if term is not None}


def _candidate_start_positions(term: str, offset: int) -> Column:
    def get_phrase_start(word: Column, position: Column) -> Column:
        return F.when(
            fold_yo(word).startswith(term) & (stem(word) == term), position - offset
        )

    return F.array_compact(F.transform("_words", get_phrase_start))


def _count_matches(
    documents: DataFrame, text: Column, terms: dict[int, str]
) -> DataFrame:
    """Add `_length` (term count), `_starts` (candidate phrase starts per term) and `_matches` (match count)."""
    tokenized = compute_once(
        documents.withColumn("_split", words(text)), _words=mask_stop_words("_split")
    )
    starts = [
        _candidate_start_positions(term, offset) for offset, term in terms.items()
    ]
    with_starts = compute_once(
        tokenized, _starts=F.array(*starts).cast("array<array<int>>")
    )
    intersection_expr = "aggregate(_starts, get(_starts, 0), (agreed, more) -> array_intersect(agreed, more))"
    return with_starts.selectExpr(
        "*",
        "array_size(array_compact(_words)) AS _length",
        f"coalesce(array_size({intersection_expr}), 0) AS _matches",
    )


def _prefilter_text(text_col: str, terms: dict[int, str]) -> Column:
    """Return the text if it contains every term as a substring, as any match must; otherwise return null."""
    normalized = fold_yo(F.lower(text_col))
    longest_first = sorted(set(terms.values()), key=lambda term: (-len(term), term))
    return F.when(
        reduce(
            and_, (normalized.contains(term) for term in longest_first), F.lit(True)
        ),
        F.col(text_col),
    )


def with_phrase_flag(
    documents: DataFrame, text_col: str, phrase: str, flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` indicating whether `text_col` contains the phrase. False for null text."""
    terms = _analyze_phrase(documents.sparkSession, phrase)
    match_counts = _count_matches(documents, _prefilter_text(text_col, terms), terms)
    return match_counts.select(
        *documents.columns, (F.col("_matches") > 0).alias(flag_col)
    )


def search_top_hits(
    documents: DataFrame, text_col: str, phrase: str, n: int, key: Sequence[str]
) -> DataFrame:
    """Return the `n` most relevant documents with their BM25 `score`, `hit_rank` and the exact `total_hits`.

    The `key` columns identify a document and break ties. Each text is analyzed once and reduced to a few statistics.
    The top hits are then fetched with a filter on the last key column, which is pushed down to the scan.
    """
    terms = _analyze_phrase(documents.sparkSession, phrase)
    match_counts = _count_matches(documents, F.col(text_col), terms).filter(
        "_length > 0"
    )
    doc_stats = materialize(
        match_counts.select(
            *key, "_length", "_matches", F.transform("_starts", F.size).alias("_uses")
        )
    )

    idf_weights = (
        idf(F.count("*"), F.expr(f"count_if(_uses[{i}] > 0)"))
        for i in range(len(terms))
    )
    corpus_stats = F.struct(
        reduce(add, idf_weights, F.lit(0.0)).alias("weight"),
        F.avg("_length").alias("avg_length"),
        F.expr("count_if(_matches > 0) AS total_hits"),
    )
    hits = doc_stats.filter("_matches > 0").withColumn(
        "_all", doc_stats.agg(corpus_stats).scalar()
    )
    score = bm25(
        F.col("_all.weight"),
        F.col("_matches"),
        F.col("_length"),
        F.col("_all.avg_length"),
    )
    scored = hits.select(*key, score.alias("score"), "_all.total_hits")
    top_hits = top_n(scored, n, [best_score_first(), *key], "hit_rank")
    top_hits_arrow = top_hits.toArrow()
    hit_documents = documents.filter(
        F.col(key[-1]).isin(top_hits_arrow[key[-1]].to_pylist())
    )
    return hit_documents.join(
        F.broadcast(
            documents.sparkSession.createDataFrame(top_hits_arrow, top_hits.schema)
        ),
        list(key),
    )
