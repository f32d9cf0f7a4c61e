"""Build positional postings and term statistics for an inverted index over text fields.

Text analysis needs no shuffle: each text is tokenized in the task that reads it.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgebook.functions.relevance import idf
from lodgebook.functions.russian import is_stop_word, stem, mask_stop_words
from lodgebook.functions.words import words
from lodgebook.operators.columns import repartition_for_parallelism, compute_once
from lodgebook.scratch import materialize

# Position gap between list elements, which prevents phrases from matching across them.
POSITION_INCREMENT_GAP = 100


@dataclass(frozen=True)
class TextField:
    """A string or string array column. Stop word removal and stemming apply only if `russian` is set."""

    column: str
    russian: bool = True
    is_list: bool = False

    @property
    def name(self) -> str:
        return self.column.rsplit(".", 1)[-1]


def unpivot_text_fields(
    documents: DataFrame,
    fields: Sequence[TextField],
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Unpivot to one row per document and field, with `passthrough_columns`, `field_name` and a `texts` array."""
    array_exprs = {
        field.name: field.column if field.is_list else f"array({field.column})"
        for field in fields
    }
    entries = ", ".join(
        f"struct('{name}' AS field_name, {texts} AS texts)"
        for name, texts in array_exprs.items()
    )
    return documents.selectExpr(*passthrough_columns, f"inline(array({entries}))")


def _is_russian(fields: Sequence[TextField]) -> Column:
    return F.col("field_name").isin([field.name for field in fields if field.russian])


def _with_word_lists(texts: DataFrame) -> DataFrame:
    return compute_once(
        texts, word_lists=F.transform(F.array_compact("texts"), words)
    ).drop("texts")


def postings(texts: DataFrame, fields: Sequence[TextField]) -> DataFrame:
    """Explode `texts` into one row per `term` occurrence, with its `pos`. Removed stop words leave position gaps."""
    passthrough_columns = texts.drop("texts").columns
    element_indices_expr = "flatten(transform(word_lists, (list, element) -> array_repeat(element, size(list))))"
    element_indices = F.when(F.size("word_lists") > 1, F.expr(element_indices_expr))
    tokenized = _with_word_lists(texts).withColumn("elements", element_indices)
    tokens = tokenized.selectExpr(
        "*", "posexplode(flatten(word_lists)) AS (number, word)"
    )
    positioned_tokens = tokens.selectExpr(
        *passthrough_columns,
        f"number + {POSITION_INCREMENT_GAP} * coalesce(elements[number], 0) AS pos",
        "word",
    )
    filtered_tokens = positioned_tokens.filter(
        ~(_is_russian(fields) & is_stop_word("word"))
    )
    return compute_once(
        filtered_tokens,
        term=F.when(_is_russian(fields), stem("word")).otherwise(F.col("word")),
    ).drop("word")


def compute_text_lengths(texts: DataFrame, fields: Sequence[TextField]) -> DataFrame:
    """Replace `texts` with its term count, `length`, which needs no stemming. Rows with no terms are dropped."""
    tokens = F.when(
        _is_russian(fields), mask_stop_words("flatten(word_lists)")
    ).otherwise(F.flatten("word_lists"))
    lengths = compute_once(
        _with_word_lists(texts), length=F.size(F.array_compact(tokens))
    )
    return lengths.filter("length > 0").drop("word_lists")


def analyze(texts: DataFrame, fields: Sequence[TextField]) -> DataFrame:
    """Replace `texts` with a flat `terms` array in which stop words are null."""
    stems = F.transform(mask_stop_words("flatten(word_lists)"), stem)
    terms = F.when(_is_russian(fields), stems).otherwise(F.flatten("word_lists"))
    return compute_once(_with_word_lists(texts), terms=terms).drop("word_lists")


def with_terms(documents: DataFrame, column: str) -> DataFrame:
    """Add a `terms` array for a Russian text column, with stop words removed. Null text gives an empty array."""
    fields = [TextField(column)]
    analyzed = analyze(
        unpivot_text_fields(documents, fields, documents.columns), fields
    )
    return analyzed.select(*documents.columns, F.array_compact("terms").alias("terms"))


def compute_term_statistics(texts: DataFrame, fields: Sequence[TextField]) -> DataFrame:
    """Compute `doc_freq`, `total_freq` and `idf` per field and term, plus each field's `field_docs` and `avg_length`.

    Most fields have low cardinality, so duplicate texts are counted first and analyzed only once.
    """
    text_counts = texts.groupBy("field_name", "texts").agg(F.count("*").alias("copies"))
    analyzed = analyze(repartition_for_parallelism(text_counts, "texts"), fields)
    # After sorting, each term's first occurrence counts toward `doc_freq`, and the first element toward `field_docs`.
    with_sorted_terms = compute_once(
        analyzed, sorted_terms=F.sort_array(F.array_compact("terms"))
    )
    occurrences = with_sorted_terms.selectExpr(
        "field_name",
        "copies",
        """inline(transform(sorted_terms, (term, i) ->
               struct(term, NOT term <=> get(sorted_terms, i - 1) AS opens_term, i = 0 AS opens_text)))""",
    )
    term_counts = materialize(
        occurrences.groupBy("field_name", "term").agg(
            F.expr("sum(IF(opens_term, copies, 0)) AS doc_freq"),
            F.expr("sum(copies) AS total_freq"),
            F.expr("sum(IF(opens_text, copies, 0)) AS texts_opened"),
        )
    )
    field_stats = term_counts.groupBy("field_name").agg(
        F.expr("sum(texts_opened) AS field_docs"),
        F.expr("sum(total_freq) / sum(texts_opened) AS avg_length"),
    )
    term_stats = term_counts.drop("texts_opened").join(
        F.broadcast(field_stats), "field_name"
    )
    return term_stats.withColumn("idf", idf(F.col("field_docs"), F.col("doc_freq")))
