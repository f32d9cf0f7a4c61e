"""Quality filtering with count-based heuristics, then a fixed threshold on a calibrated n-gram logistic regression."""

from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgebook.llm.batches import add_columns, iter_slices
from lodgebook.llm.linear import LinearClassifier, fit_calibrated, logistic_loss
from lodgebook.llm.ngrams import (
    SparseRows,
    character_ngrams,
    ngram_vectors,
    vectorize,
    word_ngrams,
)
from lodgebook.llm.samples import collect_examples, sample_labelled_examples
from lodgebook.llm.text_statistics import SYMBOLS, TextCounts

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MIN_PROBABILITY = 0.5

SAMPLE_ROWS = 2_000
SAMPLE_CHARS = 4_000_000

_WORD_ORDERS, _CHARACTER_ORDERS = (1, 2), (1, 3)
_L2_PENALTY = 0.1
_RESULT_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, quality_probability double"
)


def train_quality_filter(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_chars: int = SAMPLE_CHARS,
) -> LinearClassifier:
    """Train a classifier to predict from `text` the probability that `labels.quality` is 1, joining on `doc_id`.

    Samples at most `sample_rows` full texts and `sample_chars` characters in total. Only texts that pass the rules
    are used for training, since the rest are rejected regardless of the model. Null ids and labels are ignored. With
    no training examples, the probability is 0.5, which keeps every text that passes the rules.
    """
    sample = sample_labelled_examples(
        docs,
        labels.select("doc_id", (F.col("quality") == 1).alias("label")),
        sample_rows,
    )
    texts, is_positive = collect_examples(sample, sample_chars)
    batches = iter_slices(pa.array(texts, pa.string()))
    passes_rules = ~np.concatenate(
        [_apply_rules(TextCounts(batch))["base_failed"] for batch in batches]
    )
    vectors = vectorize(
        list(compress(texts, passes_rules)), lambda batch: _featurize(TextCounts(batch))
    )
    return fit_calibrated(
        vectors, np.array(is_positive, bool)[passes_rules], logistic_loss, _L2_PENALTY
    )


def apply_quality_rules(
    docs: DataFrame, model: LinearClassifier, threshold: float = MIN_PROBABILITY
) -> DataFrame:
    """Add quality metrics and filter results for each row's full `text`, replacing any columns of the same names.

    - `n_words`, `word_chars`: number of words and their total code points. Words are split on ASCII whitespace.
    - `n_symbols`: number of characters in `#*$%&|<>`.
    - `n_dup_lines`: number of non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: number of words covered by word 8-grams that occur more than once.
    - `base_failed`: fewer than `MIN_WORDS` words, or more than `MAX_REPEATED_PERCENT` of them repeated.
    - `kept`: not `base_failed`, and the model's `quality_probability` is at least `threshold`.

    Null and empty texts have zero counts and fail. Duplicate rows get the same result, and empty input produces
    empty output.
    """
    return add_columns(
        docs, "text", _RESULT_SCHEMA, _QualityEvaluator(model, threshold)
    )


@dataclass(frozen=True)
class _QualityEvaluator:
    model: LinearClassifier
    threshold: float

    def __call__(self, texts: pa.StringArray) -> dict:
        counts = TextCounts(texts)
        rule_results = _apply_rules(counts)
        probability = self.model.probability(_featurize(counts))
        passes_filter = ~rule_results["base_failed"] & (probability >= self.threshold)
        return {
            **rule_results,
            "kept": passes_filter,
            "quality_probability": probability,
        }


def _apply_rules(counts: TextCounts) -> dict:
    n_words = counts.words.counts
    n_repeated = counts.repeated_words()
    return {
        "n_words": n_words,
        "word_chars": counts.word_chars(),
        "n_symbols": counts.characters(SYMBOLS),
        "n_dup_lines": counts.duplicate_lines(),
        "n_repeat_words": n_repeated,
        "base_failed": (n_words < MIN_WORDS)
        | (100 * n_repeated > MAX_REPEATED_PERCENT * n_words),
    }


def _featurize(counts: TextCounts) -> SparseRows:
    ngrams = *word_ngrams(counts.words, _WORD_ORDERS), *character_ngrams(
        counts.texts, _CHARACTER_ORDERS
    )
    return ngram_vectors(len(counts.texts), *ngrams)
