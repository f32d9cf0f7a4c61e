"""Quality scoring with a sparse rule ensemble (RuleFit; Friedman and Popescu, 2008).

Shallow boosted trees are trained on text statistics, and the path to each node becomes a candidate rule. A lasso
logistic regression selects a small subset of the rules, which is compiled into one interpretable Spark expression.
"""

import string
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgebook.llm.batches import add_columns
from lodgebook.llm.linear import fit_lasso
from lodgebook.llm.samples import sample_labelled_examples
from lodgebook.llm.text_statistics import SYMBOLS, TextCounts
from lodgebook.llm.trees import Condition, grow_tree, holds, predict

SAMPLE_ROWS = 10_000
STATISTICS = (
    "words",
    "word_length",
    "words_per_line",
    "symbol_share",
    "capital_share",
    "digit_share",
    "noise_share",
    "stops_per_word",
    "distinct_word_share",
    "same_word_chance",
    "repeated_word_share",
    "duplicate_line_share",
)

_TREES = 60
_DEPTH = 3
_MIN_LEAF_ROWS = 2
_LEARNING_RATE = 0.02
# Scaled by the square root of the sample size, because a rule's chance fit to noise grows at that rate.
_L1_PENALTY = 0.01


@dataclass(frozen=True)
class RuleEnsemble:
    """A model whose log-odds are `bias` plus the weight of every rule whose conditions are all met."""

    bias: float
    rules: Mapping[tuple[Condition, ...], float]

    def probability(self, statistics: Column) -> Column:
        """Return the predicted probability as a Spark expression over a struct of `STATISTICS`."""
        terms = (
            F.when(holds(rule, statistics), weight).otherwise(0.0)
            for rule, weight in self.rules.items()
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.bias))))

    def __str__(self) -> str:
        lines = (
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in self.rules.items()
        )
        return "\n".join([f"{self.bias:+.2f}", *lines])


def train_rule_ensemble(
    docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS
) -> RuleEnsemble:
    """Train an ensemble to predict from `text` the probability that `labels.quality` is 1, joining on `doc_id`.

    Collects the statistics of at most `sample_rows` full texts to the driver. Null ids and labels are ignored. With
    no training examples, the model has no rules and every score is 0.5.
    """
    sample = sample_labelled_examples(
        docs,
        labels.select("doc_id", (F.col("quality") == 1).alias("label")),
        sample_rows,
    )
    examples = (
        with_statistics(sample.orderBy("turn"))
        .select("label", "statistics.*")
        .toArrow()
    )
    features = {name: examples[name].to_numpy() for name in STATISTICS}
    return fit_rule_ensemble(features, examples["label"].to_numpy().astype(float))


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add the `statistics` of each row's full `text` and a `score` from 0 to 1, replacing any such columns.

    Null and empty texts have all-zero statistics and are scored normally. Duplicate rows get the same score,
    and empty input produces empty output.
    """
    return with_statistics(docs).withColumn(
        "score", model.probability(F.col("statistics"))
    )


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the `STATISTICS` of each `text` as the struct column `statistics`."""
    fields = ", ".join(f"{name}: double" for name in STATISTICS)
    return add_columns(
        docs, "text", f"statistics struct<{fields}>", _compute_statistics
    )


def fit_rule_ensemble(
    features: Mapping[str, np.ndarray], targets: np.ndarray
) -> RuleEnsemble:
    """Fit an ensemble to 0/1 targets. Rules that cover the same examples are deduplicated, keeping the shortest."""
    rules_by_coverage = {}
    for rule in sorted(_generate_tree_paths(features, targets), key=len):
        rules_by_coverage.setdefault(holds(rule, features).tobytes(), rule)
    coverage = np.frombuffer(b"".join(rules_by_coverage), bool).reshape(
        len(rules_by_coverage), len(targets)
    )
    weights, bias = fit_lasso(coverage.T, targets, _L1_PENALTY * len(targets) ** 0.5)
    return RuleEnsemble(
        bias,
        {
            rule: float(weight)
            for rule, weight in zip(rules_by_coverage.values(), weights)
            if weight
        },
    )


def _generate_tree_paths(
    features: Mapping[str, np.ndarray], targets: np.ndarray
) -> Iterator[tuple[Condition, ...]]:
    """Yield the decision paths of boosted trees, each trained on a random half of the examples and features."""
    rng = np.random.default_rng(0)
    residuals = targets
    for _ in range(_TREES):
        mask = rng.random(len(targets)) < 0.5
        names = rng.choice(
            list(features), (len(features) + 1) // 2, replace=False
        ).tolist()
        tree = list(
            grow_tree(
                {name: features[name][mask] for name in names},
                residuals[mask],
                _DEPTH,
                _MIN_LEAF_ROWS,
            )
        )
        residuals = residuals - _LEARNING_RATE * predict(tree, features)
        yield from (node.path for node in tree if node.path)


def _compute_statistics(texts: pa.StringArray) -> dict:
    counts = TextCounts(texts)
    words = counts.words.counts
    chars = counts.word_chars()
    lines = counts.lines()
    distinct_words, same_word_pairs = counts.vocabulary()
    ratios = {
        "words": (words, 1),
        "word_length": (chars, words),
        "words_per_line": (words, lines),
        "symbol_share": (counts.characters(SYMBOLS), chars),
        "capital_share": (counts.characters(string.ascii_uppercase.encode()), chars),
        "digit_share": (counts.characters(string.digits.encode()), chars),
        "noise_share": (counts.characters(SYMBOLS + b"!?=^_~"), chars),
        "stops_per_word": (counts.characters(b".,;:"), words),
        "distinct_word_share": (distinct_words, words),
        "same_word_chance": (same_word_pairs, words * (words - 1)),
        "repeated_word_share": (counts.repeated_words(), words),
        "duplicate_line_share": (counts.duplicate_lines(), lines),
    }
    values = [
        numerator / np.maximum(denominator, 1)
        for numerator, denominator in map(ratios.get, STATISTICS)
    ]
    return {"statistics": pa.StructArray.from_arrays(values, STATISTICS)}
