"""Bounded, deterministic samples of labelled documents for training the classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgebook.llm.batches import sanitize_text
from lodgebook.operators.joins import join_lookup


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame | str, max_rows: int, balanced: bool = False
) -> DataFrame:
    """Sample up to `max_rows` examples `(turn, text, label)` by a hash of `doc_id`, with `turn` as the sort key.

    `labels` is a column name in `docs` or a `(doc_id, label)` table. A `balanced` sample draws evenly across labels,
    so rare ones are represented. Rows with a null id or label are dropped, and ids are deduplicated per label.
    """
    if isinstance(labels, str):
        texts = docs.select(
            "doc_id", F.col(labels).alias("label"), sanitize_text("text").alias("text")
        )
        candidates, join_keys = texts, ["doc_id", "label"]
    else:
        texts = docs.select("doc_id", sanitize_text("text").alias("text"))
        candidates = join_lookup(docs.select("doc_id"), labels.distinct(), "doc_id")
        join_keys = ["doc_id"]
    stratum = F.col("label") if balanced else F.col("label").isNotNull()
    candidates = candidates.select("doc_id", "label", stratum.alias("stratum")).dropna()
    stratum_sizes = (
        candidates.groupBy("stratum")
        .count()
        .orderBy(F.desc("count"), "stratum")
        .limit(max_rows)
    )

    # A uniform draw times the stratum size estimates the row's rank in its stratum. Rows whose estimate is far above
    # `max_rows` are filtered out during the scan, which bounds the size of the shuffle.
    rank = (F.xxhash64("doc_id") / 2.0**64 + 0.5) * F.col("count")
    sort_key = F.struct(rank.alias("rank"), "doc_id", "label").alias("turn")
    prefiltered = candidates.join(F.broadcast(stratum_sizes), "stratum").filter(
        rank <= 4 * max_rows
    )
    sampled = (
        prefiltered.select("doc_id", "label", sort_key)
        .distinct()
        .orderBy("turn")
        .limit(max_rows)
    )
    return (
        texts.join(F.broadcast(sampled), join_keys)
        .groupBy("turn", "label")
        .agg(F.max("text").alias("text"))
    )


def collect_examples(sample: DataFrame, max_chars: int) -> tuple[list[str], list]:
    """Collect full texts and labels in `turn` order, skipping texts that exceed the remaining `max_chars` budget."""
    texts, labels = [], []
    for example in (
        sample.filter(F.length("text") <= max_chars).orderBy("turn").toLocalIterator()
    ):
        if len(example.text) <= max_chars:
            max_chars -= len(example.text)
            texts.append(example.text)
            labels.append(example.label)
    return texts, labels
