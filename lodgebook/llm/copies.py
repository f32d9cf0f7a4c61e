"""Skew handling for rows with identical id and text, which hash partitioning cannot distribute across tasks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgebook.llm.batches import digest
from lodgebook.operators.joins import join_lookup
from lodgebook.scratch import materialize


def text_digest() -> Column:
    """Return the digest of `text`, treating null as an empty string."""
    return digest(F.coalesce("text", F.lit("")))


def row_key() -> Column:
    """Build a key from `text` and `doc_id`. Including the id spreads duplicate texts with different ids over tasks."""
    return F.concat(
        text_digest(),
        F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary"),
    )


def split_hot_key_duplicates(
    df: DataFrame, hot_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate `df` on each `row_key` in `hot_keys`, returning the remaining rows and the removed duplicates.

    Hot-key rows are assigned ids without a shuffle and materialized, so that a retried task sees the same ids.
    Only each task's minimum id per key is shuffled for the aggregation.
    """
    if hot_keys.isEmpty():
        return df, df.limit(0)
    hot_rows = materialize(
        join_lookup(df, hot_keys, "row_key", "semi").withColumn(
            "copy", F.monotonically_increasing_id()
        )
    )
    joined = join_lookup(
        hot_rows,
        hot_rows.groupBy("row_key").agg(F.min("copy").alias("first_copy")),
        "row_key",
    )
    first_rows = joined.filter("copy = first_copy").select(df.columns)
    duplicates = joined.filter("copy > first_copy").select(df.columns)
    return join_lookup(df, hot_keys, "row_key", "anti").union(first_rows), duplicates
