"""Helpers for building small test corpora. All texts defined here are synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def random_words(seed: int, num_words: int, vocab_size: int = 10**6) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(num_words)]


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


# Nulls, empty and blank texts, duplicate rows and ids, unusual characters, one huge word and one very long text.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (None, "a row without an id"),
    (9004, " ".join(random_words(9004, 30))),
    (9004, " ".join(random_words(9004, 30))),
    (9005, "the same id"),
    (9005, "with another text"),
    (9006, "İstanbul ΣΟΦΟΣ 漢字 😀 é \x00 <|endoftext|> 12345 !!!"),
    (9007, "x" * 70_000),
    (
        9008,
        "\n".join(" ".join(random_words(seed, 12)) for seed in range(10_000, 16_000)),
    ),
]


def documents(
    spark: SparkSession,
    rows: list[tuple],
    *conflicting_columns: str,
    names=("doc_id", "text"),
) -> DataFrame:
    """Create a three-partition DataFrame of (id, text) rows, with each of `conflicting_columns` set to "theirs"."""
    ids, texts = zip(*rows) if rows else ((), ())
    df = spark.createDataFrame(
        pa.table([pa.array(ids, pa.int64()), pa.array(texts, pa.string())], list(names))
    )
    return df.repartition(3).withColumns(
        {name: F.lit("theirs") for name in conflicting_columns}
    )


def read_input_rows(
    data_root: str, table: str, scale_factor: str = "sf0.01"
) -> list[dict]:
    return pq.read_table(f"{data_root}/{scale_factor}/{table}.parquet").to_pylist()
