from collections import Counter

from pyspark.sql import functions as F

from lodgebook.llm.copies import row_key, split_hot_key_duplicates
from tests.llm.corpus import documents


def test_row_key_depends_on_id_and_text_and_treats_null_text_as_empty(spark):
    rows = [(1, "a"), (2, "a"), (None, "a"), (1, "b"), (1, None), (1, ""), (1, "a")]
    assert documents(spark, rows).select(row_key()).distinct().count() == 5


def test_keeps_one_row_per_hot_key_without_skewing_duplicates(spark):
    df = spark.range(0, 9000, 1, 8).selectExpr(
        "IF(id % 3 = 0, -1, id DIV 3) AS row_key", "id"
    )
    retained, duplicates = split_hot_key_duplicates(
        df, spark.sql("VALUES (-1L), (-2L) AS crowded(row_key)")
    )
    assert sorted(row.id for row in retained.union(duplicates).collect()) == list(
        range(9000)
    )
    assert Counter(row.row_key for row in retained.collect()) == {
        -1: 1,
        **dict.fromkeys(range(3000), 2),
    }
    rows_per_partition = Counter(
        row[0] for row in duplicates.select(F.spark_partition_id()).collect()
    )
    assert max(rows_per_partition.values()) <= 1500


def test_returns_input_unchanged_without_hot_keys(spark):
    df = spark.range(3).toDF("row_key")
    retained, duplicates = split_hot_key_duplicates(df, df.limit(0))
    assert retained is df and duplicates.isEmpty()
