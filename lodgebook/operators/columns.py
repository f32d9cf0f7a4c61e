"""Helpers for column evaluation, repartitioning and unions."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Catalyst pushes a filter below a plain projection by inlining the projected expression wherever
    the filter references it, which would parse a document dozens of times. It cannot inline the
    output of a generator.
    """
    return rows.select(
        "*",
        F.inline(
            F.array(F.struct(*(expr.alias(name) for name, expr in columns.items())))
        ),
    )


def repartition_for_parallelism(rows: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition rows across all shuffle partitions before expensive per-row work.

    Adaptive query execution (AQE) sizes partitions by bytes and would otherwise run all text analysis in a few tasks.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
