"""Date histograms and most frequent values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgebook.operators.columns import union_by_name
from lodgebook.operators.ranking import top_n


def fill_gaps(
    buckets: DataFrame, key: str, step: str = "1", zero: Sequence[str] = ()
) -> DataFrame:
    """Add a row for every missing bucket between the first and the last.

    `buckets` has one row per year, month or day, so the date range bounds the input to the unpartitioned
    window. `step` is a SQL expression for the interval between consecutive keys. In the added rows, the
    columns listed in `zero` are 0 and all other value columns are null.
    """
    next_key = F.lead(key).over(Window.orderBy(key))
    ranges = buckets.withColumn(
        "_last", F.coalesce(next_key - F.expr(step), F.col(key))
    )
    filled = ranges.selectExpr(
        "*", f"explode(sequence({key}, _last, {step})) AS _bucket"
    )
    value_exprs = [
        f"IF(_bucket = {key}, {name}, {0 if name in zero else 'NULL'}) AS {name}"
        for name in buckets.columns
        if name != key
    ]
    return filled.selectExpr(f"_bucket AS {key}", *value_exprs)


def top_values(
    df: DataFrame, column: str, n: int, per: Sequence[str] = ()
) -> DataFrame:
    """Find the most frequent values of a column in a single scan, returning one row per group.

    `top` lists the `n` most frequent non-null values as `(rank, value, count)`, breaking ties by ascending
    value. `total` counts all rows in the group, and `other` counts those with a non-null value outside `top`.
    """
    counts = df.groupBy(*per, F.col(column).alias("value")).count()
    top_counts = top_n(
        counts, n, [F.isnull("value"), F.desc("count"), "value"], "rank", per
    )
    totals = counts.groupBy(*per).agg(
        F.sum("count").alias("total"),
        F.expr("sum(IF(value IS NULL, 0, count)) AS with_value"),
    )
    return (
        union_by_name(top_counts.filter("value IS NOT NULL"), totals)
        .groupBy(*per)
        .agg(
            F.expr(
                "sort_array(collect_list(IF(rank IS NULL, NULL, struct(rank, value, count)))) AS top"
            ),
            F.sum("total").alias("total"),
            F.expr("sum(with_value) - coalesce(sum(count), 0) AS other"),
        )
    )
