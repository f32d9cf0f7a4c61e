"""Select the first, last or top N rows per group, with map-side reduction before any shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return each key's entire first row in sort order, including nulls, plus any aggregates over the key's rows."""
    return _select_row_per_key(F.min_by, rows, keys, order_by, aggregates)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return each key's entire last row in sort order, including nulls, plus any aggregates over the key's rows."""
    return _select_row_per_key(F.max_by, rows, keys, order_by, aggregates)


def _select_row_per_key(
    agg_func: Callable,
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: dict,
) -> DataFrame:
    value_struct = F.struct(*(name for name in rows.columns if name not in keys))
    selected_row = agg_func(value_struct, F.struct(*order_by)).alias("_chosen")
    grouped = rows.groupBy(*keys).agg(
        selected_row, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return grouped.select(*keys, "_chosen.*", *aggregates)


def top_n(
    rows: DataFrame,
    n: int,
    order_by: Sequence[Column | str],
    rank_col: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Return the first `n` rows of each group, or of the whole DataFrame, with a 1-based rank in `rank_col`.

    Each task keeps only its local top `n` per group, so the window never processes an entire skewed group.
    For grouped input, Spark applies this for `n` up to `spark.sql.optimizer.windowGroupLimitThreshold`.
    """
    candidates = rows if partition_by else rows.orderBy(*order_by).limit(n)
    ranked = candidates.withColumn(
        rank_col,
        F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by)),
    )
    return ranked.filter(F.col(rank_col) <= n)
