"""Sweeps over half-open date periods `[check_in, check_out)`.

Nothing here pairs periods with each other. A window sees either one row per day of a key, or the distinct
periods that touch one month of it, however many periods the key has.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PERIOD_COLUMNS = ["check_in", "check_out"]
EXPLODE_NIGHTS_EXPR = "explode(sequence(check_in, check_out - 1)) AS night"

_EXPLODE_MONTHS_EXPR = "explode(sequence(trunc(check_in, 'month'), trunc(check_out - 1, 'month'), INTERVAL 1 MONTH)) AS month"


def compute_load_profile(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key and `day` on which periods start (`opened`) or end (`closed`).

    `load` is the number of active periods on each night from `day` up to `next_day`, which is null on the last row.
    """
    boundaries = periods.selectExpr(
        *keys, "posexplode(array(check_in, check_out)) AS (is_end, day)"
    )
    daily_counts = boundaries.groupBy(*keys, "day").agg(
        F.expr("sum(1 - is_end) AS opened"), F.expr("sum(is_end) AS closed")
    )
    window = Window.partitionBy(*keys).orderBy("day")
    return daily_counts.withColumns(
        {
            "load": F.sum(F.expr("opened - closed")).over(window),
            "next_day": F.lead("day").over(window),
        }
    )


def split_by_month(periods: DataFrame) -> DataFrame:
    """Split each period into one row per `month` it overlaps, clipped to that month."""
    return periods.selectExpr("*", _EXPLODE_MONTHS_EXPR).withColumns(
        {
            "check_in": F.greatest("check_in", "month"),
            "check_out": F.least("check_out", F.add_months("month", 1)),
        }
    )


def with_overlaps(
    periods: DataFrame, keys: Sequence[str], weight_col: str
) -> DataFrame:
    """Add `overlapping` to each distinct period of a key: the total weight of periods overlapping it, itself included.

    Each key and month is swept independently. A period overlaps those that start before its end, minus those that end
    by its start. Two periods that both carry over from an earlier month were already counted and are not counted again.
    """
    boundaries = periods.selectExpr("*", _EXPLODE_MONTHS_EXPR).selectExpr(
        "*",
        "check_in < month AS is_carried",
        "posexplode(array(check_in, check_out)) AS (is_end, day)",
    )
    window = Window.partitionBy(*keys, "month").orderBy("day", F.desc("is_end"))
    running_totals = boundaries.withColumns(
        {
            "begun": F.sum(F.expr(f"(1 - is_end) * {weight_col}")).over(window),
            "begun_in_month": F.sum(
                F.expr(f"IF(is_carried, 0, (1 - is_end) * {weight_col})")
            ).over(window),
            "ended": F.sum(F.expr(f"is_end * {weight_col}")).over(window),
        }
    )
    overlap_expr = "CASE WHEN is_end = 0 THEN -ended WHEN is_carried THEN begun_in_month ELSE begun END"
    return running_totals.groupBy(*periods.columns).agg(
        F.expr(f"sum({overlap_expr}) AS overlapping")
    )


def merge_overlapping_periods(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each key and distinct `check_in`, return the `span_start` of the merged span that contains it.

    Periods are merged if they overlap or are adjacent, directly or transitively (gaps and islands).
    """
    starts = periods.groupBy(*keys, "check_in").agg(F.max("check_out").alias("reach"))
    window = Window.partitionBy(*keys).orderBy("check_in")
    previous_max_end = F.max("reach").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = starts.withColumn(
        "opens",
        F.when(
            previous_max_end.isNull() | (previous_max_end < F.col("check_in")),
            F.col("check_in"),
        ),
    )
    return flagged.select(
        *keys, "check_in", F.max("opens").over(window).alias("span_start")
    )
