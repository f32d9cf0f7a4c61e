"""Approximate aggregates from sketches: fixed-size summaries built per task and merged without the source rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgebook.operators.ranking import top_n
from lodgebook.plans.reports.arrivals import NUM_TOP_ROOMS
from lodgebook.plans.stays import priced_stays, with_arrival_year
from lodgebook.scratch import create_scratch_dir
from lodgebook.sources.tables import read_collections, read_table
from lodgebook.sources.versioned import VersionedTable

# 2**14 HyperLogLog registers: a standard error of 0.8% in at most 16 KiB.
_HLL_LG_CONFIG_K = 14
# A quantile's rank error is at most the row count divided by this value.
_PERCENTILE_ACCURACY = 5_000


def guest_sketches(spark: SparkSession, path: str) -> VersionedTable:
    """Return the versioned table of monthly guest sketches at `path`."""
    return VersionedTable(
        spark, path, "month date, registration_count bigint, sketch binary"
    )


def monthly_guest_sketches(registrations: DataFrame) -> DataFrame:
    """For each arrival month, count registrations with a non-null `client_id` and build an HLL sketch of those IDs."""
    valid_registrations = registrations.filter(
        "client_id IS NOT NULL AND arrival_date IS NOT NULL"
    )
    return valid_registrations.groupBy(
        F.trunc("arrival_date", "month").alias("month")
    ).agg(
        F.count("*").alias("registration_count"),
        F.hll_sketch_agg("client_id", _HLL_LG_CONFIG_K).alias("sketch"),
    )


def approx_distinct_guests(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate distinct guests per month, per year and overall ('all'), using only the monthly sketches.

    An unmerged sketch's estimate depends on insertion order. Merging the sketch with itself
    makes the estimate depend only on the set of guests.
    """
    merged_sketch = F.hll_union_agg("sketch")
    period_expr = "explode(array(date_format(month, 'yyyy-MM'), date_format(month, 'yyyy'), 'all')) AS period"
    return (
        monthly_sketches.selectExpr("*", period_expr)
        .groupBy("period")
        .agg(
            F.sum("registration_count").alias("registration_count"),
            F.hll_sketch_estimate(F.hll_union(merged_sketch, merged_sketch)).alias(
                "guests"
            ),
        )
    )


def approx_stay_cost_quantiles(registrations: DataFrame, rooms: DataFrame) -> DataFrame:
    """Compute the exact min and max and the approximate p50, p90 and p99 of stay cost per arrival year."""
    stays = priced_stays(with_arrival_year(registrations), rooms).filter(
        "stay_cost IS NOT NULL"
    )
    summary = stays.groupBy("year").agg(
        F.count("*").alias("stays"),
        F.min("stay_cost").alias("min_cost"),
        F.percentile_approx("stay_cost", [0.5, 0.9, 0.99], _PERCENTILE_ACCURACY).alias(
            "p"
        ),
        F.max("stay_cost").alias("max_cost"),
    )
    return summary.selectExpr(
        "year",
        "stays",
        "min_cost",
        "p[0] AS p50",
        "p[1] AS p90",
        "p[2] AS p99",
        "max_cost",
    )


def approx_busy_rooms(
    registrations: DataFrame, top_k: int = NUM_TOP_ROOMS
) -> DataFrame:
    """Return each year's most-booked rooms, with an error bound for each count.

    Counts are exact, so the bound is 0. A frequent-items sketch cannot identify the top rooms when bookings are
    evenly distributed, and exact counts benefit just as much from map-side aggregation.
    """
    bookings = with_arrival_year(registrations).filter("room_id IS NOT NULL")
    counts = bookings.groupBy("year", "room_id").agg(F.count("*").alias("room_count"))
    yearly_totals = counts.groupBy("year").agg(F.sum("room_count").alias("year_count"))
    ranked = top_n(
        counts, top_k, [F.desc("room_count"), "room_id"], "room_rank", ["year"]
    ).join(yearly_totals, "year")
    return ranked.selectExpr(
        "year", "room_rank", "room_id", "room_count", "0L AS count_error", "year_count"
    )


def run_approx_distinct_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct guests per month, per year and overall."""
    table = guest_sketches(spark, create_scratch_dir(spark, "guest-sketches"))
    table.replace(monthly_guest_sketches(read_table(spark, data_dir, "registrations")))
    return approx_distinct_guests(table.read())


def run_approx_stay_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate stay cost percentiles for each year."""
    return approx_stay_cost_quantiles(*read_collections(spark, data_dir))


def run_approx_busy_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's ten most-booked rooms, with an error bound for each count."""
    return approx_busy_rooms(read_table(spark, data_dir, "registrations"))
