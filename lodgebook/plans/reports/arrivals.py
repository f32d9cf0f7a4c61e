"""Arrival counts by year and room."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgebook.functions.dates import DAY_FIRST_FORMAT, epoch_millis
from lodgebook.operators.buckets import fill_gaps, top_values
from lodgebook.plans.stays import filter_known_rooms, with_arrival_year
from lodgebook.sources.tables import read_collections, read_table

NUM_TOP_ROOMS = 10


def arrivals_by_year(registrations: DataFrame) -> DataFrame:
    """Count registrations per arrival year, including empty years, keyed by epoch milliseconds and formatted date."""
    counts = (
        with_arrival_year(registrations)
        .groupBy("year")
        .agg(F.count("*").alias("doc_count"))
    )
    year_start = F.expr("make_date(year, 1, 1)")
    return fill_gaps(counts, "year", zero=["doc_count"]).select(
        "year",
        epoch_millis(year_start).alias("key_millis"),
        F.date_format(year_start, DAY_FIRST_FORMAT).alias("key_as_string"),
        "doc_count",
    )


def year_buckets(registrations: DataFrame, top_k: int = NUM_TOP_ROOMS) -> DataFrame:
    """Return one row per year from the first arrival to the last, with the `top_values` of `room_id`."""
    yearly_top_rooms = top_values(
        with_arrival_year(registrations), "room_id", top_k, per=["year"]
    )
    return fill_gaps(yearly_top_rooms, "year", zero=["total", "other"])


def arrivals_by_year_and_room(
    registrations: DataFrame, top_k: int = NUM_TOP_ROOMS
) -> DataFrame:
    """Return each year's arrival count and most-booked rooms, including unknown room IDs.

    A year without rooms still has one row. A stay counts only in its arrival year, so this does not measure occupancy.
    """
    return (
        year_buckets(registrations, top_k)
        .selectExpr("*", "inline_outer(top)")
        .selectExpr(
            "year",
            "total AS year_count",
            "value AS room_id",
            "count AS room_count",
            "rank AS room_rank",
            "other AS other_count",
        )
    )


def room_terms(registrations: DataFrame, top_k: int = NUM_TOP_ROOMS) -> DataFrame:
    """Return the top rooms by overall registration count, with the combined count of all other rooms."""
    top_rooms = top_values(registrations, "room_id", top_k).selectExpr(
        "inline(top)", "other"
    )
    return top_rooms.toDF("room_rank", "room_id", "room_count", "other_count")


def stays_per_room(registrations: DataFrame, rooms: DataFrame) -> DataFrame:
    """Aggregate stays, distinct guests, nights and first and last arrival dates for each known room with stays."""
    usage = registrations.groupBy("room_id").agg(
        F.count("*").alias("total_stayed"),
        F.count_distinct("client_id").alias("guests"),
        F.zeroifnull(F.sum("duration_days")).alias("nights"),
        F.min("arrival_date").alias("first_arrival"),
        F.max("arrival_date").alias("last_arrival"),
    )
    return filter_known_rooms(usage, rooms)


def run_arrivals_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a yearly histogram of arrivals, including empty years."""
    return arrivals_by_year(read_table(spark, data_dir, "registrations"))


def run_arrivals_by_year_and_room(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's arrival count and ten most-booked rooms."""
    return arrivals_by_year_and_room(read_table(spark, data_dir, "registrations"))


def run_room_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten rooms by registration count."""
    return room_terms(read_table(spark, data_dir, "registrations"))


def run_stays_per_room(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stays, guests and nights per room."""
    return stays_per_room(*read_collections(spark, data_dir))
