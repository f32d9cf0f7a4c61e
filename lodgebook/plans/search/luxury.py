"""Luxury room queries. Documents have no category, so suites are identified by their description's opening phrase."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgebook.operators.joins import join_narrow_lookup
from lodgebook.operators.phrase_scan import search_top_hits, with_phrase_flag
from lodgebook.plans.search.saved_searches import BEST_HITS
from lodgebook.plans.stays import deduplicate_rooms, stay_cost, with_arrival_year
from lodgebook.sources.tables import (
    read_collections,
    read_repartitioned,
    repartition_if_needed,
)

# The phrase that identifies a luxury suite.
LUXURY_PHRASE = "Мы рады предложить"


def with_luxury_flag(rooms: DataFrame, phrase: str = LUXURY_PHRASE) -> DataFrame:
    """Add `is_luxury`. The phrase is analyzed, so inflected forms of its words also match."""
    return with_phrase_flag(rooms, "description", phrase, "is_luxury")


def search_rooms(
    rooms: DataFrame, phrase: str = LUXURY_PHRASE, limit: int = BEST_HITS
) -> DataFrame:
    """Return the room documents whose description best matches a phrase, with the total hit count."""
    hits = search_top_hits(rooms, "description", phrase, limit, key=["seq", "doc_key"])
    return hits.select(
        "hit_rank",
        "doc_key",
        "room_id",
        "description",
        "price_per_day",
        "score",
        "total_hits",
    )


def luxury_revenue_by_year(registrations: DataFrame, rooms: DataFrame) -> DataFrame:
    """Aggregate usage and revenue per arrival year for luxury and non-luxury rooms."""
    flagged_rooms = deduplicate_rooms(
        with_luxury_flag(rooms), "price_per_day", "is_luxury"
    )
    guest_registrations = with_arrival_year(registrations).filter(
        "client_id IS NOT NULL"
    )
    stays = join_narrow_lookup(
        guest_registrations, flagged_rooms, "room_id", rooms.count()
    )
    return stays.groupBy("year", "is_luxury").agg(
        F.count("*").alias("stays"),
        F.count_distinct("client_id").alias("guests"),
        F.count_distinct("room_id").alias("rooms_used"),
        F.zeroifnull(F.sum("duration_days")).alias("nights"),
        F.zeroifnull(F.sum(stay_cost())).alias("revenue"),
    )


def available_luxury_rooms(
    registrations: DataFrame, rooms: DataFrame, arrival: datetime.date, nights: int
) -> DataFrame:
    """Return luxury rooms available for `nights` nights from `arrival`, with a quote and the next booked arrival."""
    luxury_rooms = deduplicate_rooms(
        with_luxury_flag(rooms), "price_per_day", "is_luxury"
    ).filter("is_luxury")
    with_days_ahead = registrations.withColumn(
        "days_ahead", F.datediff("arrival_date", F.lit(arrival))
    )
    active_or_upcoming = with_days_ahead.filter(
        "duration_days > 0 AND duration_days > -days_ahead"
    )
    next_bookings = active_or_upcoming.groupBy("room_id").agg(
        F.min("arrival_date").alias("next_arrival"),
        F.min("days_ahead").alias("free_nights"),
    )
    available = luxury_rooms.join(next_bookings, "room_id", "left").filter(
        f"free_nights IS NULL OR free_nights >= {nights}"
    )
    return available.selectExpr(
        "room_id",
        "price_per_day",
        f"bigint(price_per_day) * {nights} AS quote",
        "next_arrival",
    )


def run_luxury_room_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten rooms that best match the luxury phrase, with the total hit count."""
    return search_rooms(read_repartitioned(spark, data_dir, "rooms"))


def run_luxury_revenue_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare yearly usage and revenue of luxury and non-luxury rooms."""
    registrations, rooms = read_collections(spark, data_dir)
    return luxury_revenue_by_year(registrations, repartition_if_needed(rooms))


def run_available_luxury_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the luxury rooms available for the first week of July 2024."""
    registrations, rooms = read_collections(spark, data_dir)
    return available_luxury_rooms(
        registrations,
        repartition_if_needed(rooms),
        arrival=datetime.date(2024, 7, 1),
        nights=7,
    )
