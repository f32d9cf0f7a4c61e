"""Room occupancy and revenue reports.

Stays are never exploded into individual nights: they are counted on their start and end dates, or split at
month boundaries. The time series stop at the end of the year 9999, even if a stay extends beyond it.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgebook.operators.buckets import fill_gaps
from lodgebook.operators.periods import compute_load_profile, split_by_month
from lodgebook.plans.stays import bookings, filter_known_rooms, with_room_price
from lodgebook.sources.tables import read_collections

_NIGHTS_EXPR = "datediff(check_out, check_in)"


def _compute_room_load(registrations: DataFrame, rooms: DataFrame) -> DataFrame:
    return compute_load_profile(
        filter_known_rooms(bookings(registrations), rooms), ["room_id"]
    )


def monthly_revenue(registrations: DataFrame, rooms: DataFrame) -> DataFrame:
    """Aggregate nights and revenue by the month of each night, with the average rate and prior-year revenue."""
    stays = with_room_price(bookings(registrations), rooms)
    monthly_totals = (
        split_by_month(stays)
        .groupBy("month")
        .agg(
            F.expr(f"sum({_NIGHTS_EXPR}) AS nights"),
            F.expr(
                f"coalesce(sum(bigint({_NIGHTS_EXPR}) * price_per_day), 0) AS revenue"
            ),
            F.expr(
                f"sum({_NIGHTS_EXPR}) FILTER (WHERE price_per_day IS NOT NULL) AS priced_nights"
            ),
        )
    )
    return fill_gaps(
        monthly_totals, "month", "INTERVAL 1 MONTH", zero=["nights", "revenue"]
    ).select(
        "month",
        "nights",
        "revenue",
        F.expr("revenue / priced_nights AS average_rate"),
        F.lag("revenue", 12).over(Window.orderBy("month")).alias("revenue_year_before"),
    )


def room_occupancy_by_month(registrations: DataFrame, rooms: DataFrame) -> DataFrame:
    """Compute booked nights, occupied nights, peak concurrent stays and occupancy rate per room and month."""
    occupied = _compute_room_load(registrations, rooms).filter("load > 0")
    segments = split_by_month(
        occupied.selectExpr(
            "room_id", "load", "day AS check_in", "next_day AS check_out"
        )
    )
    monthly_totals = segments.groupBy("room_id", "month").agg(
        F.expr(f"sum(load * {_NIGHTS_EXPR}) AS booked_nights"),
        F.expr(f"int(sum({_NIGHTS_EXPR})) AS occupied_nights"),
        F.max("load").alias("peak_stays"),
    )
    return monthly_totals.withColumn(
        "occupancy", F.expr("occupied_nights / day(last_day(month))")
    )


def daily_guests_in_house(registrations: DataFrame, rooms: DataFrame) -> DataFrame:
    """Count arrivals, departures, in-house stays and occupied rooms for every day in the data's date range."""
    daily_changes = (
        _compute_room_load(registrations, rooms)
        .groupBy("day")
        .agg(
            F.sum("opened").alias("arrivals"),
            F.sum("closed").alias("departures"),
            F.expr(
                "sum(int(load > 0) - int(load - opened + closed > 0)) AS rooms_filled"
            ),
        )
    )
    cumulative_window = Window.orderBy("day")
    days = fill_gaps(
        daily_changes, "day", "INTERVAL 1 DAY", zero=daily_changes.columns
    ).filter(F.col("day") <= datetime.date.max)
    return days.select(
        "day",
        "arrivals",
        "departures",
        F.sum(F.expr("arrivals - departures"))
        .over(cumulative_window)
        .alias("in_house"),
        F.sum("rooms_filled").over(cumulative_window).alias("occupied_rooms"),
    )


def room_vacancy_gaps(registrations: DataFrame, rooms: DataFrame) -> DataFrame:
    """Return the periods in which a room was vacant between two stays."""
    vacant = _compute_room_load(registrations, rooms).filter(
        "load = 0 AND next_day IS NOT NULL"
    )
    return vacant.selectExpr(
        "room_id",
        "day AS vacant_from",
        "next_day AS vacant_until",
        "datediff(next_day, day) AS vacant_nights",
    )


def run_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report room revenue by the month in which each night was spent."""
    return monthly_revenue(*read_collections(spark, data_dir))


def run_room_occupancy_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly occupancy of each room, counting overlapping stays once."""
    return room_occupancy_by_month(*read_collections(spark, data_dir))


def run_daily_guests_in_house(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily arrivals, departures, in-house stays and occupied rooms."""
    return daily_guests_in_house(*read_collections(spark, data_dir))


def run_room_vacancy_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each room's vacant periods between stays."""
    return room_vacancy_gaps(*read_collections(spark, data_dir))
