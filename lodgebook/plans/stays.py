"""Shared definitions of rooms, stays and bookings.

A room id may have several documents; the first one written defines the *room*. A registration is a *stay* if its
room exists, and a *booking* if it covers at least one night. Resubmitted registrations are not deduplicated.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgebook.functions.dates import check_out, clamp_end_date, leaving_day
from lodgebook.operators.joins import join_lookup, join_narrow_lookup
from lodgebook.sources.tables import read_collections


def deduplicate_rooms(rooms: DataFrame, *columns: str) -> DataFrame:
    """Return one row per room id, taking `columns` from its first document even if they are null."""
    first_values = [F.min_by(column, "seq").alias(column) for column in columns]
    return rooms.filter("room_id IS NOT NULL").groupBy("room_id").agg(*first_values)


def distinct_room_ids(rooms: DataFrame) -> DataFrame:
    """Return the distinct non-null room ids."""
    return rooms.select("room_id").filter("room_id IS NOT NULL").distinct()


def filter_known_rooms(registrations: DataFrame, rooms: DataFrame) -> DataFrame:
    """Keep registrations whose room exists. Duplicate room documents do not cause join fan-out."""
    return join_narrow_lookup(
        registrations, distinct_room_ids(rooms), "room_id", rooms.count(), "semi"
    )


def guest_stays(registrations: DataFrame, rooms: DataFrame) -> DataFrame:
    """Return stays with a non-null `client_id`, which form the edges of the guest-to-room graph."""
    return filter_known_rooms(registrations.filter("client_id IS NOT NULL"), rooms)


def stay_cost() -> Column:
    """Return nights times the daily price as a bigint, or null if either is null. Services are not charged."""
    return F.expr("bigint(duration_days) * price_per_day")


def with_room_price(
    registrations: DataFrame, rooms: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the room's `price_per_day`. A left join also keeps the registrations whose room does not exist."""
    return join_narrow_lookup(
        registrations,
        deduplicate_rooms(rooms, "price_per_day"),
        "room_id",
        rooms.count(),
        how,
    )


def priced_stays(registrations: DataFrame, rooms: DataFrame) -> DataFrame:
    """Return the rows of `guest_stays` with the room's `price_per_day` and the `stay_cost`."""
    return with_room_price(
        registrations.filter("client_id IS NOT NULL"), rooms
    ).withColumn("stay_cost", stay_cost())


def with_stay_dates(registrations: DataFrame) -> DataFrame:
    """Add `check_in` and `check_out`."""
    return registrations.withColumns(
        {"check_in": F.col("arrival_date"), "check_out": check_out()}
    )


def bookings(registrations: DataFrame, *required_cols: str) -> DataFrame:
    """Keep registrations of at least one night and add `check_in` and `check_out`.

    Rows with a null in `arrival_date` or any of `required_cols` are dropped. For bookings that end after the
    year 9999, `check_out` is clamped to 10000-01-01; `duration_days` still holds the actual length.
    """
    not_null_condition = " AND ".join(
        f"{column} IS NOT NULL" for column in ("arrival_date", *required_cols)
    )
    valid_bookings = registrations.filter(f"duration_days > 0 AND {not_null_condition}")
    return valid_bookings.withColumns(
        {"check_in": F.col("arrival_date"), "check_out": clamp_end_date(leaving_day())}
    )


def with_arrival_year(registrations: DataFrame) -> DataFrame:
    """Add the arrival `year`, dropping registrations with no arrival date."""
    return registrations.filter("arrival_date IS NOT NULL").withColumn(
        "year", F.year("arrival_date")
    )


def client_room_lookup(registrations: DataFrame, rooms: DataFrame) -> DataFrame:
    """Join each stay to the key and price of its room's first document."""
    room_lookup = deduplicate_rooms(
        rooms.withColumnRenamed("doc_key", "room_key"), "room_key", "price_per_day"
    )
    return join_lookup(
        registrations.select("doc_key", "client_id", "room_id"), room_lookup, "room_id"
    )


def run_client_room_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each registration to its room document, dropping registrations for unknown rooms."""
    return client_room_lookup(*read_collections(spark, data_dir))
