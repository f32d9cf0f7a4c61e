"""Guest demographics and retention reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgebook.functions.dates import age_in_years, leaving_day
from lodgebook.functions.labels import tidy
from lodgebook.operators.running import (
    with_running_aggregates,
    running_count,
    running_max,
)
from lodgebook.plans.stays import bookings, guest_stays, with_arrival_year
from lodgebook.sources.tables import read_collections, read_table


def guest_return_intervals(registrations: DataFrame, rooms: DataFrame) -> DataFrame:
    """Number each guest's stays by arrival, with the days since their last check-out and a same-room flag.

    `days_away` counts from the latest of all earlier check-outs and is negative where stays overlap.
    """
    stays = bookings(guest_stays(registrations, rooms)).select(
        "doc_key",
        "seq",
        "client_id",
        "room_id",
        "check_in",
        leaving_day().alias("leaving_day"),
    )
    history = with_running_aggregates(
        stays,
        ["client_id"],
        ["check_in", "seq"],
        earlier_stays=running_count(),
        last_left=running_max(F.col("leaving_day")),
        previous=running_max(F.struct("check_in", "seq", "room_id")),
    )
    return history.selectExpr(
        "doc_key",
        "client_id",
        "earlier_stays + 1 AS stay_number",
        "int(unix_date(check_in) - last_left) AS days_away",
        "room_id = previous.room_id AS same_room",
    )


def guest_cohort_retention(registrations: DataFrame) -> DataFrame:
    """Compute yearly retention for each first-arrival-year cohort, through the last year in the data."""
    guests = with_arrival_year(registrations).filter("client_id IS NOT NULL")
    guest_years = guests.groupBy("client_id").agg(F.collect_set("year").alias("years"))
    activity = guest_years.selectExpr(
        "array_min(years) AS cohort_year", "explode(years) AS year"
    )
    cohorts = (
        activity.groupBy("cohort_year", "year")
        .count()
        .groupBy("cohort_year")
        .agg(
            F.expr("map_from_entries(collect_list(struct(year, count))) AS active"),
            F.max("year").alias("last_seen"),
        )
    )
    with_last_year = cohorts.withColumn(
        "last_year", F.max("last_seen").over(Window.partitionBy())
    )
    grid = with_last_year.selectExpr(
        "*", "explode(sequence(cohort_year, last_year)) AS year"
    ).selectExpr(
        "cohort_year",
        "year",
        "active[cohort_year] AS cohort_size",
        "coalesce(active[year], 0) AS active_guests",
    )
    return grid.withColumn("retention", F.expr("active_guests / cohort_size"))


def guest_demographics_cube(registrations: DataFrame) -> DataFrame:
    """Build a cube of registrations, guests and mean stay length by arrival year, sex and ten-year age band.

    Missing or invalid dimension values are labelled 'UNKNOWN', and subtotals are labelled 'ALL'.
    """
    age = age_in_years("card.birth_date", "arrival_date")
    dimensions = {
        "arrival_year": F.year("arrival_date"),
        "sex": tidy("card.sex"),
        "age_band": F.when(age >= 0, age - age % 10),
    }
    labelled = registrations.select(
        *(
            F.coalesce(value.cast("string"), F.lit("UNKNOWN")).alias(name)
            for name, value in dimensions.items()
        ),
        "client_id",
        F.expr("IF(duration_days > 0, duration_days, NULL) AS nights"),
    )
    cube = labelled.cube(*dimensions).agg(
        F.count("*").alias("registration_count"),
        F.count_distinct("client_id").alias("guests"),
        F.avg("nights").alias("mean_nights"),
    )
    return cube.fillna("ALL", list(dimensions))


def run_guest_return_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each guest's numbered stays, with the days since their last check-out."""
    return guest_return_intervals(*read_collections(spark, data_dir))


def run_guest_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each year's new guests returned in later years."""
    return guest_cohort_retention(read_table(spark, data_dir, "registrations"))


def run_guest_demographics_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate registrations by year, sex and age band, with all subtotals."""
    return guest_demographics_cube(read_table(spark, data_dir, "registrations"))
