"""Streaming jobs over the booking calendar.

Both jobs maintain a compact table of bookings and recompute only the rooms or guests affected by each
batch. This avoids storing all the bookings of a skewed room or guest as a single state store value.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgebook.functions.dates import epoch_day_to_date
from lodgebook.operators.joins import join_lookup, filter_by_keys
from lodgebook.operators.periods import PERIOD_COLUMNS, merge_overlapping_periods
from lodgebook.plans.bookings.conflicts import (
    find_double_booked_nights,
    build_monthly_claims,
)
from lodgebook.plans.stays import bookings
from lodgebook.scratch import create_scratch_dir
from lodgebook.streaming.job import StreamingJob
from lodgebook.streaming.live_table import MergeOnReadTable, keep_latest_per_key

_BOOKING_COLUMNS = ("client_id", "room_id", "arrival_date", "duration_days")


class DoubleBookingAlerts(StreamingJob):
    """Maintains one alert for each room and night booked by more than one guest."""

    source = "registrations"
    columns = ("doc_key", "seq", *_BOOKING_COLUMNS)

    def __init__(self, spark: SparkSession, base_path: str):
        super().__init__(spark, base_path)
        claims_schema = """room_id bigint, month date, client_id bigint, check_in date, check_out date, bookings bigint,
                    first struct<seq bigint, doc_key string>"""
        alerts_schema = "room_id bigint, night date, guests bigint, bookings bigint, holder_key string"
        self.claims = MergeOnReadTable(
            spark, f"{base_path}/claims", claims_schema, sorted_by=("room_id", "month")
        )
        self.alerts = MergeOnReadTable(
            spark,
            f"{base_path}/alerts",
            alerts_schema,
            keep_latest_per_key("room_id", "night"),
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        affected_keys_df = self.claims.commit(
            batch_id, build_monthly_claims(batch_df)
        ).select("room_id", "month")
        self.alerts.commit(
            batch_id,
            find_double_booked_nights(
                filter_by_keys(self.claims.read(batch_id), affected_keys_df)
            ),
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


def sessionize_visits(periods_df: DataFrame) -> DataFrame:
    """Merge each guest's overlapping and adjacent periods into visits. The input must have a `bookings` count."""
    spans_df = join_lookup(
        periods_df,
        merge_overlapping_periods(periods_df, ["client_id"]),
        ["client_id", "check_in"],
    )
    return spans_df.groupBy("client_id", F.col("span_start").alias("visit_start")).agg(
        epoch_day_to_date(F.unix_date(F.max("check_out"))).alias("visit_end"),
        F.sum("bookings").alias("bookings"),
        F.count_distinct("room_id").alias("rooms_used"),
    )


def _get_latest_visits(rows: DataFrame) -> DataFrame:
    """Return the visits from each guest's latest batch, since a batch rewrites all visits of the guests it affects."""
    latest_batches_df = rows.groupBy("client_id").agg(
        F.max("batch_id").alias("batch_id")
    )
    return join_lookup(rows, latest_batches_df, ["client_id", "batch_id"], "semi")


class GuestVisits(StreamingJob):
    """Maintains each guest's contiguous visits. A late-arriving booking can merge two existing visits."""

    source = "registrations"
    columns = _BOOKING_COLUMNS

    def __init__(self, spark: SparkSession, base_path: str):
        super().__init__(spark, base_path)
        periods_schema = "client_id bigint, room_id bigint, check_in date, check_out date, bookings bigint"
        visits_schema = "client_id bigint, visit_start date, visit_end date, bookings bigint, rooms_used bigint"
        self.periods = MergeOnReadTable(
            spark, f"{base_path}/periods", periods_schema, sorted_by=("client_id",)
        )
        self.visits = MergeOnReadTable(
            spark, f"{base_path}/visits", visits_schema, _get_latest_visits
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        grouped_bookings = bookings(batch_df, "client_id").groupBy(
            "client_id", "room_id", *PERIOD_COLUMNS
        )
        affected_keys_df = self.periods.commit(
            batch_id, grouped_bookings.agg(F.count("*").alias("bookings"))
        ).select("client_id")
        self.visits.commit(
            batch_id,
            sessionize_visits(
                filter_by_keys(self.periods.read(batch_id), affected_keys_df)
            ),
        )

    def result(self) -> DataFrame:
        return self.visits.read()


def run_stream_double_booking_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all registrations as a stream and return the double-booking alerts."""
    return (
        DoubleBookingAlerts(spark, create_scratch_dir(spark, "booking-alerts"))
        .replay(data_dir)
        .result()
    )


def run_stream_guest_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all registrations as a stream and return each guest's contiguous visits."""
    return (
        GuestVisits(spark, create_scratch_dir(spark, "live-visits"))
        .replay(data_dir)
        .result()
    )
