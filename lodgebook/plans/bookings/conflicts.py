"""Detect rooms booked by more than one guest at a time.

The data can be heavily skewed: a catch-all room may have a large share of all bookings, most of them overlapping.
Conflicts are therefore counted with a sweep line over dates, never by enumerating pairs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgebook.functions.dates import DAY_FIRST_FORMAT, check_out
from lodgebook.operators.joins import join_lookup
from lodgebook.operators.periods import (
    EXPLODE_NIGHTS_EXPR,
    PERIOD_COLUMNS,
    split_by_month,
    with_overlaps,
)
from lodgebook.operators.ranking import top_n
from lodgebook.plans.stays import bookings
from lodgebook.scratch import materialize
from lodgebook.sources.tables import read_table

_ROOM_PERIOD_KEYS = ["room_id", *PERIOD_COLUMNS]
# The duration distinguishes periods that both end after the maximum supported date.
_ROOM_STAY_KEYS = [*_ROOM_PERIOD_KEYS, "duration_days"]
_CLAIM_KEYS = ["client_id", *_ROOM_STAY_KEYS]


def _select_room_bookings(registrations: DataFrame) -> DataFrame:
    return bookings(registrations, "client_id", "room_id").select(
        "doc_key", "seq", *_CLAIM_KEYS
    )


def _aggregate_claims(
    room_bookings: DataFrame, keys: Sequence[str] = _CLAIM_KEYS
) -> DataFrame:
    """Aggregate to one claim per guest, room and period, with its `bookings` count and the `first` booking written."""
    return room_bookings.groupBy(*keys).agg(
        F.count("*").alias("bookings"),
        F.expr("min(struct(seq, doc_key, client_id)) AS first"),
    )


def booking_conflicts(registrations: DataFrame) -> DataFrame:
    """Return every booking that overlaps another guest's booking of the same room.

    `conflicts` counts the conflicting bookings, `same_period` counts those with identical dates, and `first_rival`
    is the key of the one written first. Each count is the room's total minus the guest's own bookings.
    `check_out` is null beyond the year 9999.
    """
    room_bookings = _select_room_bookings(registrations)
    periods = room_bookings.groupBy(*_ROOM_STAY_KEYS).agg(
        F.count("*").alias("period_bookings")
    )
    overlapping_periods = with_overlaps(periods, ["room_id"], "period_bookings").filter(
        "overlapping > 1"
    )
    overlapping_bookings = materialize(
        join_lookup(room_bookings, overlapping_periods, _ROOM_STAY_KEYS)
    )

    same_guest_overlaps = with_overlaps(
        _aggregate_claims(overlapping_bookings).drop("first"),
        ["room_id", "client_id"],
        "bookings",
    )
    same_guest_overlaps = same_guest_overlaps.selectExpr(
        *_CLAIM_KEYS, "bookings", "overlapping AS own_overlapping"
    )
    return join_lookup(
        _with_earliest_conflict(overlapping_bookings), same_guest_overlaps, _CLAIM_KEYS
    ).select(
        "doc_key",
        "client_id",
        "room_id",
        "check_in",
        check_out("check_in").alias("check_out"),
        F.expr("overlapping - own_overlapping AS conflicts"),
        F.expr("period_bookings - bookings AS same_period"),
        F.col("rival.doc_key").alias("first_rival"),
    )


def _with_earliest_conflict(overlapping_bookings: DataFrame) -> DataFrame:
    """Keep the bookings that overlap another guest's, adding the earliest conflicting booking as `rival`.

    That is always some night's `earliest` booking or its `runner_up`, the earliest by a different guest.
    Periods are split at month boundaries first, so each room and month has at most 496 distinct periods to explode
    into nights, regardless of the number or length of its bookings.
    """
    segments = split_by_month(overlapping_bookings.withColumn("booking", F.struct("*")))
    earliest_claims = top_n(
        _aggregate_claims(segments, ["client_id", *_ROOM_PERIOD_KEYS]),
        2,
        ["first"],
        "place",
        _ROOM_PERIOD_KEYS,
    )

    night_window = Window.partitionBy("room_id", "night").orderBy("first.seq")
    nights = earliest_claims.selectExpr("*", EXPLODE_NIGHTS_EXPR).withColumn(
        "earliest", F.first("first").over(night_window)
    )
    earliest_by_other_guest = F.first(
        F.expr("IF(first.client_id != earliest.client_id, first, NULL)"),
        ignorenulls=True,
    )
    unbounded_night_window = night_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    segment_candidates = (
        nights.withColumn(
            "runner_up", earliest_by_other_guest.over(unbounded_night_window)
        )
        .filter("runner_up IS NOT NULL")
        .groupBy(*_ROOM_PERIOD_KEYS)
        .agg(
            F.expr(
                "sort_array(concat(collect_set(earliest), collect_set(runner_up))) AS rivals"
            )
        )
    )
    earliest_conflict = F.min(
        F.expr("get(filter(rivals, other -> other.client_id != client_id), 0)")
    ).alias("rival")
    with_candidates = join_lookup(
        segments, segment_candidates, _ROOM_PERIOD_KEYS
    ).select("booking.*", "rivals")
    return (
        with_candidates.groupBy(*overlapping_bookings.columns)
        .agg(earliest_conflict)
        .filter("rival IS NOT NULL")
    )


def find_same_period_bookings(registrations: DataFrame) -> DataFrame:
    """Find rooms booked by multiple guests for exactly the same period, listing the guests and who booked first.

    Beyond the year 9999, `check_out` and the `period` label are null.
    """
    claims = _aggregate_claims(_select_room_bookings(registrations))
    guests_per_period = claims.groupBy(*_ROOM_STAY_KEYS).agg(
        F.sort_array(F.collect_list("client_id")).alias("client_ids"),
        F.sum("bookings").alias("bookings"),
        F.min_by("client_id", "first.seq").alias("holder_id"),
    )
    conflicts = guests_per_period.filter("size(client_ids) > 1").withColumn(
        "check_out", check_out("check_in")
    )
    label = F.concat(
        F.date_format("check_in", DAY_FIRST_FORMAT),
        F.lit("-"),
        F.date_format("check_out", DAY_FIRST_FORMAT),
    )
    return conflicts.select(
        *_ROOM_PERIOD_KEYS, label.alias("period"), "client_ids", "bookings", "holder_id"
    )


def build_monthly_claims(registrations: DataFrame) -> DataFrame:
    """Split each guest's room claims at month boundaries so that each room and month can be checked independently."""
    return split_by_month(_aggregate_claims(_select_room_bookings(registrations)))


def find_double_booked_nights(claims: DataFrame) -> DataFrame:
    """Find the room nights with multiple guests in the output of `build_monthly_claims`, with the earliest booking.

    To avoid double counting, a claim adds to the guest count only once that guest's earlier claims have ended.
    Claims can then be pre-aggregated across guests, and only the aggregates are exploded into nights.
    """
    room_month_keys = ["room_id", "month"]
    room_months = claims.groupBy(*room_month_keys).agg(
        F.expr("min(client_id) < max(client_id) AS several")
    )
    candidate_claims = join_lookup(
        claims, room_months.filter("several"), room_month_keys, "semi"
    )

    preceding_window = (
        Window.partitionBy(*room_month_keys, "client_id")
        .orderBy(*PERIOD_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    period_totals = (
        candidate_claims.withColumn(
            "adds_guest_from",
            F.greatest("check_in", F.max("check_out").over(preceding_window)),
        )
        .groupBy(*_ROOM_PERIOD_KEYS, "adds_guest_from")
        .agg(
            F.count("*").alias("claims"),
            F.sum("bookings").alias("bookings"),
            F.min("first").alias("first"),
        )
    )
    nights = period_totals.selectExpr("*", EXPLODE_NIGHTS_EXPR)
    nightly_totals = nights.groupBy("room_id", "night").agg(
        F.expr("sum(IF(night >= adds_guest_from, claims, 0)) AS guests"),
        F.sum("bookings").alias("bookings"),
        F.expr("min(first).doc_key AS holder_key"),
    )
    return nightly_totals.filter("guests > 1")


def run_booking_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every booking that overlaps another guest's booking of the same room."""
    return booking_conflicts(read_table(spark, data_dir, "registrations"))


def run_same_period_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rooms booked by multiple guests for exactly the same period."""
    return find_same_period_bookings(read_table(spark, data_dir, "registrations"))
