"""Tests for bookings that end past the maximum date (hand-computed) and a skewed room with a third of all bookings."""

from random import Random

import pytest
from pyspark.sql import functions as F

from lodgebook.operators import packing
from lodgebook.plans.bookings import conflicts, occupancy
from lodgebook.plans.bookings.reassignment import reassign_rooms
from lodgebook.plans.reports.guests import guest_return_intervals
from lodgebook.plans.stays import bookings
from tests.plans.test_reassignment import check_plan
from tests.support.rows import assert_rows_equal, day, make_df, make_registration, room

MAX_NIGHTS = 2**31 - 1


@pytest.fixture
def rooms(spark):
    return make_df(spark, "rooms", [room(1, 1), room(2, 2)])


def test_max_duration_booking_conflicts_with_and_displaces_later_booking(spark, rooms):
    guests = make_df(
        spark,
        "registrations",
        [
            make_registration(1, 1, nights=MAX_NIGHTS),
            make_registration(2, 2, 1, "2024-05-05"),
        ],
    )
    assert_rows_equal(
        conflicts.booking_conflicts(guests),
        [
            ("g1", 1, 1, day("2020-01-01"), None, 1, 0, "g2"),
            ("g2", 2, 1, day("2024-05-05"), day("2024-05-06"), 1, 0, "g1"),
        ],
    )
    assert_rows_equal(
        reassign_rooms(guests, rooms), [("g1", 1, True, 1), ("g2", 1, False, 2)]
    )


def test_durations_past_max_date_remain_distinct_and_time_series_are_truncated(
    spark, rooms
):
    stays = [(1, MAX_NIGHTS), (2, MAX_NIGHTS), (1, 50)]
    guests = [
        make_registration(seq, client_id, 1, "9999-12-30", nights)
        for seq, (client_id, nights) in enumerate(stays, 1)
    ]
    guests = make_df(spark, "registrations", guests)

    conflicts_df = conflicts.booking_conflicts(guests).select(
        "doc_key", "conflicts", "same_period", "first_rival"
    )
    assert_rows_equal(
        conflicts_df, [("g1", 1, 1, "g2"), ("g2", 2, 1, "g1"), ("g3", 1, 0, "g2")]
    )
    assert_rows_equal(
        conflicts.find_same_period_bookings(guests),
        [(1, day("9999-12-30"), None, None, [1, 2], 2, 1)],
    )
    assert_rows_equal(
        guest_return_intervals(guests, rooms).filter("stay_number = 2"),
        [("g3", 1, 2, -MAX_NIGHTS, True)],
    )
    assert_rows_equal(
        occupancy.monthly_revenue(guests, rooms),
        [(day("9999-12-01"), 6, 6000, 1000.0, None)],
    )
    assert_rows_equal(
        occupancy.daily_guests_in_house(guests, rooms),
        [(day("9999-12-30"), 3, 0, 3, 1), (day("9999-12-31"), 0, 0, 3, 1)],
    )


def test_skewed_room_is_partitioned_by_gap_and_results_match_brute_force(cluster):
    rng = Random(2)

    def random_date() -> str:
        return f"202{rng.randrange(3)}-{rng.randint(1, 12):02}-{rng.randint(1, 28):02}"

    rows = [
        make_registration(
            n,
            rng.randrange(30),
            7 if n % 3 == 0 else n % 90,
            random_date(),
            rng.choice([1, 3, 9, 45]),
        )
        for n in range(1800)
    ]
    guests = make_df(cluster, "registrations", rows)
    room_rows = [room(n, n) for n in range(90)]
    check_plan(
        reassign_rooms(guests, make_df(cluster, "rooms", room_rows)).collect(),
        rows,
        room_rows,
    )

    def is_conflict(left: dict, right: dict) -> bool:
        if (
            left["room_id"] != right["room_id"]
            or left["client_id"] == right["client_id"]
        ):
            return False
        return (
            -right["duration_days"]
            < (right["arrival_date"] - left["arrival_date"]).days
            < left["duration_days"]
        )

    expected_conflicts = {
        left["doc_key"]: [
            right["doc_key"] for right in rows if is_conflict(left, right)
        ]
        for left in rows
    }
    assert_rows_equal(
        conflicts.booking_conflicts(guests).select(
            "doc_key", "conflicts", "first_rival"
        ),
        [
            (key, len(conflicting_keys), conflicting_keys[0])
            for key, conflicting_keys in expected_conflicts.items()
            if conflicting_keys
        ],
    )

    claims = bookings(guests.filter("room_id = 7")).selectExpr(
        "doc_key AS claim",
        "room_id AS resource",
        "seq AS priority",
        "check_in",
        "check_out",
    )
    claims_per_gap = (
        packing._find_unresolved_claims(
            claims, packing._find_top_priority_claims(claims)
        )
        .groupBy("gap_start")
        .count()
    )
    assert claims_per_gap.agg(F.max("count")).first()[0] < claims.count() / 10
