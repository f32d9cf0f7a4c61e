"""Test ties, nulls and boundary conditions in the reports, using synthetic rows and hand-computed expected results."""

import datetime
import math

import pytest

from lodgebook.catalog import discover_queries
from tests.support.rows import (
    DEFAULT_CARD,
    NOON,
    assert_rows_equal,
    day,
    make_feed_row,
    make_guest_envelope,
    make_registration,
    room,
    make_room_envelope,
    make_room_file,
    write_tables,
)

ONE_HOUR_LATER = NOON + datetime.timedelta(hours=1)
LUXURY_DESCRIPTION = "Мы рады предложить покой."


@pytest.fixture
def ask(spark, tmp_path):
    return lambda name, **tables: discover_queries()[name](
        spark, write_tables(tmp_path / name, **tables)
    )


def csv_files(**records_by_folder: list[str]) -> list[tuple]:
    return [
        (n, folder, "\n".join(["header", *records]))
        for n, (folder, records) in enumerate(records_by_folder.items())
    ]


def test_price_history_detects_changes_with_null_safe_equality(ask):
    first_batch, second_batch = (
        [make_room_envelope("k", price=price) for price in prices]
        for prices in ([5, None], [None, 5])
    )
    assert_rows_equal(
        ask(
            "room_price_history",
            room_files=[
                make_room_file(2, second_batch, ONE_HOUR_LATER),
                make_room_file(1, first_batch),
            ],
        ),
        [
            ("k", 1, 1, 5, 1, NOON, NOON),
            ("k", 2, 1, None, 2, NOON, ONE_HOUR_LATER),
            ("k", 3, 1, 5, 1, ONE_HOUR_LATER, None),
        ],
    )


def test_as_of_price_takes_effect_at_exact_send_time(ask):
    price_updates = [
        make_room_envelope("a", 1, price=7),
        make_room_envelope("b", 1, price=8),
        make_room_envelope("c", 2, price=None),
    ]
    bookings = {
        "early": (1, NOON),
        "same time": (1, ONE_HOUR_LATER),
        "null price": (2, ONE_HOUR_LATER),
        "no room": (None, ONE_HOUR_LATER),
    }
    feed = [
        make_feed_row(n, make_guest_envelope(key, 1, room_id, nights=2), sent_at)
        for n, (key, (room_id, sent_at)) in enumerate(bookings.items())
    ]
    rooms = [room(1, 1, price=3), room(2, 1, price=4), room(3, 2)]
    assert_rows_equal(
        ask(
            "booking_price_as_of",
            guest_feed=feed,
            rooms=rooms,
            room_files=[make_room_file(1, price_updates, ONE_HOUR_LATER)],
        ),
        [
            ("early", 1, 2, 3, "stored", 6),
            ("same time", 1, 2, 8, "file", 16),
            ("null price", 2, 2, None, "file", None),
            ("no room", None, 2, None, "none", None),
        ],
    )


def test_upsert_marks_room_unchanged_only_on_exact_match(ask):
    updates = [
        make_room_envelope("r1", price=None),
        make_room_envelope("r2", 2, "ТИХИЙ НОМЕР."),
        make_room_envelope("new", 3, None),
    ]
    assert_rows_equal(
        ask(
            "room_upsert_changes",
            rooms=[room(1, 1, price=None), room(2, 2)],
            room_files=[make_room_file(1, updates)],
        ),
        [
            ("r1", "unchanged", 1, None, None, False),
            ("r2", "updated", 2, 1000, 1000, True),
            ("new", "inserted", 3, None, 1000, False),
        ],
    )


def test_reconciliation_reports_duplicate_and_modified_stays_and_is_null_safe(ask):
    files = csv_files(
        clients=[
            "1,,2020-01-01,1,,5",
            "2,,2020-01-01,1,,5",
            "3,,,1,,5",
            "4,,2020-01-01,1,,6",
        ],
        rooms=["5,,", "5,,"],
        stayed=[
            "0,1,5,2020-01-01,2020-01-02",
            "1,1,5,2020-01-01,2020-01-02",
            "2,2,5,2020-01-01,",
            "3,3,5,,",
        ],
    )
    check_in = day("2020-01-01")
    check_out = day("2020-01-02")
    expected = [
        (1, 5, check_in, check_out, 1, 2),
        (2, 5, check_in, check_out, 1, 0),
        (2, 5, check_in, None, 0, 1),
    ]
    assert_rows_equal(ask("csv_export_reconciliation", csv_files=files), expected)


def test_card_restore_preserves_numeric_precision_and_nulls_malformed_values(ask):
    card = '"{""Пол"": 12345678.50, ""Серия/номер"": 2.99999999999999999, ""Дата выдачи"": ""31/02/2020""}"'
    files = csv_files(clients=[f'1,{card},,,"[""а"", null, 1.10]",', "2,[],,,{},"])
    assert_rows_equal(
        ask("csv_clients_restore", csv_files=files).select(
            "client_id", "sex", "id_number", "issue_date", "services"
        ),
        [(1, "12345678.50", 2, None, ["а", None, "1.10"]), (2, None, None, None, None)],
    )


def test_revenue_deduplicates_records_and_uses_lowest_price(ask):
    stay_records = ["0,1,5,2020-01-01,2020-01-04"] * 2 + [
        "1,2,5,2020-12-31,2020-12-30",
        ",3,5,2020-01-01,2020-01-02",
    ]
    stay_records.append("2,1,6,2021-01-01,2021-01-02")
    files = csv_files(
        clients=["1", "1"], rooms=["5,,9", "5,,", "5,,7"], stayed=stay_records
    )
    expected = [(5, 2020, 2, 2, 1, 2, 14), (6, 2021, 1, 1, 1, 1, None)]
    assert_rows_equal(ask("sql_views_room_revenue", csv_files=files), expected)


def test_resubmissions_distinguish_null_card_from_null_fields_and_ignore_null_keys(ask):
    duplicates = [
        make_registration(1, card=None),
        make_registration(2, card=dict.fromkeys(DEFAULT_CARD)),
        make_registration(3, card=None),
    ]
    actual_df = ask(
        "resubmitted_registrations",
        registrations=[
            *duplicates,
            make_registration(4, None),
            make_registration(5, None),
        ],
    )
    assert_rows_equal(actual_df, [("g2", "g1", 1, False), ("g3", "g1", 2, True)])


def test_cohort_retention_fills_inactive_years_through_latest_year(ask):
    arrivals = [
        (1, "2020-12-31"),
        (1, "2022-01-01"),
        (2, "2020-01-01"),
        (3, "2021-05-05"),
        (None, "2030-01-01"),
    ]
    registrations = [
        make_registration(seq, client_id, arrival=arrival)
        for seq, (client_id, arrival) in enumerate(arrivals)
    ]
    cohort_2020 = [
        (2020, 2020, 2, 2, 1.0),
        (2020, 2021, 2, 0, 0.0),
        (2020, 2022, 2, 1, 0.5),
    ]
    cohort_2021 = [(2021, 2021, 1, 1, 1.0), (2021, 2022, 1, 0, 0.0)]
    assert_rows_equal(
        ask("guest_cohort_retention", registrations=registrations),
        cohort_2020 + cohort_2021,
    )


def test_age_increments_on_march_first_for_leap_day_birthday(ask):
    registrations = [
        make_registration(1, arrival="2010-02-28", nights=4),
        make_registration(
            2, arrival="2010-03-01", nights=0, card=DEFAULT_CARD | {"sex": " МУЖЧИНА "}
        ),
        make_registration(
            3, None, arrival="1979-01-01", card=DEFAULT_CARD | {"sex": " "}
        ),
    ]
    cube_df = ask("guest_demographics_cube", registrations=registrations).filter(
        "arrival_year = 'ALL' AND sex != 'ALL'"
    )
    male_rows = [
        ("мужчина", "20", 1, 1, 4.0),
        ("мужчина", "30", 1, 1, None),
        ("мужчина", "ALL", 2, 1, 4.0),
    ]
    assert_rows_equal(
        cube_df.drop("arrival_year"),
        [*male_rows, ("UNKNOWN", "UNKNOWN", 1, 0, 1.0), ("UNKNOWN", "ALL", 1, 0, 1.0)],
    )


def test_service_set_with_exactly_one_percent_support_is_frequent(ask):
    baskets = [["а"]] * 197 + [[" Б", "а", "б"], ["б", "А"], ["в"], [None, " "], None]
    registrations = [
        make_registration(seq, services=basket) for seq, basket in enumerate(baskets)
    ]
    expected = [
        ("а", 1, 199, 0.995, 1.0),
        ("б", 1, 2, 0.01, 1.0),
        ("а | б", 2, 2, 0.01, 1 / 0.995),
    ]
    assert_rows_equal(
        ask("frequent_service_sets", registrations=registrations), expected
    )


def test_top_spenders_break_ties_by_lowest_client_and_room_id(ask):
    registrations = [
        make_registration(1, 2, 2),
        make_registration(2, 2, 1, card=None),
        make_registration(3, 1, 2, nights=2),
    ]
    registrations += [
        make_registration(4, 3, nights=None),
        make_registration(5, 3, arrival=None, nights=9),
    ]
    assert_rows_equal(
        ask(
            "top_spenders_per_year",
            registrations=registrations,
            rooms=[room(1, 1), room(2, 2)],
        ),
        [
            (2020, 1, 1, "Ветров", 1, 2000, 2),
            (2020, 2, 2, None, 2, 2000, 1),
            (2020, 3, 3, "Ветров", 1, 0, 1),
        ],
    )


def test_room_is_available_when_stays_only_touch_requested_range_boundaries(ask):
    rooms = [
        room(1, 1, LUXURY_DESCRIPTION),
        room(2, 2, LUXURY_DESCRIPTION),
        room(3, 3, LUXURY_DESCRIPTION, None),
        room(4, 4),
        room(5, 4, LUXURY_DESCRIPTION),
    ]
    stays = [
        (1, "2024-06-30", 1),
        (1, "2024-07-08", 1),
        (2, "2024-07-07", 1),
        (3, "2024-07-02", 0),
    ]
    registrations = [make_registration(seq, 1, *stay) for seq, stay in enumerate(stays)]
    expected = [(1, 1000, 7000, day("2024-07-08")), (3, None, None, None)]
    assert_rows_equal(
        ask("available_luxury_rooms", registrations=registrations, rooms=rooms),
        expected,
    )


def test_triplets_use_latest_card_and_first_price_even_if_null(ask):
    registrations = [
        make_registration(1, nights=-2),
        make_registration(2, room_id=2, card=None),
        make_registration(3, room_id=9),
    ]
    actual_df = ask(
        "graph_triplets",
        registrations=registrations,
        rooms=[room(1, 1), room(2, 2, price=None), room(3, 2)],
    )
    assert_rows_equal(
        actual_df,
        [
            ("g1", 1, None, None, -2, 1, 1000, -2000),
            ("g2", 1, None, None, 1, 2, None, None),
        ],
    )


def test_revenue_splits_at_month_boundaries_and_vacancy_gaps_are_only_between_stays(
    ask,
):
    stays = [
        (1, "2020-01-30", 5),
        (1, "2020-01-31", 1),
        (1, "2020-02-04", 1),
        (1, "2020-02-06", 1),
    ]
    stays.append((2, "2021-01-31", 1))
    registrations = [make_registration(seq, 1, *stay) for seq, stay in enumerate(stays)]
    tables = {
        "registrations": registrations,
        "rooms": [room(1, 1, price=10), room(2, 2, price=None)],
    }
    empty_months = [
        (day(f"2020-{month:02}-01"), 0, 0, None, None) for month in range(3, 13)
    ]
    revenue_months = [
        (day("2020-01-01"), 3, 30, 10.0, None),
        (day("2020-02-01"), 5, 50, 10.0, None),
    ]
    assert_rows_equal(
        ask("monthly_revenue", **tables),
        [*revenue_months, *empty_months, (day("2021-01-01"), 1, 0, None, 30)],
    )
    assert_rows_equal(
        ask("room_vacancy_gaps", **tables),
        [(1, day("2020-02-05"), day("2020-02-06"), 1)],
    )
