"""Query tests on five rooms and eight guests, with hand-computed expected results."""

import pytest

from lodgebook.catalog import discover_queries
from lodgebook.sources.tables import MissingTableError
from tests.support.rows import (
    assert_rows_equal,
    day,
    make_registration,
    room,
    write_table,
    write_tables,
)

ROOMS = [
    room(1, 1, 'Мы рады предложить номер "люкс".', 5000),
    room(2, 2, "Представительский люкс – просторный номер.", 4000),
    room(3, 3, "Номер с кроватью, мини-холодильник, 30 кв.м.", 1000),
    room(4, 4, "Рад предложить номер.", 2000),
    room(5, 5, "Мы рады вам предложить номер.", 3000),
]
GUESTS = [
    make_registration(1, 1, 1, "2019-12-30", 5),
    make_registration(2, 2, 1, "2020-02-28", 2),
    make_registration(3, 3, 1, "2020-02-28", 2),
    make_registration(4, 4, 3, "2020-06-15", 25),
    make_registration(5, 5, 3, "2020-07-01", 3),
    make_registration(6, 6, 3, "2020-07-10", 1),
    make_registration(7, 7, 2, "2022-01-01", 4),
    make_registration(8, 8, 99, "2022-12-31", 30),
]


@pytest.fixture(scope="module")
def ask(spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("example"), registrations=GUESTS, rooms=ROOMS
    )
    return lambda query_name: discover_queries()[query_name](spark, data_dir)


def test_arrivals_include_empty_year_and_unknown_room(ask):
    assert_rows_equal(
        ask("arrivals_by_year_and_room"),
        [
            (2019, 1, 1, 1, 1, 0),
            (2020, 5, 3, 3, 1, 0),
            (2020, 5, 1, 2, 2, 0),
            (2021, 0, None, None, None, 0),
            (2022, 2, 2, 1, 1, 0),
            (2022, 2, 99, 1, 2, 0),
        ],
    )


def test_luxury_phrase_search_matches_inflections_but_not_across_stop_words(ask):
    hits = ask("luxury_room_search").orderBy("hit_rank").collect()
    assert [(hit.room_id, hit.total_hits) for hit in hits] == [(4, 2), (1, 2)]
    assert [hit.score for hit in hits] == pytest.approx([1.200802, 1.077993], abs=1e-6)


def test_top_spender_breaks_ties_by_lowest_client_id(ask):
    assert_rows_equal(
        ask("top_spender").select("client_id", "total_cost", "last_name"),
        [(1, 25000, "Ветров")],
    )


def test_stays_exclude_unknown_room(ask):
    assert_rows_equal(
        ask("stays_per_room").select("room_id", "total_stayed"),
        [(1, 3), (2, 1), (3, 3)],
    )
    check_out_dates = [
        "2020-01-04",
        "2020-03-01",
        "2020-03-01",
        "2020-07-10",
        "2020-07-04",
        "2020-07-11",
        "2022-01-05",
    ]
    assert_rows_equal(
        ask("export_tables_to_csv").select("id", "check_out"),
        enumerate(map(day, check_out_dates)),
    )


def test_graph_has_one_vertex_per_booked_room(ask):
    assert_rows_equal(
        ask("graph_rebuild").groupBy("label").count(),
        [("Client", 7), ("Room", 3), ("STAYED", 7)],
    )


def test_back_to_back_bookings_do_not_conflict(ask):
    assert_rows_equal(
        ask("booking_conflicts").select(
            "client_id", "conflicts", "same_period", "first_rival"
        ),
        [(2, 1, 1, "g3"), (3, 1, 1, "g2"), (4, 1, 0, "g5"), (5, 1, 0, "g4")],
    )


@pytest.mark.parametrize(
    "name",
    [
        "answer_standard_questions",
        "bounded_scan",
        "graph_rebuild",
        "export_tables_to_csv",
    ],
)
def test_missing_table_fails_fast_with_table_name(spark, tmp_path, name):
    write_table(tmp_path / "registrations.parquet", "registrations", GUESTS)
    with pytest.raises(MissingTableError, match="'rooms'"):
        discover_queries()[name](spark, str(tmp_path))
