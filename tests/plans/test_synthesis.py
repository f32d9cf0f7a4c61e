import re
from collections import Counter

import numpy as np

from lodgebook.plans.loading.synthesis import (
    SERVICES,
    generate_registrations,
    generate_rooms,
)
from lodgebook.plans.reports.audits import audit_registrations
from lodgebook.sources.tables import read_table
from tests.support.rows import assert_rows_equal, day, make_df

AS_OF = day("2025-01-01")


def assert_uniform(values, domain):
    counts = Counter(values)
    expected = counts.total() / len(domain)
    assert set(counts) == set(domain)
    assert all(abs(count - expected) < 5 * expected**0.5 for count in counts.values())


def test_generated_registrations_are_complete_valid_and_uniform(spark):
    guests = generate_registrations(spark, 6000, rooms=7, as_of=AS_OF)
    rows = guests.collect()

    assert audit_registrations(guests).isEmpty()
    assert [row.client_id for row in rows] == list(range(1, 6001))
    assert (
        len({row.doc_key for row in rows if re.fullmatch("[0-9a-f]{32}", row.doc_key)})
        == 6000
    )
    assert all(None not in (*row, *row.card) for row in rows)
    assert all(
        day("2015-01-01") <= row.card.issue_date <= row.arrival_date <= AS_OF
        for row in rows
    )
    assert_uniform((row.duration_days for row in rows), range(1, 31))
    assert_uniform((row.room_id for row in rows), range(1, 8))
    assert_uniform(
        (min(row.arrival_date.year, 2024) for row in rows), range(2015, 2025)
    )
    assert_uniform((len(row.services) for row in rows), range(1, 16))
    assert_uniform((row.services[0] for row in rows), SERVICES)


def test_generated_registrations_depend_on_seed_not_partitioning(spark):
    small_df = generate_registrations(spark, 50, 7, AS_OF)
    assert_rows_equal(
        generate_registrations(spark, 900, 7, AS_OF).filter("client_id <= 50"), small_df
    )
    assert (
        generate_registrations(spark, 50, 7, AS_OF, seed=1)
        .select("card")
        .intersect(small_df.select("card"))
        .isEmpty()
    )


def test_rooms_sample_descriptions_from_first_readable_catalog(spark, awkward_dir):
    rows = generate_rooms(
        read_table(spark, awkward_dir, "room_catalogs"), 3000
    ).collect()
    prices = [row.price_per_day for row in rows]
    assert sorted(row.room_id for row in rows) == list(range(1, 3001))
    assert_uniform(
        (row.description for row in rows), ["Тёплый пол", "Вид на озеро", "и вот"]
    )
    assert 1000 <= min(prices) < 1020 and 4980 < max(prices) <= 5000
    assert abs(np.corrcoef(prices, [len(row.description) for row in rows])[0, 1]) < 0.08


def test_rooms_have_no_description_without_a_catalog(spark):
    rooms = generate_rooms(make_df(spark, "room_catalogs", [(1, "{")]), 2)
    assert_rows_equal(rooms.select("room_id", "description"), [(1, None), (2, None)])
