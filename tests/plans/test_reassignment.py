from collections import defaultdict
from random import Random

from lodgebook.plans.bookings.reassignment import reassign_rooms, run_room_reassignment
from tests.support import brute_force
from tests.support.rows import make_df, read_rows, make_registration, room


def check_plan(plan, registrations, rooms):
    """Validate the plan against a night-by-night simulation and return the number of unassigned bookings."""
    unique_bookings = {}
    for stay in sorted(
        brute_force.compute_stay_costs(registrations, rooms),
        key=lambda stay: stay["seq"],
    ):
        if stay["arrival_date"] and (stay["duration_days"] or 0) > 0:
            start = stay["arrival_date"].toordinal()
            unique_bookings.setdefault(
                (
                    stay["client_id"],
                    stay["room_id"],
                    range(start, start + stay["duration_days"]),
                ),
                stay["doc_key"],
            )
    plan_by_key = {row.doc_key: row for row in plan}
    assert len(plan) == len(unique_bookings)

    occupied_nights, displaced = defaultdict(set), []
    for (_, room_id, nights), key in unique_bookings.items():
        assert (plan_by_key[key].room_id, plan_by_key[key].kept) == (
            room_id,
            occupied_nights[room_id].isdisjoint(nights),
        )
        if plan_by_key[key].kept:
            assert plan_by_key[key].assigned_room_id == room_id
            occupied_nights[room_id].update(nights)
        else:
            displaced.append((plan_by_key[key].assigned_room_id, nights))

    room_ids = {row["room_id"] for row in rooms} - {None}
    for assigned_room_id, nights in displaced:
        if assigned_room_id is not None:
            assert assigned_room_id in room_ids and occupied_nights[
                assigned_room_id
            ].isdisjoint(nights)
            occupied_nights[assigned_room_id].update(nights)
    unassigned = [
        nights for assigned_room_id, nights in displaced if assigned_room_id is None
    ]
    assert not any(
        occupied_nights[room_id].isdisjoint(nights)
        for nights in unassigned
        for room_id in room_ids
    )
    return len(unassigned)


def test_all_sample_bookings_are_assigned_a_room(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    plan = run_room_reassignment(spark, data_dir).collect()
    assert (
        check_plan(
            plan, read_rows(data_dir, "registrations"), read_rows(data_dir, "rooms")
        )
        == 0
    )


def test_plan_is_valid_for_edge_case_bookings(cluster, awkward_dir):
    plan = run_room_reassignment(cluster, awkward_dir).collect()
    check_plan(
        plan, read_rows(awkward_dir, "registrations"), read_rows(awkward_dir, "rooms")
    )


def test_overbooked_hotel_is_packed_across_many_small_pools(spark):
    rng = Random(1)
    rooms = [room(n, n) for n in range(60)]
    guests = [
        make_registration(
            n,
            n,
            rng.choice([7, rng.randrange(40)]),
            f"2020-01-{rng.randint(1, 28):02}",
            rng.randint(1, 6),
        )
        for n in range(700)
    ]
    plan = reassign_rooms(
        make_df(spark, "registrations", guests),
        make_df(spark, "rooms", rooms),
        pool_rows=40,
    ).collect()
    assert 0 < check_plan(plan, guests, rooms) < 300
