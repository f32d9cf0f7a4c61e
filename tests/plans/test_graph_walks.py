"""Test the iterative graph queries against in-memory reference implementations."""

from collections import Counter

import pytest

from lodgebook.plans.graph import identity, walks
from tests.support import brute_force
from tests.support.rows import assert_rows_equal, read_rows


@pytest.fixture(scope="module", params=["given", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return f"{data_root}/sf0.01" if request.param == "given" else awkward_dir


@pytest.fixture(scope="module")
def stays(data_dir):
    return brute_force.compute_stay_costs(
        read_rows(data_dir, "registrations"), read_rows(data_dir, "rooms")
    )


@pytest.fixture(scope="module")
def links(stays):
    return [
        (("Client", stay["client_id"]), ("Room", stay["room_id"])) for stay in stays
    ]


def test_connected_components(spark, data_dir, links):
    expected = []
    for component in brute_force.find_connected_components(links):
        room_ids = [vertex_id for label, vertex_id in component if label == "Room"]
        expected += [
            (*vertex, min(room_ids), len(component) - len(room_ids), len(room_ids))
            for vertex in component
        ]
    assert_rows_equal(walks.run_guest_room_components(spark, data_dir), expected)


def test_pagerank(spark, data_dir, links):
    scores = brute_force.compute_page_rank(links, 20)
    degrees = Counter(room for _, room in links)
    actual = {
        (row.room_id, row.degree): row.score
        for row in walks.run_room_pagerank(spark, data_dir).collect()
    }
    assert actual == pytest.approx(
        {(room[1], degree): scores[room] for room, degree in degrees.items()}, rel=1e-10
    )


def test_hops_from_top_spenders(spark, data_dir, stays, links):
    adjacency = brute_force.build_adjacency_list(links)
    distances = brute_force.compute_shortest_distances(
        adjacency,
        [
            ("Client", client_id)
            for client_id in brute_force.get_top_spenders(stays, 10)
        ],
    )
    expected = [
        (
            *vertex,
            distance,
            min(
                (
                    neighbour[1]
                    for neighbour in adjacency[vertex]
                    if distances[neighbour] < distance
                ),
                default=None,
            ),
        )
        for vertex, distance in distances.items()
    ]
    assert_rows_equal(walks.run_hops_from_top_spenders(spark, data_dir), expected)


def test_identity_clusters(spark, data_dir):
    def normalize(value):
        return (
            value.strip(" ").lower().replace("ё", "е") or None
            if isinstance(value, str)
            else value
        )

    valid_rows = [
        row
        for row in read_rows(data_dir, "registrations")
        if row["client_id"] is not None
    ]
    edges = [(row["client_id"], row["client_id"]) for row in valid_rows]
    for key_fields in (
        ("birth_date", "id_number", "issuer_code"),
        ("birth_date", "last_name", "given_names"),
    ):
        match_keys = [
            (
                row["client_id"],
                tuple(normalize(row["card"][name]) for name in key_fields),
            )
            for row in valid_rows
            if row["card"]
        ]
        edges += [
            (client_id, (key_fields, values))
            for client_id, values in match_keys
            if None not in values
        ]

    registration_counts = Counter(row["client_id"] for row in valid_rows)
    clusters = [
        [vertex for vertex in component if isinstance(vertex, int)]
        for component in brute_force.find_connected_components(edges)
    ]
    expected = [
        (client_id, min(ids), len(ids), sum(registration_counts[i] for i in ids))
        for ids in clusters
        for client_id in ids
    ]
    assert max(map(len, clusters)) > 2
    assert_rows_equal(identity.run_guest_identity_clusters(spark, data_dir), expected)
