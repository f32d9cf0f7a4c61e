from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from lodgebook.operators.bipartite import breadth_first_search, page_rank
from lodgebook.operators.components import connected_components
from lodgebook.operators.neighbours import nearest_by_shared_owners, tiled_pairs
from tests.support import brute_force
from tests.support.rows import assert_rows_equal, make_df

EDGES = "room bigint, guest bigint"


def test_connected_components_with_long_chain_hub_and_random_edges(cluster):
    rng = Random(1)
    edges = [(n, n + 1) for n in range(300)] + [(2**63 - 1, -n) for n in range(1, 200)]
    edges += [tuple(rng.sample(range(1000, 1300), 2)) for _ in range(150)]
    vertices_by_component = defaultdict(set)
    for vertex, component in connected_components(
        make_df(cluster, "a bigint, b bigint", edges), links_in_memory=40
    ).collect():
        vertices_by_component[component].add(vertex)
    assert set(
        map(frozenset, vertices_by_component.values())
    ) == brute_force.find_connected_components(edges)
    assert all(
        component in vertices for component, vertices in vertices_by_component.items()
    )


@pytest.mark.parametrize("iterations", [0, 3, 6])
def test_page_rank_matches_brute_force(cluster, iterations):
    rng = Random(1)
    edges = [
        (rng.choice([1, rng.randrange(12)]), rng.choice([1, *rng.sample(range(80), 3)]))
        for _ in range(120)
    ]
    scores = brute_force.compute_page_rank(
        [(("room", room), ("guest", guest)) for room, guest in edges], iterations
    )
    actual = page_rank(
        make_df(cluster, EDGES, edges), "room", "guest", iterations
    ).collect()
    assert {row.room: row.score for row in actual} == pytest.approx(
        {room: scores["room", room] for room, _ in edges}
    )
    assert sum(row.degree for row in actual) == len(edges)


def test_bfs_traverses_cycle_in_both_directions(cluster):
    cycle_edges = [(room, guest % 4) for room in range(4) for guest in (room, room + 1)]
    visited_df = breadth_first_search(
        make_df(cluster, EDGES, [*cycle_edges, *cycle_edges, (9, 9)]),
        make_df(cluster, "guest bigint", [(0,)]),
        "guest",
        "room",
    )
    assert_rows_equal(
        visited_df,
        [
            (0, None, 0),
            (0, 0, 1),
            (3, 0, 1),
            (1, 0, 2),
            (3, 3, 2),
            (1, 1, 3),
            (2, 3, 3),
            (2, 1, 4),
        ],
    )


@pytest.mark.parametrize("k", [1, 4])
def test_nearest_neighbours_are_exact_with_overlapping_high_degree_owners(cluster, k):
    rng = Random(k)
    degrees = [
        150,
        140,
        100,
        100,
        60,
        30,
        30,
        12,
        *(rng.randint(1, 5) for _ in range(60)),
    ]
    edges = [
        (room, guest)
        for guest, degree in enumerate(degrees)
        for room in rng.sample(range(150), degree)
    ]
    actual_df = nearest_by_shared_owners(
        make_df(cluster, EDGES, edges + edges[:50]), "room", "guest", k
    )
    assert_rows_equal(actual_df, brute_force.find_nearest_by_shared_owners(edges, k))


def test_nearest_neighbours_avoid_pair_explosion_for_supernodes(spark):
    """A naive self-join on these owners would produce eleven billion room pairs."""
    rooms_df = spark.range(100_000).toDF("room")
    edges_df = rooms_df.withColumn("guest", F.lit(1)).union(
        rooms_df.filter("room % 3 = 0").withColumn("guest", F.lit(2))
    )
    actual_df = nearest_by_shared_owners(edges_df, "room", "guest", 2).filter(
        "item IN (0, 1, 99998, 99999)"
    )
    assert_rows_equal(
        actual_df.select("item", "partner", "shared"),
        [
            (0, 3, 2),
            (0, 6, 2),
            (1, 0, 1),
            (1, 2, 1),
            (99998, 0, 1),
            (99998, 1, 1),
            (99999, 0, 2),
            (99999, 3, 2),
        ],
    )


def test_tiled_pairs_balances_partitions_for_disjoint_high_degree_owners(cluster):
    """The input has 200 owners with 50 items each, plus one with 1000 items that produces two thirds of all pairs."""
    items_df = cluster.range(11_000).selectExpr(
        "IF(id < 1000, -1, id % 200) AS owner", "id AS item"
    )
    pairs_df = tiled_pairs(
        items_df, items_df.withColumnRenamed("item", "partner"), side=50
    )
    partition_sizes = [
        row["count"]
        for row in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 200 * 50**2 + 1000**2
    assert len(partition_sizes) == 4 and max(partition_sizes) < 1.4 * min(
        partition_sizes
    )
