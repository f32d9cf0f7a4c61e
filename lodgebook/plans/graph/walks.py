"""Multi-hop queries over the guest-to-room graph, with edges treated as undirected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgebook.operators.bipartite import breadth_first_search, page_rank
from lodgebook.operators.columns import union_by_name
from lodgebook.operators.components import connected_components, build_star_edges
from lodgebook.operators.joins import join_lookup
from lodgebook.operators.neighbours import nearest_by_shared_owners
from lodgebook.plans.reports.spending import leaderboard, compute_spend_totals
from lodgebook.plans.stays import guest_stays, priced_stays
from lodgebook.scratch import materialize
from lodgebook.sources.tables import read_collections


def rooms_sharing_guests(
    registrations: DataFrame, rooms: DataFrame, top_k: int = 5
) -> DataFrame:
    """Return each room's `top_k` neighbours by number of shared guests, with the overlap ratio."""
    neighbours = nearest_by_shared_owners(
        guest_stays(registrations, rooms), "room_id", "client_id", top_k
    )
    return neighbours.toDF(
        "room_id", "neighbour_rank", "other_room_id", "shared_guests", "overlap"
    )


def guest_room_components(registrations: DataFrame, rooms: DataFrame) -> DataFrame:
    """Return each guest and room with the id (lowest room id) and size of its connected component.

    The iteration runs on rooms only, linked by shared guests. Each guest then inherits the component of one of
    their rooms.
    """
    edges = materialize(
        guest_stays(registrations, rooms).select("client_id", "room_id").distinct()
    )
    components = connected_components(
        build_star_edges(edges, ["client_id"], "room_id")
    ).toDF("room_id", "component")

    guests = edges.groupBy("client_id").agg(F.min("room_id").alias("room_id"))
    guest_counts = (
        union_by_name(edges.select("room_id"), guests)
        .groupBy("room_id")
        .agg(F.count("client_id").alias("followers"))
    )
    room_components = guest_counts.join(components, "room_id", "left").withColumn(
        "component", F.coalesce("component", "room_id")
    )
    component_stats = room_components.groupBy("component").agg(
        F.min("room_id").alias("component_id"),
        F.sum("followers").alias("component_guests"),
        F.count("*").alias("component_rooms"),
    )
    stat_cols = component_stats.columns[1:]
    room_stats = materialize(
        join_lookup(room_components, component_stats, "component").select(
            "room_id", *stat_cols
        )
    )
    return union_by_name(
        room_stats.selectExpr("'Room' AS label", "room_id AS vertex_id", *stat_cols),
        join_lookup(guests, room_stats, "room_id").selectExpr(
            "'Client' AS label", "client_id AS vertex_id", *stat_cols
        ),
    )


def room_pagerank(
    registrations: DataFrame, rooms: DataFrame, iterations: int = 20
) -> DataFrame:
    """Compute each room's stay count and PageRank, treating each stay as an undirected edge."""
    return page_rank(
        guest_stays(registrations, rooms), "room_id", "client_id", iterations
    )


def hops_from_top_spenders(registrations: DataFrame, rooms: DataFrame) -> DataFrame:
    """Return each guest and room reachable from the top ten spenders, with its hop count and BFS predecessor."""
    stays = priced_stays(registrations, rooms)
    reachable = breadth_first_search(
        stays, leaderboard(compute_spend_totals(stays)), "client_id", "room_id"
    )
    return reachable.selectExpr(
        "IF(hops % 2 = 0, 'Client', 'Room') AS label", "vertex_id", "hops", "via_id"
    )


def run_rooms_sharing_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each room, return the five rooms it shares the most guests with."""
    return rooms_sharing_guests(*read_collections(spark, data_dir))


def run_guest_room_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the guest-to-room graph."""
    return guest_room_components(*read_collections(spark, data_dir))


def run_room_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PageRank of each room in the guest-to-room graph."""
    return room_pagerank(*read_collections(spark, data_dir))


def run_hops_from_top_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest distance from the top ten spenders to each reachable guest and room."""
    return hops_from_top_spenders(*read_collections(spark, data_dir))
