"""Room recommendations using item-to-item collaborative filtering (Sarwar et al., 2001).

Similarity candidates are limited to the nearest neighbours of rooms a guest has visited, so guests are never
scored against all rooms.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgebook.operators.columns import union_by_name
from lodgebook.operators.joins import join_lookup
from lodgebook.operators.neighbours import nearest_by_shared_owners
from lodgebook.operators.ranking import top_n
from lodgebook.operators.running import with_row_number
from lodgebook.plans.models.evaluation import EvaluationResult
from lodgebook.plans.stays import guest_stays
from lodgebook.scratch import materialize, create_scratch_dir
from lodgebook.session import run_together
from lodgebook.sources.tables import read_collections

NUM_RECOMMENDATIONS = 5
NUM_NEIGHBOURS = 10
_VISIT_KEYS = ["client_id", "room_id"]


def _similar_room_candidates(history: DataFrame, num_neighbours: int) -> DataFrame:
    """Return the nearest neighbours of each guest's visited rooms, with the shared guest count as `affinity`."""
    neighbours = nearest_by_shared_owners(
        history, "room_id", "client_id", num_neighbours
    )
    similar_rooms = neighbours.selectExpr(
        "item AS room_id", "partner", "shared AS affinity"
    )
    return join_lookup(history, similar_rooms, "room_id").selectExpr(
        "client_id", "partner AS room_id", "affinity"
    )


def _popular_room_candidates(history: DataFrame, top_k: int) -> DataFrame:
    """Return a superset of each guest's `top_k` most popular unvisited rooms.

    Each such room ranks either in the overall top `top_k` or within `top_k` positions after a visited room.
    Its rank is at most the number of visited rooms plus `top_k`.
    """
    ranking = with_row_number(
        history.groupBy("room_id").count(),
        [F.desc("count"), "room_id"],
        "place",
        start=1,
    ).drop("count")
    max_ranks = history.groupBy("client_id").agg(
        (F.count("*") + top_k).alias("last_place")
    )
    visited_ranks = join_lookup(
        join_lookup(history, ranking, "room_id"), max_ranks, "client_id"
    ).filter("place < last_place")
    candidate_ranks = union_by_name(
        visited_ranks, max_ranks.withColumn("place", F.lit(0))
    ).selectExpr("client_id", f"explode(sequence(place + 1, place + {top_k})) AS place")
    return join_lookup(candidate_ranks, ranking, "place")


def recommend_rooms(
    registrations: DataFrame,
    rooms: DataFrame,
    cutoff: datetime.date,
    top_k: int = NUM_RECOMMENDATIONS,
    num_neighbours: int = NUM_NEIGHBOURS,
) -> EvaluationResult:
    """Recommend similar unvisited rooms to each guest with stays before `cutoff`, filling gaps with popular rooms.

    A guest counts as a hit if they later stayed in a recommended room. The baseline ranks by popularity only.
    """
    stays = guest_stays(registrations, rooms)
    history = materialize(
        stays.filter(F.col("arrival_date") < cutoff).select(*_VISIT_KEYS).distinct()
    )
    candidate_sets = run_together(
        rooms.sparkSession,
        lambda: _similar_room_candidates(history, num_neighbours),
        lambda: _popular_room_candidates(history, top_k),
    )
    candidates = materialize(
        union_by_name(*candidate_sets, history.withColumn("is_own", F.lit(True)))
        .groupBy(*_VISIT_KEYS)
        .agg(
            F.sum("affinity").alias("affinity"),
            F.min("place").alias("place"),
            F.count("is_own").alias("own"),
        )
        .filter("own = 0")
    )
    new_visits = (
        stays.filter(F.col("arrival_date") >= cutoff)
        .select(*_VISIT_KEYS)
        .distinct()
        .join(history, _VISIT_KEYS, "anti")
    )
    test_visits = join_lookup(
        new_visits, history.select("client_id").distinct(), "client_id", "semi"
    )
    return EvaluationResult(
        _select_top_offers(candidates, top_k),
        _compute_hit_rates(test_visits, candidates, top_k),
    )


def _select_top_offers(candidates: DataFrame, top_k: int) -> DataFrame:
    order_by = [F.desc("affinity"), F.asc_nulls_last("place"), "room_id"]
    return top_n(candidates, top_k, order_by, "offer_rank", ["client_id"]).select(
        "client_id", "offer_rank", "room_id"
    )


def _compute_hit_rates(
    test_visits: DataFrame, candidates: DataFrame, top_k: int
) -> DataFrame:
    """Return a metrics row with the model and baseline hit rates on held-out visits to previously unvisited rooms."""
    candidates = join_lookup(
        candidates, test_visits.select("client_id").distinct(), "client_id", "semi"
    )
    rankings = {
        "model": candidates,
        "baseline": candidates.withColumn("affinity", F.lit(0.0)),
    }
    for name, ranking in rankings.items():
        test_visits = test_visits.join(
            _select_top_offers(ranking, top_k).withColumnRenamed("offer_rank", name),
            _VISIT_KEYS,
            "left",
        )
    guest_hits = test_visits.groupBy("client_id").agg(
        *(F.expr(f"int(count({name}) > 0) AS {name}") for name in rankings)
    )
    hit_rate_exprs = [f"avg({name}) AS {name}" for name in rankings]
    return guest_hits.selectExpr(
        "'hit rate' AS metric", "count(*) AS cases", *hit_rate_exprs
    )


def run_room_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unvisited rooms to each guest, based on stays before 2024."""
    result = recommend_rooms(
        *read_collections(spark, data_dir), cutoff=datetime.date(2024, 1, 1)
    )
    return result.report(create_scratch_dir(spark, "recommendations"))
