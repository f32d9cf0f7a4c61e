"""The standard report: arrivals by year and room, the luxury room count and the top spender."""

from pyspark.sql import DataFrame, SparkSession

from lodgebook.operators.columns import union_by_name
from lodgebook.operators.joins import join_lookup, filter_by_keys
from lodgebook.plans.loading.load import load_store
from lodgebook.plans.loading.store import DocumentStore
from lodgebook.plans.reports.arrivals import year_buckets
from lodgebook.plans.reports.spending import leaderboard, compute_spend_totals
from lodgebook.plans.search.luxury import LUXURY_PHRASE, with_luxury_flag
from lodgebook.plans.search.saved_searches import one_request, search_index
from lodgebook.plans.stays import priced_stays
from lodgebook.scratch import materialize, create_scratch_dir
from lodgebook.sources.tables import (
    read_collections,
    read_table,
    repartition_if_needed,
    table_path,
)


def answer_standard_questions(registrations: DataFrame, rooms: DataFrame) -> DataFrame:
    """Return all three answers as `(question, year, subject_id, answer)` rows, with null in unused columns.

    'arrivals' counts each year's registrations and 'arrivals_by_room' those of its ten busiest rooms.
    'luxury_rooms' counts room documents with the luxury phrase. 'top_spender' gives a guest id and total spend.
    """
    return _build_answers(
        registrations,
        with_luxury_flag(rooms).filter("is_luxury"),
        priced_stays(registrations, rooms),
    )


def answer_from_store(store: DocumentStore) -> DataFrame:
    """Answer the standard questions from a loaded store, reusing its precomputed text index and graph."""
    luxury_rooms = search_index(
        store.text_index, one_request(store.spark, "description", LUXURY_PHRASE)
    )
    return _build_answers(
        store.guests.read(), luxury_rooms, store.graph.read().priced_edges()
    )


def get_top_spender_cards(
    store: DocumentStore, requests: DataFrame | None = None
) -> DataFrame:
    """Return the top spender's total and full card, both overall (null `request_id`) and per search request.

    A request matches the stays whose own text or room description contains its phrase.
    """
    graph = store.graph.read()
    stays = graph.priced_edges()
    stay_dfs = [stays.selectExpr("*", "bigint(NULL) AS request_id")]
    if requests is not None:
        # Search rooms and guests separately, so each search reads only its own fields and its result
        # is consumed once, while still partitioned by document.
        room_hits = search_index(
            store.text_index, requests.filter("field_name = 'description'")
        )
        guest_hits = search_index(
            store.text_index, requests.filter("field_name != 'description'")
        )
        room_keys = room_hits.selectExpr("request_id", "doc_key AS room_key")
        rooms = room_keys.join(graph.rooms, "room_key").select("request_id", "room_id")
        stay_dfs += [
            join_lookup(stays, rooms, "room_id"),
            stays.join(guest_hits, "doc_key"),
        ]
    top_spenders = materialize(
        leaderboard(
            compute_spend_totals(union_by_name(*stay_dfs), "request_id"),
            1,
            "request_id",
        )
    )
    cards = filter_by_keys(graph.clients, top_spenders.select("client_id")).drop(
        "degree"
    )
    return top_spenders.join(cards, "client_id").select(
        "request_id", "client_id", "total_cost", *cards.columns[1:]
    )


def _build_answers(
    registrations: DataFrame, luxury_rooms: DataFrame, stays: DataFrame
) -> DataFrame:
    arrivals = year_buckets(registrations).selectExpr(
        "year",
        """inline(concat(
               array(struct('arrivals' AS question, bigint(NULL) AS subject_id, total AS answer)),
               transform(coalesce(top, array()), room ->
                   struct('arrivals_by_room' AS question, room.value AS subject_id, room.count AS answer))
           ))""",
    )
    luxury_count = luxury_rooms.selectExpr(
        "'luxury_rooms' AS question", "count(*) AS answer"
    )
    top_spender = leaderboard(compute_spend_totals(stays), 1).selectExpr(
        "'top_spender' AS question", "client_id AS subject_id", "total_cost AS answer"
    )
    return union_by_name(arrivals, luxury_count, top_spender).select(
        "question", "year", "subject_id", "answer"
    )


def run_answer_standard_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrivals by year and room, the luxury room count and the top spender in one run."""
    registrations, rooms = read_collections(spark, data_dir)
    return answer_standard_questions(registrations, repartition_if_needed(rooms))


def run_documents_to_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the incoming documents and answer the standard questions from the store's index and graph."""
    input_paths = table_path(data_dir, "guest_feed"), table_path(data_dir, "room_files")
    return answer_from_store(
        load_store(spark, *input_paths, create_scratch_dir(spark, "store"))
    )


def run_stored_spender_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a store's index and graph to find the top spender's card overall and for each saved search."""
    store = DocumentStore(spark, create_scratch_dir(spark, "store"))
    store.adopt(*read_collections(spark, data_dir))
    return get_top_spender_cards(store, read_table(spark, data_dir, "search_requests"))
