"""Reports on guest spending on rooms."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgebook.operators.joins import join_lookup
from lodgebook.operators.ranking import top_n
from lodgebook.operators.running import (
    with_running_aggregates,
    running_count,
    running_sum,
)
from lodgebook.plans.stays import priced_stays, distinct_room_ids, with_arrival_year
from lodgebook.sources.tables import read_collections

LEADERBOARD_SIZE = 10


def _spend_desc_order() -> list[Column | str]:
    return [F.desc("total_cost"), "client_id"]


def compute_spend_totals(stays: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate priced stays into a `stays` count and `total_cost` per guest, treating null costs as 0."""
    return stays.groupBy(*group_cols, "client_id").agg(
        F.count("*").alias("stays"),
        F.zeroifnull(F.sum("stay_cost")).alias("total_cost"),
    )


def leaderboard(
    totals: DataFrame, limit: int = LEADERBOARD_SIZE, *group_cols: str
) -> DataFrame:
    """Return the guests with the highest totals and their `spend_rank`, breaking ties by lowest id."""
    return top_n(totals, limit, _spend_desc_order(), "spend_rank", group_cols)


def top_spender(registrations: DataFrame, rooms: DataFrame) -> DataFrame:
    """Return the highest-spending guest, with the arrival date and card from their latest stay.

    Totals are computed from three narrow columns. The top spender's id is then pushed down as a filter on the card scan.
    """
    top_row = (
        leaderboard(compute_spend_totals(priced_stays(registrations, rooms)), 1)
        .select("client_id", "total_cost")
        .first()
    )
    client_id, total_cost = (
        F.lit(value).cast("bigint") for value in top_row or (None, None)
    )
    spender_stays = join_lookup(
        registrations.filter(F.col("client_id") == client_id),
        distinct_room_ids(rooms),
        "room_id",
    )
    latest_stay = spender_stays.orderBy(F.desc("seq")).limit(1)
    return latest_stay.select(
        "client_id", total_cost.alias("total_cost"), "arrival_date", "card.*"
    )


def client_spend(registrations: DataFrame, rooms: DataFrame) -> DataFrame:
    """Rank all guests by total spend and add a running total in rank order."""
    totals = compute_spend_totals(priced_stays(registrations, rooms))
    ranked = with_running_aggregates(
        totals,
        [],
        _spend_desc_order(),
        guests_above=running_count(),
        cost_above=running_sum(F.col("total_cost")),
    )
    return ranked.selectExpr(
        *totals.columns,
        "guests_above + 1 AS spend_rank",
        "cost_above + total_cost AS running_cost"
    )


def top_spenders_per_year(
    registrations: DataFrame, rooms: DataFrame, limit: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the top spenders per arrival year, with their latest surname and the room they spent most on."""
    with_year = with_arrival_year(registrations)
    top_spenders = leaderboard(
        compute_spend_totals(priced_stays(with_year, rooms), "year"), limit, "year"
    )
    # Safe to broadcast: at most `limit` rows per calendar year.
    spender_stays = priced_stays(
        with_year.join(F.broadcast(top_spenders), ["year", "client_id"]), rooms
    )
    room_totals = spender_stays.groupBy(*top_spenders.columns, "room_id").agg(
        F.zeroifnull(F.sum("stay_cost")).alias("room_cost"),
        F.expr("max(struct(seq, card.last_name)) AS latest"),
    )
    enriched = room_totals.groupBy(*top_spenders.columns).agg(
        F.expr("min_by(room_id, struct(-room_cost, room_id)) AS main_room_id"),
        F.expr("max(latest).last_name AS last_name"),
    )
    return enriched.select(
        "year",
        "spend_rank",
        "client_id",
        "last_name",
        "stays",
        "total_cost",
        "main_room_id",
    )


def run_top_spender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-spending guest with their registration card."""
    return top_spender(*read_collections(spark, data_dir))


def run_client_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all guests by spend, with a running total."""
    return client_spend(*read_collections(spark, data_dir))


def run_top_spenders_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-spending guests for each year."""
    return top_spenders_per_year(*read_collections(spark, data_dir))
