"""Infer room categories from the catalogs, since room documents do not record them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgebook.operators.columns import repartition_for_parallelism
from lodgebook.operators.joins import join_lookup
from lodgebook.operators.ranking import top_n
from lodgebook.operators.text_index import with_terms
from lodgebook.sources.catalogs import parse_catalog_entries
from lodgebook.sources.tables import read_table


def _explode_distinct_terms(
    df: DataFrame, key_cols: list[str], count_col: str
) -> DataFrame:
    """Return one row per description and distinct term. A description with no terms gets one null-term row."""
    term_sets = with_terms(df, "description").select(
        *key_cols, F.array_distinct("terms").alias("terms")
    )
    return term_sets.withColumn(count_col, F.size("terms")).select(
        *key_cols, count_col, F.explode_outer("terms").alias("term")
    )


def room_category_recovery(rooms: DataFrame, catalogs: DataFrame) -> DataFrame:
    """Match each room document to the closest catalog entry by Jaccard similarity of their terms.

    Ties are broken by newest catalog, then category name. Rooms are joined to entries only on shared terms, and are
    repartitioned by key first, so comparisons need no shuffle when the catalog is small enough to broadcast.
    """
    room_cols = ["doc_key", "room_id"]
    entry_cols = ["category", "catalog_id"]
    entries = _explode_distinct_terms(
        parse_catalog_entries(catalogs).filter("is_text"), entry_cols, "entry_terms"
    )
    term_matches = join_lookup(
        _explode_distinct_terms(
            repartition_for_parallelism(rooms, "doc_key"), room_cols, "room_terms"
        ),
        entries,
        "term",
        "left",
    )
    scored = term_matches.groupBy(
        *room_cols, "room_terms", *entry_cols, "entry_terms"
    ).agg(
        F.expr(
            "coalesce(count(*) / (room_terms + entry_terms - count(*)), 0) AS similarity"
        )
    )
    best_matches = top_n(
        scored,
        1,
        [F.desc("similarity"), F.desc("catalog_id"), "category"],
        "rank",
        ["doc_key"],
    )
    return best_matches.select(*room_cols, *entry_cols, "similarity")


def run_room_category_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each room's category from the catalog entry most similar to its description."""
    return room_category_recovery(
        read_table(spark, data_dir, "rooms"),
        read_table(spark, data_dir, "room_catalogs"),
    )
