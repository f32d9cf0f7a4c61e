"""Upsert incoming documents into stored collections and report the outcome for each."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgebook.operators.columns import union_by_name
from lodgebook.operators.joins import filter_by_keys
from lodgebook.plans.graph.build import ELEMENT_KEYS
from lodgebook.plans.loading.store import Collection, DocumentStore
from lodgebook.schemas import GUEST, ROOM
from lodgebook.scratch import create_scratch_dir
from lodgebook.sources.deliveries import read_guest_deliveries, read_room_deliveries
from lodgebook.sources.tables import read_collections, read_repartitioned, read_table


def with_merge_outcome(before: DataFrame, after: DataFrame, load_id: int) -> DataFrame:
    """Add each document's `outcome` in the given load to a merged collection: 'kept', 'replaced' or 'inserted'."""
    upserted = after.filter(F.col("seq.load") == load_id)
    replaced = before.join(upserted, "doc_key", "semi").selectExpr(
        "doc_key", "'replaced' AS outcome"
    )
    unchanged = after.filter(F.col("seq.load") != load_id).withColumn(
        "outcome", F.lit("kept")
    )
    return union_by_name(
        unchanged,
        upserted.join(replaced, "doc_key", "left").fillna({"outcome": "inserted"}),
    )


def diff_graphs(before: DataFrame, after: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the graph elements in `keys` that were 'added', 'changed' or 'removed'.

    Removed elements carry their old values. Differences in `degree` and `room_key` are ignored.
    """
    properties = F.struct(*before.drop(*ELEMENT_KEYS, "degree", "room_key").columns)
    old = filter_by_keys(before, keys).select(*ELEMENT_KEYS, properties.alias("old"))
    new = filter_by_keys(after, keys).select(*ELEMENT_KEYS, properties.alias("new"))
    change_kind_expr = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_kind"
    diff = old.join(new, list(ELEMENT_KEYS), "full").filter("NOT old <=> new")
    changes = diff.selectExpr(
        *ELEMENT_KEYS, change_kind_expr, "coalesce(new, old) AS shown"
    )
    return changes.select(*ELEMENT_KEYS, "change_kind", "shown.*")


def diff_rooms(before: DataFrame, after: DataFrame, load_id: int) -> DataFrame:
    """Classify each room document in the given load as 'inserted', 'unchanged' or 'updated', with its changes."""
    old = before.select("doc_key", F.struct(*ROOM.columns).alias("old"))
    new = after.filter(F.col("seq.load") == load_id).select(
        "doc_key", F.struct(*ROOM.columns).alias("new")
    )
    return new.join(old, "doc_key", "left").selectExpr(
        "doc_key",
        "CASE WHEN old IS NULL THEN 'inserted' WHEN old <=> new THEN 'unchanged' ELSE 'updated' END AS outcome",
        "new.room_id",
        "old.price_per_day AS old_price",
        "new.price_per_day AS new_price",
        "NOT old.description <=> new.description AS description_changed",
    )


def run_keyed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the guest feed into the stored registrations, replacing the whole document on a key match."""
    guests = Collection(spark, create_scratch_dir(spark, "store"), GUEST)
    guests.adopt(read_repartitioned(spark, data_dir, "registrations"))
    before = guests.read()
    load_id = guests.next_load()
    guests.merge(read_guest_deliveries(spark, data_dir))
    return with_merge_outcome(before, guests.read(), load_id).select(
        "doc_key",
        "outcome",
        "envelope_id",
        "client_id",
        "card.last_name",
        "arrival_date",
        "duration_days",
        "services",
        "room_id",
    )


def run_room_upsert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the room files into the stored rooms and report the outcome for each affected document."""
    before = read_table(spark, data_dir, "rooms")
    rooms = Collection(spark, create_scratch_dir(spark, "store"), ROOM)
    rooms.adopt(before)
    load_id = rooms.next_load()
    rooms.merge(read_room_deliveries(spark, data_dir))
    return diff_rooms(before, rooms.read(), load_id)


def run_merge_into_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incoming guests and rooms into a fully loaded store and return the changes to its graph."""
    store = DocumentStore(spark, create_scratch_dir(spark, "store"))
    store.adopt(*read_collections(spark, data_dir))
    before = store.graph.table.read()
    keys = store.merge(
        read_guest_deliveries(spark, data_dir), read_room_deliveries(spark, data_dir)
    )
    output_cols = [
        "client_id",
        "room_id",
        "duration AS duration_days",
        "arrival_date",
        "last_name",
        "cost",
    ]
    return diff_graphs(before, store.graph.table.read(), keys).selectExpr(
        *ELEMENT_KEYS, "change_kind", *output_cols
    )
