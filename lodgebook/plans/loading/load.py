"""Full load of raw envelopes into an empty store."""

from pyspark.sql import DataFrame, SparkSession

from lodgebook.plans.loading.store import Collection, DocumentStore
from lodgebook.schemas import GUEST, ROOM
from lodgebook.scratch import create_scratch_dir
from lodgebook.session import run_together
from lodgebook.sources.deliveries import (
    read_guest_deliveries,
    read_deliveries,
    read_room_deliveries,
)
from lodgebook.sources.envelopes import (
    REJECTS_SCHEMA,
    parse_envelopes,
    get_rejected_envelopes,
)
from lodgebook.sources.tables import table_path
from lodgebook.sources.versioned import VersionedTable


def load_collections(
    spark: SparkSession, guests_location: str, rooms_location: str, store_path: str
) -> DocumentStore:
    """Reset and reload both collections from any locations that `read_deliveries` supports."""
    store = DocumentStore(spark, store_path)
    guests = read_deliveries(spark, guests_location)
    rooms = read_deliveries(spark, rooms_location)
    run_together(
        spark, lambda: store.guests.load(guests), lambda: store.rooms.load(rooms)
    )
    return store


def load_store(
    spark: SparkSession, guests_location: str, rooms_location: str, store_path: str
) -> DocumentStore:
    """Run an idempotent full load of both collections, their text index and the graph."""
    store = load_collections(spark, guests_location, rooms_location, store_path)
    store.rebuild_derived()
    return store


def mapping_rejects(
    guest_deliveries: DataFrame, room_deliveries: DataFrame
) -> DataFrame:
    """Dry-run a load and return each delivery that fails schema validation, with the reason and raw text."""
    guest_rejects = get_rejected_envelopes(
        parse_envelopes(guest_deliveries, GUEST), GUEST
    )
    return guest_rejects.unionByName(
        get_rejected_envelopes(parse_envelopes(room_deliveries, ROOM), ROOM)
    )


def run_load_collections_and_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both collections, index their text, rebuild the graph, and return its stay edges."""
    input_paths = table_path(data_dir, "guest_feed"), table_path(data_dir, "room_files")
    store = load_store(spark, *input_paths, create_scratch_dir(spark, "store"))
    return (
        store.graph.read()
        .priced_edges()
        .select("doc_key", "client_id", "room_id", "duration", "cost")
    )


def run_load_guest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the guest feed into a new typed collection."""
    guests = Collection(spark, create_scratch_dir(spark, "store"), GUEST)
    guests.load(read_guest_deliveries(spark, data_dir))
    return guests.read().selectExpr(
        "doc_key",
        "seq.source_id AS seq",
        "envelope_id",
        "client_id",
        "card.*",
        "arrival_date",
        "duration_days",
        "services",
        "room_id",
    )


def run_load_room_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the room files into a new typed collection."""
    rooms = Collection(spark, create_scratch_dir(spark, "store"), ROOM)
    rooms.load(read_room_deliveries(spark, data_dir))
    return rooms.read().selectExpr(
        "doc_key", "seq.source_id AS file_id", "seq.item_pos", *ROOM.columns, "versions"
    )


def run_mapping_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return every envelope or file that fails schema validation."""
    quarantine = VersionedTable(
        spark, create_scratch_dir(spark, "quarantine"), REJECTS_SCHEMA
    )
    quarantine.replace(
        mapping_rejects(
            read_guest_deliveries(spark, data_dir),
            read_room_deliveries(spark, data_dir),
        )
    )
    return quarantine.read().drop("raw")
