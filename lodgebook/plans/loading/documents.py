"""Inspect deliveries, collections and catalogs, and export a collection as envelopes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgebook.operators.ranking import top_n
from lodgebook.schemas import CARD_FIELDS, GUEST, ROOM, DocumentType
from lodgebook.scratch import create_scratch_dir
from lodgebook.sources.catalogs import parse_catalog_entries
from lodgebook.sources.deliveries import read_guest_deliveries, read_room_deliveries
from lodgebook.sources.envelopes import (
    parse_envelopes,
    filter_valid_envelopes,
    write_envelopes,
)
from lodgebook.sources.tables import read_collections, read_repartitioned, read_table

PREVIEW_SIZE = 30


def preview_collection(
    documents: DataFrame, doc_type: DocumentType, limit: int = PREVIEW_SIZE
) -> DataFrame:
    """Return the first `limit` documents in write order, each with the collection's total document count."""
    preview = top_n(
        documents.select("doc_key", "seq", doc_type.id_column),
        limit,
        ["seq"],
        "hit_rank",
    )
    return preview.select(
        F.lit(doc_type.name).alias("collection"),
        "hit_rank",
        "doc_key",
        F.col(doc_type.id_column).alias("id"),
        documents.agg(F.count("*")).scalar().alias("total_docs"),
    )


def run_bounded_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 30 documents and the total document count of each collection."""
    registrations, rooms = read_collections(spark, data_dir)
    return preview_collection(registrations, GUEST).unionByName(
        preview_collection(rooms, ROOM)
    )


def run_json_documents_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every valid room envelope, including superseded ones, with its position in the source file."""
    envelopes = filter_valid_envelopes(
        parse_envelopes(read_room_deliveries(spark, data_dir), ROOM)
    )
    return envelopes.withColumnRenamed("source_id", "file_id")


def run_mapping_coerce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each valid guest delivery into one row cast to the declared types, without deduplicating."""
    envelopes = filter_valid_envelopes(
        parse_envelopes(read_guest_deliveries(spark, data_dir), GUEST)
    )
    flat_cols = ["card.*" if column == "card" else column for column in GUEST.columns]
    return envelopes.selectExpr("source_id AS seq", "sent_at", "doc_key", *flat_cols)


def run_json_catalog_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories of each room catalog in file order."""
    return parse_catalog_entries(read_table(spark, data_dir, "room_catalogs")).drop(
        "is_text"
    )


def run_json_documents_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the registrations as reloadable envelopes and return the written records."""
    output_path = f"{create_scratch_dir(spark, 'envelopes')}/clients"
    written = write_envelopes(
        read_repartitioned(spark, data_dir, "registrations"), GUEST, output_path
    )
    body_cols = {field.column: F.col("body")[field.name] for field in GUEST.fields}
    card_cols = {field.column: body_cols["card"][field.name] for field in CARD_FIELDS}
    return written.withColumns({**body_cols, **card_cols}).selectExpr(
        "index AS doc_key",
        "doc_type",
        "id AS envelope_id",
        "client_id",
        "last_name",
        "address",
        "birth_date AS birth_date_text",
        "issue_date AS issue_date_text",
        "arrival_date AS arrival_date_text",
        "duration_days",
        "services",
        "room_id",
    )
