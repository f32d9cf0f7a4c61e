"""Incrementally refresh derived tables from changed documents, without a full rebuild."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgebook.operators.columns import union_by_name
from lodgebook.operators.joins import filter_by_keys
from lodgebook.operators.text_index import unpivot_text_fields
from lodgebook.plans.search.index import ROOM_TEXTS, TextIndex
from lodgebook.plans.stays import guest_stays, with_arrival_year
from lodgebook.schemas import GUEST, ROOM
from lodgebook.scratch import materialize, create_scratch_dir
from lodgebook.sources.deliveries import read_guest_deliveries, read_room_deliveries
from lodgebook.sources.envelopes import get_latest_documents, parse_envelopes
from lodgebook.sources.tables import (
    read_collections,
    read_repartitioned,
    repartition_if_needed,
)
from lodgebook.sources.versioned import PartitionedTable

_STAY_COLUMNS = [
    "doc_key",
    "client_id",
    "room_id",
    "arrival_date",
    "duration_days",
    "year",
]
_POSTING_COLUMNS = ["doc_key", "pos", "term"]


def diff_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the symmetric difference of two duplicate-free DataFrames, with `change_kind` 'removed' or 'added'."""
    signed = union_by_name(
        old.withColumn("sign", F.lit(-1)), new.withColumn("sign", F.lit(1))
    )
    net_changes = (
        signed.groupBy(*old.columns)
        .agg(F.sum("sign").alias("sign"))
        .filter("sign != 0")
    )
    return net_changes.selectExpr(
        *old.columns, "IF(sign > 0, 'added', 'removed') AS change_kind"
    )


def open_stays_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Open the stays table at `path`, partitioned by arrival year."""
    schema = "doc_key string, client_id bigint, room_id bigint, arrival_date date, duration_days int, year int"
    return PartitionedTable(spark, path, schema)


def build_stay_rows(guests: DataFrame, rooms: DataFrame) -> DataFrame:
    """Build rows for the stays table from guest documents."""
    return guest_stays(
        with_arrival_year(guests).filter("duration_days IS NOT NULL"), rooms
    ).select(*_STAY_COLUMNS)


def refresh_stays(
    table: PartitionedTable, deliveries: DataFrame, rooms: DataFrame
) -> DataFrame:
    """Apply new and updated guest documents to the stays table, overwriting only the affected year partitions.

    Returns per-year stay counts (before, added, removed and after) and the total nights after the refresh.
    """
    envelopes = parse_envelopes(deliveries, GUEST).drop("card", "services")
    incoming = materialize(get_latest_documents(envelopes))
    before = table.read()
    changes = materialize(
        diff_rows(
            before.join(incoming, "doc_key", "semi"), build_stay_rows(incoming, rooms)
        )
    )

    affected_years = [row.year for row in changes.select("year").distinct().collect()]
    if affected_years:
        unchanged = table.read(affected_years).join(
            changes.filter("change_kind = 'removed'"), "doc_key", "anti"
        )
        added = changes.filter("change_kind = 'added'").select(*_STAY_COLUMNS)
        table.replace_partitions(unchanged.unionByName(added), "year", affected_years)

    states = union_by_name(
        before.selectExpr("year", "'before' AS state"),
        changes.selectExpr("year", "change_kind AS state"),
        table.read().selectExpr("year", "'after' AS state", "duration_days"),
    )
    return states.groupBy("year").agg(
        *(
            F.expr(f"count_if(state = '{state}') AS stays_{state}")
            for state in ("before", "added", "removed", "after")
        ),
        F.zeroifnull(F.sum("duration_days")).alias("nights_after"),
    )


def refresh_description_index(index: TextIndex, deliveries: DataFrame) -> DataFrame:
    """Apply new and updated room documents to a persisted index and return the changed postings.

    Only the incoming descriptions are analyzed and written; the files of other postings are not rewritten.
    For a store's index, use `DocumentStore.merge` instead, which also updates the field lengths.
    """
    incoming = materialize(
        get_latest_documents(parse_envelopes(deliveries, ROOM)).select(
            "doc_key", "description"
        )
    )
    before = index.postings.read()
    with index.ledger.change() as change_id:
        index.amend_postings(
            change_id,
            unpivot_text_fields(
                repartition_if_needed(incoming), ROOM_TEXTS, ["doc_key"]
            ),
        )
    old, new = (
        filter_by_keys(
            postings.filter("field_name = 'description'"), incoming.select("doc_key")
        ).select(*_POSTING_COLUMNS)
        for postings in (before, index.postings.read())
    )
    return diff_rows(old, new)


def run_stays_year_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stays table partitioned by arrival year, refresh it from the guest feed and report changes per year."""
    registrations, rooms = read_collections(spark, data_dir)
    table = open_stays_table(spark, create_scratch_dir(spark, "stays"))
    table.replace_partitions(build_stay_rows(registrations, rooms), "year")
    return refresh_stays(table, read_guest_deliveries(spark, data_dir), rooms)


def run_postings_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the stored rooms, refresh the index from the room files and return the changed postings."""
    index = TextIndex(spark, create_scratch_dir(spark, "text-index"))
    index.replace_postings(
        unpivot_text_fields(
            read_repartitioned(spark, data_dir, "rooms"), ROOM_TEXTS, ["doc_key"]
        )
    )
    return refresh_description_index(index, read_room_deliveries(spark, data_dir))
