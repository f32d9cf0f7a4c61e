"""Profile, reconcile and restore an externally produced CSV export."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgebook.functions.json_text import (
    STRICT_JSON_OPTIONS,
    parse_json_array,
    coerce,
    preserve_number_precision,
    is_json_object,
    build_lenient_schema,
)
from lodgebook.operators.columns import compute_once, union_by_name
from lodgebook.operators.joins import join_lookup
from lodgebook.plans.stays import distinct_room_ids, with_stay_dates
from lodgebook.schemas import CARD
from lodgebook.scratch import create_scratch_dir
from lodgebook.sources.csv_export import (
    EXPORT_SCHEMAS,
    CsvArchive,
    CsvExport,
    profile_fields,
)
from lodgebook.sources.tables import read_repartitioned
from lodgebook.sources.versioned import VersionedTable

_RESTORED_SCHEMA = f"""client_id bigint, card {CARD.sql_type}, arrival_date date, duration_days bigint,
                       services array<string>, room_id bigint"""


def profile_csv_columns(archive: CsvArchive) -> DataFrame:
    """Return the inferred type, completeness and maximum length of each header column in each folder."""
    header_columns = archive.headers().select(
        "folder", F.posexplode("names").alias("pos", "column_name")
    )
    profiled = header_columns.join(
        profile_fields(archive.all_records()), ["folder", "pos"], "left"
    ).fillna(0)
    # Every record has a first field, so the maximum `present` count is the folder's record count.
    return profiled.withColumn(
        "records", F.max("present").over(Window.partitionBy("folder"))
    ).selectExpr(
        *header_columns.columns,
        "coalesce(inferred_type, 'string') AS inferred_type",
        "records",
        "records - filled AS empty_values",
        "max_length",
    )


def csv_export_reconciliation(export: CsvExport) -> DataFrame:
    """Return stays whose count in `stayed` differs from that derived from `clients` and `rooms`; empty if all match."""
    clients, rooms, stayed = (
        export.table(name, schema) for name, schema in EXPORT_SCHEMAS.items()
    )
    matched_clients = join_lookup(
        clients, distinct_room_ids(rooms.selectExpr("id AS room_id")), "room_id", "semi"
    )
    expected = with_stay_dates(matched_clients).selectExpr(
        "id AS client_id", "room_id", "check_in", "check_out"
    )
    combined = union_by_name(
        expected.withColumn("is_implied", F.lit(True)),
        stayed.withColumn("is_implied", F.lit(False)),
    )
    counts = combined.groupBy(*expected.columns).agg(
        F.expr("count_if(is_implied) AS expected_count"),
        F.expr("count_if(NOT is_implied) AS found_count"),
    )
    return counts.filter("expected_count != found_count")


def restore_clients(export: CsvExport, path: str) -> VersionedTable:
    """Restore an export's clients as typed documents with a nested card. Unparseable values become null."""
    clients = export.table("clients", EXPORT_SCHEMAS["clients"])
    card_json = F.col("card")
    card = F.from_json(
        preserve_number_precision(card_json),
        build_lenient_schema(CARD.members),
        STRICT_JSON_OPTIONS,
    )
    parsed = compute_once(clients, sent=F.when(is_json_object(card_json), card))
    documents = parsed.withColumns(
        {
            "client_id": F.col("id"),
            "card": coerce(F.col("sent"), CARD),
            "services": parse_json_array(F.col("services")),
        }
    )
    table = VersionedTable(clients.sparkSession, path, _RESTORED_SCHEMA)
    table.replace(documents)
    return table


def _open_archive(spark: SparkSession, data_dir: str) -> CsvArchive:
    return CsvArchive(read_repartitioned(spark, data_dir, "csv_files"))


def run_csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the inferred type and completeness of each column in the archived CSV export."""
    return profile_csv_columns(_open_archive(spark, data_dir))


def run_csv_export_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, duplicated and modified stays in the archived CSV export."""
    return csv_export_reconciliation(_open_archive(spark, data_dir))


def run_csv_clients_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore typed guest documents from the archived CSV export."""
    restored = restore_clients(
        _open_archive(spark, data_dir), create_scratch_dir(spark, "restored")
    )
    return restored.read().select(
        "client_id", "card.*", "arrival_date", "duration_days", "services", "room_id"
    )
