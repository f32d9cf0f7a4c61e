"""Export both collections to CSV as the relational tables clients, rooms and stayed.

    <base>/<table>/              the table, as one or more part files
    <base>/single/<table>/       an optional single-file copy of the table
    <base>/quarantine/<table>/   the rows rejected for null values, as Parquet

Every folder is overwritten, so a rerun or restarted export leaves no stale or duplicate files.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgebook import filesystem
from lodgebook.functions.json_text import to_source_format
from lodgebook.operators.columns import union_by_name
from lodgebook.operators.running import with_row_number
from lodgebook.plans.stays import filter_known_rooms, with_stay_dates
from lodgebook.schemas import CARD
from lodgebook.scratch import create_scratch_dir
from lodgebook.session import run_together
from lodgebook.sources.csv_export import (
    EXPORT_SCHEMAS,
    CsvFolders,
    SplittableCsvFolders,
    with_header_names,
    write_csv,
)
from lodgebook.sources.tables import read_collections, read_repartitioned, read_table

# Sentinel used in the clients table for a missing arrival date.
UNKNOWN_ARRIVAL = "1900-01-01"


class NullValuesError(ValueError):
    """Raised when a strict export finds null values."""


def build_clients_table(registrations: DataFrame) -> DataFrame:
    """Return one row per registration, whether or not its room exists."""
    arrival_expr = f"coalesce(arrival_date, DATE '{UNKNOWN_ARRIVAL}') AS arrival_date"
    return registrations.selectExpr(
        "doc_key",
        "client_id AS id",
        "card",
        arrival_expr,
        "duration_days",
        "services",
        "room_id",
    )


def build_rooms_table(rooms: DataFrame) -> DataFrame:
    """Return one row per room document."""
    return rooms.selectExpr("doc_key", "room_id AS id", "description", "price_per_day")


def build_stayed_table(registrations: DataFrame, rooms: DataFrame) -> DataFrame:
    """Return one row per registration whose room exists. IDs are assigned later, to the exported rows."""
    stays = with_stay_dates(filter_known_rooms(registrations, rooms))
    return stays.select(
        "doc_key", "seq", "client_id", "room_id", "check_in", "check_out"
    )


def build_relational_tables(
    registrations: DataFrame, rooms: DataFrame
) -> dict[str, DataFrame]:
    """Build the three tables without validation, keeping each row's source document key."""
    return {
        "clients": build_clients_table(registrations),
        "rooms": build_rooms_table(rooms),
        "stayed": build_stayed_table(registrations, rooms),
    }


def _stay_order() -> list[Column | str]:
    return [F.asc_nulls_last("client_id"), "seq"]


def _checked_columns(name: str, rows: DataFrame) -> list[str]:
    return [column for column in EXPORT_SCHEMAS[name] if column in rows.columns]


def _not_null_predicate(name: str, rows: DataFrame) -> str:
    return " AND ".join(
        f"{column} IS NOT NULL" for column in _checked_columns(name, rows)
    )


def check_not_null(tables: Mapping[str, DataFrame], strict: bool = False) -> DataFrame:
    """Report row and null counts per exported column in one scan per table. If `strict`, raise on any null."""

    def count_nulls(name: str, rows: DataFrame) -> DataFrame:
        map_entries = ", ".join(
            f"'{column}', count_if({column} IS NULL)"
            for column in _checked_columns(name, rows)
        )
        counts = rows.selectExpr(
            "count(*) AS row_count", f"map({map_entries}) AS nulls"
        )
        return counts.selectExpr(
            f"'{name}' AS table_name",
            "row_count",
            "explode(nulls) AS (column_name, null_count)",
        )

    report = union_by_name(
        *(count_nulls(name, rows) for name, rows in tables.items())
    ).selectExpr(
        "table_name",
        "column_name",
        "row_count",
        "null_count",
        "null_count = 0 AS passed",
    )
    failed_checks = report.filter("NOT passed").collect() if strict else []
    if failed_checks:
        raise NullValuesError(
            "Null values in "
            + ", ".join(f"{row.table_name}.{row.column_name}" for row in failed_checks)
        )
    return report


def prepare_for_export(name: str, rows: DataFrame) -> DataFrame:
    """Drop rows with nulls, serialize nested values as JSON and assign stay IDs starting at 0."""
    valid_rows = rows.filter(_not_null_predicate(name, rows))
    if name == "clients":
        valid_rows = valid_rows.withColumns(
            {
                "card": F.to_json(to_source_format(F.col("card"), CARD)),
                "services": F.to_json("services"),
            }
        )
    elif name == "stayed":
        valid_rows = with_row_number(valid_rows.drop("doc_key"), _stay_order(), "id")
    return valid_rows.select(*EXPORT_SCHEMAS[name])


def export_table(
    name: str,
    rows: DataFrame,
    base_path: str,
    single_file: bool = False,
    single_copy: bool = False,
) -> None:
    """Write one table and quarantine the rows that contain nulls.

    `single_file` writes the table itself as one file; `single_copy` writes an additional single-file copy.
    """
    export_rows = with_header_names(prepare_for_export(name, rows), name)
    invalid_rows = rows.filter(f"NOT ({_not_null_predicate(name, rows)})")
    quarantine_path = filesystem.validate_output_path(
        rows.sparkSession, f"{base_path}/quarantine/{name}"
    )
    run_together(
        rows.sparkSession,
        lambda: write_csv(export_rows, f"{base_path}/{name}", single_file),
        lambda: invalid_rows.write.parquet(quarantine_path, mode="overwrite"),
    )
    if single_copy:
        write_csv(export_rows, f"{base_path}/single/{name}", single_file=True)


def export_tables(
    registrations: DataFrame,
    rooms: DataFrame,
    base_path: str,
    strict: bool = False,
    single_copies: bool = False,
) -> CsvFolders:
    """Export all three tables. If `strict`, a null in any column raises an error before anything is written."""
    tables = build_relational_tables(registrations, rooms)
    if strict:
        check_not_null(tables, strict=True)
    jobs = [
        partial(export_table, name, rows, base_path, single_copy=single_copies)
        for name, rows in tables.items()
    ]
    run_together(rooms.sparkSession, *jobs)
    return CsvFolders(rooms.sparkSession, base_path)


def read_exported_table(
    spark: SparkSession, base_path: str, name: str, single_file: bool = False
) -> DataFrame:
    """Read a table written by this job. Nulls are never exported, so empty text fields are read as empty strings."""
    reader_cls = SplittableCsvFolders if single_file else CsvFolders
    return reader_cls(spark, base_path).table(name, EXPORT_SCHEMAS[name]).fillna("")


def run_export_tables_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export clients, rooms and stayed as CSV, and read back the stays."""
    base_path = create_scratch_dir(spark, "export")
    export_tables(
        read_repartitioned(spark, data_dir, "registrations"),
        read_table(spark, data_dir, "rooms"),
        base_path,
    )
    return read_exported_table(spark, base_path, "stayed")


def run_clients_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the clients table, with cards and services serialized as JSON, and read it back."""
    base_path = create_scratch_dir(spark, "export")
    export_table(
        "clients",
        build_clients_table(read_repartitioned(spark, data_dir, "registrations")),
        base_path,
    )
    return read_exported_table(spark, base_path, "clients").selectExpr(
        "id",
        "card AS card_json",
        "arrival_date",
        "int(duration_days)",
        "services AS services_json",
        "room_id",
    )


def run_rooms_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the rooms table as a single CSV file, and read it back."""
    base_path = create_scratch_dir(spark, "export")
    export_table(
        "rooms",
        build_rooms_table(read_table(spark, data_dir, "rooms")),
        base_path,
        single_file=True,
    )
    return read_exported_table(spark, base_path, "rooms", single_file=True).selectExpr(
        "id", "description", "int(price_per_day)"
    )


def run_stays_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stay with its check-in, check-out and a consecutive ID, before rows with nulls are quarantined."""
    stays = with_row_number(
        build_stayed_table(*read_collections(spark, data_dir)), _stay_order(), "id"
    )
    return stays.select(*EXPORT_SCHEMAS["stayed"], "doc_key")


def run_not_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the three tables before an export."""
    return check_not_null(build_relational_tables(*read_collections(spark, data_dir)))
