"""SQL reports over a CSV export, using the temporary views clients, rooms and stayed."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from lodgebook.sources.csv_export import (
    EXPORT_SCHEMAS,
    Schema,
    open_export,
    with_header_names,
)
from lodgebook.sources.tables import table_path

STAYS_PER_ROOM_SQL = """
    SELECT room_id, count(*) AS total_stayed
    FROM stayed
    GROUP BY room_id
"""

# Both joins are null-safe only so that a skewed guest or room key can be split; see `operators.joins.join_lookup`.
ROOM_REVENUE_SQL = """
    WITH stays AS (
        SELECT DISTINCT id, client_id, room_id, check_in, check_out
        FROM stayed
        WHERE id IS NOT NULL AND client_id IS NOT NULL AND room_id IS NOT NULL
          AND check_in IS NOT NULL AND check_out IS NOT NULL
    ),
    known AS (SELECT DISTINCT id AS known_id FROM clients),
    prices AS (SELECT id, min(`стоимость_день`) AS price FROM rooms GROUP BY id),
    usage AS (
        SELECT room_id, year(check_in) AS year, client_id, count(*) AS stays, count(known_id) > 0 AS is_known,
               sum(datediff(check_out, check_in)) AS nights
        FROM stays LEFT JOIN known ON client_id <=> known_id
        GROUP BY ALL
    )
    SELECT room_id, year, sum(stays) AS stays, count(*) AS guests, count_if(is_known) AS known_guests,
           sum(nights) AS nights, sum(nights * price) AS revenue
    FROM usage LEFT JOIN prices ON room_id <=> prices.id
    GROUP BY ALL
"""


def register_temp_views(
    spark: SparkSession, base_path: str, schemas: Mapping[str, Schema] | None = None
) -> None:
    """Register an export's three folders as temporary views, using the CSV header names as column names.

    A folder with no entry in `schemas` has its schema inferred from all records, which requires an extra scan.
    """
    export = open_export(spark, base_path)
    for name in EXPORT_SCHEMAS:
        with_header_names(
            export.table(name, (schemas or {}).get(name)), name
        ).createOrReplaceTempView(name)


def query_export(
    spark: SparkSession,
    base_path: str,
    sql: str = STAYS_PER_ROOM_SQL,
    schemas: Mapping[str, Schema] | None = None,
) -> DataFrame:
    """Run a Spark SQL query against the export at `base_path`. The default query counts stays per room."""
    register_temp_views(spark, base_path, schemas)
    return spark.sql(sql)


def run_csv_stays_per_room(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stays per room in the archived CSV export."""
    return query_export(
        spark, table_path(data_dir, "csv_files"), STAYS_PER_ROOM_SQL, EXPORT_SCHEMAS
    )


def run_sql_views_room_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stays, guests and revenue per room and year from the archived CSV export."""
    return query_export(
        spark, table_path(data_dir, "csv_files"), ROOM_REVENUE_SQL, EXPORT_SCHEMAS
    )
