"""Helpers for building test tables and comparing results. All people, addresses and documents are fictional."""

import datetime
import json
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lodgebook.sources.tables import TABLE_SCHEMAS, table_path

NOON = datetime.datetime(2025, 1, 1, 12)
DEFAULT_CARD = {
    "last_name": "Ветров",
    "given_names": "Глеб Львович",
    "birth_date": datetime.date(1980, 2, 29),
    "sex": "мужчина",
    "birth_place": "Тихомирск",
    "id_document": "Дорожная книжка",
    "id_number": 1234,
    "issue_date": datetime.date(2010, 3, 4),
    "issuer_code": "1111-2222",
    "issuer": "Отдел учёта жителей",
    "address": "г. Тихомирск, ул. Речная, д. 1",
}


def day(text: str | None) -> datetime.date | None:
    return text and datetime.date.fromisoformat(text)


def make_registration(
    seq: int, client_id=1, room_id=1, arrival="2020-01-01", nights=1, **overrides
) -> dict:
    return {
        "doc_key": f"g{seq}",
        "seq": seq,
        "stored_at": NOON,
        "envelope_id": client_id,
        "client_id": client_id,
        "card": DEFAULT_CARD,
        "arrival_date": day(arrival),
        "duration_days": nights,
        "services": ["Баня"],
        "room_id": room_id,
        **overrides,
    }


def room(seq: int, room_id, description="Тихий номер.", price=1000) -> dict:
    return {
        "doc_key": f"r{seq}",
        "seq": seq,
        "room_id": room_id,
        "description": description,
        "price_per_day": price,
    }


def make_guest_envelope(
    key, client_id=1, room_id=1, arrival="01/01/2020", nights=1, **body
) -> dict:
    fields = {
        "id_клиента": client_id,
        "карточка_регистрации": {
            "Фамилия": "Ветров",
            "Дата рождения": "1980-02-29",
            "Серия/номер": 1234,
        },
        "дата_прибытия": arrival,
        "продолжительность_проживания": nights,
        "услуга": ["Баня"],
        "id_номера": room_id,
    }
    return {"index": key, "doc_type": "client", "id": 1, "body": fields | body}


def make_room_envelope(key, room_id=1, description="Тихий номер.", price=1000) -> dict:
    return {
        "index": key,
        "doc_type": "room",
        "id": room_id,
        "body": {"описание_номера": description, "стоимость_день": price},
    }


def _serialize_payload(content) -> str | None:
    return (
        content
        if content is None or isinstance(content, str)
        else json.dumps(content, ensure_ascii=False, indent=1)
    )


def make_feed_row(seq: int, payload, sent_at=NOON) -> dict:
    return {"seq": seq, "sent_at": sent_at, "payload": _serialize_payload(payload)}


def make_room_file(file_id: int, content, sent_at=NOON) -> dict:
    return {
        "file_id": file_id,
        "sent_at": sent_at,
        "file_text": _serialize_payload(content),
    }


def _make_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from dicts or tuples; `schema` is a DDL string or an input table name."""
    return spark.createDataFrame(
        _make_arrow_table(schema, rows), TABLE_SCHEMAS.get(schema, schema)
    )


def write_table(path: Path, table_name: str, rows: Iterable[dict | tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_make_arrow_table(table_name, rows), path)


def write_tables(data_dir: Path, **tables: list) -> str:
    """Write all input tables to `data_dir` and return its path. Omitted tables are written empty."""
    for table_name in TABLE_SCHEMAS:
        write_table(
            data_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for table_name in TABLE_SCHEMAS:
        connection.read_parquet(table_path(data_dir, table_name)).create_view(
            table_name
        )
    return connection


def normalize_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Sort rows deterministically and round floats so that summation order does not affect comparisons."""

    def normalize_value(value):
        if isinstance(value, float):
            return float(f"{value:.9g}")
        return (
            tuple(map(normalize_value, value))
            if isinstance(value, (list, tuple))
            else value
        )

    return sorted(
        map(normalize_value, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=repr,
    )


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    actual_rows = normalize_rows(actual)
    expected_rows = normalize_rows(expected)
    extra = set(actual_rows) - set(expected_rows)
    missing = set(expected_rows) - set(actual_rows)
    assert (
        actual_rows == expected_rows
    ), f"{len(actual_rows)} rows for {len(expected_rows)}; extra {list(extra)[:3]}, missing {list(missing)[:3]}"


def create_cluster_like_session(spark: SparkSession) -> SparkSession:
    """Create a session with auto-broadcast joins and partition coalescing disabled, in a time zone with DST."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


def get_executed_plan(df: DataFrame) -> str:
    """Collect `df` and return its final physical plan."""
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
    df.sparkSession.conf.set("spark.sql.debug.maxToStringFields", "10000")
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .rsplit("== Initial Plan ==", 1)[0]
    )
