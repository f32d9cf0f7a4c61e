import datetime
import json

import pytest

from lodgebook.plans.export.sql_reports import query_export
from lodgebook.plans.export.tables import (
    NullValuesError,
    export_tables,
    run_clients_table,
)
from lodgebook.schemas import CARD_FIELDS
from tests.support.rows import (
    assert_rows_equal,
    day,
    make_df,
    read_rows,
    make_registration,
    room,
)

HEADERS = {
    "clients": "id,карточка_регистрации,дата_прибытия,продолжительность_проживания,услуга,id_номера",
    "rooms": "id,описание_номера,стоимость_день",
    "stayed": "id,client_id,room_id,check_in,check_out",
}


@pytest.fixture
def collections(spark):
    registrations = [
        make_registration(1, 5),
        make_registration(2, 4, card=None),
        make_registration(3, 3, arrival=None),
        make_registration(4, 2, 9),
    ]
    return make_df(spark, "registrations", registrations), make_df(
        spark, "rooms", [room(1, 1), room(2, 1, price=None)]
    )


def test_export_writes_headers_single_files_and_quarantined_rows(
    spark, collections, tmp_path
):
    for _ in range(2):
        export_tables(*collections, str(tmp_path), single_copies=True)

    for table, header in HEADERS.items():
        (single_file,) = (tmp_path / "single" / table).glob("*.csv")
        part_file_lines = [
            path.read_text(encoding="utf-8").splitlines()
            for path in (tmp_path / table).glob("*.csv")
        ]
        assert {lines[0] for lines in part_file_lines} == {header}
        assert sorted(
            single_file.read_text(encoding="utf-8").splitlines()[1:]
        ) == sorted(sum((lines[1:] for lines in part_file_lines), []))
    quarantined_keys = {
        table: spark.read.parquet(str(tmp_path / "quarantine" / table)).first().doc_key
        for table in HEADERS
    }
    assert quarantined_keys == {"clients": "g2", "rooms": "r2", "stayed": "g3"}

    sql = "SELECT stayed.id, client_id, check_out, `стоимость_день` * 2 FROM stayed JOIN rooms ON room_id = rooms.id"
    assert_rows_equal(
        query_export(spark, str(tmp_path), sql),
        [(0, 4, day("2020-01-02"), 2000), (1, 5, day("2020-01-02"), 2000)],
    )


def test_strict_export_reports_null_columns_and_writes_nothing(collections, tmp_path):
    with pytest.raises(
        NullValuesError,
        match="clients.card, rooms.price_per_day, stayed.check_in, stayed.check_out",
    ):
        export_tables(*collections, str(tmp_path), strict=True)
    assert not any(tmp_path.iterdir())


def test_cards_and_services_round_trip_through_json(cluster, awkward_dir):
    def to_source_format(card):
        date_formats = {"birth_date": "%Y-%m-%d", "issue_date": "%d/%m/%Y"}
        values = {
            field: card[field.column]
            for field in CARD_FIELDS
            if card[field.column] is not None
        }
        return {
            f.name: (
                v.strftime(date_formats[f.column])
                if isinstance(v, datetime.date)
                else v
            )
            for f, v in values.items()
        }

    required_columns = ["client_id", "card", "duration_days", "services", "room_id"]
    valid_rows = [
        row
        for row in read_rows(awkward_dir, "registrations")
        if all(row[name] is not None for name in required_columns)
    ]
    assert_rows_equal(
        [
            (
                row.id,
                sorted(json.loads(row.card_json).items()),
                row.arrival_date,
                row.duration_days,
            )
            + (json.loads(row.services_json), row.room_id)
            for row in run_clients_table(cluster, awkward_dir).collect()
        ],
        [
            (
                row["client_id"],
                sorted(to_source_format(row["card"]).items()),
                row["arrival_date"] or day("1900-01-01"),
            )
            + (row["duration_days"], row["services"], row["room_id"])
            for row in valid_rows
        ],
    )
