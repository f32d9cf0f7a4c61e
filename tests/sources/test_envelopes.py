"""Tests for reading, parsing and writing envelopes. The malformed JSON is synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from lodgebook.schemas import GUEST, ROOM
from lodgebook.sources.catalogs import parse_catalog_entries, read_catalog_files
from lodgebook.sources.deliveries import (
    from_array_files,
    from_payloads,
    read_deliveries,
)
from lodgebook.sources.envelopes import (
    get_latest_documents,
    parse_envelopes,
    write_envelopes,
)
from lodgebook.sources.tables import read_table
from tests.support.rows import (
    assert_rows_equal,
    day,
    make_feed_row,
    make_df,
    make_guest_envelope,
    make_room_envelope,
    make_room_file,
)


def parse_guest_payloads(spark, payloads):
    feed = make_df(
        spark,
        "guest_feed",
        [make_feed_row(seq, payload) for seq, payload in enumerate(payloads)],
    )
    return parse_envelopes(from_payloads(feed), GUEST).orderBy("source_id").collect()


def test_values_are_coerced_to_their_declared_types(spark):
    card = {
        "Фамилия": " ЁЖ\n",
        "Пол": {"б": 1, "а": [True]},
        "Дата выдачи": "04/03/2010",
        "Серия/номер": "0012.9",
    }
    envelope = make_guest_envelope(
        "k",
        "9007199254740993",
        2e3,
        nights=-2.9,
        услуга="Баня",
        карточка_регистрации=card,
        id=5,
    )
    (row,) = parse_guest_payloads(spark, [json.dumps(envelope)])

    assert (row.reason, row.raw, row.envelope_id) == (None, None, 1)
    assert (row.client_id, row.room_id, row.duration_days, row.services) == (
        2**53 + 1,
        2000,
        -2,
        ["Баня"],
    )
    assert (row.card.last_name, row.card.sex, row.card.address) == (
        " ЁЖ\n",
        '{"б":1,"а":[true]}',
        None,
    )
    assert (row.card.issue_date, row.card.id_number) == (day("2010-03-04"), 12)


def test_rejected_records_report_first_applicable_reason(spark):
    valid_json = json.dumps(make_guest_envelope("k"))
    cases = [
        *(
            (text, "unreadable")
            for text in (
                None,
                "",
                "null",
                "[]",
                valid_json[:-1],
                valid_json + "x",
                valid_json + "]",
                f"{valid_json},{valid_json}",
            )
        ),
        *(
            (text, "unreadable")
            for text in (
                json.dumps(valid_json),
                valid_json.replace('"', "'"),
                '{"id": NaN}',
                '{"a": "\n"}',
            )
        ),
        *(
            (make_guest_envelope("k") | invalid_field, "unsound")
            for invalid_field in ({"index": 1}, {"id": 2**63}, {"body": "{}"})
        ),
        (make_guest_envelope("k", client_id="x", room_id="x"), "client_id"),
        (make_guest_envelope("k", arrival="", карточка_регистрации="{}"), "card"),
        (
            make_guest_envelope(
                "k", карточка_регистрации={"Дата выдачи": 1, "Серия/номер": "1e3"}
            ),
            "id_number",
        ),
        (make_guest_envelope("k", nights=2**31, услуга=1), "duration_days"),
        (make_guest_envelope("k", room_id=1e30), "room_id"),
        (
            '{"index": "k", "id": 1, "body": {"id_номера": "x", "id_номера": 1e12}}',
            None,
        ),
    ]
    assert [
        row.reason
        for row in parse_guest_payloads(spark, [payload for payload, _ in cases])
    ] == [reason for _, reason in cases]


def test_invalid_array_element_keeps_its_position_and_does_not_affect_others(spark):
    elements = [
        None,
        make_room_envelope("a"),
        json.dumps(make_room_envelope("b")),
        make_room_envelope("c", price=True),
        make_room_envelope("d"),
    ]
    files = make_df(
        spark,
        "room_files",
        [
            make_room_file(1, elements),
            make_room_file(2, []),
            make_room_file(3, make_room_envelope("e")),
        ],
    )
    assert_rows_equal(
        parse_envelopes(from_array_files(files), ROOM).select(
            "source_id", "item_pos", "doc_key", "reason"
        ),
        [
            (1, 0, None, "unsound"),
            (1, 1, "a", None),
            (1, 2, None, "unsound"),
            (1, 3, "c", "price_per_day"),
            (1, 4, "d", None),
            (3, 0, None, "unreadable"),
        ],
    )


def test_file_is_unreadable_unless_it_is_a_single_json_array(spark):
    texts = [
        None,
        "",
        "null",
        "[1",
        "[1,]",
        "[1] x",
        "[1]]",
        "[1], [2]",
        '[1], "a": [2]',
        '"[1]"',
        '[{"a": tru}]',
    ]
    files = make_df(
        spark,
        "room_files",
        [make_room_file(file_id, text) for file_id, text in enumerate(texts)],
    )
    assert_rows_equal(
        from_array_files(files).select("raw", "readable"),
        [(text, False) for text in texts],
    )


def test_multiline_array_files_are_ordered_by_file_name(spark, tmp_path):
    files = {
        "b.json": [make_room_envelope("k", price=3)],
        "a.json": [make_room_envelope("j"), make_room_envelope("k", price=2)],
    }
    for name, envelopes in files.items():
        (tmp_path / name).write_text(
            json.dumps(envelopes, ensure_ascii=False, indent=4), encoding="utf-8"
        )
    documents = get_latest_documents(
        parse_envelopes(read_deliveries(spark, str(tmp_path)), ROOM)
    )
    assert_rows_equal(
        documents.select("doc_key", "price_per_day"), [("j", 1000), ("k", 3)]
    )


def test_large_array_file_is_exploded_in_linear_time(spark):
    """Copying the full array into every envelope's row would move a terabyte of data."""
    files = make_df(
        spark,
        "room_files",
        [make_room_file(1, [make_room_envelope(f"k{n}") for n in range(100_000)])],
    )
    assert from_array_files(files).agg(
        F.count_if("readable"), F.count_distinct("raw")
    ).first() == (100_000, 100_000)


def test_json_lines_order_is_preserved_across_splits(spark, tmp_path):
    for part in range(2):
        lines = (
            json.dumps(make_room_envelope(f"k{n % 7}", price=1000 * part + n))
            for n in range(300)
        )
        (tmp_path / f"part {part}.json").write_text("\n".join(lines))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    envelopes = parse_envelopes(read_deliveries(session, str(tmp_path)), ROOM).orderBy(
        "source_id", "item_pos"
    )
    assert [row.price_per_day for row in envelopes.collect()] == [
        *range(300),
        *range(1000, 1300),
    ]


def test_envelopes_round_trip(spark, awkward_dir, tmp_path):
    source_df = read_table(spark, awkward_dir, "registrations").filter(
        F.col("envelope_id").isNotNull()
    )
    output_dir = tmp_path / "clients"
    write_envelopes(
        source_df.limit(3).withColumn("doc_key", F.lit("stale")), GUEST, str(output_dir)
    )
    write_envelopes(source_df, GUEST, str(output_dir))

    loaded_df = get_latest_documents(
        parse_envelopes(read_deliveries(spark, str(output_dir)), GUEST)
    )
    assert_rows_equal(
        loaded_df.select("doc_key", *GUEST.columns),
        source_df.select("doc_key", *GUEST.columns),
    )
    assert "Адрес места жительства (регистрации)" in next(
        output_dir.glob("*.json")
    ).read_text(encoding="utf-8")


def test_duplicate_catalog_keys_keep_first_position_and_last_description(
    spark, tmp_path
):
    (tmp_path / "rooms.json").write_text(
        '{\n "Я": "старое",\n "\\u0410": [1],\n "Я": "новое",\n "Б": null\n}',
        encoding="utf-8",
    )
    assert_rows_equal(
        parse_catalog_entries(read_catalog_files(spark, str(tmp_path))),
        [
            (1, 0, "Я", "новое", True),
            (1, 1, "А", "[1]", False),
            (1, 2, "Б", None, False),
        ],
    )


def test_format_is_detected_per_file_and_invalid_line_does_not_affect_others(
    spark, tmp_path
):
    lines = [json.dumps(make_room_envelope(f"k{n}")) for n in range(100)]
    (tmp_path / "a.json").write_text("\n".join(["[]", *lines]))
    (tmp_path / "b.json").write_text("[\n" + "\n,\n".join(lines[:3]) + "\n]")
    (tmp_path / "c.json").write_text("[\n" + ",\n".join(lines[:5]))
    (tmp_path / "d.json").write_text(f"[]\n{lines[0]}")
    reason_counts = (
        parse_envelopes(read_deliveries(spark, str(tmp_path)), ROOM)
        .groupBy("reason")
        .count()
    )
    assert_rows_equal(reason_counts, [(None, 104), ("unreadable", 3)])


WHOLE_NUMBERS = {
    "9007199254740993.0": 2**53 + 1,
    "1234567890123456789.5": 1234567890123456789,
    "2.99999999999999999": 2,
    "-9223372036854775808.9": -(2**63),
    "9.007199254740993E+15": 2**53 + 1,
    "0.00123e5": 123,
    "-125e-2": -1,
    "0e999999999999": 0,
    "7e-999999999999": 0,
    "9223372036854775808.0": None,
    "1e999999999999": None,
}
TEXTS = ["12345678.50", "1e3", '{"я":[0.10],"а":"1.50, \\"2.50\\""}']


@pytest.mark.parametrize("source", ["payloads", "array file"])
def test_unquoted_numbers_preserve_precision(spark, source):
    bodies = [f'"id_клиента": {number}' for number in WHOLE_NUMBERS]
    bodies += [
        f'"карточка_регистрации": {{"Пол": {text}}}, "услуга": ["1.50", {text}]'
        for text in TEXTS
    ]
    texts = [
        f'{{"index": "k", "id": 1.5, "body": {{{body}}}}}'
        for body in [*bodies, '"услуга": 1.5']
    ]
    texts.append('{"index": 1.5, "id": 1, "body": {}}')
    if source == "payloads":
        rows = parse_guest_payloads(spark, texts)
    else:
        files = make_df(
            spark, "room_files", [make_room_file(1, f"[{', '.join(texts)}]")]
        )
        rows = (
            parse_envelopes(from_array_files(files), GUEST)
            .orderBy("item_pos")
            .collect()
        )

    expected = [
        (number, "client_id" if number is None else None)
        for number in WHOLE_NUMBERS.values()
    ]
    assert [(row.client_id, row.reason) for row in rows[: len(expected)]] == expected
    assert [(row.card.sex, row.services) for row in rows[len(expected) : -2]] == [
        (t, ["1.50", t]) for t in TEXTS
    ]
    assert [row.reason for row in rows[-2:]] == ["services", "unsound"]
    assert json.loads(rows[-1].raw) == json.loads(texts[-1])
