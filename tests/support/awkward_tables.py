"""Small input tables covering the edge cases their schemas allow: hot keys, ties, nulls and extreme values.

All data, including the deliberately malformed JSON and CSV, is synthetic.
"""

import csv
import datetime
import io
import json
from random import Random

from tests.support.rows import (
    DEFAULT_CARD,
    day,
    make_feed_row,
    make_guest_envelope,
    make_registration,
    room,
    make_room_envelope,
    make_room_file,
)

LARGE_ID = 2**62 + 5
ROOM_IDS = [7] * 8 + [-3, 0, LARGE_ID, *range(10, 24)]
CLIENT_IDS = [7] * 15 + [-1, 0, LARGE_ID, *range(20, 50)]
PRICES = [None, 0, -500, 45000, 2**31 - 1, 1000, 1000, 2000, 2000, 3500, 5000]
SENTENCES = [
    "Мы рады предложить люкс.",
    "РАД ПРЕДЛОЖИТЬ, рады предложить!",
    "Мы рады вам предложить номер.",
    "За ограды предложить выйти.",
    "Тихо-тихо-тихо, вид на озеро.",
    'Тёплый пол и теплые полы; "Chef\'s table" в 14:00.',
    "Площадь 31,5 кв.м.Вход через 3\\31,\nвид у озера.",
    "Уютный уголок",
    "и вот",
    " ",
]
SERVICES = ["Баня", "БАНЯ ", "Прокат лыж", "Место на парковке", "на", "", None]
# Daylight saving time starts on this night in the test session's time zone, skipping an hour.
FEED_START = datetime.datetime(2025, 3, 9, 0, 30)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    rng = Random(seed)
    return {
        "registrations": _generate_registrations(rng),
        "rooms": [
            room(
                seq,
                _maybe_null(rng, rng.choice(ROOM_IDS)),
                _generate_description(rng),
                rng.choice(PRICES),
            )
            for seq in rng.sample(range(-50, 500), 60)
        ],
        "guest_feed": _generate_guest_feed(rng),
        "room_files": _generate_room_files(rng),
        "csv_files": _generate_csv_files(rng),
        "room_catalogs": [
            (0, '{"Обрыв": "Мы рады'),
            (
                1,
                '{"Б": "старый", "А": "Вид на озеро", "Число": 5, "Б": "Тёплый пол", "Пусто": null, "В": "и вот"}',
            ),
            (2, json.dumps({"Я": "вид у озера", "Ю": "Озеро, вид!"})),
            (3, '["не объект"]'),
            (4, None),
            (5, "{}"),
        ],
        "search_requests": _generate_search_requests(),
    }


def _maybe_null(rng: Random, value):
    return None if rng.random() < 0.06 else value


def _generate_description(rng: Random) -> str | None:
    return _maybe_null(rng, " ".join(rng.choices(SENTENCES, k=rng.randint(0, 3))))


def _generate_arrival_date(rng: Random) -> datetime.date:
    return day(
        rng.choice(["2019-12-20", "2020-02-20", "2024-06-25"])
    ) + datetime.timedelta(rng.randint(0, 15))


def _generate_card(rng: Random) -> dict:
    card = DEFAULT_CARD | {
        "last_name": rng.choice(
            [
                "Клёнов",
                " КЛЕНОВ ",
                "",
                'О"Ней,\r\nл\\',
                *(f"Зимин{n}" for n in range(60)),
            ]
        ),
        "birth_date": day(
            rng.choice(["1980-02-29", "2000-02-29", "2020-03-01", "1955-07-01"])
        ),
        "sex": rng.choice(["мужчина", " Женщина", "  ", "all"]),
        "id_number": rng.choice([5, *range(1000, 1200)]),
        "issuer_code": rng.choice(["1111-2222", "1111-2222\n", "на столах", ""]),
    }
    return {name: _maybe_null(rng, value) for name, value in card.items()}


def _generate_registrations(rng: Random) -> list[dict]:
    rows = []
    for seq in rng.sample(range(5_000_000_000, 5_000_100_000), 300):
        if rows and rng.random() < 0.2:
            duplicate = rng.choice([rows[0], rng.choice(rows)]) | {
                "doc_key": f"g{seq}",
                "seq": seq,
            }
            rows.append(
                duplicate
                | rng.choice(
                    [
                        {},
                        {"card": None},
                        {"card": {}},
                        {"client_id": rng.choice(CLIENT_IDS)},
                    ]
                )
            )
            continue
        values = {
            "envelope_id": rng.choice(CLIENT_IDS),
            "client_id": rng.choice(CLIENT_IDS),
            "room_id": rng.choice([*ROOM_IDS, 999]),
            "arrival_date": _generate_arrival_date(rng),
            "duration_days": rng.choice([-2, 0, 1, 1, 2, 2, 3, 5, 8, 70]),
            "services": rng.choices(SERVICES, k=rng.choice([0, 1, 2, 3, 16])),
            "card": _generate_card(rng),
        }
        rows.append(
            make_registration(seq)
            | {name: _maybe_null(rng, value) for name, value in values.items()}
        )
    return [
        *rows,
        make_registration(1, 20, 999, nights=2**31 - 1),
        make_registration(2, None, 7, nights=-(2**31)),
    ]


def _generate_sent_at(rng: Random) -> datetime.datetime:
    return FEED_START + datetime.timedelta(minutes=30 * rng.randint(0, 8))


def _corrupt_envelope(rng: Random, envelope: dict):
    if rng.random() < 0.85:
        return envelope
    corruptions = [
        {"index": ""},
        {"index": 5},
        {"id": None},
        {"id": "x"},
        {"id": "12"},
        {"body": []},
        {"body": None},
        {"body": {}},
    ]
    return rng.choice(
        [
            *(envelope | corruption for corruption in corruptions),
            [envelope],
            17,
            None,
            json.dumps(envelope)[:-9],
        ]
    )


def _generate_guest_feed(rng: Random) -> list[dict]:
    edge_cases = [
        *(
            {"id_клиента": value}
            for value in ("21", "2.9", 2**63, True, None, 1e3, "1e3")
        ),
        *(
            {"карточка_регистрации": value}
            for value in (None, "", "нет", [], {}, {"Фамилия": 5, "Пол": ["м"]})
        ),
        *(
            {"карточка_регистрации": {"Дата рождения": value}}
            for value in ("29/02/1980", "1981-02-29", 19800229)
        ),
        *(
            {"карточка_регистрации": {"Серия/номер": 2**31, "Дата выдачи": value}}
            for value in ("", "04/03/2010")
        ),
        *(
            {"дата_прибытия": value}
            for value in (None, "31/02/2020", "3/4/2020", "01/01/2020 ", "01/01/2021")
        ),
        *(
            {"продолжительность_проживания": value}
            for value in (None, -2.5, "07", "3 дня", " 3", [3])
        ),
        *(
            {"услуга": value}
            for value in ("Баня", None, [], [None, 5, " а "], 5, {"а": 1})
        ),
        {"id": 99, "заметка": "лишнее"},
    ]
    keys = ["hot"] * 20 + ["g1", "g2", "HOT", *(f"k{n}" for n in range(40))]
    rows = []
    for seq, overrides in enumerate(edge_cases + [{}] * 90):
        booking = (
            rng.choice(CLIENT_IDS),
            rng.choice(ROOM_IDS),
            f"{_generate_arrival_date(rng):%d/%m/%Y}",
            rng.randint(0, 4),
        )
        envelope = make_guest_envelope(rng.choice(keys), *booking, **overrides)
        rows.append(
            make_feed_row(
                seq * 37 % 1009,
                envelope if overrides else _corrupt_envelope(rng, envelope),
                _generate_sent_at(rng),
            )
        )
    rows += [
        make_feed_row(2000 + n, text, FEED_START)
        for n, text in enumerate(["", "null", "{} {}", "сбой"])
    ]
    return rows + rng.choices(rows, k=15) + [rows[-5]] * 20


def _generate_room_files(rng: Random) -> list[dict]:
    keys = ["hot"] * 15 + [f"r{seq}" for seq in range(-50, 500, 12)]

    def generate_envelope() -> dict:
        price = rng.choice([*PRICES, "1500", 1500.9, "дорого", 2**31])
        return make_room_envelope(
            rng.choice(keys), rng.choice(ROOM_IDS), _generate_description(rng), price
        )

    contents = [
        [_corrupt_envelope(rng, generate_envelope()) for _ in range(rng.randint(1, 12))]
        for _ in range(20)
    ]
    contents += [
        None,
        [],
        "[",
        generate_envelope(),
        [json.dumps(generate_envelope())],
        json.dumps([generate_envelope()]) + " ]",
    ]
    return [
        make_room_file(file_id * 7 % 29, content, _generate_sent_at(rng))
        for file_id, content in enumerate(contents)
    ]


def _generate_csv_files(rng: Random) -> list[tuple]:
    cards = [
        '{"Фамилия": " О\\"Ней,\\nл ", "Серия/номер": "12", "Дата выдачи": "31/02/2020"}',
        "{}",
        "[]",
        "{",
        "",
    ]

    def generate_client_row() -> list:
        services = rng.choice(['["Баня", null, "Баня"]', "[]", '"Баня"', "", '["а"'])
        ids = rng.choice(CLIENT_IDS), rng.choice(ROOM_IDS)
        return [
            ids[0],
            rng.choice(cards),
            "2020-02-28",
            rng.choice([1, 2, -1, "x"]),
            services,
            ids[1],
        ]

    def generate_stay_row() -> list:
        dates = "2020-02-28", rng.choice(
            ["2020-02-29", "2020-03-01", "2020-02-27", "2020-02-30"]
        )
        return [
            rng.randint(0, 3),
            rng.choice(CLIENT_IDS),
            rng.choice([*ROOM_IDS, "7.0", 999]),
            *dates,
        ]

    specs_by_folder = {
        "clients": (
            "id,карточка_регистрации,дата_прибытия,продолжительность_проживания,услуга,id_номера",
            generate_client_row,
        ),
        "rooms": (
            "id,описание_номера,стоимость_день",
            lambda: [
                rng.choice(ROOM_IDS),
                _generate_description(rng),
                rng.choice(PRICES),
            ],
        ),
        "stayed": ("id,client_id,room_id,check_in,check_out", generate_stay_row),
    }
    files = [("stayed", None), ("rooms", ""), ("notes", "\nчто,когда")]
    for folder, (header, generate_row) in specs_by_folder.items():
        for num_rows in (0, 5, 40):
            buffer = io.StringIO()
            for _ in range(num_rows):
                fields = [_maybe_null(rng, value) for value in generate_row()]
                csv.writer(buffer, lineterminator="\n").writerow(
                    rng.choice([fields] * 12 + [fields[:2], [*fields, 1], []])
                )
            files.append((folder, f"{header}\n{buffer.getvalue()}"))
    return [(file_id, *file) for file_id, file in enumerate(files)]


def _generate_search_requests() -> list[tuple]:
    phrases_by_field = {
        "description": [
            "Мы рады предложить",
            "рады ему предложить",
            "тихо тихо",
            "вид на озеро",
            "вид на озеро",
            "вид озеро",
        ]
        + [
            "теплый пол",
            "31,5",
            "chef's",
            "14:00",
            "уютный",
            "уютный",
            "и вот",
            "?!",
            "",
            None,
        ],
        "services": ["бани", "лыж баня", "место парковке", "место у парковки", "на"],
        "issuer_code": ["1111-2222", "на", "стол"],
        "last_name": ["кленов"],
        "remarks": ["вид"],
        None: ["вид"],
    }
    pairs = [
        (field_name, phrase)
        for field_name, phrases in phrases_by_field.items()
        for phrase in phrases
    ]
    return [(request_id, *pair) for request_id, pair in enumerate(pairs)]
