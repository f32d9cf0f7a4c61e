"""Deterministic synthetic test data of any size. All names, places and numbers are fictitious."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgebook.functions.draws import DeterministicRandom
from lodgebook.functions.json_text import is_json_object
from lodgebook.operators.joins import join_lookup
from lodgebook.schemas import GUEST, ROOM
from lodgebook.scratch import materialize, create_scratch_dir
from lodgebook.sources.catalogs import parse_catalog_entries
from lodgebook.sources.envelopes import write_envelopes
from lodgebook.sources.tables import read_collections, read_table

DEFAULT_SEED = 42
HISTORY_YEARS = 10

# Value pools for sampling guest cards and services.
SERVICES = (
    "Завтрак в номер, Ранний заезд, Поздний выезд, Парковка, Баня, Бильярд, Каток, Теннисный корт, Рыбалка, "
    "Конная прогулка, Детская кроватка, Камера хранения, Глажка одежды, Заказ такси, Доставка цветов"
).split(", ")
SURNAMES = "Березин Ветров Горелов Дубравин Журавлёв Зимин Клёнов Луговой Озеров Ручьёв".split()
GIVEN_NAMES = (
    "Аглая Богдан Варвара Глеб Дарина Елисей Злата Мирон Таисия Ярослав".split()
)
PATRONYMICS = "Андреевич Борисовна Викторович Глебовна Данилович Егоровна Львович Марковна".split()
SEXES = ["Мужской", "Женский"]
TOWNS = "Белоречинск Верхнеозёрск Дальнеборск Заветноград Лесноярск Тихомирск Яснополье".split()
STREETS = "Берёзовая Вишнёвая Дачная Кленовая Луговая Озёрная Речная Сосновая".split()
ID_DOCUMENTS = ["Паспорт", "Водительское удостоверение"]


def _generate_card(
    rng: DeterministicRandom, start_date: Column, arrival_date: Column
) -> Column:
    def random_four_digits(label: str) -> Column:
        return rng.integer(label, 1000, 9999).cast("int")

    address_parts = (
        rng.choice("town", TOWNS),
        rng.choice("street", STREETS),
        rng.integer("house", 1, 150),
    )
    fields = {
        "last_name": rng.choice("surname", SURNAMES),
        "given_names": F.concat_ws(
            " ", rng.choice("name", GIVEN_NAMES), rng.choice("patronymic", PATRONYMICS)
        ),
        "birth_date": rng.day(
            "birth",
            F.add_months(start_date, -80 * 12),
            F.add_months(start_date, -18 * 12),
        ),
        "sex": rng.choice("sex", SEXES),
        "birth_place": rng.choice("birth place", TOWNS),
        "id_document": rng.choice("document", ID_DOCUMENTS),
        "id_number": random_four_digits("number"),
        "issue_date": rng.day("issued", start_date, arrival_date),
        "issuer_code": F.concat_ws(
            "-", random_four_digits("region"), random_four_digits("office")
        ),
        "issuer": F.format_string("Паспортный стол г. %s", rng.choice("issuer", TOWNS)),
        "address": F.format_string("г. %s, ул. %s, д. %d", *address_parts),
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def generate_registrations(
    spark: SparkSession,
    num_rows: int,
    rooms: int,
    as_of: datetime.date,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate one registration for each guest ID from 1 to `num_rows`.

    Arrival dates fall in the ten years up to `as_of`, and room IDs range from 1 to `rooms`. Stays may overlap.
    The same seed produces the same rows regardless of partitioning.
    """
    rng = DeterministicRandom(seed, "id")
    start_date = F.add_months(F.lit(as_of), -12 * HISTORY_YEARS)
    arrival_date = rng.day("arrival", start_date, F.lit(as_of))
    return spark.range(1, num_rows + 1).select(
        rng.hex_key(GUEST.name).alias("doc_key"),
        F.col("id").alias("envelope_id"),
        F.col("id").alias("client_id"),
        _generate_card(rng, start_date, arrival_date).alias("card"),
        arrival_date.alias("arrival_date"),
        rng.integer("nights", 1, 30).cast("int").alias("duration_days"),
        rng.sample(
            "services", SERVICES, rng.integer("service count", 1, len(SERVICES))
        ).alias("services"),
        rng.integer("room", 1, max(rooms, 1)).alias("room_id"),
    )


def generate_rooms(
    catalogs: DataFrame, num_rows: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate rooms 1 to `num_rows` with descriptions from the first valid catalog and independent random prices."""
    catalog = (
        catalogs.filter(is_json_object(F.col("file_text")))
        .orderBy("catalog_id")
        .limit(1)
    )
    row_number = F.row_number().over(Window.partitionBy("catalog_id").orderBy("pos"))
    descriptions = materialize(
        parse_catalog_entries(catalog)
        .filter("is_text")
        .select(row_number.alias("choice"), "description")
    )

    rng = DeterministicRandom(seed, "id")
    rooms = catalogs.sparkSession.range(1, num_rows + 1).select(
        F.col("id").alias("room_id"),
        rng.hex_key(ROOM.name).alias("doc_key"),
        rng.integer("description", 1, max(descriptions.count(), 1)).alias("choice"),
        rng.integer("price", 1000, 5000).cast("int").alias("price_per_day"),
    )
    return join_lookup(rooms, descriptions, "choice", "left").select(
        "room_id", "doc_key", "description", "price_per_day"
    )


def run_synth_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate as many synthetic registrations as there are real ones, and write them as envelopes."""
    registrations, rooms = read_collections(spark, data_dir)
    guests = generate_registrations(
        spark, registrations.count(), rooms.count(), as_of=datetime.date(2025, 1, 1)
    )
    write_envelopes(guests, GUEST, f"{create_scratch_dir(spark, 'synthetic')}/clients")
    return guests.select(
        "client_id",
        "doc_key",
        "arrival_date",
        "duration_days",
        "room_id",
        "card.id_number",
        "card.issue_date",
        "card.issuer_code",
        "services",
    )


def run_synth_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate as many synthetic rooms as there are real ones, and write them as envelopes."""
    rooms = generate_rooms(
        read_table(spark, data_dir, "room_catalogs"),
        read_table(spark, data_dir, "rooms").count(),
    )
    write_envelopes(rooms, ROOM, f"{create_scratch_dir(spark, 'synthetic')}/rooms")
    return rooms
