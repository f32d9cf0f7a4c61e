"""Room price history and point-in-time pricing. Upserting by key would otherwise discard earlier prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgebook.operators.columns import union_by_name
from lodgebook.operators.joins import join_lookup
from lodgebook.operators.running import (
    as_of_join,
    with_running_aggregates,
    running_count,
    running_max,
)
from lodgebook.plans.stays import deduplicate_rooms, stay_cost
from lodgebook.schemas import GUEST, ROOM
from lodgebook.scratch import materialize, create_scratch_dir
from lodgebook.session import run_together
from lodgebook.sources.deliveries import read_guest_deliveries, read_room_deliveries
from lodgebook.sources.envelopes import (
    SENDER_ORDER,
    get_latest_documents,
    parse_envelopes,
    filter_valid_envelopes,
)
from lodgebook.sources.tables import read_table
from lodgebook.sources.versioned import VersionedTable


def _parse_price_updates(deliveries: DataFrame) -> DataFrame:
    envelopes = filter_valid_envelopes(parse_envelopes(deliveries, ROOM))
    return materialize(
        envelopes.select(
            "doc_key", *SENDER_ORDER, "sent_at", "room_id", "price_per_day"
        )
    )


def _parse_incoming_bookings(deliveries: DataFrame) -> DataFrame:
    envelopes = parse_envelopes(deliveries, GUEST)
    projected = envelopes.select(
        "doc_key", *SENDER_ORDER, "reason", "sent_at", "room_id", "duration_days"
    )
    return materialize(get_latest_documents(projected).drop(*SENDER_ORDER))


def price_history_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the table at `path` that stores the output of `room_price_history`."""
    schema = """doc_key string, version int, room_id bigint, price_per_day int, envelopes bigint,
                valid_from timestamp_ntz, valid_to timestamp_ntz"""
    return VersionedTable(spark, path, schema)


def room_price_history(deliveries: DataFrame) -> DataFrame:
    """Build the SCD Type 2 price history of each room document.

    Consecutive envelopes with the same price form one version, valid until the next version starts.
    """
    prices = _parse_price_updates(deliveries).withColumn("is_end", F.lit(False))
    # Each version is emitted by the row that follows it, so append a sentinel row per key to emit the last one.
    timeline = union_by_name(
        prices, prices.select("doc_key").distinct().withColumn("is_end", F.lit(True))
    )
    order_cols = ["is_end", *SENDER_ORDER]
    with_previous = with_running_aggregates(
        timeline,
        ["doc_key"],
        order_cols,
        number=running_count(),
        previous=running_max(F.struct(*order_cols, "price_per_day")),
    )
    change_points = with_previous.filter(
        "number = 0 OR is_end OR NOT previous.price_per_day <=> price_per_day"
    ).drop("previous")
    version_start = F.struct("number", "room_id", "price_per_day", "sent_at")
    versions = with_running_aggregates(
        change_points,
        ["doc_key"],
        ["number"],
        version=running_count(),
        run=running_max(version_start),
    )
    return versions.filter("version > 0").selectExpr(
        "doc_key",
        "int(version) AS version",
        "run.room_id",
        "run.price_per_day",
        "number - run.number AS envelopes",
        "run.sent_at AS valid_from",
        "sent_at AS valid_to",
    )


def booking_price_as_of(
    guest_deliveries: DataFrame, room_deliveries: DataFrame, rooms: DataFrame
) -> DataFrame:
    """Price each incoming registration using the room price as of its `sent_at` time.

    `price_source` is 'file' if a room envelope had set a price by then, 'stored' when falling back to
    the stored room's price, and 'none' otherwise.
    """
    bookings, prices = run_together(
        rooms.sparkSession,
        lambda: _parse_incoming_bookings(guest_deliveries),
        lambda: _parse_price_updates(room_deliveries),
    )
    joined = as_of_join(
        bookings,
        prices.drop("doc_key"),
        "room_id",
        "sent_at",
        "doc_key",
        SENDER_ORDER,
        "announced",
    )
    stored_prices = deduplicate_rooms(rooms, "price_per_day").select(
        "room_id", F.struct("price_per_day").alias("stored")
    )
    priced_bookings = join_lookup(joined, stored_prices, "room_id", "left").selectExpr(
        "doc_key",
        "room_id",
        "duration_days",
        "IF(announced IS NULL, stored.price_per_day, announced.price_per_day) AS price_per_day",
        """CASE WHEN announced IS NOT NULL THEN 'file' WHEN stored IS NOT NULL THEN 'stored'
           ELSE 'none' END AS price_source""",
    )
    return priced_bookings.withColumn("stay_cost", stay_cost())


def run_room_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the price history of each room document as validity periods."""
    table = price_history_table(spark, create_scratch_dir(spark, "price-history"))
    table.replace(room_price_history(read_room_deliveries(spark, data_dir)))
    return table.read()


def run_booking_price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incoming registration with the room price in effect when it was sent."""
    deliveries = read_guest_deliveries(spark, data_dir), read_room_deliveries(
        spark, data_dir
    )
    return booking_price_as_of(*deliveries, read_table(spark, data_dir, "rooms"))
