"""Data quality audits for stored records that pass type checks but are still invalid."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgebook.operators.joins import join_lookup
from lodgebook.operators.running import (
    with_running_aggregates,
    running_count,
    running_min,
)
from lodgebook.sources.tables import read_collections, read_table

# The violation condition for each rule. A condition with a null operand is not a violation.
REGISTRATION_RULES = {
    "id_mismatch": "envelope_id != client_id",
    "duration_range": "duration_days NOT BETWEEN 1 AND 30",
    "id_number_range": "card.id_number NOT BETWEEN 1000 AND 9999",
    "issued_after_arrival": "card.issue_date > arrival_date",
    "born_after_arrival": "card.birth_date > arrival_date",
    "issuer_code_layout": r"card.issuer_code NOT RLIKE r'\A[0-9]{4}-[0-9]{4}\z'",
    "service_count": "array_size(services) NOT BETWEEN 1 AND 15",
    "service_repeated": "array_size(array_distinct(array_compact(services))) < array_size(array_compact(services))",
}
ROOM_REFERENCE_RULES = {
    "unknown": "document_count = 0",
    "unused": "registration_count = 0",
    "ambiguous": "document_count > 1",
}
DUPLICATE_BOOKING_KEYS = ["client_id", "room_id", "arrival_date", "duration_days"]


def _explode_matching_labels(conditions: dict[str, str], output_col: str) -> str:
    label_exprs = ", ".join(
        f"CASE WHEN {condition} THEN '{label}' END"
        for label, condition in conditions.items()
    )
    return f"explode(array_compact(array({label_exprs}))) AS {output_col}"


def audit_registrations(registrations: DataFrame) -> DataFrame:
    """Return one row per registration and violated validation rule."""
    return registrations.selectExpr(
        "doc_key", _explode_matching_labels(REGISTRATION_RULES, "rule"), "client_id"
    )


def audit_room_references(registrations: DataFrame, rooms: DataFrame) -> DataFrame:
    """Find unknown, unused and ambiguous room IDs, which joining guests to rooms silently drops or deduplicates."""
    registration_counts = (
        registrations.filter("room_id IS NOT NULL")
        .groupBy("room_id")
        .agg(F.count("*").alias("registration_count"))
    )
    room_stats = (
        rooms.filter("room_id IS NOT NULL")
        .groupBy("room_id")
        .agg(
            F.count("*").alias("document_count"),
            F.min_by("price_per_day", "seq").alias("used_price"),
            F.count_distinct("price_per_day").alias("distinct_prices"),
        )
    )
    joined = registration_counts.join(room_stats, "room_id", "full").fillna(
        0, ["registration_count", "document_count", "distinct_prices"]
    )
    return joined.selectExpr(
        "room_id",
        _explode_matching_labels(ROOM_REFERENCE_RULES, "finding"),
        *joined.columns[1:],
    )


def resubmitted_registrations(registrations: DataFrame) -> DataFrame:
    """Return each duplicate booking with the original's key and whether its card and services match the original.

    Cards are compared by digest to avoid shuffling them.
    """
    duplicate_keys = (
        registrations.groupBy(*DUPLICATE_BOOKING_KEYS)
        .count()
        .filter("count > 1")
        .drop("count")
    )
    digests = registrations.selectExpr(
        *DUPLICATE_BOOKING_KEYS,
        "seq",
        "doc_key",
        "unhex(sha2(to_json(struct(card, services)), 256)) AS content",
    )
    ranked_duplicates = with_running_aggregates(
        join_lookup(digests, duplicate_keys, DUPLICATE_BOOKING_KEYS),
        DUPLICATE_BOOKING_KEYS,
        ["seq", "doc_key"],
        copy_number=running_count(),
        original=running_min(F.struct("seq", "doc_key", "content")),
    )
    return ranked_duplicates.filter("copy_number > 0").selectExpr(
        "doc_key",
        "original.doc_key AS original_key",
        "copy_number",
        "content = original.content AS same_content",
    )


def run_registration_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find registrations that violate a validation rule."""
    return audit_registrations(read_table(spark, data_dir, "registrations"))


def run_room_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unknown rooms, unused rooms and rooms with multiple documents."""
    return audit_room_references(*read_collections(spark, data_dir))


def run_resubmitted_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate bookings stored under different document keys."""
    return resubmitted_registrations(read_table(spark, data_dir, "registrations"))
