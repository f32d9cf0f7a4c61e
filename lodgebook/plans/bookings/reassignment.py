"""Resolve double bookings by reassigning rooms."""

from pyspark.sql import DataFrame, SparkSession

from lodgebook.operators.packing import (
    POOL_ROWS,
    resolve_conflicts_by_priority,
    assign_to_free_gaps,
)
from lodgebook.operators.periods import PERIOD_COLUMNS
from lodgebook.operators.ranking import first_per_key
from lodgebook.plans.stays import bookings, guest_stays, distinct_room_ids
from lodgebook.scratch import materialize
from lodgebook.sources.tables import read_collections


def reassign_rooms(
    registrations: DataFrame, rooms: DataFrame, pool_rows: int = POOL_ROWS
) -> DataFrame:
    """Deduplicate resubmitted bookings and assign rooms so that none is double-booked.

    In write order, bookings keep their room if it is still available. The rest are reassigned to any room
    available for the entire stay; `assigned_room_id` is null only if there is no such room.
    """
    booking_keys = ["client_id", "room_id", *PERIOD_COLUMNS, "duration_days"]
    stays = bookings(guest_stays(registrations, rooms)).select(
        *booking_keys, "seq", "doc_key"
    )
    deduplicated = first_per_key(stays, booking_keys, ["seq", "doc_key"])
    claims = materialize(
        deduplicated.selectExpr(
            "doc_key AS claim",
            "room_id AS resource",
            "seq AS priority",
            *PERIOD_COLUMNS
        )
    )

    accepted = materialize(resolve_conflicts_by_priority(claims))
    displaced = claims.join(accepted, "claim", "anti")
    assignments = assign_to_free_gaps(
        displaced, accepted, distinct_room_ids(rooms).toDF("resource"), pool_rows
    ).toDF("claim", "assigned")

    unchanged = accepted.selectExpr(
        "claim", "resource", "true AS kept", "resource AS assigned"
    )
    reassigned = displaced.join(assignments, "claim", "left").selectExpr(
        "claim", "resource", "false AS kept", "assigned"
    )
    return unchanged.unionByName(reassigned).toDF(
        "doc_key", "room_id", "kept", "assigned_room_id"
    )


def run_room_reassignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the earlier of two conflicting bookings and reassign the other to an available room."""
    return reassign_rooms(*read_collections(spark, data_dir))
