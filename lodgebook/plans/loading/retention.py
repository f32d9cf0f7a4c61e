"""Erase guests whose last stay ended before a retention cutoff date.

A store keeps its earlier versions and never deletes files, so data cannot be erased in place. An erasure instead
writes a complete target store that has never contained the erased guests. **Their data is deleted only once the owner
has switched readers to the target store and removed the source store.**
"""

import datetime
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgebook import filesystem
from lodgebook.functions.dates import leaving_day
from lodgebook.operators.columns import union_by_name
from lodgebook.operators.joins import filter_by_keys
from lodgebook.plans.graph.build import LABELS
from lodgebook.plans.loading.store import DocumentStore
from lodgebook.plans.search.index import ALL_TEXTS
from lodgebook.schemas import GUEST, ROOM
from lodgebook.scratch import materialize, create_scratch_dir
from lodgebook.session import run_together
from lodgebook.sources.tables import read_collections

RETAIN_FROM = datetime.date(2020, 1, 1)

_STORE_PARTS = {
    "collection": [GUEST.name, ROOM.name],
    "graph": LABELS,
    "index": [field.name for field in ALL_TEXTS],
}


def apply_retention_policy(
    registrations: DataFrame, retain_from: datetime.date
) -> DataFrame:
    """Return the registrations ending on or after `retain_from`, plus all other registrations of the same guests.

    A null arrival date falls back to the `stored_at` date, and a null or negative duration counts as zero.
    Registrations without a `client_id` are evaluated individually, and those without any date are retained.
    """
    end_day = leaving_day(
        "coalesce(arrival_date, date(stored_at))", "greatest(duration_days, 0)"
    )
    is_recent = F.coalesce(end_day >= F.unix_date(F.lit(retain_from)), F.lit(True))
    recent = registrations.filter(is_recent)
    return union_by_name(
        recent,
        filter_by_keys(registrations.filter(~is_recent), recent.select("client_id")),
    )


def erase_expired_guests(
    spark: SparkSession, source_path: str, retain_from: datetime.date, target_path: str
) -> DataFrame:
    """Write a target store from the source's rooms and the output of `apply_retention_policy`, and report row counts.

    Returns `rows_before`, `rows_removed` and `rows_after` for each collection, graph label and indexed field, counted
    from the two persisted stores. Rejected deliveries are not copied, since their raw text may contain anyone's PII.
    `target_path` must be empty or hold an earlier run of the same erasure, which is completed if it was interrupted.
    """
    if f"{target_path}/".startswith(f"{source_path.rstrip('/')}/"):
        raise ValueError(f"{target_path} lies inside the store that it is to replace")
    source = DocumentStore(spark, source_path)
    target = DocumentStore(spark, target_path)
    completion_marker = f"{_claim_successor_path(source, retain_from, target_path)}/{filesystem.COMPLETION_MARKER}"
    if not filesystem.exists(spark, completion_marker):
        _write_successor(source, retain_from, target)
        filesystem.touch(spark, completion_marker)
    # Materialize the counts so the report stays readable after the source store is deleted.
    return materialize(_compare_row_counts(source, target))


def _claim_successor_path(
    source: DocumentStore, retain_from: datetime.date, target_path: str
) -> str:
    """Create and return a marker directory that ties the target to this source state and cutoff date.

    A non-empty target without this marker is rejected, since it may contain erased guests.
    """
    source_state = [
        source.guests.table.latest(),
        source.rooms.table.latest(),
        *source.ledger.complete(),
    ]
    marker_name = f"_retained_from_{retain_from}_{hashlib.sha256(repr(source_state).encode()).hexdigest()[:16]}"
    existing_entries = filesystem.glob_paths(source.spark, target_path, "*")
    if existing_entries and marker_name not in existing_entries:
        raise FileExistsError(
            f"{target_path} holds something other than this erasure: {existing_entries[:3]}"
        )
    filesystem.make_folder(source.spark, f"{target_path}/{marker_name}")
    return f"{target_path}/{marker_name}"


def _write_successor(
    source: DocumentStore, retain_from: datetime.date, target: DocumentStore
) -> None:
    guests, rooms = source.collections()
    run_together(
        source.spark,
        lambda: target.guests.table.replace(
            apply_retention_policy(guests, retain_from)
        ),
        lambda: target.rooms.table.replace(rooms),
        target.guests.quarantine.reset,
        target.rooms.quarantine.reset,
    )
    target.ledger.continue_from(source.ledger)
    target.rebuild_derived()


def _compare_row_counts(before: DocumentStore, after: DocumentStore) -> DataFrame:
    values_sql = ", ".join(
        f"('{part}', '{name}')"
        for part, names in _STORE_PARTS.items()
        for name in names
    )
    entries = union_by_name(
        before.spark.sql(f"VALUES {values_sql} AS parts(part, name)"),
        _list_store_rows(before).withColumn("before", F.lit(1)),
        _list_store_rows(after).withColumn("after", F.lit(1)),
    )
    return entries.groupBy("part", "name").agg(
        F.count("before").alias("rows_before"),
        (F.count("before") - F.count("after")).alias("rows_removed"),
        F.count("after").alias("rows_after"),
    )


def _list_store_rows(store: DocumentStore) -> DataFrame:
    """Return the `part` and `name` of each row in a store.

    Both are literals or partition values, so counting them reads no data columns.
    """
    return union_by_name(
        store.guests.read().selectExpr(
            "'collection' AS part", f"'{GUEST.name}' AS name"
        ),
        store.rooms.read().selectExpr("'collection' AS part", f"'{ROOM.name}' AS name"),
        store.graph.table.read().selectExpr("'graph' AS part", "label AS name"),
        store.text_index.postings.read().selectExpr(
            "'index' AS part", "field_name AS name"
        ),
    )


def run_erase_expired_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a new store without the guests whose last stay ended before 2020, and count the rows removed per part."""
    source_path = create_scratch_dir(spark, "store")
    DocumentStore(spark, source_path).adopt(*read_collections(spark, data_dir))
    return erase_expired_guests(
        spark, source_path, RETAIN_FROM, create_scratch_dir(spark, "successor")
    )
