"""Streaming jobs over the guest feed, whose envelopes may be late, duplicated or malformed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lodgebook.functions.dates import truncate_to_hour
from lodgebook.operators.joins import filter_by_keys
from lodgebook.schemas import GUEST
from lodgebook.scratch import create_scratch_dir
from lodgebook.session import run_together
from lodgebook.sources.deliveries import from_payloads
from lodgebook.sources.envelopes import (
    REJECTS_SCHEMA,
    SENDER_ORDER,
    get_latest_documents,
    parse_envelopes,
    get_rejected_envelopes,
    filter_valid_envelopes,
)
from lodgebook.sources.tables import repartition_if_needed
from lodgebook.streaming.job import StreamingJob, held
from lodgebook.streaming.live_table import (
    MergeOnReadTable,
    aggregate_per_key,
    keep_latest_per_key,
)


def _parse_guest_feed(feed_df: DataFrame) -> DataFrame:
    return parse_envelopes(from_payloads(feed_df), GUEST)


class GuestUpsert(StreamingJob):
    """Upserts guests, keeping the valid envelope with the highest `seq` per key regardless of arrival order.

    Both merge functions are order-independent and idempotent, so a batch never has to look up existing documents.
    """

    source = "guest_feed"

    def __init__(self, spark: SparkSession, base_path: str):
        super().__init__(spark, base_path)
        version_schema = "doc_key string, seq bigint"
        self.guests = MergeOnReadTable(
            spark,
            f"{base_path}/guests",
            f"{version_schema}, {GUEST.ddl}",
            keep_latest_per_key("doc_key", by="seq"),
        )
        self.versions = MergeOnReadTable(
            spark,
            f"{base_path}/versions",
            version_schema,
            lambda df: df.drop("batch_id").distinct(),
        )
        self.quarantine = MergeOnReadTable(
            spark, f"{base_path}/quarantine", REJECTS_SCHEMA
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with held(
            _parse_guest_feed(repartition_if_needed(batch_df)).withColumn(
                "seq", F.col("source_id")
            )
        ) as envelopes_df:
            versions_df = (
                filter_valid_envelopes(envelopes_df).select("doc_key", "seq").distinct()
            )
            rejected_df = get_rejected_envelopes(envelopes_df, GUEST).join(
                self.quarantine.read(batch_id - 1), "source_id", "anti"
            )
            run_together(
                self.spark,
                lambda: self.guests.commit(
                    batch_id, get_latest_documents(envelopes_df)
                ),
                lambda: self.versions.commit(batch_id, versions_df),
                lambda: self.quarantine.commit(batch_id, rejected_df),
            )

    def result(self) -> DataFrame:
        version_counts_df = (
            self.versions.read().groupBy("doc_key").agg(F.count("*").alias("versions"))
        )
        return self.guests.read().join(version_counts_df, "doc_key")


class LiveArrivals(StreamingJob):
    """Maintains arrival counts by year and room. A corrected document retracts its previous contribution.

    `documents` stores each document's current (year, room) group in `cell` and its previous group in `left_cell`.
    """

    source = "guest_feed"

    def __init__(self, spark: SparkSession, base_path: str):
        super().__init__(spark, base_path)
        group_key_schema = "year int, room_id bigint"
        self.documents = MergeOnReadTable(
            spark,
            f"{base_path}/documents",
            f"doc_key string, seq bigint, cell struct<{group_key_schema}>, left_cell struct<{group_key_schema}>",
            keep_latest_per_key("doc_key"),
            sorted_by=("doc_key",),
        )
        self.counts = MergeOnReadTable(
            spark,
            f"{base_path}/counts",
            f"{group_key_schema}, room_count bigint",
            aggregate_per_key(["year", "room_id"], room_count="sum"),
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        group_key_expr = "struct(year(arrival_date) AS year, room_id) AS cell"
        arrivals_df = _parse_guest_feed(repartition_if_needed(batch_df)).selectExpr(
            "doc_key", *SENDER_ORDER, "reason", group_key_expr
        )
        with held(arrivals_df):
            incoming_df = get_latest_documents(arrivals_df).withColumnRenamed(
                "source_id", "seq"
            )
            existing_df = self.documents.read(
                batch_id - 1,
                only=lambda df: filter_by_keys(df, incoming_df.select("doc_key")),
            )
            previous_df = existing_df.selectExpr(
                "doc_key", "seq AS known_seq", "cell AS left_cell"
            )
            joined_df = incoming_df.join(previous_df, "doc_key", "left")
            updates_df = self.documents.commit(
                batch_id, joined_df.filter("known_seq IS NULL OR known_seq < seq")
            )
        deltas_df = updates_df.selectExpr(
            "stack(2, cell, 1, left_cell, -1) AS (cell, step)"
        ).select("cell.*", "step")
        net_deltas_df = (
            deltas_df.filter("year IS NOT NULL")
            .groupBy("year", "room_id")
            .agg(F.sum("step").alias("room_count"))
        )
        self.counts.commit(batch_id, net_deltas_df.filter("room_count != 0"))

    def result(self) -> DataFrame:
        counts_df = self.counts.read().filter("room_count > 0")
        yearly_totals_df = counts_df.groupBy("year").agg(
            F.sum("room_count").alias("year_count")
        )
        return counts_df.join(F.broadcast(yearly_totals_df), "year")


class FeedHealth(StreamingJob):
    """Maintains hourly feed metrics: deliveries, redeliveries and the validation results of distinct payloads.

    The state store holds one row per hour and one per payload. Unlike streaming deduplication, aggregation
    combines on the map side, so a burst of redeliveries does not overload a single task.
    """

    source = "guest_feed"

    def __init__(self, spark: SparkSession, base_path: str):
        super().__init__(spark, base_path)
        schema = "window_start timestamp_ntz, deliveries bigint, accepted bigint, unreadable bigint, rejected bigint"
        merge_fn = aggregate_per_key(
            ["window_start"],
            deliveries="max",
            accepted="sum",
            unreadable="sum",
            rejected="sum",
        )
        self.hours = MergeOnReadTable(spark, f"{base_path}/hours", schema, merge_fn)

    def prepare(self, stream_df: DataFrame) -> DataStreamWriter:
        state_keys_expr = "stack(2, NULL, NULL, source_id, coalesce(reason, 'accepted')) AS (source_id, verdict)"
        events_df = _parse_guest_feed(stream_df).selectExpr(
            "sent_at", state_keys_expr, "current_timestamp() AS batch_time"
        )
        running_counts_df = events_df.groupBy(
            truncate_to_hour("sent_at").alias("window_start"), "source_id", "verdict"
        ).agg(
            F.count("*").alias("so_far"),
            F.expr("min(batch_time) = max(batch_time) AS is_new"),
        )
        return running_counts_df.writeStream.outputMode("update")

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        hourly_metrics_df = batch_df.groupBy("window_start").agg(
            F.expr("max(IF(verdict IS NULL, so_far, 0)) AS deliveries"),
            F.expr("count_if(is_new AND verdict = 'accepted') AS accepted"),
            F.expr("count_if(is_new AND verdict = 'unreadable') AS unreadable"),
            F.expr(
                "count_if(is_new AND verdict NOT IN ('accepted', 'unreadable')) AS rejected"
            ),
        )
        self.hours.commit(batch_id, hourly_metrics_df)

    def result(self) -> DataFrame:
        status_columns = ["accepted", "unreadable", "rejected"]
        redeliveries_expr = f"deliveries - {' - '.join(status_columns)} AS redeliveries"
        return self.hours.read().selectExpr(
            "window_start", "deliveries", redeliveries_expr, *status_columns
        )


def run_stream_guest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the guest feed as a stream and return the upserted guest collection."""
    guests_df = (
        GuestUpsert(spark, create_scratch_dir(spark, "live-guests"))
        .replay(data_dir)
        .result()
    )
    booking_columns = ["arrival_date", "duration_days", "services", "room_id"]
    return guests_df.select(
        "doc_key", "seq", "client_id", "card.last_name", *booking_columns, "versions"
    )


def run_stream_arrivals_by_year_and_room(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Replay the guest feed as a stream and return arrival counts by year and room."""
    return (
        LiveArrivals(spark, create_scratch_dir(spark, "live-arrivals"))
        .replay(data_dir)
        .result()
    )


def run_stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the guest feed as a stream and return hourly counts of deliveries, redeliveries and validation results."""
    return (
        FeedHealth(spark, create_scratch_dir(spark, "feed-health"))
        .replay(data_dir)
        .result()
    )
