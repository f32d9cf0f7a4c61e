"""Streaming jobs that join incoming registrations with the static rooms table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgebook.functions.dates import epoch_day_to_date, leaving_day
from lodgebook.operators.columns import union_by_name
from lodgebook.operators.joins import join_lookup, filter_by_keys
from lodgebook.plans.reports.spending import (
    LEADERBOARD_SIZE,
    leaderboard,
    compute_spend_totals,
)
from lodgebook.plans.stays import (
    deduplicate_rooms,
    distinct_room_ids,
    stay_cost,
    with_stay_dates,
)
from lodgebook.scratch import materialize, create_scratch_dir
from lodgebook.session import run_together
from lodgebook.sources.csv_export import EXPORT_SCHEMAS, write_csv
from lodgebook.sources.tables import read_table
from lodgebook.streaming.job import StreamingJob, held
from lodgebook.streaming.live_table import (
    MergeOnReadTable,
    aggregate_per_key,
    keep_latest_per_key,
)


class LiveStayExport(StreamingJob):
    """Exports each new stay once to CSV files under `stayed/` and incrementally updates per-room stay counts.

    The files have the same columns as the batch export. A stay's `id` is the `seq` of its registration.
    """

    source = "registrations"
    columns = (
        "doc_key",
        "seq",
        "client_id",
        "room_id",
        "arrival_date",
        "duration_days",
    )
    static_table = "rooms"

    def __init__(self, spark: SparkSession, base_path: str, rooms: DataFrame):
        super().__init__(spark, base_path)
        self.known_rooms = materialize(distinct_room_ids(rooms)).withColumn(
            "room_exists", F.lit(True)
        )
        self.set_aside = MergeOnReadTable(
            spark, f"{base_path}/set_aside", "doc_key string, reason string"
        )
        self.counts = MergeOnReadTable(
            spark,
            f"{base_path}/counts",
            "room_id bigint, total_stayed bigint, first_check_in date, last_leaving_day bigint",
            aggregate_per_key(
                ["room_id"],
                total_stayed="sum",
                first_check_in="min",
                last_leaving_day="max",
            ),
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        reason = """CASE WHEN client_id IS NULL OR arrival_date IS NULL OR duration_days IS NULL THEN 'incomplete'
                         WHEN room_exists IS NULL THEN 'unknown_room' END AS reason"""
        enriched = with_stay_dates(
            join_lookup(batch, self.known_rooms, "room_id", "left")
        )
        validated = enriched.selectExpr("*", "seq AS id", reason)
        with held(validated):
            valid_stays = validated.filter("reason IS NULL")
            export_rows = valid_stays.select(*EXPORT_SCHEMAS["stayed"])
            room_counts = valid_stays.groupBy("room_id").agg(
                F.count("*").alias("total_stayed"),
                F.min("check_in").alias("first_check_in"),
                F.max(leaving_day()).alias("last_leaving_day"),
            )
            run_together(
                self.spark,
                lambda: write_csv(
                    export_rows, f"{self.base_path}/stayed/batch={batch_id}"
                ),
                lambda: self.counts.commit(batch_id, room_counts),
                lambda: self.set_aside.commit(
                    batch_id, validated.filter("reason IS NOT NULL")
                ),
            )

    def result(self) -> DataFrame:
        last_check_out = epoch_day_to_date(F.col("last_leaving_day"))
        return (
            self.counts.read()
            .withColumn("last_check_out", last_check_out)
            .drop("last_leaving_day")
        )


class LiveLeaderboard(StreamingJob):
    """Publishes the top spenders after each micro-batch.

    Only clients in the batch can overtake the current leaders, so totals are computed for just those two groups.
    If a leader's total decreases, any client could overtake them, so all totals are ranked.
    """

    source = "registrations"
    columns = ("client_id", "room_id", "duration_days")
    static_table = "rooms"

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        rooms: DataFrame,
        size: int = LEADERBOARD_SIZE,
    ):
        super().__init__(spark, base_path)
        self.size = size
        self.prices = materialize(deduplicate_rooms(rooms, "price_per_day"))
        totals_schema = "client_id bigint, stays bigint, total_cost bigint"
        merge_totals = aggregate_per_key(["client_id"], stays="sum", total_cost="sum")
        self.totals = MergeOnReadTable(
            spark,
            f"{base_path}/totals",
            totals_schema,
            merge_totals,
            sorted_by=("client_id",),
        )
        self.board = MergeOnReadTable(
            spark,
            f"{base_path}/leaderboard",
            f"spend_rank int, {totals_schema}",
            keep_latest_per_key("spend_rank"),
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        stays = join_lookup(
            batch.filter("client_id IS NOT NULL"), self.prices, "room_id"
        )
        batch_totals = self.totals.commit(
            batch_id, compute_spend_totals(stays.withColumn("stay_cost", stay_cost()))
        )
        previous_leaders = self.board.read(batch_id - 1)
        if (
            batch_totals.filter("total_cost < 0")
            .join(F.broadcast(previous_leaders), "client_id", "semi")
            .isEmpty()
        ):
            candidate_ids = union_by_name(batch_totals, previous_leaders).select(
                "client_id"
            )
            totals = self.totals.read(
                batch_id, only=lambda df: filter_by_keys(df, candidate_ids)
            )
        else:
            totals = self.totals.read(batch_id)
        self.board.commit(batch_id, leaderboard(totals, self.size))

    def result(self) -> DataFrame:
        return self.board.read()


def run_stream_stays_per_room(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all registrations through the streaming CSV export and return each room's stay count."""
    job = LiveStayExport(
        spark,
        create_scratch_dir(spark, "live-stays"),
        read_table(spark, data_dir, "rooms"),
    )
    return job.replay(data_dir).result()


def run_stream_top_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all registrations through the streaming leaderboard and return the top ten spenders."""
    job = LiveLeaderboard(
        spark,
        create_scratch_dir(spark, "live-leaderboard"),
        read_table(spark, data_dir, "rooms"),
    )
    return job.replay(data_dir).result()
