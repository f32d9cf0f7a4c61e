"""Streaming job that matches incoming room documents against saved searches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgebook.operators.phrase_search import phrase_matches, phrase_terms
from lodgebook.plans.search.index import ROOM_TEXTS, description_postings
from lodgebook.schemas import ROOM
from lodgebook.scratch import materialize, create_scratch_dir
from lodgebook.session import run_together
from lodgebook.sources.deliveries import from_array_files
from lodgebook.sources.envelopes import (
    REJECTS_SCHEMA,
    SENDER_ORDER,
    parse_envelopes,
    get_rejected_envelopes,
    filter_valid_envelopes,
)
from lodgebook.sources.tables import read_table, repartition_if_needed
from lodgebook.streaming.job import StreamingJob, held
from lodgebook.streaming.live_table import MergeOnReadTable, aggregate_per_key


class PhraseAlerts(StreamingJob):
    """Maintains one alert per description search and room document where any version of the document has matched."""

    source = "room_files"
    static_table = "search_requests"

    def __init__(self, spark: SparkSession, base_path: str, requests_df: DataFrame):
        super().__init__(spark, base_path)
        self.wanted = materialize(phrase_terms(requests_df, ROOM_TEXTS))
        self.quarantine = MergeOnReadTable(
            spark, f"{base_path}/quarantine", REJECTS_SCHEMA
        )
        self.alerts = MergeOnReadTable(
            spark,
            f"{base_path}/alerts",
            "request_id bigint, doc_key string, first_file_id bigint, matching_versions bigint",
            aggregate_per_key(
                ["request_id", "doc_key"], first_file_id="min", matching_versions="sum"
            ),
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        version_keys = ["doc_key", *SENDER_ORDER]
        with held(
            parse_envelopes(from_array_files(repartition_if_needed(batch_df)), ROOM)
        ) as envelopes_df:
            matches_df = phrase_matches(
                description_postings(
                    filter_valid_envelopes(envelopes_df), version_keys
                ),
                self.wanted,
                version_keys,
            )
            alerts_df = matches_df.groupBy("request_id", "doc_key").agg(
                F.min("source_id").alias("first_file_id"),
                F.count("*").alias("matching_versions"),
            )
            run_together(
                self.spark,
                lambda: self.alerts.commit(batch_id, alerts_df),
                lambda: self.quarantine.commit(
                    batch_id, get_rejected_envelopes(envelopes_df, ROOM)
                ),
            )

    def result(self) -> DataFrame:
        return self.alerts.read()


def run_stream_phrase_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all room files as a stream and return the alerts for the saved searches."""
    job = PhraseAlerts(
        spark,
        create_scratch_dir(spark, "phrase-alerts"),
        read_table(spark, data_dir, "search_requests"),
    )
    return job.replay(data_dir).result()
