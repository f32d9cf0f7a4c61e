"""Recovery tests that fail each job in the worst case: after a batch is written but before Spark commits it."""

import pytest
from pyspark.errors import StreamingQueryException

from lodgebook.catalog import get_sql_definition
from lodgebook.sources.csv_export import EXPORT_SCHEMAS, CsvFolders
from lodgebook.sources.tables import read_table
from lodgebook.streaming.bookings import DoubleBookingAlerts, GuestVisits
from lodgebook.streaming.guest_feed import FeedHealth, GuestUpsert, LiveArrivals
from lodgebook.streaming.job import read_table_stream
from lodgebook.streaming.phrase_alerts import PhraseAlerts
from lodgebook.streaming.stays import LiveLeaderboard, LiveStayExport
from tests.support.rows import (
    assert_rows_equal,
    day,
    make_feed_row,
    make_df,
    make_guest_envelope,
    read_rows,
    make_registration,
    room,
    connect_duckdb,
    write_table,
)

JOBS = {
    "stream_guest_upsert": GuestUpsert,
    "stream_arrivals_by_year_and_room": LiveArrivals,
    "stream_feed_health": FeedHealth,
    "stream_stays_per_room": LiveStayExport,
    "stream_top_spenders": LiveLeaderboard,
    "stream_double_booking_alerts": DoubleBookingAlerts,
    "stream_guest_visits": GuestVisits,
    "stream_phrase_alerts": PhraseAlerts,
}


def stop_after_batch(job, last_batch_id):
    apply_batch = job.apply_batch

    def apply_then_stop(batch_df, batch_id):
        apply_batch(batch_df, batch_id)
        if batch_id == last_batch_id:
            raise InterruptedError("stopped by the test")

    job.apply_batch = apply_then_stop
    return job


@pytest.mark.parametrize("name", JOBS)
def test_restart_does_not_lose_or_duplicate_records(spark, awkward_dir, tmp_path, name):
    job_class = JOBS[name]
    rows = read_rows(awkward_dir, job_class.source)
    for part in range(3):
        write_table(
            tmp_path / "in" / f"{part}.parquet", job_class.source, rows[part::3]
        )
    stream_df = read_table_stream(
        spark, str(tmp_path / "in"), job_class.source, files_per_batch=1
    )
    static_dfs = (
        [read_table(spark, awkward_dir, job_class.static_table)]
        if job_class.static_table
        else []
    )
    job_args = spark, str(tmp_path / "job"), *static_dfs

    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        stop_after_batch(job_class(*job_args), 1).catch_up(stream_df)
    job = job_class(*job_args).catch_up(stream_df)

    connection = connect_duckdb(awkward_dir)
    expected = connection.sql(get_sql_definition(name))
    result_df = (
        job.result().select("*", "card.*") if job_class is GuestUpsert else job.result()
    )
    assert_rows_equal(result_df.select(expected.columns), expected.fetchall())

    if job_class in (GuestUpsert, PhraseAlerts):
        collection = "client" if job_class is GuestUpsert else "room"
        expected_rejects = connection.sql(get_sql_definition("mapping_rejects")).filter(
            f"collection = '{collection}'"
        )
        assert_rows_equal(
            job.quarantine.read().drop("raw"), expected_rejects.fetchall()
        )
    if job_class is LiveStayExport:
        stays_df = CsvFolders(spark, job.base_path).table(
            "stayed", EXPORT_SCHEMAS["stayed"]
        )
        doc_keys_by_seq = {row["seq"]: row["doc_key"] for row in rows}
        exported_keys = [doc_keys_by_seq[stay.id] for stay in stays_df.collect()]
        rejected_keys = [row.doc_key for row in job.set_aside.read().collect()]
        assert sorted(exported_keys + rejected_keys) == sorted(doc_keys_by_seq.values())
        assert len(exported_keys) == sum(
            row.total_stayed for row in result_df.collect()
        )


def write_and_process_rows(job, input_dir, *rows):
    write_table(
        input_dir / f"{len(list(input_dir.glob('*')))}.parquet", job.source, rows
    )
    return job.catch_up(
        read_table_stream(job.spark, str(input_dir), job.source, files_per_batch=1)
    ).result()


def test_late_booking_merges_two_visits(spark, tmp_path):
    job = GuestVisits(spark, str(tmp_path / "job"))
    input_dir = tmp_path / "in"
    initial_df = write_and_process_rows(
        job,
        input_dir,
        make_registration(1, arrival="2020-01-01", nights=2),
        make_registration(2, arrival="2020-01-05"),
    )
    assert initial_df.count() == 2
    merged_df = write_and_process_rows(
        job, input_dir, make_registration(3, room_id=2, arrival="2020-01-03", nights=2)
    )
    assert_rows_equal(merged_df, [(1, day("2020-01-01"), day("2020-01-06"), 3, 2)])


def test_update_retracts_previous_count_and_stale_envelope_is_ignored(spark, tmp_path):
    job = LiveArrivals(spark, str(tmp_path / "job"))
    input_dir = tmp_path / "in"
    assert_rows_equal(
        write_and_process_rows(
            job, input_dir, make_feed_row(2, make_guest_envelope("k"))
        ),
        [(2020, 1, 1, 1)],
    )
    assert_rows_equal(
        write_and_process_rows(
            job,
            input_dir,
            make_feed_row(5, make_guest_envelope("k", 1, None, "01/01/2021")),
        ),
        [(2021, None, 1, 1)],
    )
    assert_rows_equal(
        write_and_process_rows(
            job, input_dir, make_feed_row(3, make_guest_envelope("k"))
        ),
        [(2021, None, 1, 1)],
    )
    assert write_and_process_rows(
        job, input_dir, make_feed_row(6, make_guest_envelope("k", arrival=None))
    ).isEmpty()


def test_leaderboard_promotes_guest_from_earlier_batch_when_leader_total_drops(
    spark, tmp_path
):
    job = LiveLeaderboard(
        spark, str(tmp_path / "job"), make_df(spark, "rooms", [room(1, 1)]), size=1
    )
    input_dir = tmp_path / "in"
    assert_rows_equal(
        write_and_process_rows(
            job,
            input_dir,
            make_registration(1, 1, nights=5),
            make_registration(2, 2, nights=4),
        ),
        [(1, 1, 1, 5000)],
    )
    assert_rows_equal(
        write_and_process_rows(job, input_dir, make_registration(3, 1, nights=-2)),
        [(1, 2, 1, 4000)],
    )
