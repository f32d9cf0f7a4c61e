"""Tests for the output, idempotency and resumability of loads, merges and refreshes."""

import pytest

from lodgebook.plans import end_to_end
from lodgebook.plans.graph.build import GraphStore, build_graph
from lodgebook.plans.loading.refresh import (
    build_stay_rows,
    refresh_stays,
    open_stays_table,
)
from lodgebook.sources.deliveries import from_payloads
from lodgebook.sources.tables import table_path
from tests.support.rows import (
    assert_rows_equal,
    make_feed_row,
    make_df,
    make_guest_envelope,
    make_registration,
    room,
    make_room_envelope,
    make_room_file,
    write_tables,
)


def make_guest_payloads_df(spark, *payloads):
    return from_payloads(
        make_df(
            spark,
            "guest_feed",
            [make_feed_row(seq, payload) for seq, payload in enumerate(payloads)],
        )
    )


def test_replace_fully_overwrites_previous_graph(spark, tmp_path):
    store = GraphStore(spark, str(tmp_path))
    rooms = make_df(spark, "rooms", [room(1, 1), room(2, 2)])
    store.replace(
        build_graph(
            make_df(
                spark, "registrations", [make_registration(1, client_id=1, room_id=1)]
            ),
            rooms,
        )
    )
    store.replace(
        build_graph(
            make_df(
                spark, "registrations", [make_registration(2, client_id=2, room_id=2)]
            ),
            rooms,
        )
    )
    graph = store.read()
    assert_rows_equal(
        graph.elements().select("label", "client_id", "room_id"),
        [("Client", 2, None), ("Room", None, 2), ("STAYED", 2, 2)],
    )
    assert (
        graph.clients.first().issuer_code == "1111-2222"
        and "services" not in graph.clients.columns
    )


def test_refresh_stays_rewrites_only_changed_partitions_and_is_idempotent(
    spark, tmp_path
):
    rooms = make_df(spark, "rooms", [room(1, 1)])
    existing_df = make_df(
        spark,
        "registrations",
        [
            make_registration(1, arrival="2019-05-05"),
            make_registration(2, arrival="2020-01-01"),
        ],
    )
    table = open_stays_table(spark, str(tmp_path))
    table.replace_partitions(build_stay_rows(existing_df, rooms), "year")
    unchanged_partition = table.partitions()[2020]
    deliveries = make_guest_payloads_df(
        spark,
        make_guest_envelope("g1", arrival="05/05/2021", nights=3),
        make_guest_envelope("g2"),
    )

    report = refresh_stays(table, deliveries, rooms)
    assert_rows_equal(
        report, [(2019, 1, 0, 1, 0, 0), (2020, 1, 0, 0, 1, 1), (2021, 0, 1, 0, 1, 3)]
    )
    partition_paths = table.partitions()
    assert partition_paths[2020] == unchanged_partition

    assert_rows_equal(
        refresh_stays(table, deliveries, rooms),
        [(2020, 1, 0, 0, 1, 1), (2021, 1, 0, 0, 1, 3)],
    )
    assert table.partitions() == partition_paths


def test_interrupted_run_resumes_without_reloading(spark, tmp_path, monkeypatch):
    feed = [
        make_feed_row(n, make_guest_envelope(f"k{n}", room_id=room_id))
        for n, room_id in enumerate([1, 1, 2, 9])
    ]
    files = [
        make_room_file(
            1,
            [
                make_room_envelope("a", 1),
                make_room_envelope("b", 1),
                make_room_envelope("c", 2),
            ],
        )
    ]
    data_dir = write_tables(tmp_path / "data", guest_feed=feed, room_files=files)
    args = (
        spark,
        table_path(data_dir, "guest_feed"),
        table_path(data_dir, "room_files"),
        str(tmp_path / "run"),
    )

    def interrupt_export(*_):
        """Write a synthetic partial export, then simulate an interruption."""
        (tmp_path / "run/export/stayed").mkdir(parents=True)
        (tmp_path / "run/export/stayed/part-0.csv").write_text(
            "id,client_id,room_id\n0,1,1\n"
        )
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(end_to_end, "export_tables", interrupt_export)
        end_to_end.documents_to_room_counts(*args)

    monkeypatch.setattr(
        end_to_end, "load_collections", lambda *_: pytest.fail("the load ran again")
    )
    assert_rows_equal(end_to_end.documents_to_room_counts(*args), [(1, 2), (2, 1)])
