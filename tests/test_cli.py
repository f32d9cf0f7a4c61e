"""End-to-end tests that run the CLI commands in the order a user would."""

import json
import re
from pathlib import Path

import pandas as pd
import pytest

from lodgebook.catalog import discover_queries
from lodgebook.cli import main
from tests.support.rows import make_registration, room, make_room_envelope, write_table


@pytest.mark.usefixtures("spark")
def test_pipeline_runs_end_to_end_on_generated_documents(tmp_path):
    def run_cli(*args):
        main([str(arg) for arg in args])

    def run_and_read_output(*args):
        output_dir = tmp_path / f"answer-{args[0]}"
        run_cli("--output", output_dir, *args)
        return pd.read_parquet(output_dir)

    catalog_path = tmp_path / "catalog.json"
    raw_dir = tmp_path / "raw"
    store_dir = tmp_path / "store"
    catalog_path.write_text(
        json.dumps({"Люкс": "Мы рады предложить покой.", "Эконом": "Койка у окна."})
    )
    (tmp_path / "more.json").write_text(
        json.dumps([make_room_envelope("new", 31, "Рада предложить маяк.")])
    )
    run_cli("generate", catalog_path, raw_dir, "--guests", 200, "--as-of", "2025-01-01")
    run_cli("load", raw_dir / "clients", raw_dir / "rooms", store_dir)
    run_cli("merge", store_dir, "--rooms", tmp_path / "more.json")
    run_cli("export", store_dir, tmp_path / "csv", "--strict")

    report = run_and_read_output("report", store_dir).groupby("question").answer
    hits = run_and_read_output("search", store_dir, "рады предложить")
    assert (
        report.sum()["arrivals"]
        == run_and_read_output("sql", tmp_path / "csv").total_stayed.sum()
        == 200
    )
    assert 1 < report.sum()["luxury_rooms"] == len(hits) < 31
    assert set(
        run_and_read_output("rank", store_dir, "рады предложить", "--size", 50).doc_key
    ) == set(hits.doc_key)
    assert "new" in set(hits.doc_key) and report.size()["top_spender"] == 1
    assert run_and_read_output("spender", store_dir).dropna(
        subset="last_name"
    ).total_cost.tolist() == [report.sum()["top_spender"]]


@pytest.mark.usefixtures("spark")
def test_queries_can_be_listed_and_shown(data_root, capsys):
    main(["list"])
    assert "room_terms" in capsys.readouterr().out
    main(["query", "room_terms", f"{data_root}/sf0.001"])
    assert "other_count" in capsys.readouterr().out


@pytest.mark.usefixtures("spark")
def test_stream_command_requires_static_table_and_processes_available_data(tmp_path):
    write_table(
        tmp_path / "landing" / "0.parquet",
        "registrations",
        [make_registration(1, nights=3)],
    )
    write_table(tmp_path / "rooms.parquet", "rooms", [room(1, 1)])
    command = [
        "stream",
        "leaderboard",
        str(tmp_path / "landing"),
        str(tmp_path / "job"),
    ]
    with pytest.raises(SystemExit, match="rooms"):
        main(command)
    main(
        [
            "--output",
            str(tmp_path / "board"),
            *command,
            "--static",
            str(tmp_path / "rooms.parquet"),
        ]
    )
    assert pd.read_parquet(tmp_path / "board").total_cost.tolist() == [3000]


def test_documented_queries_match_catalog():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert sorted(re.findall(r"^\| \[`(\w+)`\]", query_docs, re.MULTILINE)) == list(
        discover_queries()
    )
