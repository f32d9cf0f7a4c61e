"""Test the built-in queries on the input tables against their SQL definitions or ground-truth labels."""

import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lodgebook.catalog import get_sql_definition
from lodgebook.llm import queries
from tests.llm.corpus import read_input_rows
from tests.support.rows import assert_rows_equal

NOTICES = {
    "All rights reserved.": "All-Rights-Reserved",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Released under the MIT License.": "MIT",
}


def fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.mark.parametrize("name", ["benchmark_decontamination", "substring_dedup"])
def test_query_matches_sql_definition(spark, data_root, name):
    data_dir = f"{data_root}/sf0.01"
    conn = duckdb.connect()
    for table in ("documents", "benchmark"):
        conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    expected = conn.sql(get_sql_definition(name))
    actual_df = getattr(queries, f"run_{name}")(spark, data_dir)
    assert actual_df.columns == expected.columns
    assert_rows_equal(actual_df, expected.fetchall())


def test_license_scan_detects_notices(spark, data_root):
    actual = {
        row.doc_id: row.licenses
        for row in queries.run_license_scan(spark, f"{data_root}/sf0.01").collect()
    }
    assert actual == {
        row["doc_id"]: ",".join(
            license_id
            for notice, license_id in NOTICES.items()
            if notice in row["text"]
        )
        for row in read_input_rows(data_root, "documents")
    }


def test_language_id_is_accurate_with_corrupted_held_out_labels(
    spark, data_root, tmp_path
):
    rows = read_input_rows(data_root, "documents")
    corrupted_rows = [
        row | {"lang": "zz"} if fold(row["doc_id"], 3) == 1 else row for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(corrupted_rows), tmp_path / "documents.parquet")
    predictions = {
        row.doc_id: row
        for row in queries.run_language_id(spark, str(tmp_path)).collect()
        if row.held_out
    }
    is_correct = [
        predictions[row["doc_id"]].lang_pred == row["lang"]
        for row in rows
        if fold(row["doc_id"], 3) == 1
    ]
    assert len(is_correct) == len(predictions) and sum(is_correct) > 0.98 * len(
        is_correct
    )


def test_quality_classifier_is_accurate_with_corrupted_held_out_labels(
    spark, data_root, tmp_path
):
    labels = pq.read_table(f"{data_root}/sf0.01/labels.parquet")
    rows = labels.to_pylist()
    corrupted_rows = [
        row | {"quality": 1 - row["quality"]} if fold(row["doc_id"], 5) == 0 else row
        for row in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(corrupted_rows, labels.schema), tmp_path / "labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{data_root}/sf0.01/documents.parquet")
    predictions = {
        row.doc_id: row
        for row in queries.run_quality_classifier(spark, str(tmp_path)).collect()
        if row.held_out
    }
    is_correct = [
        predictions[row["doc_id"]].predicted == row["quality"]
        for row in rows
        if fold(row["doc_id"], 5) == 0
    ]
    assert sum(is_correct) > 0.96 * len(is_correct)
