"""Tests for physical plan properties that affect performance at scale but are not visible in query results."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lodgebook.catalog import discover_queries
from lodgebook.sources.tables import repartition_if_needed
from tests.support.rows import get_executed_plan


@pytest.fixture
def plan_of(cluster, data_root):
    return lambda name: get_executed_plan(
        discover_queries()[name](cluster, f"{data_root}/sf0.001")
    )


def get_scanned_columns(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: (.*)", plan)
    ]


def test_yearly_report_uses_single_pruned_scan_and_map_side_top_ten(plan_of):
    plan = plan_of("arrivals_by_year_and_room")
    assert get_scanned_columns(plan) == [{"arrival_date", "room_id"}]
    assert "IsNotNull(arrival_date)" in plan and "row_number(), 10, Partial" in plan


def test_graph_triplets_prunes_nested_card_fields(plan_of):
    (card_scan_columns,) = (
        columns
        for columns in get_scanned_columns(plan_of("graph_triplets"))
        if "card" in columns
    )
    assert card_scan_columns == {
        "seq",
        "client_id",
        "room_id",
        "card",
        "last_name",
        "given_names",
    }


def test_valid_envelope_filter_does_not_duplicate_json_parsing(plan_of):
    assert plan_of("mapping_coerce").count("from_json(StructField(index") == 1


def test_stay_count_pushes_down_folder_filter(plan_of):
    assert re.findall(r"EqualTo\(folder,(\w+)\)", plan_of("csv_stays_per_room")) == [
        "stayed"
    ]


@pytest.mark.parametrize(
    "name",
    ["answer_standard_questions", "room_category_recovery", "sql_views_room_revenue"],
)
def test_reports_avoid_python_udfs_cartesian_joins_and_forced_broadcasts(plan_of, name):
    assert not re.search("Python|Arrow|Pandas|Cartesian|Broadcast", plan_of(name))


@pytest.mark.parametrize(("row_groups", "is_shuffled"), [(1, True), (500, False)])
def test_repartitions_only_when_row_groups_limit_parallelism(
    cluster, tmp_path, row_groups, is_shuffled
):
    pq.write_table(
        pa.table({"n": range(50_000)}),
        tmp_path / "table.parquet",
        row_group_size=50_000 // row_groups,
    )
    cluster.conf.set("spark.sql.files.openCostInBytes", "1k")
    df = cluster.read.parquet(str(tmp_path / "table.parquet"))
    assert (repartition_if_needed(df) is not df) == is_shuffled


@pytest.mark.parametrize(
    "name, pushed",
    [("top_spender", "EqualTo(client_id"), ("luxury_room_search", "In(doc_key")],
)
def test_key_filter_is_pushed_down_to_wide_column_scan(plan_of, name, pushed):
    (scan,) = (
        line
        for line in plan_of(name).splitlines()
        if re.search("ReadSchema: .*(card|description)", line)
    )
    assert pushed in scan.split("PushedFilters")[1]
