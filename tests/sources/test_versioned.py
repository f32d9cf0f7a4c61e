import pytest
from pyspark.errors import PySparkException

from lodgebook.sources.tables import MissingTableError
from lodgebook.sources.versioned import PartitionedTable, VersionedTable
from tests.support.rows import assert_rows_equal, make_df

SCHEMA = "id bigint, year int"


def test_table_can_be_overwritten_from_its_own_snapshot(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "guests"), SCHEMA)
    with pytest.raises(MissingTableError, match="guests"):
        table.read()
    table.replace(make_df(spark, SCHEMA, [(1, 2020)]))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("year", "id + 1 AS id"))
    assert_rows_equal(table.read(), [(2, 2020)])
    assert_rows_equal(snapshot_df, [(1, 2020)])


def test_reset_truncates_table_and_preserves_schema(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    table.replace(make_df(spark, SCHEMA, [(1, 2020)]))
    table.reset()
    assert table.read().isEmpty()
    assert spark.read.parquet(*table.read().inputFiles()).dtypes == [
        ("id", "bigint"),
        ("year", "int"),
    ]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    table.replace(make_df(spark, SCHEMA, [(1, 2020)]))
    with pytest.raises(PySparkException):
        table.replace(spark.range(9).selectExpr("id", "int(1 / (id - 8)) AS year"))
    assert_rows_equal(table.read(), [(1, 2020)])
    table.replace(make_df(spark, SCHEMA, [(3, 2021)]))
    assert_rows_equal(table.read(), [(3, 2021)])


def test_replace_partitions_overwrites_or_clears_only_specified_partitions(
    spark, tmp_path
):
    table = PartitionedTable(spark, str(tmp_path), SCHEMA)
    table.replace_partitions(
        make_df(spark, SCHEMA, [(1, 2019), (2, 2020), (3, 2021)]), "year"
    )
    unchanged_partition = table.partitions()[2019]
    table.replace_partitions(make_df(spark, SCHEMA, [(4, 2020)]), "year", [2020, 2021])
    assert_rows_equal(table.read(), [(1, 2019), (4, 2020)])
    assert_rows_equal(table.read([2020, 2030]), [(4, 2020)])
    assert table.partitions()[2019] == unchanged_partition
