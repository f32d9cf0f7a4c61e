from types import SimpleNamespace

import pytest

from lodgebook import filesystem
from lodgebook.catalog import discover_queries
from lodgebook.scratch import (
    CHECKPOINT_DIR_KEY,
    delete_materialized,
    materialize,
    get_checkpoint_dir,
)
from lodgebook.session import run_together
from tests.support.rows import assert_rows_equal


def test_materialize_writes_to_session_checkpoint_dir(spark):
    checkpoint_dir = get_checkpoint_dir(spark).removeprefix("file:")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize("name", ["client_spend", "stays_table"])
def test_result_is_recomputable_after_executor_loss(cluster, awkward_dir, name):
    result_df = discover_queries()[name](cluster, awkward_dir)
    expected_rows = result_df.collect()
    spark_env = cluster._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in cluster._jsc.getPersistentRDDs():
        spark_env.blockManager().removeRdd(rdd_id)
    assert_rows_equal(result_df, expected_rows)


def test_cluster_requires_explicit_checkpoint_dir():
    mock_sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_checkpoint_dir(
            SimpleNamespace(conf={CHECKPOINT_DIR_KEY: "/shared/"}, sparkContext=mock_sc)
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=mock_sc))


def test_make_temporary_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        filesystem.make_temporary_folder(spark, str(tmp_path))


def test_only_previous_output_can_be_overwritten(spark, tmp_path):
    output_dir = tmp_path / "out"
    assert filesystem.validate_output_path(spark, str(output_dir))
    spark.range(3).write.csv(str(output_dir))
    assert filesystem.validate_output_path(spark, str(output_dir))
    (output_dir / "partners.csv").touch()
    for path in (output_dir, output_dir / "partners.csv", tmp_path):
        with pytest.raises(FileExistsError):
            filesystem.validate_output_path(spark, str(path))


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_together(spark, spark.range(5).count, spark.range(2).count) == [5, 2]
    with pytest.raises(ZeroDivisionError):
        run_together(spark, spark.range(5).count, lambda: 1 / 0)


def test_only_materialized_dataframes_can_be_deleted(spark, tmp_path):
    materialized_df = materialize(spark.range(3))
    file_path = materialized_df.inputFiles()[0]
    with pytest.raises(KeyError):
        delete_materialized(spark.read.parquet(file_path))
    filesystem.remove_temporary_folder(spark, str(tmp_path))
    assert tmp_path.exists() and filesystem.exists(spark, file_path)
    delete_materialized(materialized_df)
    assert not filesystem.exists(spark, file_path)
