"""Materialize intermediate results on shared storage so they survive executor loss."""

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from lodgebook import filesystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_MATERIALIZED_DIRS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to the system temp directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
    )


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty directory on shared storage that is deleted when the application exits."""
    path = f"{get_checkpoint_dir(spark)}/lodgebook-{label}-{uuid.uuid4().hex}"
    filesystem.make_temporary_folder(spark, path)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write `df` to Parquet and return a DataFrame that reads it back.

    Like `checkpoint()`, this truncates the lineage and survives executor loss. Parquet also allows
    column pruning and gives the optimizer an accurate size for broadcast join decisions.
    """
    scratch_dir = create_scratch_dir(df.sparkSession, "step")
    df.write.parquet(f"{scratch_dir}/rows")
    materialized = df.sparkSession.read.schema(df.schema).parquet(f"{scratch_dir}/rows")
    _MATERIALIZED_DIRS[materialized] = scratch_dir
    return materialized


def delete_materialized(*dfs: DataFrame) -> None:
    """Delete the directories backing DataFrames returned by `materialize`. They must not be read afterwards.

    Any other DataFrame raises a KeyError, so input data can never be deleted this way.
    """
    for df in dfs:
        filesystem.remove_temporary_folder(df.sparkSession, _MATERIALIZED_DIRS.pop(df))
