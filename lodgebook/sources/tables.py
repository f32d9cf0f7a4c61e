"""Readers for the input tables, each stored in the data directory as a file or directory named `<table>.parquet`."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgebook.schemas import GUEST, ROOM

TABLE_SCHEMAS = {
    "registrations": f"doc_key string, seq bigint, stored_at timestamp_ntz, {GUEST.ddl}",
    "rooms": f"doc_key string, seq bigint, {ROOM.ddl}",
    "guest_feed": "seq bigint, sent_at timestamp_ntz, payload string",
    "room_files": "file_id bigint, sent_at timestamp_ntz, file_text string",
    "csv_files": "file_id bigint, folder string, file_text string",
    "room_catalogs": "catalog_id bigint, file_text string",
    "search_requests": "request_id bigint, field_name string, phrase string",
}


class MissingTableError(LookupError):
    """Raised when a required table or collection does not exist."""

    def __init__(self, name: str, path: str):
        super().__init__(f"'{name}' does not exist at {path}")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Fails fast with `MissingTableError` if it does not exist."""
    path = table_path(data_dir, name)
    try:
        return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise MissingTableError(name, path) from error
        raise


def read_collections(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the stored guest and room collections."""
    return read_table(spark, data_dir, "registrations"), read_table(
        spark, data_dir, "rooms"
    )


def read_folders(spark: SparkSession, schema: str, paths: Sequence[str]) -> DataFrame:
    """Read Parquet directories into one DataFrame with the given schema. The result is empty if `paths` is empty."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else spark.createDataFrame([], schema).limit(0)
    )


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it would use at most half of them.

    Use before expensive per-row work such as parsing. A scan with enough parallelism is returned without a shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = df.rdd.getNumPartitions()
    if (
        num_cores / 2 < num_partitions <= num_cores
        and len(df.inputFiles()) < num_partitions
    ):
        # Count non-empty partitions: Spark creates a split per core for a small file, but never splits a row group.
        num_partitions = df.select(F.spark_partition_id()).distinct().count()
    return df if num_partitions > num_cores / 2 else df.repartition(num_cores)


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and repartition it if needed, for jobs that parse, analyze or format every row."""
    return repartition_if_needed(read_table(spark, data_dir, name))
