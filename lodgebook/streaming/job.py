"""Base class and helpers for streaming jobs: input streams, checkpointing and execution."""

import math
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from lodgebook.scratch import create_scratch_dir
from lodgebook.sources.tables import TABLE_SCHEMAS, read_table, table_path

# Target number of micro-batches per replay. More are used if needed to limit each to a few files per core.
REPLAY_BATCHES = 3
_FILES_PER_CORE = 8
_MAX_ROWS_PER_FILE = 50_000


def read_table_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files arriving in `path`, using the declared schema of `table_name`."""
    return (
        spark.readStream.schema(TABLE_SCHEMAS[table_name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def replay_stream(
    spark: SparkSession, data_dir: str, table_name: str, columns: Sequence[str] = ("*",)
) -> DataFrame:
    """Replay a stored table as several micro-batches, to backfill a streaming job that reads `columns`.

    Micro-batches consist of whole files, so a table with too few files is first copied into smaller ones.
    """
    source_df = read_table(spark, data_dir, table_name)
    path = table_path(data_dir, table_name)
    if len(source_df.inputFiles()) < REPLAY_BATCHES:
        path = f"{create_scratch_dir(spark, 'replay')}/{table_name}"
        rows_per_file = min(
            math.ceil(source_df.count() / REPLAY_BATCHES), _MAX_ROWS_PER_FILE
        )
        source_df.select(*columns).write.option(
            "maxRecordsPerFile", rows_per_file
        ).parquet(path)
    num_files = len(spark.read.schema(source_df.schema).parquet(path).inputFiles())
    max_files_per_batch = _FILES_PER_CORE * spark.sparkContext.defaultParallelism
    return read_table_stream(
        spark,
        path,
        table_name,
        min(math.ceil(num_files / REPLAY_BATCHES), max_files_per_batch),
    )


@contextmanager
def held(df: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a DataFrame for the duration of the block, so that multiple writes do not recompute it."""
    df.persist()
    try:
        df.count()
        yield df
    finally:
        df.unpersist()


class StreamingJob(ABC):
    """A streaming job that reads `columns` from the `source` table and stores its state and results under `base_path`.

    Spark checkpoints each batch's input before processing it, and every write in `apply_batch` is keyed by the
    batch ID. This gives exactly-once results when a job is restarted with the same base path.
    """

    source: str
    columns: Sequence[str] = ("*",)
    # Name of the static table, if any, that the job's constructor takes as its third argument.
    static_table: str | None = None

    def __init__(self, spark: SparkSession, base_path: str):
        self.spark = spark
        self.base_path = base_path

    def prepare(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return the stream's writer. Override to first apply transformations such as stateful aggregation."""
        return stream_df.writeStream

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result as of its latest batch."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the job's writer for `stream_df`. The caller sets the trigger and starts the query."""
        stream_writer = self.prepare(stream_df.select(*self.columns))
        return stream_writer.foreachBatch(self.apply_batch).option(
            "checkpointLocation", f"{self.base_path}/checkpoint"
        )

    def catch_up(self, stream_df: DataFrame) -> Self:
        """Process all available data, then stop."""
        self.writer(stream_df).trigger(availableNow=True).start().awaitTermination()
        return self

    def replay(self, data_dir: str) -> Self:
        """Run the job over its entire source table in `data_dir`."""
        return self.catch_up(
            replay_stream(self.spark, data_dir, self.source, self.columns)
        )
