"""A merge-on-read Parquet table that streaming jobs can update without a full rewrite for every batch."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lodgebook import filesystem
from lodgebook.operators.ranking import last_per_key
from lodgebook.sources.tables import read_folders

# Takes rows from multiple batches, each tagged with its `batch_id`, and returns the merged result.
MergeFunction = Callable[[DataFrame], DataFrame]
# An inclusive range of batch IDs: (first, last).
BatchRange = tuple[int, int]


def keep_latest_per_key(*keys: str, by: str = "batch_id") -> MergeFunction:
    """Return a merge function that keeps the row with the highest `by` value per key (by default, the latest batch)."""
    return lambda df: last_per_key(df, keys, [by])


def aggregate_per_key(keys: Sequence[str], **aggregates: str) -> MergeFunction:
    """Return a merge function that combines partial aggregates per key, using the SQL function given for each column."""
    return lambda df: df.groupBy(*keys).agg(
        *(
            F.expr(f"{agg_fn}({column}) AS {column}")
            for column, agg_fn in aggregates.items()
        )
    )


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table in which each batch writes only its own rows, and an associative `merge` combines them at read time.

    Each directory is named after its batch range and is committed by a completion marker. A batch retried after
    a restart therefore overwrites its own output. Whenever `fan_in` directories with the same number of batches
    accumulate, they are compacted into one, so readers open few directories and each row is rewritten only a
    logarithmic number of times. Cleanup of superseded directories is left to the table owner's retention policy.
    Files are `sorted_by` the lookup keys so that later batches can skip irrelevant Parquet pages.
    """

    spark: SparkSession
    path: str
    schema: str
    merge: MergeFunction = lambda df: df
    fan_in: int = 16
    sorted_by: Sequence[str] = ()

    def commit(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch, compact if needed, and return the batch's written rows."""
        self._write((batch_id, batch_id), df)
        compaction_span = 1
        while (batch_id + 1) % (compaction_span * self.fan_in) == 0:
            compaction_span *= self.fan_in
        ranges_to_compact = [
            batch_range
            for batch_range in self._runs(batch_id)
            if batch_range[0] > batch_id - compaction_span
        ]
        if len(ranges_to_compact) > 1:
            self._write(
                (ranges_to_compact[0][0], batch_id),
                self.merge(self._scan(*ranges_to_compact)),
            )
        return self._scan((batch_id, batch_id)).drop("batch_id")

    def read(
        self, up_to: int | None = None, only: MergeFunction | None = None
    ) -> DataFrame:
        """Read the table as of batch `up_to` (default: latest). `only` filters keys before the merge to reduce its cost."""
        df = self._scan(*self._runs(up_to))
        return self.merge(only(df) if only else df).select(*df.drop("batch_id").columns)

    def _runs(self, up_to: int | None) -> list[BatchRange]:
        """Return the fewest committed batch ranges that cover the batches through `up_to`."""
        markers = filesystem.glob_paths(
            self.spark, self.path, f"*/{filesystem.COMPLETION_MARKER}"
        )
        committed_ranges = [
            tuple(map(int, marker.split("/")[0].split("-"))) for marker in markers
        ]
        selected_ranges = []
        for first, last in sorted(
            committed_ranges, key=lambda batch_range: (batch_range[0], -batch_range[1])
        ):
            if (up_to is None or last <= up_to) and (
                not selected_ranges or first > selected_ranges[-1][1]
            ):
                selected_ranges.append((first, last))
        return selected_ranges

    def _folder(self, batch_range: BatchRange) -> str:
        return f"{self.path}/{batch_range[0]}-{batch_range[1]}"

    @property
    def _stored_schema(self) -> str:
        return f"{self.schema}, batch_id bigint"

    def _scan(self, *batch_ranges: BatchRange) -> DataFrame:
        return read_folders(
            self.spark,
            self._stored_schema,
            [self._folder(batch_range) for batch_range in batch_ranges],
        )

    def _write(self, batch_range: BatchRange, df: DataFrame) -> None:
        tagged_df = df.withColumn("batch_id", F.lit(batch_range[1])).to(
            StructType.fromDDL(self._stored_schema)
        )
        output_df = (
            tagged_df.sortWithinPartitions(*self.sorted_by)
            if self.sorted_by
            else tagged_df
        )
        output_df.write.parquet(self._folder(batch_range), mode="overwrite")
        filesystem.touch(
            self.spark, f"{self._folder(batch_range)}/{filesystem.COMPLETION_MARKER}"
        )
