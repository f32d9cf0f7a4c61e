"""Versioned Parquet tables with atomic writes."""

import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lodgebook import filesystem
from lodgebook.operators.columns import union_by_name
from lodgebook.operators.joins import split_by_bloom_filter
from lodgebook.session import run_together
from lodgebook.sources.tables import MissingTableError, read_folders


@dataclass(frozen=True)
class Versions:
    """Numbered version directories, each committed by a completion marker.

    Every write goes to a new directory and creates the marker last. A job can therefore read the table
    it is replacing, and a partial write is never visible. Cleanup of old versions is left to the table
    owner's retention policy.
    """

    spark: SparkSession
    path: str

    def latest(self) -> str:
        """Return the directory of the latest committed version."""
        return f"{self.path}/{self._complete_versions()[-1]}"

    @contextmanager
    def new_version(self) -> Iterator[str]:
        """Yield a new version directory, and commit it if the block exits without an error."""
        existing_versions = filesystem.glob_paths(self.spark, self.path, "v[0-9]*")
        version_dir = f"{self.path}/v{int(existing_versions[-1][1:]) + 1 if existing_versions else 1:08d}"
        yield version_dir
        filesystem.touch(self.spark, f"{version_dir}/{filesystem.COMPLETION_MARKER}")

    def _complete_versions(self) -> list[str]:
        markers = filesystem.glob_paths(
            self.spark, self.path, f"v*/{filesystem.COMPLETION_MARKER}"
        )
        if not markers:
            raise MissingTableError(self.path.rsplit("/", 1)[-1], self.path)
        return [marker.split("/")[0] for marker in markers]


@dataclass(frozen=True)
class _Table(Versions):
    schema: str
    write_options: Mapping[str, int | str] = field(
        default_factory=dict, kw_only=True, compare=False
    )

    def _scan(self, *paths: str) -> DataFrame:
        return read_folders(self.spark, self.schema, paths)

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.to(StructType.fromDDL(self.schema))

    def _write(self, df: DataFrame, path: str, partition_by: str | None = None) -> None:
        # Zstandard halves the size of random hex keys, which Snappy (Spark's default) cannot compress.
        df.write.options(**self.write_options).parquet(
            path, partitionBy=partition_by, compression="zstd"
        )


class VersionedTable(_Table):
    """A table in which every write is a full overwrite."""

    def read(self) -> DataFrame:
        """Read the latest committed version. The snapshot remains valid if the table is later replaced."""
        return self._scan(self.latest())

    def replace(self, df: DataFrame, partition_by: str | None = None) -> None:
        """Write the declared columns of `df` as the next version."""
        with self.new_version() as version_dir:
            self._write(self._conform(df), version_dir, partition_by)

    def reset(self) -> None:
        """Create or truncate the table by writing an empty version with the declared schema."""
        self.replace(self._scan())


@dataclass(frozen=True)
class Ledger:
    """A commit log with one marker file for each change that has been written to all the tables it affects."""

    spark: SparkSession
    path: str

    @contextmanager
    def change(self) -> Iterator[str]:
        """Yield a new change ID, and commit its amendments atomically if the block exits without an error."""
        change_id = uuid.uuid4().hex
        yield change_id
        filesystem.touch(self.spark, f"{self.path}/{change_id}")

    def complete(self) -> list[str]:
        return filesystem.glob_paths(self.spark, self.path, "*")

    def continue_from(self, previous_ledger: "Ledger") -> None:
        """Copy the commit markers of another ledger, so that new changes are numbered after its changes."""
        for change_id in previous_ledger.complete():
            filesystem.touch(self.spark, f"{self.path}/{change_id}")


@dataclass(frozen=True)
class KeyedTable(VersionedTable):
    """A versioned table that also supports upserts and deletes by `keys`, writing only the changes (amendments).

    Reads anti-join against the amended keys. Once many accumulate, compact them with `replace(read())`.
    Concurrent writers are not supported.
    """

    keys: Sequence[str]
    ledger: Ledger

    def read(self, pending_change_id: str | None = None) -> DataFrame:
        """Read the latest committed version, applying its committed amendments and those of `pending_change_id`."""
        base_df = super().read()
        amendments_dir = self._amendments_folder()
        amendments = [
            name.split("-")
            for name in filesystem.glob_paths(self.spark, amendments_dir, "*-*")
        ]
        visible_ids = {pending_change_id, *self.ledger.complete()} if amendments else ()
        visible_paths = [
            f"{amendments_dir}/{seq}-{change_id}"
            for seq, change_id in amendments
            if change_id in visible_ids
        ]
        if not visible_paths:
            return base_df
        key_reader = self.spark.read.schema(base_df.select(*self.keys).schema)
        row_dfs = [base_df, *(self._scan(f"{path}/rows") for path in visible_paths)]
        all_rows_df = union_by_name(
            *(df.withColumn("_written", F.lit(seq)) for seq, df in enumerate(row_dfs))
        )
        key_dfs = (key_reader.parquet(f"{path}/keys") for path in visible_paths)
        replaced_keys_df = union_by_name(
            *(
                df.withColumn("_replaced", F.lit(seq))
                for seq, df in enumerate(key_dfs, 1)
            )
        )
        candidates_df, unchanged_df = split_by_bloom_filter(
            all_rows_df, replaced_keys_df.select(*self.keys)
        )
        is_stale = F.expr(
            " AND ".join(
                [*(f"{key} = _{key}" for key in self.keys), "_written < _replaced"]
            )
        )
        current_df = candidates_df.join(
            replaced_keys_df.withColumnsRenamed({key: f"_{key}" for key in self.keys}),
            is_stale,
            "anti",
        )
        return union_by_name(unchanged_df, current_df).drop("_written")

    def amend(
        self,
        change_id: str,
        keys_df: DataFrame,
        updates_df: DataFrame,
        partition_by: str | None = None,
    ) -> DataFrame:
        """Replace all rows matching `keys_df` with `updates_df` as part of a change, and return the written rows."""
        amendments_dir = self._amendments_folder()
        path = f"{amendments_dir}/{len(filesystem.glob_paths(self.spark, amendments_dir, '*-*')) + 1:08d}-{change_id}"
        run_together(
            self.spark,
            lambda: self._write(keys_df.select(*self.keys), f"{path}/keys"),
            lambda: self._write(
                self._conform(updates_df), f"{path}/rows", partition_by
            ),
        )
        return self._scan(f"{path}/rows")

    def _amendments_folder(self) -> str:
        return f"{self.path}/amendments/{self._complete_versions()[-1]}"


class PartitionedTable(_Table):
    """A table in which each write atomically overwrites some partitions and leaves the rest unchanged."""

    def partitions(self) -> dict[int, str]:
        """Map each partition value to its current directory."""
        committed_versions = set(self._complete_versions())
        written_partitions = (
            path.split("/part=")
            for path in filesystem.glob_paths(self.spark, self.path, "v*/part=*")
        )
        return {
            int(value): f"{self.path}/{version}/part={value}"
            for version, value in written_partitions
            if version in committed_versions
        }

    def read(self, partition_values: Iterable[int] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default."""
        paths = self.partitions()
        return self._scan(
            *(
                paths[value]
                for value in (paths if partition_values is None else partition_values)
                if value in paths
            )
        )

    def replace_partitions(
        self, df: DataFrame, partition_column: str, partition_values: Iterable[int] = ()
    ) -> None:
        """Overwrite the partitions present in the integer `partition_column` of `df`.

        Partitions listed in `partition_values` that have no rows in `df` are truncated.
        """
        with self.new_version() as version_dir:
            self._write(
                self._conform(df).selectExpr("*", f"{partition_column} AS part"),
                version_dir,
                "part",
            )
            for value in partition_values:
                filesystem.make_folder(self.spark, f"{version_dir}/part={value}")
