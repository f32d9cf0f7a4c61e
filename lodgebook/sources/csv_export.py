"""Read and write the CSV export, which has one folder per table: clients, rooms and stayed."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lodgebook import filesystem
from lodgebook.functions.csv_text import (
    DIALECT,
    extract_header,
    split_fields,
    split_csv_records,
    split_well_formed_fields,
    cast_field,
)
from lodgebook.operators.columns import compute_once
from lodgebook.schemas import GUEST_FIELDS, ROOM_FIELDS
from lodgebook.sources.tables import (
    TABLE_SCHEMAS,
    MissingTableError,
    repartition_if_needed,
)

Schema = Mapping[str, str]

# The columns of each exported table, in file order, with the type that each is read as.
EXPORT_SCHEMAS: Mapping[str, Schema] = {
    "clients": {
        "id": "bigint",
        "card": "string",
        "arrival_date": "date",
        "duration_days": "bigint",
        "services": "string",
        "room_id": "bigint",
    },
    "rooms": {"id": "bigint", "description": "string", "price_per_day": "bigint"},
    "stayed": {
        "id": "bigint",
        "client_id": "bigint",
        "room_id": "bigint",
        "check_in": "date",
        "check_out": "date",
    },
}
# Columns taken directly from a document use their Russian field names in the header.
_HEADER_NAMES = {
    "clients": {field.column: field.name for field in GUEST_FIELDS},
    "rooms": {field.column: field.name for field in ROOM_FIELDS},
}
# Multiline CSV files are not splittable, so cap each file at a size that suits a single task.
_RECORDS_PER_FILE = 500_000
_BYTES_PER_FILE = 2**26
_SQL_TYPES = {"integer": "bigint", "date": "date", "string": "string"}


def _get_header_names(table: str, columns: Iterable[str]) -> list[str]:
    return [_HEADER_NAMES.get(table, {}).get(column, column) for column in columns]


def with_header_names(df: DataFrame, table: str) -> DataFrame:
    """Rename an exported table's columns to their CSV header names."""
    return df.toDF(*_get_header_names(table, df.columns))


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite a folder with CSV files that each have a header and preserve text values exactly.

    With `single_file`, one task writes all rows; upstream stages still run in parallel.
    """
    output_path = filesystem.validate_output_path(df.sparkSession, path)
    writer = df.repartition(1).write if single_file else df.write
    max_records = 0 if single_file else _estimate_records_per_file(df)
    writer.options(**DIALECT, header=True, maxRecordsPerFile=max_records).csv(
        output_path, mode="overwrite"
    )


def _estimate_records_per_file(df: DataFrame) -> int:
    """Estimate how many records fit the target file size, using the largest per-partition average text size."""
    string_sizes = [
        F.zeroifnull(F.octet_length(df[i]))
        for i, (_, dtype) in enumerate(df.dtypes)
        if dtype == "string"
    ]
    if not string_sizes:
        return _RECORDS_PER_FILE
    row_sizes = df.select(
        F.spark_partition_id().alias("part"),
        sum(string_sizes, F.expr("0L")).alias("bytes"),
    )
    (max_avg_bytes,) = (
        row_sizes.groupBy("part")
        .agg(F.avg("bytes").alias("bytes"))
        .agg(F.max("bytes"))
        .first()
    )
    return max(1, min(_RECORDS_PER_FILE, int(_BYTES_PER_FILE / (max_avg_bytes or 1))))


def profile_fields(records: DataFrame) -> DataFrame:
    """Profile all records by folder and field position: `inferred_type`, `present`, `filled` and `max_length`."""
    values = records.select("folder", F.posexplode("fields").alias("pos", "value"))
    field_stats = values.groupBy("folder", "pos").agg(
        F.count("*").alias("present"),
        *(
            F.count(cast_field(F.col("value"), sql_type)).alias(f"{name}s")
            for name, sql_type in _SQL_TYPES.items()
        ),
        F.max(F.length("value")).alias("max_length"),
    )
    return field_stats.selectExpr(
        "folder",
        "pos",
        """CASE strings WHEN 0 THEN 'string' WHEN integers THEN 'integer' WHEN dates THEN 'date'
           ELSE 'string' END AS inferred_type""",
        "present",
        "strings AS filled",
        "max_length",
    )


class CsvExport(ABC):
    """Base class for reading a CSV export, independent of how its files are stored."""

    @abstractmethod
    def header(self, folder: str) -> list[str]:
        """Return the column names from a folder's header line."""

    @abstractmethod
    def records(self, folder: str, header: list[str]) -> DataFrame:
        """Return a folder's records as `(folder, fields)`. Fields beyond the length of `header` may be dropped."""

    def infer_schema(self, folder: str) -> Schema:
        """Map each header name to the narrowest type that fits every record."""
        names = self.header(folder)
        profile = profile_fields(self.records(folder, names)).filter(
            F.col("pos") < len(names)
        )
        inferred_types = dict(profile.select("pos", "inferred_type").collect())
        return {
            name: _SQL_TYPES[inferred_types.get(pos, "string")]
            for pos, name in enumerate(names)
        }

    def table(self, folder: str, schema: Schema | None = None) -> DataFrame:
        """Read a folder as a table, matching fields by position. Empty, missing and uncastable fields become null."""
        schema = schema or self.infer_schema(folder)
        columns = [
            cast_field(F.get("fields", pos), sql_type).alias(name)
            for pos, (name, sql_type) in enumerate(schema.items())
        ]
        return self.records(folder, _get_header_names(folder, schema)).select(*columns)


class CsvFolders(CsvExport):
    """An export stored as `<base>/<table>/*.csv` on any file system that Spark can access."""

    def __init__(self, spark: SparkSession, base_path: str):
        self.spark = spark
        self.base_path = base_path

    def _path(self, folder: str) -> str:
        path = f"{self.base_path}/{folder}"
        if not filesystem.exists(self.spark, path):
            raise MissingTableError(folder, path)
        return path

    def _read(self, folder: str, schema: StructType | None = None) -> DataFrame:
        reader = self.spark.read.options(**DIALECT, header=True)
        return reader.csv(
            self._path(folder), schema, multiLine=True, recursiveFileLookup=True
        )

    def header(self, folder: str) -> list[str]:
        return self._read(folder).columns

    def records(self, folder: str, header: list[str]) -> DataFrame:
        raw_df = self._read(
            folder, StructType([StructField(name, StringType()) for name in header])
        )
        return raw_df.select(
            F.lit(folder).alias("folder"),
            F.array("*").cast("array<string>").alias("fields"),
        )


class SplittableCsvFolders(CsvFolders):
    """A reader for unmodified `write_csv` output that splits each file across tasks, at the cost of a shuffle.

    Spark's multiline CSV reader uses one task per file, so this class reads files as lines of text instead.
    Quotes are always balanced, so a line ends a record if and only if the cumulative quote count is even.
    """

    def records(self, folder: str, header: list[str]) -> DataFrame:
        lines = self.spark.read.text(
            self._path(folder), lineSep="\n", recursiveFileLookup=True
        ).selectExpr(
            "value",
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS line",
            """octet_length(value) - octet_length(replace(value, '"', '')) AS quotes""",
        )
        grouped = (
            _with_record_number(lines).filter("record > 0").groupBy("file", "record")
        )
        raw_records = grouped.agg(
            F.array_join(F.sort_array(F.collect_list("piece")).value, "\n").alias(
                "text"
            )
        )
        return compute_once(
            raw_records, fields=split_well_formed_fields("text")
        ).select(F.lit(folder).alias("folder"), "fields")


def _with_record_number(lines: DataFrame) -> DataFrame:
    """Return each line as a sortable `piece` struct, with its zero-based `record` number within its `file`.

    Each block counts record boundaries for both starting states: outside and inside a quoted field. A summary
    row per block then determines the actual starting state and how many records ended in earlier blocks.
    """
    block_window = Window.partitionBy("file", "block").orderBy("line")
    file_window = Window.partitionBy("file").orderBy("block")

    def sum_preceding(value: Column, window: WindowSpec) -> Column:
        return (
            F.sum(value).over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            )
            - value
        )

    quotes, odd = F.col("quotes"), F.col("odd")
    with_parity = lines.withColumn(
        "odd", (sum_preceding(quotes, block_window) + quotes) % 2
    )
    block_offsets = (
        with_parity.groupBy("file", "block")
        .agg(
            F.sum(quotes).alias("quotes"),
            F.sum(odd).alias("odd"),
            F.sum(1 - odd).alias("even"),
        )
        .withColumn("inside", sum_preceding(quotes, file_window) % 2 == 1)
        .select(
            "file",
            "block",
            "inside",
            sum_preceding(F.expr("IF(inside, odd, even)"), file_window).alias("ended"),
        )
    )
    with_counts = with_parity.withColumns(
        {
            "odd_before": sum_preceding(odd, block_window),
            "even_before": sum_preceding(1 - odd, block_window),
        }
    )
    return with_counts.join(block_offsets, ["file", "block"]).selectExpr(
        "file",
        "ended + IF(inside, odd_before, even_before) AS record",
        "struct(block, line, value) AS piece",
    )


class CsvArchive(CsvExport):
    """An export stored as a table of `(file_id, folder, file_text)`, one row per file."""

    def __init__(self, files: DataFrame):
        self.files = files

    def headers(self) -> DataFrame:
        """Return each folder's column `names`, taken from its first file with a non-empty header."""
        lines = self.files.select(
            "folder", "file_id", extract_header("file_text").alias("line")
        ).filter("line != ''")
        return lines.groupBy("folder").agg(
            split_fields(F.min_by("line", "file_id")).alias("names")
        )

    def all_records(self) -> DataFrame:
        """Return the records from all folders as `(folder, fields)`."""
        lines = self.files.select(
            "folder",
            F.posexplode(split_csv_records("file_text")).alias("number", "line"),
        )
        return compute_once(
            lines.filter("number > 0"), fields=split_fields("line")
        ).select("folder", "fields")

    def header(self, folder: str) -> list[str]:
        header_row = self.headers().filter(F.col("folder") == folder).first()
        return header_row.names if header_row else []

    def records(self, folder: str, header: list[str]) -> DataFrame:
        return self.all_records().filter(F.col("folder") == folder)


def open_export(spark: SparkSession, base_path: str) -> CsvExport:
    """Open an export as an archive table if `base_path` ends in `.parquet`, otherwise as folders of CSV files."""
    if base_path.rstrip("/").endswith(".parquet"):
        return CsvArchive(
            repartition_if_needed(
                spark.read.schema(TABLE_SCHEMAS["csv_files"]).parquet(base_path)
            )
        )
    return CsvFolders(spark, base_path)
