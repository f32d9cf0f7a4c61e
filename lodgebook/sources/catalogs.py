"""Room catalogs: files that each contain one JSON object mapping category to description."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgebook.functions.json_text import (
    STRICT_JSON_OPTIONS,
    is_json_object,
    is_json_string,
)
from lodgebook.operators.columns import compute_once
from lodgebook.operators.running import with_row_number


def read_catalog_files(spark: SparkSession, path: str) -> DataFrame:
    """Read whole UTF-8 files as `(catalog_id, file_text)`, numbered from 1 in file path order."""
    files = spark.read.text(path, wholetext=True).selectExpr(
        "_metadata.file_path", "value AS file_text"
    )
    return with_row_number(files, ["file_path"], "catalog_id", start=1).select(
        "catalog_id", "file_text"
    )


def parse_catalog_entries(catalogs: DataFrame) -> DataFrame:
    """Parse each file that is a valid JSON object into one row per category, with its position `pos` in the file.

    A duplicate category keeps its first position and its last description. A non-string description
    is returned as JSON text, with `is_text` set to false.
    """
    text = F.col("file_text")
    parsed = compute_once(
        catalogs.filter(is_json_object(text)),
        members=F.from_json(text, "map<string, variant>", STRICT_JSON_OPTIONS),
    )
    # The parsed map preserves the file's key order and duplicate keys.
    entries = parsed.selectExpr(
        "catalog_id",
        """posexplode(transform(array_distinct(map_keys(members)), category -> struct(
               category, element_at(filter(map_entries(members), member -> member.key = category), -1).value
           ))) AS (pos, entry)""",
    )
    value = F.col("entry.value")
    return entries.select(
        "catalog_id",
        "pos",
        "entry.category",
        value.cast("string").alias("description"),
        is_json_string(value).alias("is_text"),
    )
