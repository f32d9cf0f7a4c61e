"""Readers that split incoming JSON into one raw string per envelope.

Every source produces a *deliveries* DataFrame with these columns:

    source_id, item_pos   ordering columns that reflect the send order
    sent_at               when the payload or file was sent
    raw                   the envelope's JSON text, or the entire input if it cannot be parsed
    readable              whether the payload parsed as a JSON object, or the file as a JSON array
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgebook.functions.json_text import (
    parse_json_array,
    is_json_object,
    is_json_string,
)
from lodgebook.operators.columns import repartition_for_parallelism, compute_once
from lodgebook.operators.joins import join_lookup
from lodgebook.operators.running import with_row_number
from lodgebook.sources.tables import read_repartitioned, repartition_if_needed

# The sort key of a JSON Lines split packs the file ID into the high bits and the byte offset into this many low bits.
_OFFSET_BITS = 40


def from_payloads(feed_df: DataFrame) -> DataFrame:
    """Convert a `(seq, sent_at, payload)` feed with one envelope per row into deliveries."""
    return feed_df.select(
        F.col("seq").alias("source_id"),
        F.lit(0).alias("item_pos"),
        "sent_at",
        F.col("payload").alias("raw"),
        is_json_object(F.col("payload")).alias("readable"),
    )


def from_array_files(files_df: DataFrame) -> DataFrame:
    """Explode `(file_id, sent_at, file_text)` rows, each containing a JSON array of envelopes, into deliveries."""
    file_text = F.col("file_text")
    parsed_df = compute_once(
        files_df,
        items=parse_json_array(file_text),
        values=F.try_parse_json(file_text).try_cast("array<variant>"),
    )

    def restore_string_quotes(item: Column, position: Column) -> Column:
        """Re-quote string elements so that a string containing envelope JSON is not mistaken for an envelope."""
        value = F.get("values", position)
        return F.when(is_json_string(value), F.to_json(value)).otherwise(item)

    # Compute `readable` before exploding, because any column needed afterwards is copied into every output row.
    raw_items = F.coalesce(
        F.transform("items", restore_string_quotes), F.array(file_text)
    )
    items_df = compute_once(
        parsed_df, texts=raw_items, readable=F.col("items").isNotNull()
    )
    return items_df.selectExpr(
        "file_id AS source_id",
        "sent_at",
        "posexplode(texts) AS (item_pos, raw)",
        "readable",
    )


def read_guest_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read deliveries from the `guest_feed` table in `data_dir`."""
    return from_payloads(read_repartitioned(spark, data_dir, "guest_feed"))


def read_room_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read deliveries from the `room_files` table in `data_dir`."""
    return from_array_files(read_repartitioned(spark, data_dir, "room_files"))


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Read deliveries from a path in any supported format.

    A path ending in `.parquet` is read as a table of payloads or array files. Any other path is read as
    a UTF-8 file, or a directory of such files, each containing a JSON array or JSON Lines. Files are
    ordered by name. A JSON array must be parsed by a single task before its envelopes can be
    repartitioned, so prefer JSON Lines for large files.
    """
    if path.rstrip("/").endswith(".parquet"):
        source_df = repartition_if_needed(spark.read.parquet(path))
        return (
            from_payloads(source_df)
            if "payload" in source_df.columns
            else from_array_files(source_df)
        )

    lines_df = _read_text(spark, path, whole_files=False).withColumn(
        "readable", is_json_object(F.col("value"))
    )
    files_df = with_row_number(_detect_file_formats(lines_df), ["file_path"], "file_id")
    deliveries_df = join_lookup(
        lines_df,
        files_df.filter("NOT is_array").select("file_path", "file_id"),
        "file_path",
    ).select(
        (F.shiftleft("file_id", _OFFSET_BITS) + F.col("file_block_start")).alias(
            "source_id"
        ),
        F.col("line_in_task").alias("item_pos"),
        "sent_at",
        F.col("value").alias("raw"),
        "readable",
    )
    array_files_df = files_df.filter("is_array")
    if max_file_size := array_files_df.agg(F.max("file_size")).first()[0]:
        file_texts_df = _read_text(
            spark, path, whole_files=True, max_size=max_file_size
        ).withColumnRenamed("value", "file_text")
        elements_df = from_array_files(
            join_lookup(
                file_texts_df,
                array_files_df.select("file_path", "file_id"),
                "file_path",
            )
        )
        deliveries_df = deliveries_df.unionByName(
            repartition_for_parallelism(elements_df, "source_id", "item_pos")
        )
    return deliveries_df


def _detect_file_formats(lines_df: DataFrame) -> DataFrame:
    """Flag each file as `is_array` if it starts with `[` and fewer than half of its lines are JSON objects.

    Every well-formed array qualifies, because its objects are separated by commas. A JSON Lines file is only
    misclassified if most of its lines, including the first, are malformed.
    """
    starts_with_bracket = F.min_by(
        F.col("value").rlike(r"^\s*\["), F.struct("file_block_start", "line_in_task")
    )
    is_array = starts_with_bracket & (2 * F.count_if("readable") < F.count("*"))
    return lines_df.groupBy("file_path", "file_size").agg(is_array.alias("is_array"))


def _read_text(
    spark: SparkSession, path: str, whole_files: bool, max_size: int = 2**63 - 1
) -> DataFrame:
    """Read non-blank lines or whole files from `path`. Files larger than `max_size` bytes are not opened."""
    text_df = spark.read.text(path, wholetext=whole_files).filter(
        F.col("_metadata.file_size") <= max_size
    )
    return text_df.selectExpr(
        "value",
        "_metadata.file_path",
        "_metadata.file_size",
        "_metadata.file_block_start",
        "convert_timezone('UTC', _metadata.file_modification_time) AS sent_at",
        "int(monotonically_increasing_id() & 2147483647) AS line_in_task",
    ).filter("trim(value) != ''")
