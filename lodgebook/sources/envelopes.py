"""Parse, validate and write document envelopes: `{"index": document key, "doc_type": ..., "id": ..., "body": {...}}`.

An envelope is *structurally valid* if it has a non-empty string `index`, a bigint `id` and an object `body`;
otherwise it is rejected as 'unsound'. It is *valid* if, in addition, no declared body field is malformed.
Missing and null fields are parsed as null. Undeclared fields, including `body.id`, are ignored.
"""

from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgebook import filesystem
from lodgebook.functions.json_text import (
    STRICT_JSON_OPTIONS,
    to_source_format,
    coerce,
    preserve_number_precision,
    is_json_string,
    mask_json_values,
    truncate_to_integer,
    build_lenient_schema,
)
from lodgebook.operators.columns import compute_once
from lodgebook.operators.ranking import last_per_key
from lodgebook.schemas import DocumentType, Field

SENDER_ORDER = ["source_id", "item_pos"]
REJECTS_SCHEMA = "collection string, source_id bigint, item_pos int, doc_key string, reason string, raw string"


def parse_envelopes(deliveries_df: DataFrame, doc_type: DocumentType) -> DataFrame:
    """Validate each delivery and parse it into typed columns. Supports batch and streaming input.

    Adds `doc_key`, the document type's columns and `reason`. `reason` is null for a valid envelope; otherwise it
    is 'unreadable', 'unsound' or the column name of the first malformed field. Only rejected rows retain `raw`.
    """
    json_text = preserve_number_precision(F.col("raw"))
    index = F.col("envelope.index")
    body = F.col("envelope.body")
    schema = f"index variant, id string, body {build_lenient_schema(doc_type.fields)}"
    flagged_df = compute_once(deliveries_df, is_readable=F.col("readable"))
    parsed_df = compute_once(
        flagged_df,
        envelope=F.when(
            F.col("is_readable"), F.from_json(json_text, schema, STRICT_JSON_OPTIONS)
        ),
    )

    def coerce_fields(fields: Iterable[Field]) -> dict[str, Column]:
        return {
            field.column: coerce(body[field.name], field, _raw_field_text(field))
            for field in fields
        }

    # Cast in two steps, because the code generated for all fields at once is too large for the JVM to compile.
    partially_typed_df = compute_once(
        parsed_df,
        doc_key=_document_key(index),
        **{doc_type.id_column: truncate_to_integer(F.col("envelope.id"), "bigint")},
        **coerce_fields(field for field in doc_type.fields if field.members),
    )
    typed_df = compute_once(
        partially_typed_df,
        **coerce_fields(field for field in doc_type.fields if not field.members),
    )
    has_invalid_structure = F.expr(
        f"doc_key IS NULL OR {doc_type.id_column} IS NULL OR envelope.body IS NULL"
    )
    reason = F.when(~F.col("is_readable"), "unreadable").when(
        has_invalid_structure, "unsound"
    )
    for column, is_malformed in _build_cast_checks(doc_type.fields):
        reason = reason.when(is_malformed, column)
    return typed_df.withColumn("reason", reason).selectExpr(
        *SENDER_ORDER,
        "sent_at",
        "doc_key",
        *doc_type.columns,
        "reason",
        "IF(reason IS NULL, NULL, raw) AS raw",
    )


def extract_body_shapes(deliveries_df: DataFrame) -> DataFrame:
    """Return the ordering columns, `sent_at` and masked `body` of each structurally valid envelope.

    Bodies are masked with `mask_json_values`. Envelopes with malformed body fields are included.
    """
    header = F.from_json(
        preserve_number_precision(F.col("raw")),
        "index variant, id string",
        STRICT_JSON_OPTIONS,
    )
    masked_body = F.from_json(
        mask_json_values(F.col("raw")), "body string", STRICT_JSON_OPTIONS
    ).body
    parsed_df = compute_once(
        deliveries_df.filter("readable"), head=header, body=masked_body
    )
    has_ids = (
        _document_key(F.col("head.index")).isNotNull()
        & truncate_to_integer(F.col("head.id"), "bigint").isNotNull()
    )
    return parsed_df.filter(has_ids & F.col("body").startswith("{")).select(
        *SENDER_ORDER, "sent_at", "body"
    )


def _document_key(index: Column) -> Column:
    return F.when(
        is_json_string(index) & (index.cast("string") != ""), index.cast("string")
    )


def _build_cast_checks(
    fields: tuple[Field, ...],
    source_path: str = "envelope.body",
    target_prefix: str = "",
) -> Iterator[tuple]:
    """Yield `(column name, condition)` pairs, in schema order, that detect values that are present but failed to cast."""
    for field in fields:
        source_column = f"{source_path}.`{field.name}`"
        target_column = f"{target_prefix}{field.column}"
        if field.members:
            # A non-object value parses as null where a struct is expected.
            yield field.column, F.col(source_column).isNull() & _raw_field_text(
                field
            ).isNotNull()
            yield from _build_cast_checks(
                field.members, source_column, f"{target_column}."
            )
        elif field.type != "string":
            yield field.column, F.expr(
                f"{target_column} IS NULL AND string({source_column}) IS NOT NULL"
            )


def _raw_field_text(field: Field) -> Column:
    """Extract a body field as raw text. This re-parses the envelope, so use it only for rare cases."""
    return F.from_json(
        preserve_number_precision(F.col("raw")),
        f"body struct<`{field.name}` string>",
        STRICT_JSON_OPTIONS,
    ).body[field.name]


def filter_valid_envelopes(envelopes_df: DataFrame) -> DataFrame:
    """Return the parsed envelopes that passed validation."""
    return envelopes_df.filter("reason IS NULL").drop("reason", "raw")


def get_latest_documents(envelopes_df: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the latest valid envelope for each document key, with optional aggregates over all its valid envelopes."""
    return last_per_key(
        filter_valid_envelopes(envelopes_df), ["doc_key"], SENDER_ORDER, **aggregates
    )


def get_rejected_envelopes(
    envelopes_df: DataFrame, doc_type: DocumentType
) -> DataFrame:
    """Return rejected envelopes as quarantine table rows, deduplicating redelivered payloads."""
    rejected_df = envelopes_df.filter("reason IS NOT NULL")
    return rejected_df.select(
        F.lit(doc_type.name).alias("collection"),
        *SENDER_ORDER,
        "doc_key",
        "reason",
        "raw",
    ).distinct()


def write_envelopes(
    documents_df: DataFrame, doc_type: DocumentType, path: str
) -> DataFrame:
    """Overwrite `path` with envelopes as UTF-8 JSON Lines, and return a DataFrame that reads them back."""
    body_columns = [
        to_source_format(F.col(field.column), field).alias(field.name)
        for field in doc_type.fields
    ]
    envelopes_df = documents_df.select(
        F.col("doc_key").alias("index"),
        F.lit(doc_type.name).alias("doc_type"),
        F.col(doc_type.id_column).alias("id"),
        F.struct(*body_columns).alias("body"),
    )
    spark = documents_df.sparkSession
    envelopes_df.write.json(
        filesystem.validate_output_path(spark, path),
        mode="overwrite",
        ignoreNullFields=False,
    )
    return spark.read.schema(envelopes_df.schema).json(path, mode="FAILFAST")
