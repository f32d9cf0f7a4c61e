"""Schema drift detection: profile the fields of incoming documents, including undeclared ones."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgebook.functions.json_text import STRICT_JSON_OPTIONS
from lodgebook.operators.columns import union_by_name
from lodgebook.operators.ranking import last_per_key
from lodgebook.schemas import GUEST, ROOM, DocumentType, Field
from lodgebook.scratch import materialize
from lodgebook.session import run_together
from lodgebook.sources.deliveries import read_guest_deliveries, read_room_deliveries
from lodgebook.sources.envelopes import extract_body_shapes

_JSON_TYPE_EXPR = """CASE left(value, 1) WHEN '' THEN 'string' WHEN '0' THEN 'number' WHEN '[' THEN 'array'
                WHEN '{' THEN 'object' ELSE IF(value IS NULL, 'null', 'boolean') END AS json_type"""


def detect_schema_drift(deliveries: DataFrame, doc_type: DocumentType) -> DataFrame:
    """Profile each `path` and `json_type` in the bodies of well-formed envelopes.

    Reports whether the path is declared, its frequency, and when it was first and last seen. Paths descend into
    objects but not arrays. A duplicate JSON key keeps its last value, and duplicate payloads count once.
    Envelopes are pre-aggregated by shape, so only the few distinct shapes need to be traversed.
    """
    seen_aggs = F.min("sent_at").alias("first_seen"), F.max("sent_at").alias(
        "last_seen"
    )
    shape_counts = (
        extract_body_shapes(deliveries)
        .distinct()
        .groupBy("body")
        .agg(F.count("*").alias("envelopes"), *seen_aggs)
    )
    shapes = materialize(shape_counts.withColumn("shape", F.sha2("body", 256)))

    grouped_paths = (
        _extract_json_paths(shapes).join(shapes, "shape").groupBy("path", "json_type")
    )
    return grouped_paths.agg(
        F.col("path").isin(list(_declared_paths(doc_type.fields))).alias("declared"),
        F.sum("envelopes").alias("envelopes"),
        (F.sum("envelopes") / (shapes.agg(F.sum("envelopes")).first()[0] or 1)).alias(
            "share"
        ),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ).select(F.lit(doc_type.name).alias("collection"), "*")


def _extract_json_paths(shapes: DataFrame) -> DataFrame:
    """Return the distinct `(shape, path, json_type)` rows, expanding one nesting level per iteration."""
    objects = shapes.selectExpr(
        "shape", "CAST(array() AS array<string>) AS names", "body AS value"
    )
    levels = []
    while not levels or not objects.isEmpty():
        entries = F.posexplode(
            F.from_json("value", "map<string, string>", STRICT_JSON_OPTIONS)
        )
        members = objects.select("shape", "names", entries).withColumn(
            "names", F.expr("array_append(names, key)")
        )
        levels.append(
            materialize(
                last_per_key(members, ["shape", "names"], ["pos"]).selectExpr(
                    "*", _JSON_TYPE_EXPR
                )
            )
        )
        objects = levels[-1].filter("json_type = 'object'")
    return (
        union_by_name(*levels)
        .selectExpr("shape", "array_join(names, '.') AS path", "json_type")
        .distinct()
    )


def _declared_paths(fields: tuple[Field, ...]) -> Iterator[str]:
    for field in fields:
        yield field.name
        yield from (f"{field.name}.{path}" for path in _declared_paths(field.members))


def run_envelope_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types observed in incoming guest and room documents, and when each appeared."""
    guests = read_guest_deliveries(spark, data_dir)
    rooms = read_room_deliveries(spark, data_dir)
    return union_by_name(
        *run_together(
            spark,
            lambda: detect_schema_drift(guests, GUEST),
            lambda: detect_schema_drift(rooms, ROOM),
        )
    )
