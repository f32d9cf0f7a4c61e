"""Test schema drift detection against a Python traversal of the parsed JSON. The edge-case envelopes are synthetic."""

import json
from collections import defaultdict

import pytest

from lodgebook.plans.loading.drift import run_envelope_schema_drift, detect_schema_drift
from lodgebook.plans.loading.load import run_mapping_rejects
from lodgebook.schemas import GUEST
from lodgebook.sources.deliveries import from_payloads
from tests.support.rows import assert_rows_equal, make_feed_row, make_df, read_rows

JSON_TYPES = {
    type(None): "null",
    bool: "boolean",
    int: "number",
    float: "number",
    str: "string",
    list: "array",
}


def iter_field_types(fields: dict, prefix: str = ""):
    for name, value in fields.items():
        yield prefix + name, JSON_TYPES.get(type(value), "object")
        if isinstance(value, dict):
            yield from iter_field_types(value, f"{prefix}{name}.")


@pytest.mark.parametrize("tables", ["given", "awkward"])
def test_schema_drift_matches_traversal_of_valid_envelopes(
    spark, data_root, awkward_dir, tables
):
    data_dir = awkward_dir if tables == "awkward" else f"{data_root}/sf0.01"
    rejects = run_mapping_rejects(spark, data_dir).collect()
    reject_reasons = {
        (row.collection, row.source_id, row.item_pos): row.reason for row in rejects
    }
    expected = []
    for collection, table in (("client", "guest_feed"), ("room", "room_files")):
        timestamps_by_field, valid_count = defaultdict(list), 0
        for source_id, sent_at, payload in {
            tuple(row.values()) for row in read_rows(data_dir, table)
        }:
            if reject_reasons.get((collection, source_id, 0)) == "unreadable":
                continue
            for item_pos, envelope in enumerate(
                json.loads(payload if collection == "room" else f"[{payload}]")
            ):
                if reject_reasons.get((collection, source_id, item_pos)) != "unsound":
                    valid_count += 1
                    for field in set(iter_field_types(envelope["body"])):
                        timestamps_by_field[field].append(sent_at)
        expected += [
            (
                collection,
                *field,
                len(timestamps),
                len(timestamps) / valid_count,
                min(timestamps),
                max(timestamps),
            )
            for field, timestamps in timestamps_by_field.items()
        ]
    assert_rows_equal(
        run_envelope_schema_drift(spark, data_dir).drop("declared"), expected
    )


def test_schema_drift_handles_duplicate_dotted_and_escaped_field_names(spark):
    body = r"""{"a": {"lost": 1}, "a": {"b": {"c": -1.5e3}}, "a.b": {"c": 7}, "\u0443слуга": "{\"x\": 1}",
                "v2 \":": [{"inside": true}], "карточка_регистрации": {"Пол": null, "пол": false}}"""
    rows = [make_feed_row(1, f'{{"index": "k", "id": 1, "body": {body}}}')] * 2
    rows += [
        make_feed_row(2, {"index": "k", "id": 1, "body": {}}),
        make_feed_row(3, {"index": "k", "id": 1, "body": "{}"}),
    ]
    actual = detect_schema_drift(
        from_payloads(make_df(spark, "guest_feed", rows)), GUEST
    ).collect()
    assert {(row.envelopes, row.share) for row in actual} == {(1, 0.5)}
    assert sorted(row[1:4] for row in actual) == [
        ("a", "object", False),
        ("a.b", "object", False),
        ("a.b.c", "number", False),
        ('v2 ":', "array", False),
        ("карточка_регистрации", "object", True),
        ("карточка_регистрации.Пол", "null", True),
        ("карточка_регистрации.пол", "boolean", False),
        ("услуга", "string", True),
    ]
