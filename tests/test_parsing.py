"""Strict parsing of topic messages and the record checks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from returnlens import schemas
from returnlens.operators.quality import classify_records
from returnlens.sources.topics import parse_records

# Made-up messages covering the shapes a topic can carry.
MESSAGES = [
    (b'{"name": "AAA", "date": "2024-02-09", "value": 125.0, "description": "Alfa S.A."}', "ok"),
    (b'{"name": "AAA", "date": "2024-02-09", "value": "125.0", "description": "Alfa S.A."}', "bad_type"),
    (b'{"name": 12, "date": "2024-02-09", "value": 3}', "bad_type"),
    (b'{"name": "AAA", "date": "2024-02-30", "value": 1}', "bad_date"),
    (b'{"name": "AAA", "date": "2024-2-9", "value": 1}', "bad_date"),
    (b'{"name": "AAA", "date": "2024-02-09T10:00", "value": 1}', "bad_date"),
    (b'{"name": "AAA", "date": "2024-02-09", "value": null}', "missing_field"),
    (b'{"name": "AAA", "value": 1}', "missing_field"),
    (b"{}", "missing_field"),
    (b'{"name": "AAA"} trailing', "not_json"),
    (b'{"name": "AAA", "value": NaN}', "not_json"),
    (b'{"key": "a', "not_json"),
    (b"Error: 503 Service Unavailable", "not_json"),
    (b"\xff\xfe not utf-8", "not_json"),
    (b"[1, 2]", "not_object"),
    (b'"just text"', "not_object"),
    (None, "null_value"),
    (b'{"name": "AAA", "date": "2024-02-09", "value": 7, "description": null}', "ok"),
]


@pytest.fixture
def envelope(spark):
    rows = [
        (b"k", value, "empresas", 0, offset, dt.datetime(2024, 2, 9, 12, 0, offset), 1)
        for offset, (value, _) in enumerate(MESSAGES)
    ]
    return spark.createDataFrame(rows, schemas.ENVELOPE)


def test_reasons(envelope):
    got = {r["offset"]: r["reason"] for r in classify_records(envelope).collect()}
    want = {i: (None if reason == "ok" else reason) for i, (_, reason) in enumerate(MESSAGES)}
    assert got == want


def test_malformed_flags(envelope):
    got = {r["offset"]: r["malformed"] for r in classify_records(envelope).collect()}
    for offset, (_, reason) in enumerate(MESSAGES):
        assert got[offset] == (reason in ("not_json", "not_object", "bad_type"))


def test_fields_are_typed_strictly(envelope):
    rows = {r["offset"]: r for r in parse_records(envelope).collect()}
    assert rows[0]["value"] == 125.0 and rows[0]["date"] == dt.date(2024, 2, 9)
    assert rows[0]["description"] == "Alfa S.A."
    # A quoted price is not a number; the other fields survive.
    assert rows[1]["value"] is None and rows[1]["name"] == "AAA"
    # A numeric ticker is not a string.
    assert rows[2]["name"] is None and rows[2]["value"] == 3.0
    assert rows[3]["date"] is None and rows[4]["date"] is None and rows[5]["date"] is None
    for offset in (9, 10, 11, 12, 13, 14, 15, 16):
        assert (rows[offset]["name"], rows[offset]["value"]) == (None, None)


def test_filters_on_parsed_fields_do_not_inline_the_parse(envelope):
    plan = parse_records(envelope).where(F.col("name").isNotNull())._jdf.queryExecution().optimizedPlan().toString()
    filter_line = [line for line in plan.splitlines() if "Filter" in line][0]
    assert "parse" not in filter_line.lower()
