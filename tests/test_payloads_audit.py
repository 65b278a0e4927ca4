"""Landed responses and offset audits on built rows, including broken ones."""

from __future__ import annotations

import datetime as dt
import json

from returnlens import schemas
from returnlens.plans.ingest import (
    latest_payload_prices,
    quote_messages_from_payloads,
    series_history,
    series_messages_from_payloads,
)
from returnlens.plans.quality import payload_check

T0 = dt.datetime(2024, 2, 9, 12, 0)


def payloads(spark, bodies):
    rows = [(i + 1, url, T0 + dt.timedelta(minutes=i), body) for i, (url, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.PAYLOADS)


# Made-up API responses: good, broken and oddly shaped.
QUOTE_BODIES = [
    ("q", json.dumps({"titulos": [
        {"simbolo": "AAA", "fecha": "2024-02-09T17:00:02.157", "ultimoPrecio": 125.0, "descripcion": "Alfa"},
        {"simbolo": "BBB", "fecha": "2024-02-09T23:30:00-03:00", "ultimoPrecio": "7", "descripcion": None},
        {"simbolo": "AAA", "fecha": "0001-01-01T00:00:00", "ultimoPrecio": 126, "descripcion": "Alfa"},
    ]})),
    ("q", "Error: 401 Unauthorized"),
    ("q", '{"titulos": [{"simbolo": "CCC"'),
    ("q", "   "),
    ("q", None),
    ("q", json.dumps({"titulos": "none"})),
    ("q", json.dumps([1, 2])),
    ("q", json.dumps({"titulos": [{"simbolo": "BBB", "fecha": "x", "ultimoPrecio": 8.5, "descripcion": "Beta"}]})),
]


def test_quote_payloads(spark):
    df = payloads(spark, QUOTE_BODIES)
    rows = sorted(quote_messages_from_payloads(df).collect(), key=lambda r: (r["fetch_id"], r["pos"]))
    got = [(r["fetch_id"], r["pos"], r["name"], r["date"], r["value"], r["description"]) for r in rows]
    assert got == [
        (1, 0, "AAA", dt.date(2024, 2, 9), 125.0, "Alfa"),
        (1, 1, "BBB", dt.date(2024, 2, 9), None, None),
        (1, 2, "AAA", dt.date(1, 1, 1), 126.0, "Alfa"),
        (8, 0, "BBB", None, 8.5, "Beta"),
    ]
    reasons = {r["fetch_id"]: r["reason"] for r in payload_check(df, "quotes").collect()}
    assert reasons == {1: None, 2: "not_json", 3: "not_json", 4: "empty", 5: "empty", 6: "wrong_shape", 7: "wrong_shape", 8: None}
    latest = {r["name"]: (r["fetch_id"], r["value"], r["trade_date"]) for r in latest_payload_prices(df).collect()}
    assert latest == {"AAA": (1, 126.0, dt.date(1, 1, 1)), "BBB": (8, 8.5, None)}


def test_series_payloads(spark):
    long_series = [{"d": f"2024-01-{d:02d}", "v": d} for d in range(1, 32)] + [{"d": "2024-02-01", "v": None}]
    bodies = [
        ("https://api.example/v1/usd", json.dumps(long_series)),
        ("https://api.example/v1/usd/", json.dumps([{"d": "2024-01-31", "v": 99}, {"d": "bad", "v": 1}])),
        ("https://api.example/v1/usd?formato=json", json.dumps([{"d": "2024-01-31", "v": "100"}])),
        ("https://api.example/v1/tasa", json.dumps({"error": "rate limited"})),
        ("https://api.example/v1/tasa", "[{\"d\": \"2024-01-02\""),
        ("https://api.example/v1/tasa", ""),
    ]
    df = payloads(spark, bodies)
    tail = series_messages_from_payloads(df).collect()
    usd = sorted((r["pos"], r["value"]) for r in tail if r["fetch_id"] == 1)
    assert len(usd) == 30 and usd[0] == (2, 3.0) and usd[-1] == (31, None)
    assert {r["name"] for r in tail} == {"usd", "", "usd?formato=json"}
    history = {(r["name"], r["date"]): (r["value"], r["fetch_id"], r["fetches"]) for r in series_history(df).collect()}
    # The newest fetch with a number wins; a quoted number does not count.
    assert history[("usd", dt.date(2024, 1, 31))] == (99.0, 2, 3)
    assert history[("usd", dt.date(2024, 2, 1))] == (None, None, 1)
    assert all(name == "usd" for name, _ in history)
    reasons = {r["fetch_id"]: r["reason"] for r in payload_check(df, "series").collect()}
    assert reasons == {1: None, 2: None, 3: None, 4: "wrong_shape", 5: "not_json", 6: "empty"}


def test_offset_audit_counts_conflicts(spark, monkeypatch):
    from returnlens.plans import quality

    ts = dt.datetime(2024, 2, 9, 12, 0)
    rows = [
        (b"k", b'{"a": 1}', "empresas", 0, 10, ts, 1),
        (b"k", b'{"a": 1}', "empresas", 0, 10, ts, 1),  # identical re-landed copy
        (b"k", b'{"a": 2}', "empresas", 0, 11, ts, 1),
        (b"k", b'{"a": 3}', "empresas", 0, 11, ts, 1),  # same offset, different value
        (b"k", b'{"a": 4}', "empresas", 0, 14, ts, 1),
        (b"k", b'{"a": 5}', "empresas", 1, 3, ts, 1),
    ]
    envelope = spark.createDataFrame(rows, schemas.ENVELOPE)
    monkeypatch.setattr(quality, "both_topics", lambda spark, tables_dir: envelope)
    got = {r["partition"]: r for r in quality.topic_offset_audit(spark, "unused").collect()}
    p0 = got[0]
    assert (p0["rows"], p0["records"], p0["min_offset"], p0["max_offset"]) == (5, 3, 10, 14)
    assert (p0["missing_offsets"], p0["relanded"], p0["conflicting"]) == (2, 2, 1)
    assert (got[1]["rows"], got[1]["conflicting"], got[1]["missing_offsets"]) == (1, 0, 0)
