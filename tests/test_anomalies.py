"""Splits and wrong prices planted in small histories."""

from __future__ import annotations

import datetime as dt

import pytest

from returnlens.plans.anomalies import recognized_splits, returns_without_splits, wrong_closes

START = dt.date(2024, 1, 1)
SCHEMA = "name string, date date, close double"


def history(name, prices):
    return [(name, START + dt.timedelta(days=i), float(p)) for i, p in enumerate(prices)]


# Made-up prices: a share that splits 1 to 10, one merged 4 to 1, and others that only look so.
SPLIT = [100.0, 102, 99, 101, 103, 10.2, 10, 10.1, 9.9, 10.3]
MERGED = [5.0, 5.1, 5, 4.9, 20, 20.4, 19.8, 20.1]
SLIPPED = [50.0, 51, 50, 500, 49, 50, 52, 51]
CRASH = [80.0, 81, 80, 60, 45, 38, 39, 40, 38]
UNCONFIRMED = [30.0, 30, 31, 30, 15, 15]
ZERO = [8.0, 8, 0, 8, 8.1]


@pytest.fixture(scope="module")
def closes(spark):
    shares = {"SPLT": SPLIT, "MRGD": MERGED, "SLIP": SLIPPED, "CRSH": CRASH, "NEW": UNCONFIRMED, "ZERO": ZERO, "ONE": [3.0]}
    return spark.createDataFrame([r for n, p in shares.items() for r in history(n, p)], SCHEMA)


def test_only_splits_are_recognized(closes):
    found = {(r["name"], (r["date"] - START).days, r["factor"]) for r in recognized_splits(closes).collect()}
    assert found == {("SPLT", 5, 10.0), ("MRGD", 4, 0.25)}


def test_only_wrong_closes_are_suspect(closes):
    found = {(r["name"], (r["date"] - START).days) for r in wrong_closes(closes).collect()}
    assert found == {("SLIP", 3), ("ZERO", 2)}
    scaled = closes.selectExpr("name", "date", "close * 1024 AS close")
    assert {(r["name"], (r["date"] - START).days) for r in wrong_closes(scaled).collect()} == found
    assert wrong_closes(closes.limit(0)).count() == 0


def test_returns_without_splits(spark, closes):
    quotes = closes.selectExpr(
        "name", "date", "close AS value", "timestamp(date) AS timestamp", "0 AS partition", "unix_date(date) AS offset"
    )
    rows = [("Split", "SPLT", "2024-01-01", 100.0), ("After", "SPLT", "2024-01-06", 10.2), ("Merged", "MRGD", "2024-01-02", 5.1)]
    rows += [("Gone", "NONE", "2024-01-01", 7.0), ("Unnamed", None, None, None)]
    baseline = spark.createDataFrame(rows, "description string, name string, max_date string, last_value double")
    found = {r["description"]: r for r in returns_without_splits(quotes, baseline).collect()}
    assert len(found) == len(rows)
    assert found["Split"]["return_pct"] == pytest.approx(3) and found["Split"]["quoted_return_pct"] == pytest.approx(-89.7)
    assert found["After"]["splits"] == 0 and found["After"]["return_pct"] == pytest.approx(100 * (10.3 / 10.2 - 1))
    assert found["Merged"]["return_pct"] == pytest.approx(100 * (20.1 / 4 / 5.1 - 1))
    assert found["Gone"]["return_pct"] is found["Unnamed"]["return_pct"] is None
