"""Calendar carry-forward and as-of lookups on built series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from returnlens.operators.calendar import as_date, asof_values, carry_forward

D = dt.date


def test_monthly_level_carried_through_next_month(spark):
    points = spark.createDataFrame(
        [("cpi", D(2023, 11, 30), 12.8), ("cpi", D(2023, 12, 31), 25.5), ("usd", D(2024, 1, 2), 808.0),
         ("usd", D(2024, 1, 5), 812.0)],
        "name string, date date, close double",
    )
    entities = spark.createDataFrame([("cpi",), ("usd",), ("none",)], "name string")
    filled = carry_forward(entities, points, "name", "close", start=as_date("2024-01-01"), end=as_date("2024-01-06"))
    got = {(r["name"], r["day"]): (r["close"], r["value_date"]) for r in filled.collect()}
    assert len(got) == 18
    # A point before the calendar's start still counts.
    assert got[("cpi", D(2024, 1, 1))] == (25.5, D(2023, 12, 31))
    assert got[("cpi", D(2024, 1, 6))] == (25.5, D(2023, 12, 31))
    assert got[("usd", D(2024, 1, 1))] == (None, None)
    assert got[("usd", D(2024, 1, 4))] == (808.0, D(2024, 1, 2))
    assert got[("usd", D(2024, 1, 6))] == (812.0, D(2024, 1, 5))
    assert got[("none", D(2024, 1, 3))] == (None, None)


def test_empty_calendar_when_end_before_start(spark):
    points = spark.createDataFrame([("usd", D(2024, 1, 2), 1.0)], "name string, date date, close double")
    entities = spark.createDataFrame([("usd",)], "name string")
    filled = carry_forward(entities, points, "name", "close", start=as_date("2024-02-01"), end=as_date("2024-01-01"))
    assert filled.count() == 0


def test_asof_values(spark):
    points = spark.createDataFrame(
        [("usd", D(2024, 1, 2), 800.0), ("usd", D(2024, 1, 9), 820.0)], "series string, date date, level double"
    )
    lookups = spark.createDataFrame(
        [("usd", D(2024, 1, 1), 1), ("usd", D(2024, 1, 2), 2), ("usd", D(2024, 1, 8), 3), ("usd", None, 4),
         ("usd", D(2025, 1, 1), 5)],
        "series string, date date, row int",
    )
    got = {r["row"]: (r["level"], r["level_date"]) for r in asof_values(lookups, points, "series", "level").collect()}
    assert got == {
        1: (None, None),
        2: (800.0, D(2024, 1, 2)),
        3: (800.0, D(2024, 1, 2)),
        4: (None, None),
        5: (820.0, D(2024, 1, 9)),
    }
    assert asof_values(lookups, points, "series", "level").where(F.col("row").isNull()).count() == 0
