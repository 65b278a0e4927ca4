"""Latest-value snapshots, top-k picks and report edge cases on built rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from returnlens import schemas
from returnlens.operators.latest import last_non_null, last_values, latest_by_issuer, latest_by_series, latest_by_ticker
from returnlens.operators.ranking import top_k
from returnlens.plans.equity import baseline_snapshot, equity_report, portfolio_summary
from returnlens.plans.indicator import indicator_report, series_summary

RECORD = "topic string, partition int, offset long, timestamp timestamp, name string, description string, date date, value double"


def records(spark, rows):
    """rows: (offset, name, description, date, value), arriving in offset order."""
    base = dt.datetime(2024, 1, 10, 12, 0, 0)
    data = [("empresas", 0, o, base + dt.timedelta(seconds=o), n, d, day, v) for o, n, d, day, v in rows]
    return spark.createDataFrame(data, RECORD)


def test_last_arrival_not_newest_date(spark):
    # (seq, date, value): (1, Jan 2, 10), (2, Jan 1, 7), (3, Jan 3, NULL)
    df = records(
        spark,
        [(1, "A", "Alfa", dt.date(2024, 1, 2), 10.0), (2, "A", "Alfa", dt.date(2024, 1, 1), 7.0),
         (3, "A", "Alfa", dt.date(2024, 1, 3), None)],
    )
    row = latest_by_series(df).first()
    assert row["max_date"] == dt.date(2024, 1, 3) and row["last_value"] == 7.0


def test_shared_description_merges_and_rename_splits(spark):
    df = records(
        spark,
        [(1, "A", "Alfa", dt.date(2024, 1, 2), 10.0), (2, "B", "Alfa", dt.date(2024, 1, 2), 20.0),
         (3, "C", "Old", dt.date(2024, 1, 2), 5.0), (4, "C", "New", dt.date(2024, 1, 3), 6.0)],
    )
    issuers = {r["description"]: r["name"] for r in latest_by_issuer(df).collect()}
    assert issuers == {"Alfa": "B", "Old": "C", "New": "C"}
    tickers = {r["name"]: (r["description"], r["descriptions"]) for r in latest_by_ticker(df).collect()}
    assert tickers == {"A": ("Alfa", 1), "B": ("Alfa", 1), "C": ("New", 2)}
    baseline = spark.createDataFrame([("Old", "2024-01-01", 4.0, "C")], schemas.EQUITY_BASELINE)
    report = equity_report(latest_by_issuer(df), baseline).collect()
    # The renamed issuer's ticker is the last ticker of both descriptions: two rows.
    assert len(report) == 2


def test_top_k_ties_by_name(spark):
    rows = [(i, f"T{i:02d}", f"D{i:02d}", dt.date(2024, 1, 2), 100.0) for i in range(11, 0, -1)]
    picked = baseline_snapshot(records(spark, rows), k=10).collect()
    assert [r["name"] for r in picked] == [f"T{i:02d}" for i in range(1, 11)]


def test_top_k_nulls_last(spark):
    rows = [(1, "A", "a", dt.date(2024, 1, 2), None), (2, "B", "b", dt.date(2024, 1, 2), 1.0)]
    snap = latest_by_issuer(records(spark, rows))
    assert [r["name"] for r in top_k(snap, 2).collect()] == ["B", "A"]


def test_zero_baseline_and_empty_join(spark):
    df = records(spark, [(1, "A", "Alfa", dt.date(2024, 1, 2), 10.0)])
    zero = spark.createDataFrame([("Alfa", "2024-01-01", 0.0, "A")], schemas.EQUITY_BASELINE)
    row = equity_report(latest_by_issuer(df), zero).first()
    assert row["return_pct"] is None and row["difference"] == 10.0
    nobody = spark.createDataFrame([("Zeta", "2024-01-01", 5.0, "Z")], schemas.EQUITY_BASELINE)
    summary = portfolio_summary(equity_report(latest_by_issuer(df), nobody)).first()
    assert summary["holdings"] == 0 and summary["total_return_pct"] is None and summary["gain"] is None


def test_portfolio_mean_and_slots(spark):
    report = spark.createDataFrame([(10.0,), (30.0,)], "return_pct double")
    assert portfolio_summary(report).first()["mean_return_pct"] == 20.0
    assert portfolio_summary(report, slots=10).first()["mean_return_pct"] == 4.0
    assert portfolio_summary(report, capital=1000.0).first()["gain"] == 200.0


def test_series_summary_missing_name_is_null(spark):
    report = spark.createDataFrame([("usd", 5.0), ("usd", 1.0)], "name string, return_pct double")
    got = {r["name"]: r["total_return_pct"] for r in series_summary(report, ["usd", "plazo_fijo"]).collect()}
    assert got == {"usd": 6.0, "plazo_fijo": None}


def test_indicator_legacy_sign(spark):
    snap = spark.createDataFrame([("usd", dt.date(2024, 1, 2), 125.0)], "name string, max_date date, last_value double")
    baseline = spark.createDataFrame([("usd", "2024-01-01", 100.0, None)], schemas.INDICATOR_BASELINE)
    row = indicator_report(snap, baseline, "legacy_indicator").first()
    assert (row["difference"], row["return_pct"]) == (-25.0, -25.0)
    assert row["formatted_date"] == "20240102"


def test_last_values_equal_one_sorted_aggregate(spark):
    rng = random.Random(5)
    # Few times, before and after 1970, so that partitions and offsets decide ties.
    times = [dt.datetime(1969, 12, 31, 23, 59, 58), dt.datetime(1970, 1, 1), dt.datetime(2024, 1, 2, 3, 4, 5, 6), None]
    rows = [
        ("t", rng.randrange(3), offset, rng.choice(times), rng.choice(["A", "B", None]), rng.choice(["x", "y", None]),
         rng.choice([None, dt.date(2024, 1, rng.randrange(1, 9))]), rng.choice([None, float(offset)]))
        for offset in [*range(200), 2**63 - 1]
    ]
    df = spark.createDataFrame(rows, RECORD)
    got = last_values(df, ["description"], ["value", "name"])
    want = df.groupBy("description").agg(F.max("date").alias("date"), last_non_null("value").alias("value"), last_non_null("name").alias("name"))
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)


def test_last_values_reduce_records_without_sorting(spark):
    plan = last_values(records(spark, []), ["description"], ["value", "name"])._jdf.queryExecution().executedPlan().toString()
    # Below the last hash aggregate lie the records: nothing sorts them.
    assert "HashAggregate" in plan and "Sort" not in plan[plan.rindex("HashAggregate"):]
