"""Next-day close forecast: held-out accuracy on built price paths."""

from __future__ import annotations

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from returnlens import schemas
from returnlens.plans.equity import load_quotes
from returnlens.plans.forecast import forecast_closes, next_weekday
from returnlens.plans.indicator import load_indicators
from returnlens.sources.topics import indicator_records, quote_records
from tests.conftest import tables_dir


def envelope(spark, topic, messages):
    start = dt.datetime(2024, 1, 1, 18, 0)
    rows = [
        (b"k", json.dumps(m).encode(), topic, 0, i, start + dt.timedelta(minutes=i), 1)
        for i, m in enumerate(messages)
    ]
    return spark.createDataFrame(rows, schemas.ENVELOPE)


def test_forecast_beats_last_close_on_held_out_day(spark):
    rng = random.Random(11)
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(120)]
    days = [d for d in days if d.weekday() < 5]
    drifts = {"AAA": 0.8, "BBB": -0.6, "CCC": 0.3, "DDD": 1.1}
    usd_level, usd_msgs = 800.0, []
    quotes = {name: 100.0 for name in drifts}
    paths = {name: [] for name in drifts}
    for day in days:
        usd_level *= 1 + rng.gauss(0.1, 0.3) / 100
        usd_msgs.append({"name": "usd", "date": day.isoformat(), "value": round(usd_level, 4)})
        for name, drift in drifts.items():
            quotes[name] *= 1 + (drift + rng.gauss(0, 0.05)) / 100
            paths[name].append((day, quotes[name]))
    held_out = {name: path[-1] for name, path in paths.items()}
    # Made-up quote messages for every day but the last one.
    msgs = [
        {"name": name, "date": day.isoformat(), "value": price, "description": f"{name} S.A."}
        for name, path in paths.items()
        for day, price in path[:-1]
    ]
    q = quote_records(envelope(spark, "empresas", msgs))
    i = indicator_records(envelope(spark, "datos_fijos", usd_msgs))
    got = {r["name"]: r for r in forecast_closes(q, i).collect()}
    assert set(got) == set(drifts)
    for name, (day, actual) in held_out.items():
        row = got[name]
        assert row["forecast_date"] == day
        model_error = abs(row["forecast_close"] - actual) / actual
        naive_error = abs(row["last_close"] - actual) / actual
        assert model_error < naive_error
        assert model_error < 0.002


def test_next_weekday(spark):
    df = spark.createDataFrame([(dt.date(2024, 2, 9),), (dt.date(2024, 2, 10),), (dt.date(2024, 2, 12),)], "d date")
    got = [r[0] for r in df.select(next_weekday(df["d"])).collect()]
    assert got == [dt.date(2024, 2, 12), dt.date(2024, 2, 12), dt.date(2024, 2, 13)]


def test_quiet_tickers_are_marked_and_dated_after_the_market(spark):
    # Made-up quotes: OLD was last quoted two months before the market's newest date.
    msgs = [
        {"name": "OLD", "date": "2024-01-02", "value": 10.0},
        {"name": "NEW", "date": "2024-02-29", "value": 20.0},
        {"name": "NEW", "date": "2024-03-01", "value": 21.0},
    ]
    usd = indicator_records(envelope(spark, "datos_fijos", [{"name": "usd", "date": "2024-03-01", "value": 1.0}]))
    got = {r["name"]: r for r in forecast_closes(quote_records(envelope(spark, "empresas", msgs)), usd).collect()}
    assert {r["forecast_date"] for r in got.values()} == {dt.date(2024, 3, 4)}
    assert (got["OLD"]["active"], got["NEW"]["active"]) == (False, True)
    assert (got["OLD"]["forecast_close"], got["NEW"]["forecast_close"]) == (10.0, 21.0)


def test_forecast_is_no_worse_than_last_close_on_quoted_prices(spark):
    tables = tables_dir("sf0.01")
    quotes = load_quotes(spark, tables, fields=("name", "date", "value")).cache()
    series = load_indicators(spark, tables).cache()
    model, last = [], []
    for cut in ("2023-10-02", "2024-02-01", "2024-06-03", "2024-10-01"):
        known = F.col("date") <= F.lit(cut).cast("date")
        following = quotes.where(~known & F.col("name").isNotNull() & (F.col("value") > 0))
        actual = following.groupBy("name").agg(F.min_by("value", "date").alias("actual"))
        for r in forecast_closes(quotes.where(known), series.where(known)).where("active").join(actual, "name").collect():
            model.append(abs(r["forecast_close"] / r["actual"] - 1))
            last.append(abs(r["last_close"] / r["actual"] - 1))
    quotes.unpersist()
    series.unpersist()
    assert len(model) > 100
    assert sum(model) <= sum(last) * 1.005
