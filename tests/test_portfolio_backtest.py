"""Rebalanced portfolios and forecast errors against plain loops; all prices are made up for the test."""

from __future__ import annotations

import datetime as dt
import math
import random
from statistics import mean

import pytest

from returnlens import schemas
from returnlens.plans.forecast import backtest
from returnlens.plans.portfolio import portfolio_rebalanced_returns, rebalanced_returns

START = dt.date(2023, 1, 2)
RECORD = "name string, date date, value double, timestamp timestamp, partition int, offset bigint"


def record(n, name, day, value):
    return name, day, value, dt.datetime(2023, 1, 1) + dt.timedelta(seconds=n), 0, n


@pytest.fixture(scope="module")
def quotes():
    rng = random.Random(9)
    rows = []
    for name, price in (("A", 10.0), ("B", 400.0), ("C", 3.0)):
        for day in range(0 if name != "C" else 50, 200):
            if rng.random() < 0.6:
                price *= rng.uniform(0.9, 1.12)
                rows.append(record(len(rows), name, START + dt.timedelta(day), 0.0 if rng.random() < 0.05 else price))
    return rows


def plain_values(rows, holdings, first, days):
    prices = {}
    for name, day, value, *_ in rows:
        if value > 0:
            prices.setdefault(name, {})[day] = value

    def price(name, start_value, day):
        known = [d for d in prices[name] if d <= day]
        return prices[name][max(known)] if known else start_value

    value, bases, out = 1.0, {h: h[1] for h in holdings}, {}
    for day in days:
        out[day] = value * mean(price(*h, day) / bases[h] for h in holdings)
        if day >= first and (day + dt.timedelta(1)).day == 1:
            value, bases = out[day], {h: price(*h, day) for h in holdings}
    return out


def test_rebalancing_matches_a_plain_loop(spark, quotes):
    records = spark.createDataFrame(quotes, RECORD)
    base = [("a", "2023-01-02", 9.0, "A"), ("b", "2023-02-03", 410.0, "B"), ("c", "2023-01-10", 2.5, "C")]
    left_out = [("d", "2023-09-09", 5.0, "D"), ("a", "2023-09-09", 0.0, "A"), ("n", None, 1.0, None)]
    baseline = spark.createDataFrame(base + left_out, schemas.EQUITY_BASELINE)
    days = [START + dt.timedelta(n) for n in range(230)]
    want = plain_values(quotes, [(n, v) for _, _, v, n in base], dt.date(2023, 2, 1), days)
    for start, end in ((days[0], days[-1]), (days[90], days[100])):
        got = {r["day"]: r["rebalanced_return_pct"] for r in rebalanced_returns(records, baseline, start, end).collect()}
        assert set(got) == {d for d in days if start <= d <= end}
        assert all(math.isclose(got[d], (want[d] - 1) * 100, rel_tol=1e-9, abs_tol=1e-9) for d in got)
    nothing = rebalanced_returns(records, baseline.limit(0), days[0], days[3]).collect()
    assert [r["rebalanced_return_pct"] for r in nothing] == [None] * 4


def test_backtest_counts_cases_and_looks_only_back(spark, quotes):
    usd = [record(n, "usd", START + dt.timedelta(n), 200.0 + n + n % 3) for n in range(200)]
    cut = dt.date(2023, 5, 1)
    whole, before = (
        {r["month"]: r for r in backtest(*(spark.createDataFrame([r for r in rows if r[1] < end], RECORD) for rows in (quotes, usd))).collect()}
        for end in (dt.date(2030, 1, 1), cut)
    )
    closes = {}
    for name, day, value, *_ in quotes:
        if value > 0:
            closes.setdefault(name, []).append((day, value))
    errors = {}
    for rows in closes.values():
        for (_, last), (day, close) in zip(rows, rows[1:], strict=False):
            errors.setdefault(day.replace(day=1), []).append(abs(last - close) / close * 100)
    assert {m: r["cases"] for m, r in whole.items()} == {m: len(e) for m, e in errors.items()}
    assert {m: r["last_close_error_pct"] for m, r in whole.items()} == pytest.approx({m: mean(e) for m, e in errors.items()})
    for month, row in before.items():
        assert tuple(row) == pytest.approx(tuple(whole[month])) if month is None else row["model_error_pct"] == pytest.approx(whole[month]["model_error_pct"])
    assert set(before) == {m for m in whole if m < cut}


def test_backtest_forecasts_a_steady_trend(spark):
    rows = [record(n, "A", START + dt.timedelta(n), 100 * 1.02**n * (1 + 0.0001 * (n % 3))) for n in range(120)]
    months = backtest(spark.createDataFrame(rows, RECORD), spark.createDataFrame([], RECORD)).orderBy("month").collect()
    assert months[-1]["model_error_pct"] < months[-1]["last_close_error_pct"] / 10
